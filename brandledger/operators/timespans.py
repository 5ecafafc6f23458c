"""Time range filters that enable partition pruning and data skipping on fact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from brandledger.functions.periods import DAY, Period

DAY_SUFFIX = "_utc_day"
LOOKBACK_DAYS = (2, 14, 120)


def filter_by_time_ranges(
    df: DataFrame, timestamp_col: str, *periods: Period
) -> DataFrame:
    """Return the rows whose `timestamp_col` falls in any of the periods.

    Spark can't skip Parquet data on a TIMESTAMP_NTZ column, even though query plans list such
    filters as pushed down. A large table should therefore also have the timestamp's date in a
    column named like `order_date_utc_day`, and be partitioned or sorted by it. If present, that
    column is filtered too, then dropped.
    """
    date_col = timestamp_col + DAY_SUFFIX
    columns = [timestamp_col, date_col] if date_col in df.columns else [timestamp_col]
    for column in columns:
        df = df.where(" OR ".join(period.contains(column) for period in periods))
    return df.drop(date_col) if date_col in columns else df


def find_latest_date(df: DataFrame, date_col: str, end_date: date) -> date | None:
    """Return the latest `date_col` value on or before `end_date`, or None if there is none.

    Searches backwards in growing lookback windows, so a table stored by day is scanned only about
    as far back as the date found.
    """
    for days in (*LOOKBACK_DAYS, None):
        lookback = (
            Period.days_through(end_date, days) if days else Period.through(end_date)
        )
        ((latest_date,),) = (
            df.where(lookback.contains(date_col))
            .selectExpr(f"max({date_col})")
            .collect()
        )
        if latest_date or not days:
            return latest_date
        end_date = lookback.first - DAY
