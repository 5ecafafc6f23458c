"""Sales aggregations that can be built incrementally, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandledger.functions.amounts import cast_to_money, safe_divide, total
from brandledger.functions.dates import truncate_to_day
from brandledger.functions.expressions import literal, named
from brandledger.operators.sales import SALES_MEASURES

DELAY_DAYS = (
    f"datediff({truncate_to_day('loaded_at')}, {truncate_to_day('order_date')})"
)
# A row that arrives the next day is still in time for that day's report.
IS_LATE = f"{DELAY_DAYS} >= 2"
SALES_INTERVAL_AGGREGATES = {
    "first_sale": "min(first_sale)",
    "last_sale": "max(last_sale)",
    "sale_rows": "sum(sale_rows)",
    "units": "sum(units)",
}


def late_arrival_stats(sales: DataFrame) -> DataFrame:
    """Compute total and late-arriving row counts and revenue per day and country."""
    aggregates = named(
        row_count="count(*)",
        revenue=cast_to_money(total("converted_revenue")),
        late_rows="count_if(is_late)",
        late_revenue=cast_to_money(total("converted_revenue", "is_late")),
        max_delay_days="max(delay)",
    )
    arrival_cols = named(
        order_date=truncate_to_day("order_date"), delay=DELAY_DAYS, is_late=IS_LATE
    )
    return (
        sales.where("order_date IS NOT NULL")
        .select("country_code", "converted_revenue", *arrival_cols)
        .groupBy("order_date", "country_code")
        .agg(*aggregates)
    )


def rolling_windows(weekly_totals: DataFrame, weeks: int) -> DataFrame:
    """Aggregate weekly `SALES_MEASURES` totals into sliding windows of `weeks` weeks per brand."""
    weekly = SALES_MEASURES.net(weekly_totals, "catalog_brand", "week_start_date")
    earliest_start = f"date_sub(week_start_date, {7 * (weeks - 1)})"
    window_starts = f"sequence({earliest_start}, week_start_date, INTERVAL 1 week)"
    return add_up_windows(
        weekly.selectExpr("*", f"explode({window_starts}) AS window_start"), weeks
    )


def add_up_windows(parts: DataFrame, weeks: int) -> DataFrame:
    """Merge partial window aggregates, keeping exact totals so that run rates do not drift."""
    run_rates = named(
        rev_run_rate=safe_divide("zeroifnull(converted_revenue)", weeks),
        units_run_rate=safe_divide("zeroifnull(quantity_sold)", weeks),
    )
    return SALES_MEASURES.net(parts, "catalog_brand", "window_start").select(
        "*", *run_rates
    )


def single_sale_intervals(sales: DataFrame) -> DataFrame:
    """Convert each sale with a listing and order date into its own interval, excluding returns."""
    valid_sales = sales.where(
        "quantity > 0 AND listing_id IS NOT NULL AND order_date IS NOT NULL"
    )
    interval_cols = named(
        first_sale="order_date",
        last_sale="order_date",
        sale_rows="1L",
        units="quantity",
    )
    return valid_sales.select("listing_id", *interval_cols)


def merge_spells(spells: DataFrame, gap_days: int) -> DataFrame:
    """Sessionize each listing's sales by merging intervals at most `gap_days` full days apart.

    Intervals that start in the same `gap_days`-day bucket always belong to the same session. They
    are pre-aggregated, so the window functions process only one row per listing and bucket.
    """
    listing_window = "PARTITION BY listing_id ORDER BY first_sale"
    preceding_window = (
        f"{listing_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    is_new_session = f"first_sale > max(last_sale) OVER ({preceding_window}) + INTERVAL {literal(gap_days)} days"
    bucket = f"floor(unix_date({truncate_to_day('first_sale')}) / {literal(gap_days)})"
    return (
        spells.groupBy("listing_id", *named(block=bucket))
        .agg(*named(**SALES_INTERVAL_AGGREGATES))
        .select("*", *named(is_new=is_new_session))
        .select("*", *named(spell=f"count_if(is_new) OVER ({listing_window})"))
        .groupBy("listing_id", "spell")
        .agg(*named(**SALES_INTERVAL_AGGREGATES))
        .drop("spell")
    )
