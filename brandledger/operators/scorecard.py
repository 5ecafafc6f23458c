"""Operators that assemble per-brand metrics into the scorecard.

Additive metrics are combined and totalled first. Ratios are derived afterwards, so brand rows and
the total row share one definition. In column names, `im` marks the item demand forecast and `ae`
the finance plan; `_yoy` is the prior-year value and `_yoy_pct` the year-over-year growth.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

from brandledger.functions.amounts import growth_rate, safe_divide
from brandledger.functions.expressions import literal, named
from brandledger.functions.formatting import format_percent_change, format_whole_number
from brandledger.functions.periods import ReportingCalendar
from brandledger.operators.comparison import prior_horizon_column
from brandledger.operators.grouping import union_by_name

TOTAL_LABEL = "All Brands"
WEEK_COLUMN = "last_completed_week_start"
# Maps each outlook's scorecard suffix to the column holding its units over the forecast horizon.
OUTLOOKS = {"im": "forecast_units", "ae": "plan_units"}


def outlook_column(metric: str, outlook: str, calendar: ReportingCalendar) -> str:
    """Return the scorecard column name for an outlook metric, such as `total` or `run_rate`."""
    return f"fcst_{calendar.horizon_weeks}w_units_{metric}_{outlook}"


def brand_universe(**sources: DataFrame) -> DataFrame:
    """Return each distinct `catalog_brand`, including null, with one `in_<source>` flag per source."""
    tagged = [
        df.selectExpr("catalog_brand", f"{literal(name)} AS source")
        for name, df in sources.items()
    ]
    flags = {f"in_{name}": f"bool_or(source = {literal(name)})" for name in sources}
    return union_by_name(*tagged).groupBy("catalog_brand").agg(*named(**flags))


def combine_brand_metrics(
    *metrics: DataFrame, keep_null: Collection[str] = ()
) -> DataFrame:
    """Combine the metric tables into one row per brand, filling missing amounts with 0.

    The week column and the `keep_null` columns stay null instead. The null brand gets a row, but
    its unattributed amounts are excluded everywhere, including the total. A union and aggregation
    takes a single shuffle and avoids building a brand list and joining each table to it.
    """
    unioned = union_by_name(*metrics)
    non_null_brand_filter = "FILTER (WHERE catalog_brand IS NOT NULL)"
    agg_exprs = {WEEK_COLUMN: f"max({WEEK_COLUMN}) {non_null_brand_filter}"}
    for name in _amount_columns(unioned):
        sum_expr = f"sum({name}) {non_null_brand_filter}"
        agg_exprs[name] = sum_expr if name in keep_null else f"coalesce({sum_expr}, 0)"
    return unioned.groupBy("catalog_brand").agg(*named(**agg_exprs))


def append_total_row(brands: DataFrame, label: str = TOTAL_LABEL) -> DataFrame:
    """Append a grand total row flagged `is_total`. Its metrics are null if there are no brands."""
    agg_exprs = {name: f"sum(coalesce({name}, 0))" for name in _amount_columns(brands)}
    agg_exprs[WEEK_COLUMN] = f"max({WEEK_COLUMN})"
    total = brands.agg(
        *named(is_total="true", catalog_brand=literal(label), **agg_exprs)
    )
    return union_by_name(brands.selectExpr("false AS is_total", "*"), total)


def forecast_vs_prior_year(rows: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Add each outlook's total, weekly run rate, prior-year actual run rate and YoY growth."""
    weeks = calendar.horizon_weeks
    prior_units_col = prior_horizon_column(calendar)
    columns = {
        outlook_column(metric, outlook, calendar): expr
        for outlook, units_col in OUTLOOKS.items()
        for metric, expr in (
            ("total", units_col),
            ("run_rate", safe_divide(units_col, weeks)),
            ("run_rate_yoy", safe_divide(prior_units_col, weeks)),
            ("run_rate_yoy_pct", growth_rate(units_col, prior_units_col)),
        )
    }
    return rows.select("*", *named(**columns))


def weeks_of_supply(rows: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Add weeks of supply at each outlook's run rate, or null when there is no demand."""
    supply_exprs = {
        f"wos_weeks_{outlook}": safe_divide(
            "inventory_units", safe_divide(units_col, calendar.horizon_weeks)
        )
        for outlook, units_col in OUTLOOKS.items()
    }
    return rows.select("*", *named(**supply_exprs))


def present_scorecard(metrics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format `columns` as text, with the total row first and brands by descending YTD units.

    Percentages are recomputed from the unrounded values, so a nonzero change never shows as `0%`.
    """
    format_exprs = {
        name: (
            format_percent_change(
                name.replace("_yoy_pct", ""), name.replace("_pct", "")
            )
            if "_yoy_pct" in name
            else format_whole_number(name)
        )
        for name in columns
    }
    ranked = metrics.orderBy(
        desc("is_total"), desc_nulls_last("ytd_units"), asc_nulls_last("catalog_brand")
    )
    return ranked.select("catalog_brand", WEEK_COLUMN, *named(**format_exprs))


def _amount_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name not in ("catalog_brand", WEEK_COLUMN)]
