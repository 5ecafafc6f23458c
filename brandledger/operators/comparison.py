"""Year-over-year period comparisons.

The operators take a DataFrame of `catalog_brand`, `order_date`, `revenue` and `units`. It may be at
daily grain or, far smaller, pre-aggregated into the date ranges that `span_start` defines. Periods
are summed by date range rather than by row offset, since weeks without sales have no rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from brandledger.functions.amounts import growth_rate, safe_divide, total
from brandledger.functions.expressions import named
from brandledger.functions.periods import WEEKS_PER_YEAR, Period, ReportingCalendar

# Metrics to compare, as a mapping of output label to input column.
AMOUNTS = {"rev": "revenue", "units": "units"}


def tag_reporting_periods(
    rows: DataFrame, date_column: str, calendar: ReportingCalendar
) -> DataFrame:
    """Add `in_<period>` and `in_<period>_yoy` flags, which are false when the date is null."""
    flags = {
        f"in_{name}{suffix}": f"coalesce({period.contains(date_column)}, false)"
        for name, period_pair in calendar.compared_periods().items()
        for suffix, period in zip(("", "_yoy"), period_pair)
    }
    return rows.select("*", *named(**flags))


def yoy_growth(
    rows: DataFrame, columns: Iterable[str], flat_is_null: str = "false"
) -> DataFrame:
    """Add `<column>_yoy_pct`, each column's growth over `<column>_yoy` as a fraction.

    Growth is null when the prior-year value is null or 0. For rows matching the SQL predicate
    `flat_is_null`, an unchanged value also yields null rather than 0.
    """
    growth_exprs = {
        f"{name}_yoy_pct": (
            f"if({flat_is_null} AND {name} = {name}_yoy, NULL, {growth_rate(name, f'{name}_yoy')})"
        )
        for name in columns
    }
    return rows.select("*", *named(**growth_exprs))


def yoy_period_aggregates(
    period_name: str, calendar: ReportingCalendar
) -> dict[str, str]:
    """Build the `<period_name>_rev` and `<period_name>_units` aggregates and `_yoy` equivalents."""
    return {
        f"{period_name}_{label}{suffix}": total(metric, period.contains("order_date"))
        for suffix, period in zip(
            ("", "_yoy"), calendar.compared_periods()[period_name]
        )
        for label, metric in AMOUNTS.items()
    }


def recent_weeks(calendar: ReportingCalendar) -> dict[int, Period]:
    """Return the run-rate weeks, oldest first, keyed by offset from the last complete week."""
    week_offsets = reversed(range(calendar.run_rate_weeks))
    return {offset: calendar.last_week.weeks_earlier(offset) for offset in week_offsets}


def weekly_aggregates(calendar: ReportingCalendar) -> dict[str, str]:
    """Build the `rev_wk_<n>` and `units_wk_<n>` aggregates for the recent weeks."""
    return {
        f"{label}_wk_{offset}": total(metric, week.contains("order_date"))
        for label, metric in AMOUNTS.items()
        for offset, week in recent_weeks(calendar).items()
    }


def prior_horizon_column(calendar: ReportingCalendar) -> str:
    """Return the column name for units sold in the prior-year horizon."""
    return f"units_{calendar.horizon_weeks}w_yoy_actuals"


def prior_horizon_aggregate(calendar: ReportingCalendar) -> dict[str, str]:
    """Build the prior-year horizon units aggregate, which is null, not 0, if there are no sales."""
    in_prior_horizon = calendar.horizon.weeks_earlier().contains("order_date")
    return {
        prior_horizon_column(calendar): f"sum(units) FILTER (WHERE {in_prior_horizon})"
    }


def run_rate_columns(calendar: ReportingCalendar) -> list[str]:
    """Return the column names for the revenue and unit run rates."""
    return [f"last_{calendar.run_rate_weeks}w_{label}_run_rate" for label in AMOUNTS]


def with_run_rates(totals: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Replace the `trailing` totals with weekly averages, counting weeks without sales as 0."""
    run_rate_exprs = {
        f"{name}{suffix}": safe_divide(
            f"trailing_{label}{suffix}", calendar.run_rate_weeks
        )
        for suffix in ("", "_yoy")
        for label, name in zip(AMOUNTS, run_rate_columns(calendar))
    }
    other_columns = [
        name
        for name in totals.columns
        if name not in yoy_period_aggregates("trailing", calendar)
    ]
    return totals.select(*other_columns, *named(**run_rate_exprs))


def aggregate_by_brand(sales: DataFrame, aggregates: dict[str, str]) -> DataFrame:
    """Compute the given period aggregates in a single pass, returning one row per brand."""
    return sales.groupBy("catalog_brand").agg(*named(**aggregates))


def trailing_run_rate(sales: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Compare average weekly revenue and units over the trailing weeks with the prior year."""
    run_rates = with_run_rates(
        aggregate_by_brand(sales, yoy_period_aggregates("trailing", calendar)), calendar
    )
    return yoy_growth(run_rates, run_rate_columns(calendar), flat_is_null="true")


def last_week_comparison(sales: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Compare the last complete week with the week 364 days earlier."""
    totals = aggregate_by_brand(sales, yoy_period_aggregates("last_week", calendar))
    return yoy_growth(totals, ["last_week_rev", "last_week_units"], flat_is_null="true")


def year_to_date(sales: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Compare year-to-date sales through last week with the same dates in the prior year."""
    return yoy_growth(
        aggregate_by_brand(sales, yoy_period_aggregates("ytd", calendar)),
        ["ytd_rev", "ytd_units"],
    )


def pivot_recent_weeks(sales: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Pivot the trailing weeks into zero-filled columns; week 0 is the last complete week."""
    return aggregate_by_brand(sales, weekly_aggregates(calendar))


def prior_year_horizon(sales: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Sum units over the horizon shifted back 364 days, for brands with sales in that period."""
    prior_year_sales = sales.where(
        calendar.horizon.weeks_earlier().contains("order_date")
    )
    return aggregate_by_brand(prior_year_sales, prior_horizon_aggregate(calendar))


def weekly_growth(weekly_sales: DataFrame, weeks: Period) -> DataFrame:
    """Compare each brand's `weeks` with those 364 days earlier, given totals per `week_start`.

    A week is included if the brand had sales in it in either year.
    """
    agg_exprs = {
        f"{metric}{suffix}": total(metric, f"years_on = {year_offset}")
        for year_offset, suffix in enumerate(("", "_yoy"))
        for metric in AMOUNTS.values()
    }
    aligned_week = named(
        week_start=f"date_add(week_start, years_on * {7 * WEEKS_PER_YEAR})"
    )
    return (
        weekly_sales.selectExpr("*", "explode(array(0, 1)) AS years_on")
        .groupBy("catalog_brand", *aligned_week)
        .agg(*named(**agg_exprs))
        .where(weeks.contains("week_start"))
        .transform(yoy_growth, AMOUNTS.values())
    )
