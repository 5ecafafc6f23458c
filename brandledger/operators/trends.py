"""Sales trend analysis: top movers, revenue bridges, weekly history and daily anomalies."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame

from brandledger.functions.amounts import (
    divide_to_cents,
    growth_rate,
    cast_to_money,
    safe_divide,
    total,
)
from brandledger.functions.dates import truncate_to_day, is_leap_day
from brandledger.functions.expressions import literal, named
from brandledger.functions.periods import (
    DAY,
    WEEK,
    WEEKS_PER_YEAR,
    Period,
    ReportingCalendar,
)
from brandledger.operators.grouping import collect_time_series, fill_missing_dates
from brandledger.operators.sales import filter_periods


def listing_changes(
    sales: DataFrame, weights: DataFrame, current: Period, prior: Period
) -> DataFrame:
    """Sum current and prior revenue and units per brand and listing with sales in either period."""
    sums = {
        f"{prefix}_{metric}": total(amount, period.contains("order_date"))
        for prefix, period in (("current", current), ("prior", prior))
        for metric, amount in (("rev", "converted_revenue"), ("units", "quantity"))
    }
    weighted = {name: f"{name} * coalesce(matches, 1)" for name in sums}
    return (
        filter_periods(sales, current, prior)
        .groupBy("listing_id")
        .agg(*named(**sums))
        .join(weights, "listing_id", "left")
        .select("catalog_brand", "listing_id", *named(**weighted))
    )


def top_movers(changes: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` listings by absolute revenue change for each non-null brand.

    Spark keeps only the first `top_n` rows per brand in each task before shuffling for the ranking.
    """
    rank_window = "PARTITION BY catalog_brand ORDER BY abs(rev_change) DESC, listing_id"
    return (
        changes.where("catalog_brand IS NOT NULL AND current_rev <> prior_rev")
        .select("*", *named(rev_change=cast_to_money("current_rev - prior_rev")))
        .selectExpr(
            "catalog_brand",
            f"row_number() OVER ({rank_window}) AS mover_rank",
            "listing_id",
            "current_rev",
            "prior_rev",
            "rev_change",
        )
        .where(f"mover_rank <= {literal(top_n)}")
    )


def revenue_bridge(changes: DataFrame) -> DataFrame:
    """Decompose each brand's revenue change exactly into volume, price, new and lost effects.

    For a listing with positive units in both periods, the volume effect is the change in units at
    the prior price, and the remainder is the price effect. Any other listing is new if its current
    units are positive, and lost otherwise.
    """
    is_continuing = "current_units > 0 AND prior_units > 0"
    change_at_prior_price = divide_to_cents(
        "(current_units - prior_units) * prior_rev", "prior_units"
    )
    effects = {
        "prior_rev": total("prior_rev"),
        "current_rev": total("current_rev"),
        "volume_effect": total("volume"),
        "price_effect": total("change - volume"),
        "new_effect": total("change", "current_units > 0 AND prior_units <= 0"),
        "lost_effect": total("change", "current_units <= 0"),
    }
    volume = f"if({is_continuing}, {change_at_prior_price}, NULL)"
    components = named(change="current_rev - prior_rev", volume=volume)
    return (
        changes.select("*", *components).groupBy("catalog_brand").agg(*named(**effects))
    )


def return_rates(monthly_sales: DataFrame) -> DataFrame:
    """Compute gross sales, returns and the return rate per month and brand.

    A refund can occur without a return, so units split on `is_return` and revenue on `is_refund`.
    """
    sums = named(
        gross_units=total("units", "NOT is_return"),
        returned_units=total("-units", "is_return"),
        gross_rev=total("revenue", "NOT is_refund"),
        refunded_rev=total("-revenue", "is_refund"),
    )
    return_rate = named(return_rate=safe_divide("returned_units", "gross_units"))
    return (
        monthly_sales.groupBy("month_start", "catalog_brand")
        .agg(*sums)
        .select("*", *return_rate)
    )


def restatements(weekly_sales: DataFrame) -> DataFrame:
    """Return weekly brand totals changed by late-arriving data, given totals split by `is_late`."""
    sums = named(
        reported_rev=total("revenue", "NOT is_late"),
        reported_units=total("units", "NOT is_late"),
        current_rev=total("revenue"),
        current_units=total("units"),
    )
    return (
        weekly_sales.groupBy("week_start", "catalog_brand")
        .agg(*sums)
        .where("current_rev <> reported_rev OR current_units <> reported_units")
        .select("*", *named(rev_change_pct=growth_rate("current_rev", "reported_rev")))
    )


def daily_anomalies(
    daily_sales: DataFrame, period: Period, weeks: int, threshold: float
) -> DataFrame:
    """Detect outliers in each brand's daily units within `period`.

    The baseline is the same weekday over the preceding `weeks`. An outlier is more than `threshold`
    median absolute deviations (MAD, floored at 1) from the baseline median. `daily_sales` holds
    `units` per `catalog_brand` and `order_date`; missing days count as 0.
    """
    start_date = literal(period.weeks_earlier(weeks).first)
    first_same_weekday = (
        f"date_add({start_date}, pmod(datediff(order_date, {start_date}), 7))"
    )
    same_weekday_dates = (
        f"sequence(first_alike, {literal(period.last)}, INTERVAL 1 week)"
    )
    series = collect_time_series(
        daily_sales.select("*", *named(first_alike=first_same_weekday)),
        ["catalog_brand", "first_alike"],
        "order_date",
        same_weekday_dates,
        "units",
    )
    evaluation_dates = f"slice(order_date, {weeks + 1}, size(order_date))"
    median = f"(ranked[{(weeks - 1) // 2}] + ranked[{weeks // 2}]) / 2"
    abs_deviations = (
        "sort_array(transform(ranked, earlier -> abs(earlier - median_units)))"
    )
    base_cols = ["catalog_brand", "order_date", "units"]
    return (
        series.selectExpr(
            "catalog_brand",
            "units",
            f"posexplode({evaluation_dates}) AS (week, order_date)",
        )
        .selectExpr(
            "catalog_brand",
            "order_date",
            f"units[week + {weeks}] AS units",
            f"sort_array(slice(units, week + 1, {weeks})) AS ranked",
        )
        .selectExpr(*base_cols, "ranked", f"{median} AS median_units")
        # Most days are within the threshold even at the MAD floor of 1, so skip computing their MAD.
        .where(f"abs(units - median_units) > {literal(threshold)}")
        .selectExpr(*base_cols, "median_units", f"{abs_deviations} AS ranked")
        .selectExpr(*base_cols, "median_units", f"{median} AS median_deviation")
        .where(f"abs(units - median_units) > {literal(threshold)} * median_deviation")
    )


def history_week_grain(calendar: ReportingCalendar) -> dict[str, str]:
    """Return grouping expressions for the first week in which a sale counts toward each metric."""

    def year_to_date_week(date_expr: str) -> str:
        # A week belongs to the year of its last day, so its prior-year days count toward neither YTD.
        week = calendar.week_of(date_expr)
        return f"if(year({date_expr}) = year(date_add({week}, 6)), {week}, NULL)"

    sale_date = truncate_to_day("order_date")
    # A sale on 29 February enters the next year's comparison on 1 March.
    next_year_date = (
        f"date_add(add_months({sale_date}, 12), int({is_leap_day(sale_date)}))"
    )
    return {
        "own_week": calendar.week_of(sale_date),
        "ytd_week": year_to_date_week(sale_date),
        "ytd_yoy_week": year_to_date_week(next_year_date),
    }


def scorecard_history(
    brand_sales: DataFrame, weeks: Period, calendar: ReportingCalendar
) -> DataFrame:
    """Compute the scorecard's sales metrics for each brand and reporting week in `weeks`.

    `brand_sales` must be aggregated by `history_week_grain`. Running sums over the weekly
    increments produce all weeks in one pass.
    """
    metric_weeks = f"array(own_week, date_add(own_week, {7 * WEEKS_PER_YEAR}), ytd_week, ytd_yoy_week)"
    metrics = ["week_units", "week_units_yoy", "ytd_step", "ytd_step_yoy"]
    agg_exprs = {
        name: total("units", f"figure = {n}") for n, name in enumerate(metrics)
    }
    agg_exprs["week_rev"] = total("revenue", "figure = 0")
    weekly_sales = (
        brand_sales.selectExpr(
            "*", f"posexplode({metric_weeks}) AS (figure, week_start)"
        )
        .groupBy("catalog_brand", "week_start")
        .agg(*named(**agg_exprs))
    )
    date_spine = _extend_with_lookback(weeks, calendar).every("week")
    window_size = calendar.run_rate_weeks
    trailing_window = f"OVER (PARTITION BY catalog_brand ORDER BY week_start ROWS {window_size - 1} PRECEDING)"
    ytd_window = "OVER (PARTITION BY catalog_brand, year(date_add(week_start, 6)) ORDER BY week_start)"
    running_metrics = named(
        units_run_rate=safe_divide(f"sum(week_units) {trailing_window}", window_size),
        units_run_rate_yoy=safe_divide(
            f"sum(week_units_yoy) {trailing_window}", window_size
        ),
        ytd_units=f"sum(ytd_step) {ytd_window}",
        ytd_units_yoy=f"sum(ytd_step_yoy) {ytd_window}",
    )
    return (
        fill_missing_dates(
            weekly_sales, ["catalog_brand"], "week_start", date_spine, *agg_exprs
        )
        .select(
            "catalog_brand", "week_start", "week_rev", "week_units", *running_metrics
        )
        .where(weeks.contains("week_start"))
    )


def _extend_with_lookback(weeks: Period, calendar: ReportingCalendar) -> Period:
    """Extend `weeks` backwards to cover the lookback needed for run rates and YTD totals."""
    year_start = date((weeks.first + 6 * DAY).year, 1, 1)
    lookback_weeks = max(
        calendar.run_rate_weeks - 1, math.ceil((weeks.first - year_start) / WEEK)
    )
    return Period(weeks.first - lookback_weeks * WEEK, weeks.last)
