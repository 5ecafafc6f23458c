"""Estimate the risk that an item runs out of owned stock.

Snapshot history is usually shorter than the prediction horizon, so few items have a label covering
the full horizon. The model therefore learns the weekly hazard: the probability of a stockout in the
next week, given none so far. Every historical item-week is a starting point, observed for as long
as snapshots are available, and the weekly hazards are then compounded over any horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandledger.functions.amounts import total
from brandledger.functions.dates import truncate_to_day
from brandledger.functions.expressions import literal, named
from brandledger.functions.periods import Period
from brandledger.models.logistic import fit_logistic, probability
from brandledger.operators import forecast, inventory
from brandledger.operators.grouping import union_by_name

SALES_WEEKS = 4
ITEM_WEEK = ["master_id", "week_end"]
# Log ratio of expected cumulative demand through week `step` to stock on hand.
_SHORTFALL = "ln(((step - 0.5D) * {} + 0.5D) / stock_units)"
FEATURES = {
    "log_stock": "ln(stock_units)",
    "log_sales": "log1p(weekly_sales)",
    "share_of_peak": "stock_units / peak_units",
    "log_peak_weeks": "ln(peak_units / (weekly_sales + 0.25D))",
    "share_of_weeks_out": "share_of_weeks_out",
    "was_out": "int(share_of_weeks_out > 0)",
    "surplus_by_sales": f"least({_SHORTFALL.format('weekly_sales')}, 0)",
    "surplus_by_forecast": f"least({_SHORTFALL.format('weekly_forecast')}, 0)",
    "log_snapshot_age": "log1p(snapshot_age_days)",
    "nearness": "1 / step",
}


def week_end(timestamp_expr: str, weeks: Period) -> str:
    """Return an expression for the last day of the timestamp's week, aligned to `weeks.last`."""
    day = truncate_to_day(timestamp_expr)
    return f"date_add({day}, pmod(datediff({literal(weeks.last)}, {day}), 7))"


def stock_levels(stock: DataFrame, weeks: Period) -> DataFrame:
    """Return `lowest_stock` and `closing_stock` (as of `last_day`) per item and `week_end`.

    A stock level is the owned stock on a day with at least one non-null quantity. The seven daily
    levels are pivoted into columns to avoid shuffling or storing one row per day.
    """
    valid_stock = stock.where("quantity IS NOT NULL AND snapshot_date IS NOT NULL")
    with_week_end = valid_stock.select(
        "*", *named(week_end=week_end("snapshot_date", weeks))
    )
    levels_desc = {
        f"level_{n}": f"datediff(week_end, snapshot_date) = {n}" for n in range(7)
    }
    offset_cases = " ".join(
        f"WHEN {level} IS NOT NULL THEN {n}" for n, level in enumerate(levels_desc)
    )
    metrics = named(
        lowest_stock=f"least({', '.join(levels_desc)})",
        closing_stock=f"coalesce({', '.join(levels_desc)})",
        last_day=f"date_sub(week_end, CASE {offset_cases} END)",
    )
    return inventory.owned_units(with_week_end, "week_end", **levels_desc).select(
        *ITEM_WEEK, *metrics
    )


def stockout_labels(levels: DataFrame, weeks: Period) -> DataFrame:
    """Label each item observed during `weeks` with whether it `ran_out` in that period."""
    observed_levels = levels.where(weeks.contains("week_end"))
    return observed_levels.groupBy("master_id").agg(
        *named(ran_out="min(lowest_stock) <= 0")
    )


def build_item_week_history(
    levels: DataFrame,
    weekly_sales: DataFrame,
    forecasts: DataFrame,
    weeks: Period,
    horizon_weeks: int,
) -> DataFrame:
    """Build point-in-time features per item and `week_end`, plus the next stockout within `weeks`.

    Stock levels are forward-filled, and every item with a level has a row for the last week.
    `weekly_sales` has `units` per `master_id` and `week_end`, starting `SALES_WEEKS` weeks before
    `weeks`.
    """
    aggregates = named(
        closing_stock="max(closing_stock)",
        last_day="max(last_day)",
        was_out="min(lowest_stock) <= 0",
        sold=total("units"),
        weekly_forecast=f"greatest(double(sum(expected)), 0) / {horizon_weeks}",
        is_scored="count(scored) > 0",
    )
    observed_levels = levels.where(weeks.contains("week_end"))
    scoring_rows = observed_levels.select(
        "master_id", *named(week_end=literal(weeks.last), scored="true")
    )
    demand = _expected_demand(forecasts, weeks, horizon_weeks)
    facts = union_by_name(scoring_rows, observed_levels, weekly_sales, demand)
    weekly = facts.where("master_id IS NOT NULL").groupBy(ITEM_WEEK).agg(*aggregates)
    item_window = "PARTITION BY master_id ORDER BY week_end"
    future_window = (
        f"{item_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    recent_sales = (
        f"sum(sold) OVER ({item_window} RANGE {7 * SALES_WEEKS - 7} PRECEDING)"
    )
    history_cols = named(
        stock_units=f"zeroifnull(last(closing_stock) IGNORE NULLS OVER ({item_window}))",
        snapshot_age_days=f"datediff(week_end, max(last_day) OVER ({item_window}))",
        weekly_sales=f"greatest({recent_sales}, 0) / {SALES_WEEKS}",
        peak_units=f"max(closing_stock) OVER ({item_window})",
        share_of_weeks_out=f"avg(int(was_out)) OVER ({item_window})",
        next_out=f"min(if(was_out, week_end, NULL)) OVER ({future_window})",
        last_seen=f"max(if(was_out IS NULL, NULL, week_end)) OVER ({future_window})",
    )
    return weekly.select(*ITEM_WEEK, "is_scored", "weekly_forecast", *history_cols)


def expand_weeks_at_risk(history: DataFrame, horizon_weeks: int) -> DataFrame:
    """Explode each in-stock item-week into one row per follow-up `step`, with a `ran_out` label."""
    follow_up_weeks = "int(datediff(coalesce(next_out, last_seen), week_end) / 7)"
    return (
        history.where("stock_units > 0 AND last_seen IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({follow_up_weeks}, {horizon_weeks}))) AS step",
        )
        .selectExpr("*", "next_out <=> date_add(week_end, 7 * step) AS ran_out")
    )


def stockout_risk(history: DataFrame, horizon_weeks: int) -> DataFrame:
    """Predict each item's stockout `risk` over the next `horizon_weeks`; 1 if already out."""
    weights = fit_logistic(
        expand_weeks_at_risk(history, horizon_weeks), "ran_out", FEATURES
    )
    survival_probability = (
        f"aggregate(sequence(1, {horizon_weeks}), 1D,"
        f" (chance, step) -> chance * (1 - {probability(weights, FEATURES)}))"
    )
    return history.where("is_scored").select(
        "master_id",
        "stock_units",
        "snapshot_age_days",
        "weekly_sales",
        "weekly_forecast",
        *named(risk=f"if(stock_units > 0, 1 - {survival_probability}, 1D)"),
    )


def _expected_demand(
    forecasts: DataFrame, weeks: Period, horizon_weeks: int
) -> DataFrame:
    """Return `expected` units per `week_end` for each effective forecast version in the horizon."""
    horizon_entry_date = (
        f"greatest(date_sub(week_start, {7 * horizon_weeks}), {literal(weeks.first)})"
    )
    date_bounds = named(
        first_day=week_end(
            f"greatest(effective_start_date, {horizon_entry_date})", weeks
        ),
        last_day=f"date_sub(least(effective_end_date, week_start, {literal(weeks.end)}), 1)",
    )
    return (
        forecasts.where("effective_start_date IS NOT NULL AND week_start IS NOT NULL")
        .select("master_id", *date_bounds, *named(expected=forecast.WEEKLY_UNITS))
        .where("first_day <= last_day")
        .selectExpr(
            "*", "explode(sequence(first_day, last_day, INTERVAL 1 week)) AS week_end"
        )
        .select(*ITEM_WEEK, "expected")
    )
