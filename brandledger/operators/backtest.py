"""Backtest historical forecasts against actual sales.

`actuals` has the `units` sold per `master_id` and planning `week_start`. An item-week with a
forecast but no row in `actuals` is treated as zero sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from brandledger.functions.amounts import rate, safe_divide
from brandledger.functions.expressions import named
from brandledger.functions.periods import Period, ReportingCalendar
from brandledger.operators import forecast

ITEM_WEEK = ["master_id", "week_start"]


def filter_planning_weeks(
    forecasts: DataFrame, weeks: Period, calendar: ReportingCalendar
) -> DataFrame:
    """Keep item forecasts within `weeks` whose `week_start` is aligned to a planning week."""
    is_aligned = f"week_start = {calendar.planning_week_of('week_start')}"
    in_period = weeks.contains("week_start")
    return forecasts.where(f"master_id IS NOT NULL AND {in_period} AND {is_aligned}")


def with_actuals(item_weeks: DataFrame, actuals: DataFrame) -> DataFrame:
    """Add the `actual` units for each item-week, defaulting to 0."""
    actual_units = actuals.selectExpr(*ITEM_WEEK, "units AS actual")
    return item_weeks.join(actual_units, ITEM_WEEK, "left").fillna(0, "actual")


def forecast_accuracy(
    forecasts: DataFrame, actuals: DataFrame, lead_weeks: Sequence[int]
) -> DataFrame:
    """Compute the error per week and lead time of the forecast as of that many weeks earlier."""
    as_of_exprs = {
        f"lead_{weeks}": forecast.units_as_of_expr(f"date_sub(week_start, {7 * weeks})")
        for weeks in lead_weeks
    }
    stack_args = ", ".join(f"{weeks}, lead_{weeks}" for weeks in lead_weeks)
    unpivot_expr = f"stack({len(lead_weeks)}, {stack_args}) AS (lead_weeks, expected)"
    aggregates = named(
        item_count="count(*)",
        forecast_units="sum(expected)",
        actual_units="sum(actual)",
        absolute_error=rate("sum(abs(expected - actual))"),
    )
    wape = (
        f"if(actual_units > 0, {safe_divide('absolute_error', 'actual_units')}, NULL)"
    )
    return (
        with_actuals(forecasts.groupBy(ITEM_WEEK).agg(*named(**as_of_exprs)), actuals)
        .selectExpr("week_start", "actual", unpivot_expr)
        .where("expected IS NOT NULL")
        .groupBy("week_start", "lead_weeks")
        .agg(*aggregates)
        .select("*", *named(wape=wape))
    )


def forecast_rmse(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the root mean squared error of each item's open forecasts as `weekly_error`."""
    expected = named(expected=f"sum({forecast.WEEKLY_UNITS})")
    item_weeks = forecasts.where(forecast.IS_OPEN).groupBy(ITEM_WEEK).agg(*expected)
    rmse = named(weekly_error="sqrt(avg(pow(expected - actual, 2)))")
    return with_actuals(item_weeks, actuals).groupBy("master_id").agg(*rmse)


def compare_override_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compare the weekly error of overridden items' open forecasts with and without overrides."""
    aggregates = named(
        final=f"sum({forecast.WEEKLY_UNITS})",
        model=f"sum({forecast.MODEL_UNITS})",
        is_overridden=f"bool_or({forecast.IS_OVERRIDDEN})",
    )
    item_weeks = forecasts.where(forecast.IS_OPEN).groupBy(ITEM_WEEK).agg(*aggregates)
    model_error = "abs(model - actual)"
    final_error = "abs(final - actual)"
    error_metrics = named(
        item_count="count(*)",
        model_error=rate(f"sum({model_error})"),
        final_error=rate(f"sum({final_error})"),
        improved=f"count_if({final_error} < {model_error})",
        worsened=f"count_if({final_error} > {model_error})",
    )
    overridden = with_actuals(item_weeks.where("is_overridden"), actuals)
    return overridden.groupBy("week_start").agg(*error_metrics)
