"""Seasonal forecasting of weekly units per brand.

The model blends two forecasts. The first scales the brand's sales in prior years by its growth
since then. The second applies market-wide seasonality to the brand's recent level, which is the
only usable signal for a new or substantially changed brand. The more similar a brand's recent sales
are to the same weeks of prior years, the more weight its own history gets. The exponent of this
credibility weight is selected by rolling-origin backtesting over all eligible past weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandledger.functions.amounts import total
from brandledger.functions.expressions import literal, named
from brandledger.functions.periods import WEEK, WEEKS_PER_YEAR, Period
from brandledger.operators.grouping import collect_time_series
from brandledger.sources.workspace import materialize

RECENT_WEEKS = 13
# Centered moving average weights for smoothing prior-year sales, keyed by week offset.
SMOOTHING_WEIGHTS = {-2: 1 / 9, -1: 2 / 9, 0: 3 / 9, 1: 2 / 9, 2: 1 / 9}
# Pseudo-count of prior-year units used to shrink a brand's growth towards market growth.
PRIOR_UNITS = 30
# Weight of each year relative to the following year.
YEAR_DECAY = 0.5
CREDIBILITY_EXPONENTS = tuple(2 ** (step / 2) for step in range(-6, 5))


def backtest_demand(
    weekly_sales: DataFrame, weeks: Period, run_rate_weeks: int
) -> DataFrame:
    """Return `predicted_units` for `weeks`, alongside actuals and a run-rate baseline.

    `weekly_sales` has `units` per `catalog_brand` and `week_start`. Predictions use only sales
    before `weeks` and cover every brand with such a sale.
    """
    horizon = weeks.week_count
    if horizon + max(SMOOTHING_WEIGHTS) > WEEKS_PER_YEAR:
        raise ValueError(f"last year's season can't be carried {horizon} weeks ahead")
    weekly_sales = materialize(weekly_sales)
    is_past = f"week_start < {literal(weeks.first)}"
    weekly_totals = (
        weekly_sales.where(is_past)
        .groupBy("week_start")
        .agg(F.expr("sum(greatest(units, 0))"))
    )
    units_by_week = dict(weekly_totals.collect())
    # Zero-pad short histories so that there is always at least one backtest origin.
    min_history_weeks = horizon + WEEKS_PER_YEAR + max(RECENT_WEEKS, run_rate_weeks)
    full_period = Period(
        min([weeks.first - min_history_weeks * WEEK, *units_by_week]), weeks.last
    )
    market_units = [
        units_by_week.get(week, 0) for week in full_period.week_starts()[:-horizon]
    ]
    forecast_origin = len(market_units)
    series = materialize(
        collect_time_series(
            weekly_sales,
            ["catalog_brand"],
            "week_start",
            full_period.every("week"),
            "units",
        )
        .where(f"first_seen < {literal(weeks.first)}")
        .selectExpr(
            "catalog_brand",
            "units",
            f"transform(slice(units, 1, {forecast_origin}), week -> greatest(week, 0)) AS past",
        )
    )

    origins = [
        week
        for week in range(forecast_origin - horizon)
        if _has_recent_history(market_units, week - WEEKS_PER_YEAR)
    ]
    backtests = _seasonal_forecasts(
        series, market_units, [*origins, forecast_origin - horizon], horizon
    )
    error_exprs = [
        total(f"abs({_blended_forecast_expr(exponent)} - actual_units)")
        for exponent in CREDIBILITY_EXPONENTS
    ]
    errors = backtests.selectExpr(*(f"round({expr})" for expr in error_exprs)).first()
    _, exponent = min(zip(errors, CREDIBILITY_EXPONENTS))

    run_rate = (
        f"{_trailing_sum_expr('units', 'origin', run_rate_weeks)} / {run_rate_weeks}"
    )
    return _seasonal_forecasts(series, market_units, [forecast_origin], horizon).select(
        "catalog_brand",
        *named(week_start=f"date_add({literal(weeks.first)}, 7 * ahead)"),
        "actual_units",
        *named(
            baseline_units=run_rate, predicted_units=_blended_forecast_expr(exponent)
        ),
    )


def _has_recent_history(market_units: Sequence[int], week: int) -> bool:
    """Check that all `RECENT_WEEKS` weeks before `week` have sales, so a level can be estimated."""
    return week >= RECENT_WEEKS and all(market_units[week - RECENT_WEEKS : week])


def _seasonal_forecasts(
    series: DataFrame, market_units: Sequence[int], origins: Sequence[int], weeks: int
) -> DataFrame:
    """Compute the brand and market seasonal forecasts for `weeks` weeks from each origin.

    The `likeness` column measures how similar the brand's recent sales level is to prior years.
    """

    def build_origin_struct(origin: int) -> str:
        last_year, *earlier_years = range(origin - WEEKS_PER_YEAR, 0, -WEEKS_PER_YEAR)
        prior_year_weeks = [
            last_year,
            *(
                week
                for week in earlier_years
                if _has_recent_history(market_units, week)
            ),
        ]
        return f"({origin}, array({', '.join(map(str, prior_year_weeks))}))"

    def average_over_years(expr: str) -> str:
        """Build the weighted mean of `expr` over `echo`, the origin's week in each prior year."""
        weight = f"pow({literal(YEAR_DECAY)}, (origin - echo) / {WEEKS_PER_YEAR})"
        sums = (
            f"aggregate(years, 0D, (s, echo) -> s + {weight} * ({x}))"
            for x in (expr, "1")
        )
        return " / ".join(sums)

    def build_seasonal_expr(history_column: str) -> str:
        terms = (
            f"{literal(w)} * {history_column}[echo + ahead + {n}]"
            for n, w in SMOOTHING_WEIGHTS.items()
        )
        return average_over_years(" + ".join(terms))

    levels = named(
        now=_trailing_sum_expr("past", "origin", RECENT_WEEKS),
        before=average_over_years(_trailing_sum_expr("past", "echo", RECENT_WEEKS)),
        market_now=_trailing_sum_expr("market", "origin", RECENT_WEEKS),
        market_before=average_over_years(
            _trailing_sum_expr("market", "echo", RECENT_WEEKS)
        ),
    )
    growth = (
        f"(now + {PRIOR_UNITS} * market_now / market_before) / (before + {PRIOR_UNITS})"
    )
    forecasts = named(
        actual_units="units[origin + ahead]",
        by_own_season=f"{build_seasonal_expr('past')} * {growth}",
        by_market_season=f"{build_seasonal_expr('market')} * now / market_before",
        likeness="least(now, before) / (greatest(now, before) + 1)",
    )
    return (
        series.selectExpr(
            "*",
            f"array({', '.join(literal(units + 1.0) for units in market_units)}) AS market",
            f"inline(array({', '.join(map(build_origin_struct, origins))})) AS (origin, years)",
        )
        .select("*", *levels)
        .selectExpr("*", f"explode(sequence(0, {weeks - 1})) AS ahead")
        .select("*", *forecasts)
    )


def _blended_forecast_expr(exponent: float) -> str:
    credibility = f"pow(likeness, {literal(exponent)})"
    return f"({credibility} * by_own_season + (1 - {credibility}) * by_market_season)"


def _trailing_sum_expr(series: str, index: str, weeks: int) -> str:
    trailing_window = f"slice({series}, {index} - {weeks - 1}, {weeks})"
    return f"aggregate({trailing_window}, 0D, (so_far, week) -> so_far + week)"
