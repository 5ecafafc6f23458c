"""One small model per item, each fitted to the item's weekly sums."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from brandledger.functions.amounts import divide_to_cents
from brandledger.functions.expressions import literal, named
from brandledger.functions.periods import Period
from brandledger.operators import forecast
from brandledger.operators.backtest import ITEM_WEEK, with_actuals
from brandledger.operators.grouping import collect_time_series

# Differences this small are floating-point noise.
TOLERANCE = 1e-9
SMOOTHING_FACTORS = tuple(tenths / 10 for tenths in range(1, 10))


def price_elasticity(weekly: DataFrame, min_weeks: int) -> DataFrame:
    """The slope of log units on log price, for items with enough weeks and a price that varied."""
    fit = named(
        week_count="count(*)",
        is_varied="min(price) < max(price)",
        slope="regr_slope(ln(units), ln(price))",
    )
    elasticity = f"if(abs(slope) <= {literal(TOLERANCE)}, 0D, slope)"
    return (
        weekly.select(
            "master_id", "units", *named(price=divide_to_cents("revenue", "units"))
        )
        .where("price > 0")
        .groupBy("master_id")
        .agg(*fit)
        .where(f"is_varied AND week_count >= {literal(min_weeks)}")
        .select("master_id", "week_count", *named(elasticity=elasticity))
    )


def smoothed_run_rate(weekly: DataFrame, weeks: Period) -> DataFrame:
    """Exponential smoothing of each item's weekly `units`, with the factor that forecast best.

    Among equally good factors the smallest, and so the steadiest, is taken.
    """

    # A recurrence is interpreted step by step in SQL, while NumPy advances a whole batch of items.
    @arrow_udf("alpha double, run_rate double, rmse double")
    def best_fit(series: pa.Array) -> pa.Array:
        first, *later = series.flatten().to_numpy().reshape(len(series), -1).T
        alphas = np.array(SMOOTHING_FACTORS)
        level = np.outer(np.ones_like(alphas), first)
        loss = np.zeros_like(level)
        for sold in later:
            error = sold - level
            loss += error**2
            level += alphas[:, None] * error
        best = np.argmax(loss <= loss.min(axis=0) * (1 + TOLERANCE), axis=0)
        chosen = best, np.arange(len(series))
        fit = alphas[best], level[chosen], np.sqrt(loss[chosen] / len(later))
        return pa.StructArray.from_arrays(fit, ["alpha", "run_rate", "rmse"])

    items = collect_time_series(
        weekly, ["master_id"], "week_start", weeks.every("week"), "units"
    )
    return items.select("master_id", best_fit("units").alias("fit")).select(
        "master_id", "fit.*"
    )


def calibrate_components(
    forecasts: DataFrame, actuals: DataFrame, penalty: float
) -> DataFrame:
    """Ridge weights for the three parts of each item's open forecast, drawn towards 1.

    One aggregation gives the normal equations for the weights' departures from 1. The positive
    `penalty` makes them positive definite, so elimination without pivoting is stable.
    """
    parts = list(forecast.MODEL_COLUMNS)
    weekly = (
        forecasts.where(forecast.IS_OPEN)
        .groupBy(ITEM_WEEK)
        .agg(
            *named(
                **{
                    part: f"sum({forecast.COMPONENTS[f'{part}_units']})"
                    for part in parts
                }
            )
        )
    )
    observed = with_actuals(weekly, actuals).selectExpr(
        "master_id",
        *(f"double({part}) AS {part}" for part in parts),
        f"double(actual - {' - '.join(parts)}) AS miss",
    )
    moments = {
        f"{a}_{b}": f"sum({a} * {b})" + (f" + {literal(penalty)}" if a == b else "")
        for a, b in combinations_with_replacement([*parts, "miss"], 2)
        if a != "miss"
    }
    without_base = {
        f"{a}_{b}_rest": f"{a}_{b} - base_{a} * base_{b} / base_base"
        for a, b in combinations_with_replacement(["promo", "seasonal", "miss"], 2)
        if a != "miss"
    }
    overlap = "promo_seasonal_rest / promo_promo_rest"
    departures = named(
        seasonal=(
            f"(seasonal_miss_rest - {overlap} * promo_miss_rest)"
            f" / (seasonal_seasonal_rest - {overlap} * promo_seasonal_rest)"
        ),
        promo="(promo_miss_rest - promo_seasonal_rest * seasonal) / promo_promo_rest",
        base="(base_miss - base_promo * promo - base_seasonal * seasonal) / base_base",
    )
    return (
        observed.groupBy("master_id")
        .agg(*named(week_count="count(*)", **moments))
        .select("*", *named(**without_base))
        .select("master_id", "week_count", *departures)
        .selectExpr(
            "master_id",
            "week_count",
            *(f"1 + {part} AS {part}_weight" for part in parts),
        )
    )
