"""Apportion each brand's monthly plan across items or marketplaces, preserving the total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from brandledger.functions.amounts import rate
from brandledger.functions.expressions import literal, named
from brandledger.operators.finance import BRAND_MONTH
from brandledger.operators.grouping import with_group_totals, with_running_totals
from brandledger.operators.sales import listing_sales
from brandledger.sources.workspace import materialize


def item_weights(sales: DataFrame, branded_items: DataFrame) -> DataFrame:
    """Sum the units sold per brand and item as `weight`."""
    joined = listing_sales(sales).join(branded_items, "listing_id")
    return joined.groupBy("catalog_brand", "master_id").agg(*named(weight="sum(units)"))


def allocate_plan_to_items(monthly_plan: DataFrame, weights: DataFrame) -> DataFrame:
    """Split each month's plan into whole units per item, in proportion to positive `weight`s.

    Uses the largest remainder method: quotas are rounded down and leftover units go to the items
    with the largest remainders, so allocations sum to the rounded plan. Only integer arithmetic
    is used.
    """
    targets = monthly_plan.selectExpr(
        *BRAND_MONTH, "bigint(round(planned_units)) AS target"
    )
    items = with_group_totals(
        weights.where("weight > 0"),
        ["catalog_brand"],
        spread_by="master_id",
        brand_weight=("sum", "weight"),
    )
    numerator = "CAST(target AS decimal(19)) * weight"
    quotas = items.join(targets.where("target > 0"), "catalog_brand").select(
        *BRAND_MONTH,
        "master_id",
        "target",
        *named(
            quota=f"({numerator}) div brand_weight",
            remainder=f"({numerator}) % brand_weight",
        ),
    )
    ranked = with_running_totals(
        quotas,
        BRAND_MONTH,
        [desc("remainder"), asc("master_id")],
        items="1",
        given="quota",
    )
    planned_units = "quota + int(items_so_far <= target - given_total)"
    return ranked.select(*BRAND_MONTH, "master_id", *named(planned_units=planned_units))


def marketplace_forecast(current_forecast: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum `forecast_units` per brand and marketplace over the current forecast's full weeks."""
    return (
        current_forecast.groupBy("master_id", "marketplace_name")
        .agg(*named(units="sum(weekly_units)"))
        .join(weights, "master_id")
        .groupBy("catalog_brand", "marketplace_name")
        .agg(*named(forecast_units=rate("sum(units * matches)")))
    )


def balance_to_plan(
    forecasts: DataFrame,
    targets: DataFrame,
    marketplaces: Sequence[str],
    num_iterations: int,
) -> DataFrame:
    """Scale a `marketplace_forecast` to each brand's `planned_units`, keeping the marketplace mix.

    Uses iterative proportional fitting: each iteration scales marketplaces, then brands, to their
    targets. Each balanced value is its forecast times a marketplace factor and a brand factor, and
    the brand factor is derived from that brand's row. The only state between iterations is
    therefore one factor per marketplace, and each iteration is a single aggregation over brands.
    """
    brands = materialize(
        forecasts.where("forecast_units > 0")
        .groupBy("catalog_brand")
        .agg(
            *named(
                cells="sort_array(collect_list(struct(marketplace_name, forecast_units)))"
            )
        )
        .join(targets.where("planned_units > 0"), "catalog_brand")
        .selectExpr("catalog_brand", "cells", "double(planned_units) AS target")
    )
    # The forecast already has the target mix, so the first iteration scales marketplaces equally.
    factors = dict.fromkeys(marketplaces, 1.0)
    aggregates = named(
        wanted="double(sum(forecast_units))", reached="sum(balanced_units)"
    )
    for _ in range(num_iterations - 1):
        totals = (
            _scale_to_targets(brands, factors)
            .groupBy("marketplace_name")
            .agg(*aggregates)
            .collect()
        )
        forecast_total = sum(row.wanted for row in totals)
        balanced_total = sum(row.reached for row in totals)
        for row in totals:
            factors[row.marketplace_name] *= (row.wanted / forecast_total) / (
                row.reached / balanced_total
            )
    return _scale_to_targets(brands, factors)


def _scale_to_targets(brands: DataFrame, factors: dict[str, float]) -> DataFrame:
    """Apply the marketplace `factors` to the forecasts, then rescale each brand to its target."""
    map_entries = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in factors.items()
    )
    factor_map = f"CAST(map({map_entries}) AS map<string, double>)"
    brand_sum = (
        "aggregate(cells, 0D,"
        f" (so_far, cell) -> so_far + cell.forecast_units * {factor_map}[cell.marketplace_name])"
    )
    balanced_units = f"forecast_units * {factor_map}[marketplace_name] * brand_factor AS balanced_units"
    return (
        brands.selectExpr("*", f"target / {brand_sum} AS brand_factor")
        .selectExpr("catalog_brand", "brand_factor", "inline(cells)")
        .selectExpr(
            "catalog_brand", "marketplace_name", "forecast_units", balanced_units
        )
    )
