"""Sketches and summary statistics for the largest tables, with low memory use per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brandledger.functions.amounts import cast_to_money
from brandledger.functions.dates import truncate_to_month
from brandledger.functions.expressions import literal, named
from brandledger.functions.periods import ReportingCalendar
from brandledger.operators.grouping import (
    count_occurrences,
    with_group_totals,
    with_running_totals,
)
from brandledger.operators.orders import ORDERED_PRICE

# 2**14 registers give a standard error of 0.8% and near-exact results at low cardinality.
SKETCH_BITS = 14
PERCENTILES = (50, 90, 99)
IS_ATTRIBUTABLE_SALE = (
    "quantity > 0 AND listing_id IS NOT NULL AND country_code IS NOT NULL"
)


def estimate_selling_listings(
    sales: DataFrame, calendar: ReportingCalendar, weeks: int
) -> DataFrame:
    """Estimate distinct selling listings per country, weekly and over a trailing `weeks` window.

    One HyperLogLog sketch is built per week, and the trailing estimate merges those sketches.
    """
    trailing_window = f"PARTITION BY country_code ORDER BY week_start RANGE {7 * (weeks - 1)} PRECEDING"
    estimates = named(
        week_listings="hll_sketch_estimate(listings)",
        trailing_listings=f"hll_sketch_estimate(hll_union_agg(listings) OVER ({trailing_window}))",
    )
    # Hash first because the sketch ignores the empty string, which is a valid listing id.
    sketch = f"hll_sketch_agg(xxhash64(listing_id), {SKETCH_BITS})"
    return (
        sales.where(f"{IS_ATTRIBUTABLE_SALE} AND order_date IS NOT NULL")
        .groupBy("country_code", *named(week_start=calendar.week_of("order_date")))
        .agg(*named(sale_rows="count(*)", listings=sketch))
        .select("country_code", "week_start", "sale_rows", *estimates)
    )


def heavy_hitter_listings(sales: DataFrame, one_in: int) -> DataFrame:
    """Return listings that account for at least `1 / one_in` of their country's sales rows.

    Map-side partial aggregation makes exact counts barely more expensive than a sketch.
    """
    attributable_sales = sales.where(IS_ATTRIBUTABLE_SALE)
    counts = count_occurrences(
        attributable_sales, "estimated_rows", "country_code", "listing_id"
    )
    counts_with_totals = with_group_totals(
        counts,
        ["country_code"],
        spread_by="listing_id",
        country_rows=("sum", "estimated_rows"),
    )
    return counts_with_totals.where(
        f"estimated_rows * {literal(one_in)} >= country_rows"
    )


def order_value_quantiles(order_items: DataFrame) -> DataFrame:
    """Compute order value quantiles by currency and the month of each order's first line.

    Spark's quantile sketch uses doubles, which can't represent every amount. Order values have low
    cardinality, so a histogram of distinct values is nearly as small and gives exact results.
    """
    order_values = (
        order_items.where("order_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("order_id", "currency_id")
        .agg(
            *named(
                value=f"sum({ORDERED_PRICE})",
                month_start=truncate_to_month("min(created_at)"),
            )
        )
        .where("value IS NOT NULL")
    )
    histogram = count_occurrences(
        order_values, "orders", "struct(currency_id, month_start) AS cell", "value"
    )
    quantiles = {
        f"p{n}": cast_to_money(
            f"min(value) FILTER (WHERE 100 * orders_so_far >= {n} * orders_total)"
        )
        for n in PERCENTILES
    }
    return (
        with_running_totals(histogram, ["cell"], [col("value")], orders="orders")
        .groupBy("cell.currency_id", "cell.month_start")
        .agg(*named(order_count="sum(orders)", **quantiles))
    )
