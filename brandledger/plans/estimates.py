"""Approximate queries on the largest tables: sketches, quantiles and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandledger.operators import sampling, sketches
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.tables import Source, open_tables


def approx_selling_listings(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    trailing_weeks: int = 13,
) -> DataFrame:
    """Estimate the distinct count of listings sold per country, weekly and over a trailing window."""
    hourly_sales_df = open_tables(spark, source, "hourly_sales").hourly_sales
    return sketches.estimate_selling_listings(
        hourly_sales_df, settings.calendar, trailing_weeks
    )


def approx_heavy_listings(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    one_in: int = 1000,
) -> DataFrame:
    """Return the heavy-hitter listings by share of their country's sales rows."""
    return sketches.heavy_hitter_listings(
        open_tables(spark, source, "hourly_sales").hourly_sales, one_in
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the central and upper quantiles of order value per currency and month."""
    return sketches.order_value_quantiles(
        open_tables(spark, source, "order_items").order_items
    )


def sample_order_items_for_audit(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample of each day's order items for manual spot checks."""
    order_items_df = open_tables(spark, source, "order_items").order_items
    sample_df = sampling.sample_per_day(order_items_df, "created_at", size, seed)
    return sample_df.withColumnRenamed("day", "created_day")
