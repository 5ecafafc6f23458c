"""Item demand forecast jobs: current forecast, revisions and accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.periods import WEEK
from brandledger.models import item_fits
from brandledger.operators import backtest, catalog, forecast
from brandledger.operators.scorecard import outlook_column
from brandledger.plans import inputs
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.tables import (
    FORECAST_VERSIONS,
    ITEM_BRANDS,
    ITEM_SALES,
    Source,
    open_tables,
)


def restrict_marketplaces(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter forecast versions to the allowed marketplaces."""
    versions = open_tables(spark, source, "demand_forecasts").demand_forecasts
    return forecast.restrict_marketplaces(versions, settings.allowed_marketplaces)


def forecast_keys(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the horizon's (item, marketplace, week) keys found in any forecast version."""
    versions = open_tables(spark, source, "demand_forecasts").demand_forecasts
    return forecast.forecast_keys(versions, settings.calendar.horizon)


def resolve_current_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the current weekly forecast per item and allowed marketplace, applying overrides."""
    return inputs.current_forecast(
        open_tables(spark, source, "demand_forecasts"), settings
    )


def daily_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the horizon's current forecast evenly across days and add each item's brand."""
    tables = open_tables(spark, source, "demand_forecasts", *ITEM_BRANDS)
    brand_map = catalog.item_brand_map(tables, settings.brand_rules, "left")
    return forecast.daily_forecast(inputs.forecast_spans(tables, settings), brand_map)


def forecast_horizon_total(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum forecast units per brand over the horizon."""
    tables = open_tables(spark, source, "demand_forecasts", *ITEM_BRANDS)
    totals = inputs.brand_forecast(tables, settings).where("forecast_units IS NOT NULL")
    return totals.toDF(
        "catalog_brand", outlook_column("total", "im", settings.calendar)
    )


def forecast_revisions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    weeks_ago: int = 4,
) -> DataFrame:
    """Return horizon forecasts added, withdrawn, raised or lowered in the last `weeks_ago` weeks."""
    versions = open_tables(spark, source, FORECAST_VERSIONS).demand_forecasts
    baseline_date = settings.as_of - weeks_ago * WEEK
    return forecast.forecast_revisions(
        versions, settings.calendar.horizon, baseline_date, settings.as_of
    )


def forecast_accuracy(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    lead_weeks: Sequence[int] = (1, 4, 8),
) -> DataFrame:
    """Compute forecast error for past weeks at each lead time in `lead_weeks`."""
    tables = open_tables(spark, source, FORECAST_VERSIONS, *ITEM_SALES)
    return backtest.forecast_accuracy(
        *inputs.forecasts_and_actuals(tables, settings), lead_weeks
    )


def forecast_override_value(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure whether planner overrides reduced forecast error in past weeks."""
    return backtest.compare_override_errors(
        *_load_backtest_inputs(spark, source, settings)
    )


def calibrate_forecast_components(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    penalty: float = 10.0,
) -> DataFrame:
    """Fit weights for each item's base, promotion and seasonal forecast; 1 means no adjustment."""
    return item_fits.calibrate_components(
        *_load_backtest_inputs(spark, source, settings), penalty
    )


def _load_backtest_inputs(
    spark: SparkSession, source: Source, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, source, "demand_forecasts", *ITEM_SALES)
    return inputs.forecasts_and_actuals(tables, settings)
