"""Inventory snapshot jobs: owned inventory, weeks of supply and stockouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.dates import truncate_to_day
from brandledger.functions.periods import DAY, WEEKS_PER_YEAR, Period
from brandledger.operators import backtest, catalog, forecast, inventory, sales
from brandledger.plans import inputs
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.tables import (
    BRAND_SALES,
    ITEM_BRANDS,
    ITEM_SALES,
    Source,
    open_tables,
)


def latest_snapshot(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest inventory snapshot for the reported regions, regardless of ownership."""
    return inputs.snapshot(open_tables(spark, source, "daily_inventories"), settings)


def owned_inventory(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return company-owned physical inventory from the latest snapshot, with each item's brand."""
    tables = open_tables(spark, source, "daily_inventories", *ITEM_BRANDS)
    brand_map = catalog.item_brand_map(tables, settings.brand_rules, "inner")
    return inventory.owned_inventory(inputs.snapshot(tables, settings), brand_map)


def inventory_by_brand(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return owned units and inventory value per brand from the latest snapshot."""
    tables = open_tables(spark, source, "daily_inventories", *ITEM_BRANDS)
    return inputs.brand_stock(tables, settings)


def item_weeks_of_supply(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weeks of supply per item to expose shortages and dead stock hidden in brand totals."""
    stock, demand = _load_stock_and_demand(spark, source, settings)
    return inventory.item_weeks_of_supply(stock, demand, settings.horizon_weeks)


def inventory_runout_projection(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each item's remaining inventory and run-out week from its weekly forecast."""
    return inventory.runout_projection(*_load_stock_and_demand(spark, source, settings))


def replenishment_needs(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute order quantities for items that can't cover the horizon at `service_level`.

    Owned and inbound inventory in each region's own latest snapshot is compared with demand from
    the marketplaces that region serves.
    """
    tables = open_tables(
        spark, source, "daily_inventories", "demand_forecasts", *ITEM_SALES
    )
    stock = inventory.latest_regional_snapshots(
        tables.daily_inventories, settings.as_of
    )
    horizon_forecast = inputs.current_forecast(
        tables, settings, settings.calendar.horizon
    )
    demand = forecast.with_region(horizon_forecast, settings.home_country)
    forecast_rmse = backtest.forecast_rmse(
        *inputs.forecasts_and_actuals(tables, settings)
    )
    horizon_weeks = settings.horizon_weeks
    return inventory.replenishment_needs(
        stock, demand, forecast_rmse, horizon_weeks, service_level
    )


def inventory_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the age and value of each owned lot to identify aged inventory."""
    tables = open_tables(spark, source, "daily_inventories", "inventory_history")
    return inventory.stock_ages(inputs.stock_history(tables, settings))


def stockout_episodes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the periods in which an item had no owned inventory in a reported region."""
    stock = open_tables(spark, source, "daily_inventories").daily_inventories
    reported_stock = inventory.filter_regions(stock, settings.regions, settings.as_of)
    return inventory.stockout_episodes(reported_stock)


def stockout_lost_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each item's home-country unit sales lost to stockouts before the as-of date."""
    tables = open_tables(spark, source, "daily_inventories", *ITEM_SALES)
    countries = [settings.home_country]
    stock = inventory.filter_regions(
        tables.daily_inventories, countries, settings.as_of - DAY
    )
    # Sales history is much longer than snapshot history; earlier sales can't affect the result.
    (first_snapshot_date,) = stock.selectExpr("min(snapshot_date)").first()
    snapshot_period = Period.since(first_snapshot_date or settings.as_of)
    sales_df = sales.filter_periods(
        sales.filter_countries(tables.hourly_sales, countries), snapshot_period
    )
    daily_sales = inputs.item_sales(
        tables, sales_df, snapshot_date=truncate_to_day("order_date")
    )
    return inventory.lost_sales(stock, daily_sales)


def weekly_sell_through_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of available units sold per item, region and trailing week."""
    tables = open_tables(spark, source, "daily_inventories", *ITEM_SALES)
    calendar = settings.calendar
    weeks = settings.calendar.trailing
    recent_snapshots = tables.daily_inventories.where(weeks.contains("snapshot_date"))
    stock = inventory.filter_regions(recent_snapshots, settings.regions, settings.as_of)
    sales_df = sales.filter_periods(
        sales.filter_countries(tables.hourly_sales, settings.regions), weeks
    )
    weekly_sales = inputs.item_sales(
        tables,
        sales_df,
        region_code="country_code",
        week_start=calendar.week_of("order_date"),
    )
    return inventory.sell_through_rate(stock, weekly_sales, calendar)


def inventory_turnover(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute turnover and return per dollar of owned inventory by brand, region and month."""
    tables = open_tables(
        spark, source, "daily_inventories", "inventory_history", *BRAND_SALES
    )
    stock = inputs.stock_history(tables, settings)
    (first_snapshot_date,) = stock.selectExpr("min(snapshot_date)").first()
    snapshot_period = Period(first_snapshot_date or settings.as_of, settings.as_of)
    sales_df = sales.filter_periods(
        sales.filter_countries(tables.hourly_sales, settings.regions), snapshot_period
    )
    grain = {
        "region_code": "country_code",
        "snapshot_date": truncate_to_day("order_date"),
    }
    daily_sales = sales.brand_sales(
        sales_df, inputs.brand_weights(tables, settings), **grain
    )
    weights = catalog.item_brand_weights(tables, settings.brand_rules, "inner")
    return inventory.turnover(stock, weights, daily_sales)


def fill_inventory_calendar(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent daily inventory per item and region, forward-filling missed loads."""
    stock = open_tables(spark, source, "daily_inventories").daily_inventories
    report_period = Period.days_through(settings.as_of, settings.stock_calendar_days)
    return inventory.fill_calendar(stock, report_period)


def item_abc_classes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank items by revenue over the last 52 weeks and assign ABC inventory classes."""
    tables = open_tables(spark, source, *ITEM_SALES)
    sales_df = sales.filter_periods(
        tables.hourly_sales, settings.calendar.complete_weeks(WEEKS_PER_YEAR)
    )
    return inventory.abc_classes(
        inputs.item_sales(tables, sales_df), a_percent, b_percent
    )


def _load_stock_and_demand(
    spark: SparkSession, source: Source, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, source, "daily_inventories", "demand_forecasts")
    demand = inputs.current_forecast(tables, settings, settings.calendar.horizon)
    return inputs.snapshot(tables, settings), demand
