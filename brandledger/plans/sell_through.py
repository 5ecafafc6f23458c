"""Sell-through jobs: sales of active listings in the home country's main marketplace group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from brandledger.functions.periods import Period
from brandledger.operators import catalog, sales
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.tables import MANAGED_CATALOG, Source, Tables, open_tables

TABLES = ("hourly_sales", *MANAGED_CATALOG)


def sell_through_since(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily revenue and units per brand since the start date, sorted by brand and date."""
    tables = open_tables(spark, source, *TABLES)
    return _daily_report(
        home_sales_since(tables.hourly_sales, settings), tables, settings
    )


def sell_through_trailing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum revenue and units by brand and date, sorted, for the last complete planning weeks."""
    tables = open_tables(spark, source, *TABLES)
    return _daily_report(_trailing_home_sales(tables, settings), tables, settings)


def trailing_complete_weeks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw sales rows that feed the trailing sell-through report, for drill-down."""
    return _trailing_home_sales(open_tables(spark, source, "hourly_sales"), settings)


def manager_sell_through(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up sell-through for the trailing weeks by manager and director, with a grand total."""
    roles = ("director_of_ecommerce", "ecommerce_manager")
    tables = open_tables(
        spark, source, *TABLES, *(f"brand_assignments.{role}" for role in roles)
    )
    weights = catalog.sell_through_weights(tables, settings.marketplace_group, *roles)
    sales_df = _trailing_home_sales(tables, settings)
    return sales.manager_sell_through(sales_df, weights, settings.calendar)


def home_sales_since(sales_df: DataFrame, settings: Settings) -> DataFrame:
    """Filter to home-country sales from the start date onward; `sales_df` may be a stream."""
    home_sales = sales.filter_countries(sales_df, [settings.home_country])
    return sales.filter_periods(home_sales, Period.since(settings.start_day))


def _trailing_home_sales(tables: Tables, settings: Settings) -> DataFrame:
    home_sales = sales.filter_countries(tables.hourly_sales, [settings.home_country])
    return sales.trailing_complete_weeks(
        home_sales, settings.calendar, settings.sell_through_weeks
    )


def _daily_report(sales_df: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    weights = catalog.sell_through_weights(tables, settings.marketplace_group)
    daily_df = sales.daily_brand_sales(sales_df, weights, "inner")
    return daily_df.orderBy(asc_nulls_last("catalog_brand"), "order_date")
