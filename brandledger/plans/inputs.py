"""Shared job inputs, built from the raw tables and filtered to the configured scope."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandledger.functions.periods import Period, span_start
from brandledger.operators import backtest, catalog, finance, forecast, inventory, sales
from brandledger.settings import Settings
from brandledger.sources.tables import Tables


def reported_sales(tables: Tables, settings: Settings) -> DataFrame:
    """Filter sales to the scorecard countries."""
    return sales.filter_countries(tables.hourly_sales, settings.countries)


def brand_weights(tables: Tables, settings: Settings) -> DataFrame:
    """Return the number of times the scorecard counts each listing for each merged brand."""
    return catalog.listing_brand_weights(tables, settings.brand_rules)


def brand_sales(
    tables: Tables, settings: Settings, *periods: Period, **grain: str
) -> DataFrame:
    """Aggregate scorecard sales by brand and `grain`, filtered to `periods` if any are given."""
    sales_df = reported_sales(tables, settings)
    if periods:
        sales_df = sales.filter_periods(sales_df, *periods)
    return sales.brand_sales(sales_df, brand_weights(tables, settings), **grain)


def brand_sales_by_span(
    tables: Tables, settings: Settings, *periods: Period
) -> DataFrame:
    """Aggregate all-time brand sales into date buckets that roll up exactly to any of `periods`."""
    return brand_sales(tables, settings, order_date=span_start("order_date", periods))


def item_sales(tables: Tables, rows: DataFrame, **grain: str) -> DataFrame:
    """Aggregate the given sales rows by item and `grain`."""
    return sales.item_sales(
        rows, catalog.listing_products(tables, "master_id"), **grain
    )


def current_forecast(
    tables: Tables, settings: Settings, weeks: Period | None = None
) -> DataFrame:
    """Return the current forecast for the allowed marketplaces.

    If `weeks` is given, only weeks starting in that period are included.
    """
    forecast_df = forecast.resolve_current_forecast(
        tables.demand_forecasts, settings.allowed_marketplaces
    )
    return forecast_df.where(weeks.contains("week_start")) if weeks else forecast_df


def forecast_spans(tables: Tables, settings: Settings) -> DataFrame:
    """Map the current forecast to the date ranges covered by the horizon's forecast keys."""
    keys = forecast.forecast_keys(tables.demand_forecasts, settings.calendar.horizon)
    return forecast.forecast_spans(
        keys, current_forecast(tables, settings), settings.calendar
    )


def forecasts_and_actuals(
    tables: Tables, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return backtest-week forecast versions and item sales for all marketplaces and countries."""
    calendar = settings.calendar
    weeks = calendar.complete_planning_weeks(settings.backtest_weeks)
    sales_df = sales.filter_periods(tables.hourly_sales, weeks)
    return (
        backtest.filter_planning_weeks(tables.demand_forecasts, weeks, calendar),
        item_sales(
            tables, sales_df, week_start=calendar.planning_week_of("order_date")
        ),
    )


def plan_lines(
    tables: Tables, settings: Settings, scenario: str | None = None
) -> DataFrame:
    """Return normalized plan lines, optionally filtered to one scenario."""
    lines = finance.normalize_plan(tables.finance_plans, settings.brand_rules)
    return lines if scenario is None else finance.filter_scenarios(lines, scenario)


def monthly_plan(tables: Tables, settings: Settings, months: Period) -> DataFrame:
    """Return the configured scenario's planned units per brand for each month in `months`."""
    return finance.monthly_plan(
        plan_lines(tables, settings, settings.plan_scenario), months
    )


def snapshot(tables: Tables, settings: Settings) -> DataFrame:
    """Return the latest inventory snapshot for the scorecard regions."""
    return inventory.latest_snapshot(
        tables.daily_inventories, settings.regions, settings.as_of
    )


def stock_history(tables: Tables, settings: Settings) -> DataFrame:
    """Union current and archived inventory for the scorecard regions, up to the as-of date."""
    all_snapshots = tables.daily_inventories.unionByName(
        tables.inventory_history, allowMissingColumns=True
    )
    return inventory.filter_regions(all_snapshots, settings.regions, settings.as_of)


def brand_forecast(tables: Tables, settings: Settings) -> DataFrame:
    """Sum the current forecast per brand over the horizon."""
    weights = catalog.item_brand_weights(tables, settings.brand_rules, "left")
    spans = forecast_spans(tables, settings)
    return forecast.forecast_horizon_total(spans, weights, settings.calendar.horizon)


def brand_stock(tables: Tables, settings: Settings) -> DataFrame:
    """Aggregate owned inventory in the latest snapshot by brand."""
    weights = catalog.item_brand_weights(tables, settings.brand_rules, "inner")
    return inventory.inventory_by_brand(snapshot(tables, settings), weights)
