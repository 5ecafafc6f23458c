"""Finance plan jobs: normalization, allocation and comparison with actuals and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.dates import truncate_to_day, is_leap_day, truncate_to_month
from brandledger.functions.periods import Period, span_start
from brandledger.operators import (
    allocation,
    apportioning,
    catalog,
    finance,
    forecast,
    sales,
)
from brandledger.operators.scorecard import outlook_column
from brandledger.plans import inputs
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.tables import (
    BRAND_SALES,
    ITEM_BRANDS,
    ITEM_SALES,
    Source,
    Tables,
    open_tables,
)

PLAN_AND_SALES = ("finance_plans", *BRAND_SALES)


def normalize_plan(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all plan lines with their merged brand and the month parsed from their label."""
    return inputs.plan_lines(open_tables(spark, source, "finance_plans"), settings)


def monthly_plan(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return planned units per brand for each month that overlaps the horizon."""
    tables = open_tables(spark, source, "finance_plans")
    return inputs.monthly_plan(tables, settings, settings.calendar.plan_months)


def expand_months_to_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Expand each brand's monthly plan to one row per horizon day and add `week_start`."""
    calendar = settings.calendar
    plan_days = allocation.expand_months_to_days(
        monthly_plan(spark, source, settings), calendar.horizon
    )
    return plan_days.selectExpr("*", f"{calendar.week_of('plan_date')} AS week_start")


def plan_scenario_variance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the finance estimate's variance from the operating plan per brand and month."""
    return finance.scenario_variance(
        normalize_plan(spark, source, settings),
        settings.plan_scenario,
        settings.estimate_scenario,
        settings.calendar.plan_months,
    )


def plan_vs_actual(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute plan attainment per brand and scenario for completed months."""
    tables = open_tables(spark, source, *PLAN_AND_SALES)
    past_months = Period.through(settings.calendar.month(-1).last)
    targets = finance.branded_plan_targets(
        finance.monthly_plan(inputs.plan_lines(tables, settings), past_months)
    )
    actuals = inputs.brand_sales(
        tables, settings, past_months, month_start=truncate_to_month("order_date")
    )
    return finance.plan_attainment(targets, actuals)


def brand_day_shares(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each brand's daily share of monthly sales for the plan months one year earlier."""
    shares = _prior_year_shares(open_tables(spark, source, *BRAND_SALES), settings)
    return shares.selectExpr(
        "catalog_brand", "month(month_start) AS month_no", "day_of_month", "share_brand"
    )


def average_day_shares(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average the daily shares across brands, as a fallback for brands without sales history."""
    shares = _prior_year_shares(open_tables(spark, source, *BRAND_SALES), settings)
    return allocation.average_day_shares(shares).selectExpr(
        "month(month_start) AS month_no",
        "day_of_month",
        "brand_count",
        "share_all_brands",
    )


def allocate_plan_to_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each brand's monthly plan to horizon days using prior-year daily shares."""
    daily_plan = _allocate_horizon_plan(
        open_tables(spark, source, *PLAN_AND_SALES), settings
    )
    return daily_plan.select(
        "catalog_brand", "plan_date", "basis", "daily_forecast_units"
    )


def plan_horizon_total(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each brand's plan over the horizon, prorating partial months by prior-year shares."""
    tables = open_tables(spark, source, *PLAN_AND_SALES)
    calendar = settings.calendar
    date_bucket = span_start("order_date", allocation.profile_periods(calendar))
    sales_history = inputs.brand_sales(
        tables, settings, calendar.prior_plan_months, order_date=date_bucket
    )
    monthly_targets = inputs.monthly_plan(tables, settings, calendar.plan_months)
    totals = allocation.plan_horizon_total(monthly_targets, sales_history, calendar)
    return totals.toDF("catalog_brand", outlook_column("total", "ae", calendar))


def plan_allocation_leakage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each month's planned units with the units actually allocated to its days."""
    tables = open_tables(spark, source, *PLAN_AND_SALES)
    targets = finance.branded_plan_targets(
        finance.monthly_plan(inputs.plan_lines(tables, settings))
    )
    date_bucket = f"if({is_leap_day('order_date')}, {truncate_to_day('order_date')}, {truncate_to_month('order_date')})"
    sales_history = inputs.brand_sales(tables, settings, order_date=date_bucket)
    return allocation.allocate_plan_to_months(targets, sales_history)


def forecast_vs_plan_weekly(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the demand forecast with the allocated plan per brand and horizon week."""
    tables = open_tables(spark, source, "demand_forecasts", *PLAN_AND_SALES)
    weights = catalog.item_brand_weights(tables, settings.brand_rules, "left")
    spans = inputs.forecast_spans(tables, settings)
    weekly_forecast = forecast.weekly_brand_forecast(spans, weights, settings.calendar)
    return allocation.forecast_vs_plan(
        weekly_forecast, _allocate_horizon_plan(tables, settings), settings.calendar
    )


def allocate_plan_to_items(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    history_weeks: int = 13,
) -> DataFrame:
    """Allocate upcoming monthly brand plans to items in whole units, weighted by recent sales."""
    tables = open_tables(spark, source, "finance_plans", "brand_hierarchy", *ITEM_SALES)
    recent_sales = sales.filter_periods(
        tables.hourly_sales, settings.calendar.complete_weeks(history_weeks)
    )
    weights = apportioning.item_weights(
        recent_sales, catalog.branded_items(tables, settings.brand_rules)
    )
    monthly_targets = inputs.monthly_plan(
        tables, settings, settings.calendar.plan_months
    )
    return apportioning.allocate_plan_to_items(monthly_targets, weights)


def balance_forecast_to_plan(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    passes: int = 20,
) -> DataFrame:
    """Scale next month's forecast per brand and marketplace to the plan, preserving the mix."""
    tables = open_tables(
        spark, source, "demand_forecasts", "finance_plans", *ITEM_BRANDS
    )
    next_month = settings.calendar.month(+1)
    marketplace_forecast = apportioning.marketplace_forecast(
        inputs.current_forecast(tables, settings, next_month),
        catalog.item_brand_weights(tables, settings.brand_rules, "inner"),
    )
    targets = inputs.monthly_plan(tables, settings, next_month)
    return apportioning.balance_to_plan(
        marketplace_forecast, targets, settings.allowed_marketplaces, passes
    )


def _prior_year_shares(tables: Tables, settings: Settings) -> DataFrame:
    months = settings.calendar.prior_plan_months
    daily_sales = inputs.brand_sales(
        tables, settings, months, order_date=truncate_to_day("order_date")
    )
    return allocation.brand_day_shares(daily_sales)


def _allocate_horizon_plan(tables: Tables, settings: Settings) -> DataFrame:
    monthly_targets = inputs.monthly_plan(
        tables, settings, settings.calendar.plan_months
    )
    shares = _prior_year_shares(tables, settings)
    return allocation.allocate_plan_to_days(
        monthly_targets, shares, settings.calendar.horizon
    )
