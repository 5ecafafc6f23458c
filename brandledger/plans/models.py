"""Modeling jobs: demand, seasonality, price elasticity, cancellation risk and stockout risk."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.dates import truncate_to_month
from brandledger.functions.expressions import literal, named
from brandledger.functions.periods import DAY, WEEKS_PER_YEAR, Period
from brandledger.models import cancellation, demand, item_fits, seasonality, stockout
from brandledger.operators import forecast, sales
from brandledger.operators.grouping import union_by_name
from brandledger.plans import inputs
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import (
    BRAND_SALES,
    FORECAST_VERSIONS,
    ITEM_SALES,
    ORDER_STATES,
    Source,
    open_tables,
)
from brandledger.sources.workspace import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    materialize_to_files,
)


def brand_demand_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest brand demand against actuals for the last horizon, training on earlier sales."""
    tables = open_tables(spark, source, *BRAND_SALES)
    calendar = settings.calendar
    weekly_sales = inputs.brand_sales(
        tables, settings, week_start=calendar.week_of("order_date")
    )
    return demand.backtest_demand(
        weekly_sales.where("catalog_brand IS NOT NULL"),
        calendar.complete_weeks(settings.horizon_weeks),
        settings.run_rate_weeks,
    )


def brand_seasonality_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    clusters: int = 4,
) -> DataFrame:
    """Cluster brands by their monthly distribution of unit sales in the prior calendar year."""
    tables = open_tables(spark, source, *BRAND_SALES)
    prior_year = Period(
        date(settings.as_of.year - 1, 1, 1), date(settings.as_of.year - 1, 12, 31)
    )
    monthly_sales = inputs.brand_sales(
        tables, settings, prior_year, month_start=truncate_to_month("order_date")
    )
    return seasonality.cluster_profiles(
        seasonality.seasonal_profiles(monthly_sales, prior_year), clusters
    )


def item_price_elasticity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    min_weeks: int = 10,
) -> DataFrame:
    """Estimate each item's price elasticity of demand from weekly home-country sales."""
    tables = open_tables(spark, source, *ITEM_SALES)
    paid_sales = sales.filter_countries(
        tables.hourly_sales, [settings.home_country]
    ).where("order_date IS NOT NULL AND quantity > 0 AND converted_revenue > 0")
    week_expr = settings.calendar.planning_week_of("order_date")
    return item_fits.price_elasticity(
        inputs.item_sales(tables, paid_sales, week_start=week_expr), min_weeks
    )


def smoothed_item_run_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each item's weekly run rate, with smoothing tuned on its last 52 weeks of sales."""
    tables = open_tables(spark, source, *ITEM_SALES)
    weeks = settings.calendar.complete_weeks(WEEKS_PER_YEAR)
    sales_df = sales.filter_periods(tables.hourly_sales, weeks)
    weekly_sales = inputs.item_sales(
        tables, sales_df, week_start=settings.calendar.week_of("order_date")
    )
    return item_fits.smoothed_run_rate(weekly_sales, weeks)


def cancellation_risk_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a cancellation model on orders placed before last month and score the newer ones.

    The model is saved so that `score_orders` can apply it to later orders.
    """
    facts = materialize(_order_facts(spark, source))
    is_settled = f"purchase_date < {literal(settings.calendar.month(-1).first)}"
    model = cancellation.CancellationModel.fit(facts.where(is_settled))
    model.save(_model_table(spark, resolve_output_dir(spark, output_dir)))
    return model.score(facts.where(f"NOT {is_settled}"))


def score_orders(
    spark: SparkSession, source: Source, model_dir: str, since: date
) -> DataFrame:
    """Score the cancellation risk of orders placed on or after `since` using a saved model."""
    model = cancellation.CancellationModel.load(_model_table(spark, model_dir))
    return model.score(
        _order_facts(spark, source).where(f"purchase_date >= {literal(since)}")
    )


def stockout_risk_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each item's probability of having no owned inventory on at least one horizon day.

    Scores are computed for the as-of date and for one horizon earlier, the latter with the actual
    `ran_out` label. Each model uses only the snapshots (including archived ones), loaded sales and
    forecast versions available on its scoring date. Inventory is summed across reported regions.
    """
    snapshot_tables = ("daily_inventories", "inventory_history")
    required_inputs = (
        *snapshot_tables,
        FORECAST_VERSIONS,
        "hourly_sales.loaded_at",
        *ITEM_SALES,
    )
    tables = open_tables(spark, source, *required_inputs)
    # The scoring dates are whole weeks apart, so their weeks align and stock levels can be reused.
    stock = inputs.stock_history(tables, settings)
    stock_levels = materialize_to_files(
        stockout.stock_levels(stock, Period.through(settings.as_of))
    )
    (first_week_end,) = stock_levels.selectExpr("min(week_end)").first()
    marketplaces = settings.allowed_marketplaces
    horizon_weeks = settings.horizon_weeks
    forecasts = forecast.restrict_marketplaces(tables.demand_forecasts, marketplaces)

    def score_as_of(day: date) -> DataFrame:
        weeks = Period.days_through(
            day, 7 * ((day - min(first_week_end or day, day)).days // 7 + 1)
        )
        sales_period = Period(weeks.weeks_earlier(stockout.SALES_WEEKS).first, day)
        sales_df = sales.filter_periods(
            sales.filter_countries(tables.hourly_sales, settings.regions), sales_period
        )
        loaded_sales = sales_df.where(
            f"loaded_at IS NULL OR {Period.through(day).contains('loaded_at')}"
        )
        weekly_sales = inputs.item_sales(
            tables, loaded_sales, week_end=stockout.week_end("order_date", weeks)
        )
        history = materialize(
            stockout.build_item_week_history(
                stock_levels, weekly_sales, forecasts, weeks, horizon_weeks
            )
        )
        scores = stockout.stockout_risk(history, horizon_weeks)
        labels = stockout.stockout_labels(
            stock_levels, Period.weeks_from(day + DAY, horizon_weeks)
        )
        output_cols = (
            *named(as_of=literal(day)),
            *scores.columns[:-1],
            "ran_out",
            "risk",
        )
        return scores.join(labels, "master_id", "left").select(*output_cols)

    scoring_dates = (settings.as_of - 7 * horizon_weeks * DAY, settings.as_of)
    return union_by_name(
        *run_concurrently(spark, *(partial(score_as_of, day) for day in scoring_dates))
    )


def _order_facts(spark: SparkSession, source: Source) -> DataFrame:
    return cancellation.build_order_facts(
        open_tables(spark, source, *ORDER_STATES, "seller_listings")
    )


def _model_table(spark: SparkSession, base_dir: str) -> StoredTable:
    return StoredTable(spark, f"{base_dir}/cancellation_model")
