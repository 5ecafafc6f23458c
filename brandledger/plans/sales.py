"""Daily, weekly and year-over-year (YoY) brand sales, using the scorecard's attribution rules.

All jobs filter to the scorecard's countries, normalize brand variants, count a sale once per
catalog match and keep unmatched sales under a null brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.dates import truncate_to_day, truncate_to_month
from brandledger.functions.periods import DAY, WEEKS_PER_YEAR, Period, span_start
from brandledger.operators import catalog, comparison, sales, trends
from brandledger.plans import inputs
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.tables import BRAND_SALES, Source, open_tables


def attribute_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the scorecard's fact table by attributing each sale to a date and brand."""
    tables = open_tables(spark, source, *BRAND_SALES)
    brand_map = catalog.listing_brand_map(tables, settings.brand_rules)
    return sales.attribute_sales(inputs.reported_sales(tables, settings), brand_map)


def daily_brand_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate revenue and units by date and brand over the full history."""
    return sales.daily_brand_sales(*_load_sales_and_weights(spark, source, settings))


def weekly_actuals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate revenue and units by reporting week and brand over the full history."""
    return sales.weekly_actuals(
        *_load_sales_and_weights(spark, source, settings), settings.calendar
    )


def sales_cube(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cube revenue, units and listings with sales by month, brand and country (all subtotals)."""
    return sales.sales_cube(*_load_sales_and_weights(spark, source, settings))


def tag_reporting_periods(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all raw sales with a flag for each current and prior-year reporting period."""
    sales_df = open_tables(spark, source, "hourly_sales").hourly_sales.select(
        "order_date", "listing_id", "country_code", "converted_revenue", "quantity"
    )
    return comparison.tag_reporting_periods(sales_df, "order_date", settings.calendar)


def trailing_run_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each brand's trailing average weekly revenue and units with the prior year."""
    period_sales = _load_comparison_sales(spark, source, settings, "trailing")
    return comparison.trailing_run_rate(period_sales, settings.calendar)


def last_week_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each brand's last complete week with the same week of the prior year."""
    period_sales = _load_comparison_sales(spark, source, settings, "last_week")
    return comparison.last_week_comparison(period_sales, settings.calendar)


def year_to_date(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare YTD brand sales through the last complete week with the same prior-year dates."""
    period_sales = _load_comparison_sales(spark, source, settings, "ytd")
    return comparison.year_to_date(period_sales, settings.calendar)


def pivot_recent_weeks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot each brand's revenue and units into one column per trailing week."""
    tables = open_tables(spark, source, *BRAND_SALES)
    weeks = comparison.recent_weeks(settings.calendar).values()
    period_sales = inputs.brand_sales_by_span(tables, settings, *weeks)
    return comparison.pivot_recent_weeks(period_sales, settings.calendar)


def prior_year_horizon(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each brand's prior-year units over the forecast horizon, as a forecast baseline."""
    tables = open_tables(spark, source, *BRAND_SALES)
    period = settings.calendar.horizon.weeks_earlier()
    df = inputs.brand_sales(
        tables, settings, period, order_date=span_start("order_date", [period])
    )
    return comparison.prior_year_horizon(df, settings.calendar)


def yoy_growth(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute YoY growth per brand for each of the last 52 complete weeks."""
    tables = open_tables(spark, source, *BRAND_SALES)
    weeks = settings.calendar.complete_weeks(WEEKS_PER_YEAR)
    week = settings.calendar.week_of("order_date")
    weekly_df = inputs.brand_sales(
        tables, settings, weeks, weeks.weeks_earlier(), week_start=week
    )
    return comparison.weekly_growth(weekly_df, weeks)


def ytd_revenue_bridge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each brand's YTD revenue change into volume, price, new and lost listings."""
    periods = settings.calendar.compared_periods()["ytd"]
    changes = trends.listing_changes(
        *_load_sales_and_weights(spark, source, settings), *periods
    )
    return trends.revenue_bridge(changes)


def top_listing_movers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    count: int = 5,
) -> DataFrame:
    """Return each brand's listings with the largest YoY change in trailing revenue."""
    periods = settings.calendar.compared_periods()["trailing"]
    changes = trends.listing_changes(
        *_load_sales_and_weights(spark, source, settings), *periods
    )
    return trends.top_movers(changes, count)


def brand_return_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly gross sales and returns per brand; other reports show only net sales."""
    tables = open_tables(spark, source, *BRAND_SALES)
    grain = {
        "month_start": truncate_to_month("order_date"),
        "is_return": "coalesce(quantity < 0, false)",
        "is_refund": "coalesce(converted_revenue < 0, false)",
    }
    return trends.return_rates(inputs.brand_sales(tables, settings, **grain))


def weekly_restatements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find weekly brand totals restated by late-arriving sales since their first scorecard.

    Assumes each week's scorecard included all loads through the reporting date's weekday.
    """
    tables = open_tables(spark, source, *BRAND_SALES, "hourly_sales.loaded_at")
    calendar = settings.calendar
    week = calendar.week_of("order_date")
    reported_on = (
        f"date_add({week}, {(settings.as_of - calendar.last_week.first).days})"
    )
    is_late = f"coalesce({truncate_to_day('loaded_at')} > {reported_on}, false)"
    period = Period.through(calendar.last_week.last)
    weekly_df = inputs.brand_sales(
        tables, settings, period, week_start=week, is_late=is_late
    )
    return trends.restatements(weekly_df)


def daily_sales_anomalies(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    weeks: int = 8,
    threshold: float = 5.0,
) -> DataFrame:
    """Detect same-weekday outliers in daily brand units, from `start_day` to `as_of` exclusive."""
    tables = open_tables(spark, source, *BRAND_SALES)
    period = Period(settings.start_day, settings.as_of - DAY)
    lookback = Period(period.weeks_earlier(weeks).first, period.last)
    df = inputs.brand_sales(
        tables, settings, lookback, order_date=truncate_to_day("order_date")
    )
    return trends.daily_anomalies(
        df.where("catalog_brand IS NOT NULL"), period, weeks, threshold
    )


def _load_sales_and_weights(
    spark: SparkSession, source: Source, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, source, *BRAND_SALES)
    return inputs.reported_sales(tables, settings), inputs.brand_weights(
        tables, settings
    )


def _load_comparison_sales(
    spark: SparkSession, source: Source, settings: Settings, name: str
) -> DataFrame:
    tables = open_tables(spark, source, *BRAND_SALES)
    return inputs.brand_sales_by_span(
        tables, settings, *settings.calendar.compared_periods()[name]
    )
