"""Weekly brand scorecard: year-over-year sales, forecast, plan, inventory and weeks of supply."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.expressions import literal
from brandledger.functions.periods import ReportingCalendar
from brandledger.operators import allocation, comparison, finance, scorecard
from brandledger.plans import inputs
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.tables import BRAND_SALES, Source, Tables, open_tables
from brandledger.sources.workspace import run_concurrently, materialize

TABLES = (*BRAND_SALES, "demand_forecasts", "finance_plans", "daily_inventories")
STOCK_COLUMNS = [
    "inventory_units",
    "inventory_value_usd",
    "wos_weeks_im",
    "wos_weeks_ae",
]


@dataclass(frozen=True)
class BrandFacts:
    """Fact tables pre-aggregated to a few rows per brand, using a single scan of the sales table.

    The aggregates can be reused to build multiple scorecards cheaply, for any plan scenario.
    """

    settings: Settings
    sales: DataFrame
    forecast: DataFrame
    stock: DataFrame
    plan: DataFrame

    @classmethod
    def gather(
        cls, spark: SparkSession, source: Source, settings: Settings
    ) -> BrandFacts:
        """Validate the tables, then aggregate sales, forecast and inventory concurrently."""
        tables = open_tables(spark, source, *TABLES)
        sales, forecast, stock = run_concurrently(
            spark,
            lambda: materialize(_sales_spans(tables, settings)),
            lambda: materialize(inputs.brand_forecast(tables, settings)),
            lambda: materialize(
                inputs.brand_stock(tables, settings).drop("inv_asof_date")
            ),
        )
        return cls(
            settings, sales, forecast, stock, inputs.plan_lines(tables, settings)
        )

    def amounts(self, scenario: str, trailing_aggs: dict[str, str]) -> DataFrame:
        """Return one row of additive metrics per brand; `trailing_aggs` sums the trailing weeks."""
        calendar = self.settings.calendar
        agg_exprs = {
            scorecard.WEEK_COLUMN: literal(calendar.last_week.first),
            **trailing_aggs,
            **comparison.yoy_period_aggregates("last_week", calendar),
            **comparison.yoy_period_aggregates("ytd", calendar),
            **comparison.prior_horizon_aggregate(calendar),
        }
        plan_lines = finance.filter_scenarios(self.plan, scenario)
        monthly_plan = finance.monthly_plan(plan_lines, calendar.plan_months)
        return scorecard.combine_brand_metrics(
            comparison.aggregate_by_brand(self.sales, agg_exprs),
            self.forecast,
            allocation.plan_horizon_total(monthly_plan, self.sales, calendar),
            self.stock,
            # Include brands whose plan lines only have out-of-range or unparseable months.
            plan_lines.select("catalog_brand"),
            keep_null=[comparison.prior_horizon_column(calendar)],
        )

    def numeric(self) -> DataFrame:
        """Return unrounded scorecard metrics for the operating plan, including the total row."""
        calendar = self.settings.calendar
        trailing_aggs = comparison.yoy_period_aggregates("trailing", calendar)
        metrics = self._figures(self.settings.plan_scenario, trailing_aggs)
        rates = comparison.with_run_rates(metrics, calendar)
        return comparison.yoy_growth(
            rates, comparison.run_rate_columns(calendar), "NOT is_total"
        )

    def with_run_rates(self) -> DataFrame:
        """Format the scorecard with trailing run rates and the operating plan."""
        return scorecard.present_scorecard(
            self.numeric(), _run_rate_layout(self.settings.calendar)
        )

    def with_single_weeks(self) -> DataFrame:
        """Format the scorecard with columns for each trailing week and the finance estimate."""
        calendar = self.settings.calendar
        weekly_aggs = comparison.weekly_aggregates(calendar)
        metrics = self._figures(self.settings.estimate_scenario, weekly_aggs)
        return scorecard.present_scorecard(
            metrics, [*weekly_aggs, *_common_layout(calendar)]
        )

    def _figures(self, scenario: str, trailing_aggs: dict[str, str]) -> DataFrame:
        calendar = self.settings.calendar
        return (
            materialize(self.amounts(scenario, trailing_aggs))
            .transform(scorecard.append_total_row)
            .transform(
                comparison.yoy_growth,
                ["last_week_rev", "last_week_units"],
                "NOT is_total",
            )
            .transform(comparison.yoy_growth, ["ytd_rev", "ytd_units"])
            .transform(scorecard.forecast_vs_prior_year, calendar)
            .transform(scorecard.weeks_of_supply, calendar)
        )


def brand_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the formatted weekly scorecard: a total row, then brands sorted by YTD units."""
    return BrandFacts.gather(spark, source, settings).with_run_rates()


def brand_scorecard_by_week(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the scorecard with columns per trailing week and the finance estimate as its plan."""
    return BrandFacts.gather(spark, source, settings).with_single_weeks()


def brand_scorecard_numeric(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unrounded scorecard metrics, with growth as fractions, for downstream analysis."""
    metrics = BrandFacts.gather(spark, source, settings).numeric()
    key_columns = ["is_total", "catalog_brand", scorecard.WEEK_COLUMN]
    return metrics.select(*key_columns, *_run_rate_layout(settings.calendar))


def brand_universe(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all scorecard brands and whether each appears in sales, forecast, plan and inventory."""
    tables = open_tables(spark, source, *TABLES)
    return scorecard.brand_universe(
        sales=inputs.brand_sales(tables, settings),
        forecast=inputs.brand_forecast(tables, settings),
        plan=inputs.plan_lines(tables, settings, settings.plan_scenario),
        inventory=inputs.brand_stock(tables, settings),
    )


def combine_brand_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return additive scorecard metrics per brand, which can be summed over any set of brands."""
    agg_exprs = comparison.yoy_period_aggregates("trailing", settings.calendar)
    return BrandFacts.gather(spark, source, settings).amounts(
        settings.plan_scenario, agg_exprs
    )


def append_total_row(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return additive metrics per brand plus a total row, for financial reconciliation."""
    return scorecard.append_total_row(
        materialize(combine_brand_metrics(spark, source, settings))
    )


def forecast_vs_prior_year(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each brand's forecast and plan over the horizon with prior-year actuals."""
    metrics = combine_brand_metrics(spark, source, settings)
    outlooks = scorecard.forecast_vs_prior_year(metrics, settings.calendar)
    return outlooks.select("catalog_brand", *_outlook_layout(settings.calendar))


def weeks_of_supply(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each brand's inventory and its weeks of supply under the forecast and the plan."""
    metrics = combine_brand_metrics(spark, source, settings)
    supply_metrics = scorecard.weeks_of_supply(metrics, settings.calendar)
    return supply_metrics.select("catalog_brand", *STOCK_COLUMNS)


def present_scorecard(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    layout: tuple[str, ...] = (
        "last_week_rev",
        "last_week_rev_yoy_pct",
        "ytd_rev",
        "ytd_rev_yoy_pct",
        "wos_weeks_im",
    ),
) -> DataFrame:
    """Format the scorecard columns in `layout` as strings; defaults to a short summary."""
    return scorecard.present_scorecard(
        brand_scorecard_numeric(spark, source, settings), layout
    )


def _sales_spans(tables: Tables, settings: Settings) -> DataFrame:
    calendar = settings.calendar
    yoy_periods = calendar.compared_periods()
    return inputs.brand_sales_by_span(
        tables,
        settings,
        *(
            period
            for name in ("trailing", "last_week", "ytd")
            for period in yoy_periods[name]
        ),
        *comparison.recent_weeks(calendar).values(),
        calendar.horizon.weeks_earlier(),
        *allocation.profile_periods(calendar),
    )


def _yoy_columns(*columns: str) -> list[str]:
    return [name + suffix for suffix in ("", "_yoy", "_yoy_pct") for name in columns]


def _outlook_layout(calendar: ReportingCalendar) -> list[str]:
    return [
        scorecard.outlook_column(metric, outlook, calendar)
        for outlook in scorecard.OUTLOOKS
        for metric in ("total", "run_rate", "run_rate_yoy", "run_rate_yoy_pct")
    ]


def _common_layout(calendar: ReportingCalendar) -> list[str]:
    return [
        *_yoy_columns("last_week_rev", "last_week_units"),
        *_yoy_columns("ytd_rev", "ytd_units"),
        *_outlook_layout(calendar),
        *STOCK_COLUMNS,
    ]


def _run_rate_layout(calendar: ReportingCalendar) -> list[str]:
    return [
        *_yoy_columns(*comparison.run_rate_columns(calendar)),
        *_common_layout(calendar),
    ]
