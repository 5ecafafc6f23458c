"""Jobs that publish all reports for a date or backfill the weekly scorecard history."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.expressions import literal, named
from brandledger.operators import trends
from brandledger.operators.grouping import union_by_name
from brandledger.plans import inputs, orders, scorecard, sell_through
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import BRAND_SALES, Source, open_tables
from brandledger.sources.workspace import run_concurrently, resolve_output_dir

DAILY_REPORTS = {
    "sell_through_since": sell_through.sell_through_since,
    "sell_through_trailing": sell_through.sell_through_trailing,
    "daily_cancellations": orders.daily_cancellations,
    "order_items_on_day": orders.order_items_on_day,
}
SCORECARDS = {
    "brand_scorecard": scorecard.BrandFacts.with_run_rates,
    "brand_scorecard_by_week": scorecard.BrandFacts.with_single_weeks,
}


def report_table(
    spark: SparkSession, output_dir: str, report: str, as_of: date
) -> StoredTable:
    """Return the output table for a report and date."""
    return StoredTable(spark, f"{output_dir}/{report}/{as_of.isoformat()}")


def read_report(
    spark: SparkSession, output_dir: str, report: str, as_of: date
) -> DataFrame:
    """Read the latest committed version of a report, preserving the written row order."""
    df = report_table(spark, output_dir, report, as_of).read()
    return df.orderBy("_metadata.file_name", "_metadata.row_index")


def publish_reports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and write all six reports for the reporting date, and return their row counts.

    Each date's reports are versioned. If a run stops before all six reach the latest version, the
    next run builds only the missing reports; otherwise it starts a new version.
    """
    open_tables(spark, source, *sell_through.TABLES, *orders.TABLES, *scorecard.TABLES)
    base_dir = resolve_output_dir(spark, output_dir)
    targets = {
        name: report_table(spark, base_dir, name, settings.as_of)
        for name in (*DAILY_REPORTS, *SCORECARDS)
    }
    next_version = 1 + min(table.version().number for table in targets.values())

    def publish(name: str, build_report: Callable[[], DataFrame]) -> None:
        if not targets[name].holds(next_version):
            targets[name].replace(build_report(), next_version)

    def publish_all(
        reports: Mapping[str, Callable[..., DataFrame]], *args: object
    ) -> None:
        tasks = [
            partial(publish, name, partial(job, *args)) for name, job in reports.items()
        ]
        run_concurrently(spark, *tasks)

    def publish_scorecards() -> None:
        if not all(targets[name].holds(next_version) for name in SCORECARDS):
            publish_all(
                SCORECARDS, scorecard.BrandFacts.gather(spark, source, settings)
            )

    publish_daily = partial(publish_all, DAILY_REPORTS, spark, source, settings)
    run_concurrently(spark, publish_scorecards, publish_daily)
    as_of_expr = literal(settings.as_of)
    return union_by_name(
        *(
            table.read().agg(
                *named(report=literal(name), as_of=as_of_expr, row_count="count(*)")
            )
            for name, table in targets.items()
        )
    )


def backfill_scorecard_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Backfill scorecard sales metrics for every complete week since the start of the prior year.

    If `since` is set, only the weeks from that date to the reporting date are overwritten; other
    weeks are left unchanged. Returns the full table.
    """
    tables = open_tables(spark, source, *BRAND_SALES)
    calendar = settings.calendar
    weeks = calendar.complete_weeks_since(since or calendar.ytd.year_earlier().first)
    if weeks.week_count < 1:
        raise ValueError(
            f"no week that began on or after {since} is over on {settings.as_of}"
        )
    sales = inputs.brand_sales(tables, settings, **trends.history_week_grain(calendar))
    history = trends.scorecard_history(
        sales.where("catalog_brand IS NOT NULL"), weeks, calendar
    )
    base_dir = resolve_output_dir(spark, output_dir)
    table = StoredTable(spark, f"{base_dir}/scorecard_history", "week_start")
    table.replace(history, periods=[day.isoformat() for day in weeks.week_starts()])
    return table.read()
