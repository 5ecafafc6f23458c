"""The scheduled daily close job, which ingests the day's delivery and publishes its reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.expressions import literal, named
from brandledger.functions.periods import DAY
from brandledger.operators.grouping import ZONE_KEYS, among, union_by_name
from brandledger.plans import orders, sell_through
from brandledger.plans.publishing import DAILY_REPORTS, report_table
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.deliveries import IncrementalLoader
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import (
    SOURCE_INPUT_COLUMN,
    TIMESTAMP_COLUMNS,
    Source,
    Tables,
    get_fact_table,
    open_tables,
    with_utc_day,
)
from brandledger.sources.workspace import run_concurrently, resolve_output_dir

FIGURES = ("report_day", "brand", "status", "units", "revenue")
# Reports published by the daily close, each with its source columns in `FIGURES` order.
REPORTS = {
    "sell_through_trailing": (
        "order_date",
        "catalog_brand",
        "string(NULL)",
        "quantity_sold",
        "converted_revenue",
    ),
    "daily_cancellations": (
        "order_date_pst",
        "partner_brand",
        "status",
        "tot_quantity",
        "total_gross_revenue",
    ),
}


def close_day(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Append new sales and orders to daily partitions, then publish reports from all stored data.

    For a directory source, only files or table commits that no earlier run has processed are
    ingested; a `Tables` source is treated as the day's entire delivery. Other jobs can then read
    the three fact tables from the output directory. The job is append-only and idempotent: an
    interrupted run resumes where it stopped, and rerunning a completed one is a no-op.
    """
    source_tables = open_tables(spark, source, *sell_through.TABLES, *orders.TABLES)
    base_dir = resolve_output_dir(spark, output_dir)
    as_of = settings.as_of
    weeks = settings.calendar.complete_planning_weeks(settings.sell_through_weeks)

    def ingest_table(name: str) -> StoredTable:
        table = get_fact_table(spark, base_dir, name, "day")
        for delivery in IncrementalLoader(name, table).deliveries(
            source, label=as_of.isoformat()
        ):
            delivery.transform(partial(with_utc_day, table=name)).append_to(table)
        return table

    def publish_report(name: str, tables: Tables) -> None:
        report_table(spark, base_dir, name, as_of).replace(
            DAILY_REPORTS[name](spark, tables, settings)
        )

    if pending_reports := [
        name
        for name in REPORTS
        if not report_table(spark, base_dir, name, as_of).exists()
    ]:
        fact_tables = dict(
            zip(
                TIMESTAMP_COLUMNS,
                run_concurrently(
                    spark, *(partial(ingest_table, n) for n in TIMESTAMP_COLUMNS)
                ),
            )
        )
        headers = _read_partitions_since(
            fact_tables["order_headers"], settings.start_day - DAY
        )
        line_partitions = _find_order_line_partitions(
            spark, base_dir, orders.reported_orders(headers, settings)
        )
        pruned_facts = {
            "hourly_sales": _read_partitions_since(
                fact_tables["hourly_sales"], weeks.first
            ),
            "order_headers": headers,
            "order_items": fact_tables["order_items"].read(line_partitions),
        }
        tables = Tables(**vars(source_tables) | pruned_facts)
        run_concurrently(
            spark, *(partial(publish_report, name, tables) for name in pending_reports)
        )
    return closing_figures(spark, base_dir, [as_of])


def closing_figures(
    spark: SparkSession, output_dir: str, days: Iterable[date]
) -> DataFrame:
    """Union the reports published for `days` into columns `as_of`, `report` and `FIGURES`."""
    return union_by_name(
        *(
            report_table(spark, output_dir, name, day)
            .read()
            .selectExpr(literal(day), literal(name), *columns)
            .toDF("as_of", "report", *FIGURES)
            for day in days
            for name, columns in REPORTS.items()
        )
    )


def _read_partitions_since(table: StoredTable, start_date: date) -> DataFrame:
    return table.read(
        day for day in table.version().folders if day >= start_date.isoformat()
    )


def _find_order_line_partitions(
    spark: SparkSession, base_dir: str, headers: DataFrame
) -> list[str]:
    """Return the daily `order_items` partitions that may contain lines for the given orders.

    A line can be recorded long before or after its order, so pruning by date range is unsafe.
    However, lines with nearby order ids cluster in a few partitions, so an index from id range to
    partition is maintained incrementally as lines are stored.
    """
    id_range = named(zone=f"order_id DIV {ZONE_KEYS}")
    partition_index = StoredTable(spark, f"{base_dir}/order_line_days")
    for delivery in IncrementalLoader("order_items", partition_index).deliveries(
        base_dir
    ):
        partition_index.append(
            delivery.rows.select(*named(day=SOURCE_INPUT_COLUMN), *id_range).distinct(),
            delivery.name,
        )
    partitions = (
        among(partition_index.read(), headers.select(id_range), "zone")
        .select("day")
        .distinct()
    )
    return [day for (day,) in partitions.collect()]
