"""Build the six reports from normalized warehouse tables and publish them to the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.expressions import literal, named
from brandledger.operators.grouping import union_by_name
from brandledger.plans.publishing import DAILY_REPORTS, SCORECARDS
from brandledger.plans.scorecard import BrandFacts
from brandledger.settings import Settings
from brandledger.sources.catalog_tables import (
    validate_target_schema,
    publish_day,
    read_day,
)
from brandledger.sources.warehouse import PLAN_TABLES, build_flat_tables, open_warehouse
from brandledger.sources.workspace import run_concurrently

REPORTS = (*DAILY_REPORTS, *SCORECARDS)
# Roles (logical names) of the warehouse tables that the reports read, grouped by subject area.
_BRAND_SALES = ("sales", "listings", "listing_prices", "products", "brand_hierarchy")
_OFFERS = ("marketplaces", "marketplace_groups", "sellers", "brand_assignments")
_ORDERS = ("order_headers", "order_items", "sales_channels", "order_statuses")
_SELLERS = ("seller_listings", "asins", "vendors", "listings", "products", "partners")
_FORECAST = ("forecasts", "forecast_marketplaces")
_STOCK = ("inventory", "subsidiaries", "availability_statuses")


def run_reports(
    spark: SparkSession,
    targets: Mapping[str, str],
    settings: Settings,
    source_names: Mapping[str, str] | None = None,
    pattern: str = "{}",
) -> DataFrame:
    """Build each report in `targets`, publish it to its target table and return `published_rows`.

    Only the required source tables are resolved, via `open_warehouse`, and they are read as is.
    All sources and targets are validated before any write. Each target table has the report's
    columns plus `as_of`, and a rerun overwrites only the rows for that date.
    """
    if (
        not targets
        or targets.keys() - REPORTS
        or len(set(targets.values())) < len(targets)
    ):
        raise ValueError(
            f"give a table name of its own to one or more of {', '.join(REPORTS)}"
        )
    warehouse = open_warehouse(
        spark, source_names or {}, pattern, source_roles(targets, settings)
    )
    tables = build_flat_tables(warehouse)
    jobs = {
        name: partial(job, spark, tables, settings)
        for name, job in DAILY_REPORTS.items()
    }
    if targets.keys() & SCORECARDS:
        facts = BrandFacts.gather(spark, tables, settings)
        jobs |= {name: partial(job, facts) for name, job in SCORECARDS.items()}
    reports = dict(
        zip(
            targets.values(), run_concurrently(spark, *(jobs[name] for name in targets))
        )
    )
    for table, df in reports.items():
        validate_target_schema(df, table)
    as_of = settings.as_of
    run_concurrently(
        spark,
        *(partial(publish_day, reports[table], table, as_of) for table in reports),
    )
    return published_rows(spark, targets, as_of)


def source_roles(reports: Iterable[str], settings: Settings) -> list[str]:
    """Return the roles of the warehouse tables required by `reports`."""
    scorecard_roles = (*_BRAND_SALES, *_FORECAST, *_STOCK)
    roles_by_report = {
        "sell_through_since": (*_BRAND_SALES, *_OFFERS),
        "sell_through_trailing": (*_BRAND_SALES, *_OFFERS),
        "daily_cancellations": (*_ORDERS, *_SELLERS),
        "order_items_on_day": ("order_items",),
        "brand_scorecard": (*scorecard_roles, PLAN_TABLES[settings.plan_scenario]),
        "brand_scorecard_by_week": (
            *scorecard_roles,
            PLAN_TABLES[settings.estimate_scenario],
        ),
    }
    return sorted({role for report in reports for role in roles_by_report[report]})


def published_rows(
    spark: SparkSession, targets: Mapping[str, str], as_of: date
) -> DataFrame:
    """Return all target tables' rows for `as_of` as `report` and `row_text`, for comparing runs.

    `row_text` is pipe-delimited, with `<null>` for nulls and timestamps truncated to seconds.
    """

    def serialize_rows(report: str, df: DataFrame) -> DataFrame:
        value_exprs = (
            (
                f"substring_index({name}, '.', 1)"
                if dtype == "timestamp_ntz"
                else f"string({name})"
            )
            for name, dtype in df.dtypes
        )
        row_text_expr = f"array_join(array({', '.join(value_exprs)}), '|', '<null>')"
        return df.select(named(report=literal(report), row_text=row_text_expr))

    return union_by_name(
        *(
            serialize_rows(report, read_day(spark, table, as_of))
            for report, table in targets.items()
        )
    )
