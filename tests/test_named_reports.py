"""Tests for reports that read warehouse tables by name and write directly to named tables."""

from __future__ import annotations

import uuid
from datetime import date

import pytest

from brandledger import Settings, cli
from brandledger.plans.named_reports import REPORTS, run_reports, source_roles
from brandledger.sources.schemas import SchemaError
from brandledger.sources.warehouse import WAREHOUSE_SCHEMAS
from tests.support import make_dataframe, collect_sorted_rows

ORDER_ITEM = {"order_id": -1234, "item_price": 0, "created_at": "2025-06-09 23:59:59.9"}
# Column values for one item with sales, order, forecast, plan and inventory rows. Every id is 1.
VALUES = {
    "listing_id": "L",
    "catalog_listing_id": "L",
    "country_code": "US",
    "region": "US",
    "catalog_brand": "Acme",
    "partner": "Acme",
    "channel": "Zembrio-US",
    "month": "2026-03",
    "virtual": "false",
    "created_at": "2025-06-09",
    "week_start": "2026-03-02",
    **dict.fromkeys(["order_date", "purchase_date", "date"], "2026-02-03 12:00"),
    "marketplace_groups.name": "Zembrio",
    "forecast_marketplaces.name": "Zembrio-US",
}


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/database'")
    return name


@pytest.mark.parametrize("report", REPORTS)
def test_report_requires_only_its_source_tables(spark, database, report):
    for role in source_roles([report], Settings()):
        column_exprs = (
            f"try_cast('{VALUES.get(f'{role}.{field.name}', VALUES.get(field.name, 1))}'"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in WAREHOUSE_SCHEMAS[role]
        )
        spark.range(1).selectExpr(*column_exprs, "0 AS extra").createTempView(
            f"{database}_{role}"
        )
    targets = {report: f"{database}.published"}
    row_texts = collect_sorted_rows(
        run_reports(spark, targets, Settings(), pattern=f"{database}_{{}}"), "row_text"
    )
    if "scorecard" in report:
        forecast_cols = ("fcst_13w_units_total_im", "fcst_13w_units_total_ae")
        columns = ("ytd_units", *forecast_cols, "wos_weeks_ae")
        assert (
            collect_sorted_rows(spark.table(targets[report]), *columns)
            == [("1", "3", "1", "13")] * 2
        )
    else:
        expected = {
            "daily_cancellations": "2026-02-03|1|1|1|1.00|1.00|2.00",
            "order_items_on_day": "1|1|1|1|1|1.00|1.00|1.00|2025-06-09 00:00:00",
        }
        assert row_texts == [(expected.get(report, "2026-02-03|Acme|1.00|1"),)]


def test_rerun_rereads_sources_and_overwrites_only_its_as_of_partition(
    spark, database, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    table_args = [
        "--table",
        f"order_items={database}.lines",
        "--publish",
        f"{database}.daily_{{}}",
    ]

    def publish(day, num_copies):
        items_df = make_dataframe(spark, "order_items", [ORDER_ITEM] * num_copies)
        items_df.write.saveAsTable(f"{database}.lines", mode="overwrite")
        cli.main(
            ["report", "order_items_on_day", *table_args, "--as-of", f"2026-02-{day}"]
        )
        count_query = f"SELECT day(as_of), count(*) FROM {database}.daily_order_items_on_day GROUP BY 1"
        return collect_sorted_rows(spark.sql(count_query))

    assert publish(10, 1) == [(10, 1)]
    assert publish(11, 2) == [(10, 1), (11, 2)]
    assert publish(11, 3) == [(10, 1), (11, 3)]
    assert publish(10, 0) == [(11, 3)]


def test_nothing_is_written_on_source_or_target_schema_mismatch(spark, database):
    items_df = make_dataframe(spark, "order_items", [ORDER_ITEM])
    target_table = f"{database}.extract"

    def publish(df):
        df.createOrReplaceTempView(database)
        settings = Settings(as_of=date(2026, 2, 11))
        return run_reports(
            spark, {"order_items_on_day": target_table}, settings, pattern=database
        )

    with pytest.raises(SchemaError, match="order_items.quantity is missing"):
        publish(items_df.drop("quantity"))
    assert not spark.catalog.tableExists(target_table)
    spark.range(3).write.saveAsTable(target_table)
    with pytest.raises(SchemaError, match="partitioned by as_of"):
        publish(items_df)
    assert spark.table(target_table).count() == 3
