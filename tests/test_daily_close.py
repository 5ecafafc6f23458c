"""End-to-end tests for loading deliveries and warehouse tables and publishing reports from them."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from brandledger import Settings, cli
from brandledger.operators.grouping import ZONE_KEYS
from brandledger.plans import closing, loads, publishing
from brandledger.sources.schemas import SchemaError
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.warehouse import (
    FLAT_TABLES,
    WAREHOUSE_SCHEMAS,
    import_warehouse,
    open_warehouse,
)
from tests.support import (
    PowerCut,
    add_file,
    read_table,
    collect_sorted_rows,
    make_sale,
    get_sample_data_dir,
    make_simple_catalog,
    write_tables,
)


def test_close_adds_late_rows_resumes_and_preserves_earlier_reports(
    spark, tmp_path, cut_power
):
    catalog_dir = write_tables(tmp_path / "catalog", **make_simple_catalog("Acme"))
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "output")

    def run_close(day):
        settings = Settings(as_of=date(2026, 2, day))
        return collect_sorted_rows(
            closing.close_day(spark, [feed_dir, catalog_dir], settings, output_dir),
            "units",
        )

    add_file(
        feed_dir,
        "hourly_sales",
        [make_sale("Acme", "2026-02-03", 1), make_sale("Acme", None, 5)],
    )
    assert run_close(9) == [(1,)]
    add_file(
        feed_dir,
        "hourly_sales",
        [make_sale("Acme", "2026-02-03", 1), make_sale("Acme", "2026-02-03", 10)],
    )
    cut_power("sell_through_trailing", after_commit=False)
    with pytest.raises(PowerCut):
        run_close(10)
    assert (run_close(10), run_close(10), run_close(9)) == ([(12,)], [(12,)], [(1,)])


def test_close_prunes_date_partitions_without_matching_order_items(
    spark, tmp_path, rows_moved
):
    catalog_dir = write_tables(
        tmp_path / "catalog", seller_listings=[{"id": 1, "vendor_name": "Acme"}]
    )
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "output")
    recent_id = 5 * ZONE_KEYS

    def make_item(order_id, created_at, units):
        return {
            "order_id": order_id,
            "seller_listing_id": 1,
            "quantity": units,
            "created_at": created_at,
        }

    def make_header(order_id, purchase_date):
        return {
            "id": order_id,
            "purchase_date": purchase_date,
            "channel": "Zembrio-US",
            "status": "Shipped",
        }

    def run_close(day):
        settings = Settings(as_of=date(2026, 2, day))
        return collect_sorted_rows(
            closing.close_day(spark, [feed_dir, catalog_dir], settings, output_dir),
            "units",
        )

    old_items = [make_item(n, f"2024-03-{n % 5 + 1:02d}", 1000) for n in range(5000)]
    cross_partition_items = [
        make_item(recent_id, "2026-02-03", 1),
        make_item(recent_id, "2023-01-01", 10),
        make_item(recent_id, None, 100),
    ]
    add_file(
        feed_dir,
        "order_items",
        [*old_items, *cross_partition_items, make_item(None, "2024-03-01", 7)],
    )
    add_file(
        feed_dir,
        "order_headers",
        [make_header(recent_id, "2026-02-03"), make_header(3, "2024-03-04")],
    )
    assert run_close(9) == [(111,)]
    assert rows_moved(lambda: run_close(10))[0] < len(old_items) / 20
    add_file(feed_dir, "order_items", [make_item(recent_id, "2023-01-01", 10)])
    add_file(feed_dir, "order_headers", [make_header(3, "2026-02-03")])
    assert run_close(11) == [(1121,)]
    StoredTable(spark, f"{output_dir}/order_items").compact()
    assert run_close(12) == [(1121,)]


@pytest.fixture(scope="module")
def closed(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("closed"))
    closing.close_day(spark, get_sample_data_dir("sf0.001"), output_dir=output_dir)
    return output_dir


def test_report_prunes_loaded_sales_by_date(spark, tmp_path, rows_moved):
    raw_dir = get_sample_data_dir("sf0.001")
    loads.load_hourly_sales(spark, raw_dir, output_dir=str(tmp_path))
    report_df = publishing.DAILY_REPORTS["sell_through_trailing"](
        spark, [str(tmp_path), raw_dir]
    )
    assert (
        0
        < rows_moved(report_df.collect)[0]
        < 0.2 * len(read_table(raw_dir, "hourly_sales"))
    )


@pytest.fixture
def warehouse(tmp_path):
    """Return a directory of normalised tables with one sale using narrow date and quantity types."""
    rows_by_table = {
        "listings": [
            {"id": 1, "listing_id": "L", "product_id": 2, "listing_is_active": True}
        ],
        "listing_prices": [
            {"l_id": 1, "marketplace_id": 3, "seller_id": 4},
            {"seller_id": 99},
        ],
        "marketplaces": [{"id": 3, "country_code": "US", "marketplace_group_id": 5}],
        "marketplace_groups": [{"id": 5, "name": "Zembrio"}],
        "sellers": [{"id": 4, "account_id": "main"}] * 2,
        "products": [{"id": 2, "partner_id": 6}],
        "brand_hierarchy": [
            {"catalog_brand_id": 6, "catalog_brand": "Acme", "is_terminal_level": True}
        ],
    }
    for name, schema in WAREHOUSE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    int32_values = pa.array([3], pa.int32())
    dimensions = {
        "order_date": [date(2026, 2, 3)],
        "listing_id": ["L"],
        "country_code": ["US"],
    }
    measures = {
        "quantity": int32_values,
        "converted_revenue": int32_values,
        "note": ["an extra column"],
    }
    pq.write_table(pa.table(dimensions | measures), tmp_path / "sold.parquet")
    return tmp_path


def test_all_six_reports_run_on_an_imported_warehouse(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    table_args = [
        "--names",
        f"{warehouse}/{{}}.parquet",
        "--table",
        f"sales={warehouse}/sold.parquet",
    ]
    flat_dir = str(warehouse / "flat")
    for _ in range(2):
        cli.main(["import", *table_args, "--output", flat_dir])
    assert (
        len(
            collect_sorted_rows(
                publishing.publish_reports(spark, flat_dir, output_dir=flat_dir)
            )
        )
        == 6
    )
    report_df = publishing.read_report(
        spark, flat_dir, "sell_through_since", Settings().as_of
    )
    assert collect_sorted_rows(report_df) == [(date(2026, 2, 3), "Acme", 3, 3)]


def test_nothing_is_imported_if_any_column_is_missing(spark, warehouse):
    tables = open_warehouse(spark, {}, f"{warehouse}/{{}}.parquet")
    tables["vendors"] = tables["vendors"].drop("name")
    with pytest.raises(SchemaError, match="vendors.name is missing"):
        import_warehouse(spark, tables, str(warehouse / "flat"))
    assert not Path(warehouse, "flat").exists()


def test_import_reports_row_counts_per_table_and_lookup_value(spark, warehouse):
    table_overrides = {"sales": f"{warehouse}/sold.parquet"}
    tables = open_warehouse(spark, table_overrides, f"{warehouse}/{{}}.parquet")
    counts = collect_sorted_rows(
        import_warehouse(spark, tables, str(warehouse / "flat"))
    )
    table_counts = {
        table: count for table, column, _, count in counts if column is None
    }
    single_row_counts = dict.fromkeys(
        ["brand_hierarchy", "hourly_sales", "listings", "products"], 1
    )
    assert table_counts == dict.fromkeys(FLAT_TABLES, 0) | single_row_counts | {
        "listing_prices": 2
    }
    assert [row[1:] for row in counts if row[1]] == [
        *(("account_id", name, 1) for name in ("main", None)),
        *(("country_code", name, 1) for name in ("US", None)),
        *(("marketplace_group", name, 1) for name in ("Zembrio", None)),
        ("partner_name", None, 1),
    ]
