"""Tests for idempotency, incremental loads and failure recovery in jobs that persist results."""

from __future__ import annotations

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from brandledger import Settings
from brandledger.plans import brand_history, loads, publishing, quality
from brandledger.sources.schemas import SchemaError
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import Tables
from tests.support import (
    PowerCut,
    add_file,
    day,
    make_dataframe,
    make_table,
    collect_sorted_rows,
    make_sale,
    make_simple_catalog,
    stock,
    weekly_forecast,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, output):
    """Return a function that runs a job on one table's rows, reusing the same output directory."""

    def run_job(job, table, *rows, **options):
        tables = Tables(**{table: make_dataframe(spark, table, rows)})
        return job(spark, tables, output_dir=output, **options)

    return run_job


@pytest.mark.parametrize("way", ["new files", "one rewritten file", "tables"])
def test_late_row_merges_into_its_month_and_rerun_is_idempotent(
    spark, tmp_path, output, way
):
    march_rows = [make_sale("L1", "2025-03-05", 1)] * 100
    april_rows = [
        make_sale("L1", "2025-04-05", 1),
        make_sale("L1", "2025-03-31", 1, country_code="us"),
    ]
    for batch_index, rows in enumerate(
        [march_rows, april_rows, march_rows, april_rows]
    ):
        source = str(tmp_path / "feed")
        if way == "tables":
            source = Tables(hourly_sales=make_dataframe(spark, "hourly_sales", rows))
        elif way == "one rewritten file":
            write_tables(tmp_path / "feed", hourly_sales=rows)
        elif batch_index < 2:
            add_file(source, "hourly_sales", rows)
        summary_df = loads.load_hourly_sales(spark, source, output_dir=output)
    assert collect_sorted_rows(summary_df, "month_start", "outcome", "row_count") == [
        (day("2025-03-01"), "bad_country", 1),
        (day("2025-03-01"), "loaded", 100),
        (day("2025-04-01"), "loaded", 1),
    ]


def test_replace_months_overwrites_loaded_and_quarantined_rows(deliver):
    march_rows = [make_sale("L1", "2025-03-05", 1), make_sale(" ", "2025-03-06", 2)]
    april_rows = [
        make_sale("L1", "2025-04-05", 4),
        make_sale("L1", "2025-04-06", 8, country_code="us"),
    ]
    undated_rows = [make_sale("L1", None, units) for units in (100, 200, 400)]
    deliver(
        loads.load_hourly_sales,
        "hourly_sales",
        *march_rows,
        *april_rows,
        *undated_rows[:2],
    )
    corrected_rows = [make_sale("L1", "2025-04-05", 16), *undated_rows[1:]]
    months = [day("2025-04-01")]
    summary_df = deliver(
        loads.load_hourly_sales, "hourly_sales", *corrected_rows, replace_months=months
    )
    assert collect_sorted_rows(
        summary_df, "outcome", "month_start", "row_count", "units"
    ) == [
        ("loaded", day("2025-03-01"), 1, 1),
        ("loaded", day("2025-04-01"), 1, 16),
        ("no_date", None, 3, 700),
        ("no_listing", day("2025-03-01"), 1, 2),
    ]


def test_reloading_snapshot_overwrites_only_that_day(spark, deliver, output):
    initial_rows = [
        stock(item, snapshot_date, 1)
        for item in ("A", None)
        for snapshot_date in ("2026-02-09", "2026-02-11")
    ]
    deliver(loads.load_inventory_snapshots, "daily_inventories", *initial_rows)
    reloaded_rows = [stock(item, "2026-02-11", 1) for item in "BBC"]
    calendar_df = deliver(
        loads.load_inventory_snapshots, "daily_inventories", *reloaded_rows
    )
    assert [row[2:] for row in collect_sorted_rows(calendar_df)[-3:]] == [
        (1, 1, None),
        (0, 0, 1),
        (3, 2, 1),
    ]
    quarantine_df = StoredTable(spark, f"{output}/inventory_quarantine").read()
    assert collect_sorted_rows(quarantine_df, "snapshot_date") == [(day("2026-02-09"),)]


@pytest.fixture
def refresh(spark, tmp_path, output):
    """Return a function that refreshes the daily brand sales table.

    Any `(units, loaded_at)` pairs passed to it are first added to the feed as a new file.
    """
    feed_dir = str(tmp_path / "feed")
    catalog_dir = write_tables(tmp_path, **make_simple_catalog("Acme"))

    def run_refresh(*sales):
        if sales:
            rows = [
                make_sale("Acme", "2025-12-24", units, loaded_at=loaded_at)
                for units, loaded_at in sales
            ]
            add_file(feed_dir, "hourly_sales", rows)
        result_df = brand_history.refresh_daily_brand_sales(
            spark, [feed_dir, catalog_dir], output_dir=output
        )
        return collect_sorted_rows(result_df, "quantity_sold", "last_batch")

    return run_refresh


def test_refresh_counts_each_row_once_regardless_of_load_time(refresh, rows_moved):
    assert refresh(*[(1, "2025-12-31 23:59")] * 5000) == [(5000, 1)]
    assert refresh((1, "2026-01-01")) == [(5001, 2)]
    assert refresh((1, "2026-02-01"), (1, "2099-01-01")) == [(5003, 3)]
    rows_read, _ = rows_moved(
        lambda: refresh((1, "2026-02-01"), (10, None), (100, "2025-06-01"))
    )
    assert rows_read < 500
    assert refresh() == [(5114, 3)]


@pytest.mark.parametrize("commits", [1, 2, 3, 4, 5])
def test_refresh_recovers_from_failure_after_any_commit(refresh, monkeypatch, commits):
    original_commit = StoredTable._commit
    allowed_commits = iter(range(commits))

    def commit_or_fail(*args):
        if next(allowed_commits, None) is None:
            raise PowerCut
        original_commit(*args)

    with monkeypatch.context() as patch, pytest.raises(PowerCut):
        patch.setattr(StoredTable, "_commit", commit_or_fail)
        refresh((1, None), (10, "2026-01-31"), (100, "2026-02-01"))
    assert refresh((1000, None)) == [(1111, 3)]


def test_refresh_replaces_previous_contribution_of_rewritten_file(
    spark, tmp_path, output
):
    def overwrite_and_refresh(*sales):
        rows = [
            make_sale("Acme", "2025-12-24", units, loaded_at=loaded_at)
            for units, loaded_at in sales
        ]
        data_dir = write_tables(
            tmp_path / "feed", **make_simple_catalog("Acme"), hourly_sales=rows
        )
        result_df = brand_history.refresh_daily_brand_sales(
            spark, data_dir, output_dir=output
        )
        return collect_sorted_rows(result_df, "quantity_sold", "last_batch")

    assert overwrite_and_refresh((1, "2026-01-05")) == [(1, 2)]
    assert overwrite_and_refresh(
        (1, "2026-01-05"), (10, "2026-01-05"), (100, None)
    ) == [(111, 2)]
    assert overwrite_and_refresh((1000, "2026-02-02")) == [(1000, 3)]


def test_small_batch_processes_only_a_fraction_of_stored_rows(deliver, rows_moved):
    orders = [
        {"id": n, "purchase_date": "2026-01-05", "updated_at": None}
        for n in range(6400)
    ]
    snapshots = [
        stock(f"item {n}", f"2026-01-{n % 20 + 1:02d}", 1) for n in range(6400)
    ]
    for job, table, rows in [
        (loads.upsert_order_headers, "order_headers", orders),
        (loads.load_inventory_snapshots, "daily_inventories", snapshots),
    ]:
        deliver(job, table, *rows)
        assert (
            0 < max(rows_moved(partial(deliver, job, table, rows[0]))) < len(rows) / 10
        )


def test_upsert_keeps_latest_order_state_when_purchase_date_changes(
    spark, deliver, output
):
    def make_order(order_id, purchase_date, updated_at):
        return {
            "id": order_id,
            "purchase_date": purchase_date,
            "updated_at": updated_at,
            "status": updated_at,
        }

    null_id_order = make_order(None, "2025-10-05", "2026-01-01")
    first_batch = [
        make_order(1, "2025-10-05", "2026-01-02"),
        make_order(2, "2025-11-05", "2026-02-02"),
        null_id_order,
    ]
    second_batch = [
        make_order(1, "2025-12-05", "2026-02-03"),
        make_order(2, "2025-09-05", "2026-01-01"),
        null_id_order,
    ]
    deliver(loads.upsert_order_headers, "order_headers", *first_batch)
    current_df = deliver(loads.upsert_order_headers, "order_headers", *second_batch)
    assert collect_sorted_rows(current_df, "id", "status") == [
        (1, "2026-02-03"),
        (2, "2026-02-02"),
    ]
    assert collect_sorted_rows(
        loads.read_current_orders(spark, output)
    ) == collect_sorted_rows(current_df)
    assert StoredTable(spark, f"{output}/order_headers_quarantine").read().count() == 1


def test_late_forecast_version_is_inserted_between_stored_versions(deliver):
    def merge_versions(*versions):
        rows = [
            weekly_forecast("A", "2026-03-02", n, effective_start_date=d)
            for d, n in versions
        ]
        history_df = deliver(loads.merge_forecast_versions, "demand_forecasts", *rows)
        return collect_sorted_rows(history_df, "valid_from", "valid_to", "weekly_units")

    early = day("2026-01-05")
    middle = day("2026-01-19")
    late = day("2026-02-02")
    assert merge_versions((early, 1), (late, 3)) == [(early, late, 1), (late, None, 3)]
    expected = [(early, middle, 1), (middle, late, 2), (late, None, 3)]
    assert merge_versions((middle, 2), (late, 3)) == expected


def test_read_report_preserves_row_order_across_files(spark, output, spread_out):
    as_of = Settings().as_of
    ranked_df = spark.range(500).orderBy("id", ascending=False)
    publishing.report_table(spark, output, "ranked", as_of).replace(ranked_df)
    assert (
        publishing.read_report(spark, output, "ranked", as_of).collect()
        == ranked_df.collect()
    )


def test_publishes_nothing_if_any_table_has_invalid_schema(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "feed")
    plans = make_table("finance_plans", []).drop_columns("units")
    pq.write_table(plans, f"{data_dir}/finance_plans.parquet")
    with pytest.raises(SchemaError, match="finance_plans.units"):
        publishing.publish_reports(spark, data_dir, output_dir=output)
    assert not (tmp_path / "output").exists()


def test_partial_backfill_preserves_other_weeks(spark, tmp_path, output):
    def backfill(units, since):
        rows = [
            make_sale("Acme", "2024-02-29", units),
            make_sale("Acme", "2024-03-02", 10 * units),
        ]
        data_dir = write_tables(
            tmp_path / "feed", **make_simple_catalog("Acme"), hourly_sales=rows
        )
        settings = Settings(as_of=date(2025, 3, 12))
        history_df = publishing.backfill_scorecard_history(
            spark, data_dir, settings, output, since=since
        )
        return [
            units
            for _, units in collect_sorted_rows(
                history_df, "week_start", "ytd_units_yoy"
            )
        ]

    assert backfill(1, since=day("2025-02-16")) == [0, 1, 11]
    assert backfill(2, since=day("2025-03-01")) == [0, 1, 22]


def test_validation_reports_duplicate_and_orphan_keys(spark, tmp_path, output):
    catalog = make_simple_catalog("Acme", "Bolt")
    catalog["listings"].append({"id": 0, "listing_id": "Acme", "product_id": 77})
    data_dir = write_tables(
        tmp_path / "feed", **catalog, hourly_sales=[make_sale("lost", None, 1)] * 3
    )
    quality.validate_source_keys(spark, data_dir, output_dir=output)
    quality.validate_source_references(spark, data_dir, output_dir=output)
    assert collect_sorted_rows(
        StoredTable(spark, f"{output}/repeated_keys").read()
    ) == [("listings", '{"listing_id":"Acme"}', 2, True)]
    assert collect_sorted_rows(StoredTable(spark, f"{output}/orphan_keys").read()) == [
        ("hourly_sales.listing_id", "lost", 3),
        ("listings.product_id", "77", 1),
    ]
