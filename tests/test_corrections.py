"""Tests for correcting stored data after deliveries or the catalog change."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest

from brandledger import Settings, cli
from brandledger.operators.tallies import AdditiveMeasures
from brandledger.plans import brand_history
from brandledger.plans.corrections import (
    apply_sales_corrections,
    list_active_deliveries,
)
from brandledger.sources.deliveries import Delivery
from brandledger.sources.editions import VersionedWeights
from brandledger.sources.journal import Journal
from brandledger.sources.schemas import SchemaError
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import open_tables
from tests.support import (
    add_file,
    make_dataframe,
    make_table,
    collect_sorted_rows,
    make_sale,
    make_simple_catalog,
    write_tables,
)

METRIC_COLUMNS = ("day(order_date)", "row_count", "stamped_rows", "revenue", "units")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def correct(spark, output):
    def apply_corrections(withdrawn=(), **received):
        delivery_dfs = {
            name: make_dataframe(spark, "hourly_sales", rows)
            for name, rows in received.items()
        }
        totals_df = apply_sales_corrections(spark, output, delivery_dfs, withdrawn)
        return collect_sorted_rows(totals_df.selectExpr(*METRIC_COLUMNS))

    return apply_corrections


def test_totals_distinguish_zero_sums_null_amounts_and_no_sales(spark, correct, output):
    null_sales = [
        make_sale("L", "2026-01-05", None, None),
        make_sale("L", None, None, None, country_code=None),
    ]
    offsetting_sales = [
        make_sale("L", "2026-01-05", n, n, loaded_at="2026-01-06") for n in (3, -3)
    ]
    null_date_totals = (None, 1, 0, None, None)
    assert correct(A=null_sales, B=offsetting_sales) == [
        (5, 3, 2, 0, 0),
        null_date_totals,
    ]
    corrected_sales = [make_sale("L", "2026-02-07", 4, 8)]
    assert correct(B=corrected_sales) == [
        (5, 1, 0, None, None),
        (7, 1, 0, 8, 4),
        null_date_totals,
    ]
    assert correct(["A", "never sent"], B=[make_sale("L", "2026-02-07", 5, 8)]) == [
        (7, 1, 0, 8, 5)
    ]
    assert list_active_deliveries(spark, output) == ["B"]
    assert collect_sorted_rows(
        open_tables(spark, output, "hourly_sales").hourly_sales, "quantity"
    ) == [(5,)]
    assert correct(["B"]) == []


def test_next_run_completes_interrupted_correction(correct, stop_after):
    assert correct() == []
    for num_commits in range(4):
        stop_after(
            num_commits,
            partial(correct, A=[make_sale("L", "2026-01-05", 10**num_commits)]),
        )
        totals = correct(B=[make_sale("L", "2026-01-05", 2)])
        assert [row[-1] for row in totals] == [
            2 + (10**num_commits if num_commits else 0)
        ]


def test_correction_does_not_scan_or_rewrite_other_deliveries(correct, rows_moved):
    history = [
        make_sale("L", f"2025-{n % 12 + 1:02d}-{n % 25 + 1:02d}", 1)
        for n in range(5000)
    ]
    correct(history=history, today=[make_sale("L", "2026-01-05", 1)])
    rows_read, rows_written = rows_moved(
        partial(correct, today=[make_sale("L", "2026-01-05", 2)])
    )
    # The 300 daily totals are read twice: from the journal entry being corrected and from the result.
    assert rows_read < 650
    assert rows_written < 10


def test_invalid_correction_commits_nothing(spark, correct, output):
    sales_df = make_dataframe(spark, "hourly_sales", [make_sale("L", "2026-01-05", 1)])
    with pytest.raises(SchemaError, match="quantity is missing"):
        apply_sales_corrections(
            spark, output, {"A": sales_df, "B": sales_df.drop("quantity")}
        )
    with pytest.raises(ValueError, match="both received and withdrawn"):
        correct(["A"], A=[])
    assert list_active_deliveries(spark, output) == []


def test_cli_corrections_propagate_to_brand_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    catalog_dir = write_tables(tmp_path, **make_simple_catalog("Acme"))
    store_dir = str(tmp_path / "store")
    sales_table = make_table("hourly_sales", [make_sale("Acme", "2026-01-05", 7)])
    pq.write_table(
        sales_table.drop_columns("loaded_at").append_column("note", [["x"]]),
        tmp_path / "new",
    )

    def correct_and_refresh(*args):
        cli.main(["correct", "--output", store_dir, *args])
        daily_df = brand_history.refresh_daily_brand_sales(
            spark, [store_dir, catalog_dir], output_dir=store_dir
        )
        return collect_sorted_rows(daily_df, "quantity_sold")

    assert correct_and_refresh(
        *(f"--receive={name}={tmp_path}/new" for name in ("é/1", "É/1"))
    ) == [(14,)]
    assert correct_and_refresh("--withdraw", "é/1") == [(7,)]
    assert collect_sorted_rows(
        open_tables(spark, store_dir, "hourly_sales").hourly_sales, "note"
    ) == [("x",)]


def test_restatement_runs_without_sales_feed_and_allows_later_refreshes(
    spark, tmp_path, output, stop_after
):
    feed_dir = str(tmp_path / "feed")
    catalog = make_simple_catalog("Acme", "Bolt", "Bolt Pro")
    units_by_listing = {"Acme": 1, "Bolt": 10, "Bolt Pro": 100, "late": 1000}
    add_file(
        feed_dir,
        "hourly_sales",
        [make_sale(name, "2026-01-05", n) for name, n in units_by_listing.items()],
    )
    old_catalog_dir = write_tables(tmp_path / "earlier", **catalog)
    brand_history.refresh_daily_brand_sales(
        spark, [feed_dir, old_catalog_dir], output_dir=output
    )

    new_catalog_dir = write_tables(
        tmp_path / "later", **make_simple_catalog(*units_by_listing)
    )
    settings = Settings(brand_rules=("Bolt",))
    stored_table = StoredTable(spark, f"{output}/daily_brand_sales")
    restate = partial(
        brand_history.restate_brand_history, spark, new_catalog_dir, settings, output
    )
    original_rows = collect_sorted_rows(stored_table.read())
    stop_after(1, restate)
    assert collect_sorted_rows(stored_table.read()) == original_rows
    assert collect_sorted_rows(
        restate(), "catalog_brand", "old_units", "new_units", "outcome"
    ) == [
        ("Acme", 1, 1, "same"),
        ("Bolt", 10, 110, "changed"),
        ("Bolt Pro", 100, None, "removed"),
        ("late", None, 1000, "added"),
        (None, 1000, None, "removed"),
    ]
    version = stored_table.version()
    assert (set(collect_sorted_rows(restate(), "outcome")), stored_table.version()) == (
        {("same",)},
        version,
    )
    add_file(feed_dir, "hourly_sales", [make_sale("Bolt Pro", "2026-01-05", 5)])
    daily_df = brand_history.refresh_daily_brand_sales(
        spark, [feed_dir, new_catalog_dir], settings, output
    )
    assert collect_sorted_rows(daily_df, "quantity_sold") == [(1,), (115,), (1000,)]
    with pytest.raises(ValueError, match="other countries"):
        brand_history.restate_brand_history(
            spark, new_catalog_dir, Settings(countries=("GB",)), output
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_catalog_change_reallocates_aggregates_once_without_materializing_them(
    spark, output, rows_moved, how
):
    schema = "listing_id string, catalog_brand string, matches long"
    shared_weights = [("kept", "Acme", 1), ("repriced", "Bolt", 1)]
    old_weights = [
        *shared_weights,
        ("repriced", "Acme", 1),
        ("gone", "Acme", 1),
        ("gone", "Bolt", 2),
    ]
    new_weights = [
        *shared_weights,
        ("repriced", "Acme", 3),
        ("new", "Bolt", 1),
        (None, "Bolt", 1),
    ]
    versioned_weights = VersionedWeights(
        StoredTable(spark, output), AdditiveMeasures(), "listing_id", how
    )
    for weights in (old_weights, new_weights):
        versioned_weights.enter(spark.createDataFrame(weights, schema))
    listing_expr = (
        "array('kept', 'repriced', 'gone', 'new', NULL)[int(id % 5)] AS listing_id"
    )
    aggregates_df = spark.range(500).selectExpr(listing_expr, "1L AS row_count")

    results = []
    _, rows_written = rows_moved(
        lambda: results.append(versioned_weights.moves(aggregates_df))
    )
    assert rows_written < 10
    deltas_df = results[0].groupBy("listing_id", "catalog_brand", "row_count").count()
    expected = [
        ("gone", "Acme", -1, 100),
        ("gone", "Bolt", -2, 100),
        ("gone", None, 1, 100),
        ("new", "Bolt", 1, 100),
        ("new", None, -1, 100),
        ("repriced", "Acme", 2, 100),
    ]
    assert collect_sorted_rows(deltas_df) == [
        row for row in expected if how == "left" or row[1]
    ]


def test_journal_preserves_existing_entry_name_format(spark, tmp_path):
    aggregates_df = spark.range(1, 3).selectExpr("id", "1L AS row_count")
    existing_dir = str(tmp_path / "begun")
    new_dir = str(tmp_path / "fresh")
    existing_table = StoredTable(
        spark, existing_dir, "format_string('%010d-%d', delivery, batch)"
    )
    existing_table.append(
        aggregates_df.selectExpr("*", "0 AS delivery", "id AS batch"), 0
    )
    for journal_dir, delivery_number in ((existing_dir, 1), (new_dir, 0), (new_dir, 1)):
        Journal(spark, journal_dir, AdditiveMeasures()).post(
            Delivery(delivery_number, aggregates_df), aggregates_df, batch="id"
        )
    expected_names = ["0000000000-1", "0000000000-2", "0000000001-1", "0000000001-2"]
    for journal_dir in (existing_dir, new_dir):
        assert (
            sorted(StoredTable(spark, journal_dir).version().folders) == expected_names
        )
