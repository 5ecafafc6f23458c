"""Tests that brand-level streams match a full recompute, including after catalog changes."""

from __future__ import annotations

import random
from contextlib import suppress
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from brandledger import Settings
from brandledger.jobs import JOBS
from brandledger.sources.stored_table import StoredTable
from tests.support import (
    add_file,
    assert_matches_definition,
    collect_sorted_rows,
    make_sale,
    make_simple_catalog,
    write_tables,
)

FEEDS = ("hourly_sales", "order_headers", "order_items")
STREAMS = (
    "stream_sell_through",
    "stream_rolling_run_rate",
    "stream_daily_cancellations",
)


class RestatedStreamHarness:
    """Runs a streaming job against append-only file feeds and a catalog overwritten on each run."""

    def __init__(self, spark, name, base_dir):
        self.spark = spark
        self.name = name
        self.folder = base_dir
        self.feed = str(base_dir / "feed")
        self.output = str(base_dir / "output")
        self.catalog = {}
        self.facts = {table: [] for table in FEEDS}

    def deliver(self, **tables):
        for table, rows in tables.items():
            add_file(self.feed, table, rows)
            self.facts[table] += rows

    def run(self, **settings):
        source_dirs = [
            self.feed,
            write_tables(self.folder / "now", **self.catalog, **self.facts),
        ]
        return JOBS[self.name](
            self.spark, source_dirs, Settings(**settings), self.output
        )

    def try_to_run(self):
        with suppress(StreamingQueryException):
            self.run()

    def assert_equals_a_full_run(self):
        assert_matches_definition(self.run(), str(self.folder / "now"), self.name)


@pytest.mark.parametrize("commits", [1, 2, 3])
def test_interrupted_run_resumes_after_second_catalog_change(
    spark, tmp_path, stop_after, commits
):
    harness = RestatedStreamHarness(spark, "stream_sell_through", tmp_path)
    harness.catalog = make_simple_catalog("A", "B")
    harness.deliver(
        hourly_sales=[make_sale(listing, "2026-01-05", 1, 10) for listing in "ABC"]
    )
    harness.run()
    harness.catalog = make_simple_catalog("B", "C")
    harness.deliver(
        hourly_sales=[make_sale(listing, "2026-01-05", 2, 20) for listing in "ABC"]
    )
    stop_after(commits, harness.try_to_run)
    harness.catalog = make_simple_catalog("A", "C", "C")
    assert collect_sorted_rows(harness.run(), "catalog_brand", "quantity_sold") == [
        ("A", 3),
        ("C", 6),
    ]


def test_replayed_batch_is_restated_without_double_counting(spark, tmp_path, cut_power):
    harness = RestatedStreamHarness(spark, "stream_sell_through", tmp_path)
    harness.catalog = make_simple_catalog("A")
    harness.deliver(hourly_sales=[make_sale("A", "2026-01-05", 7)])
    cut_power("sell_through", after_commit=True, unless="sell_through/")
    with pytest.raises(StreamingQueryException, match="PowerCut"):
        harness.run()
    harness.catalog = make_simple_catalog("A", "A")
    assert collect_sorted_rows(harness.run(), "quantity_sold") == [(14,)]


def test_restatement_skips_raw_sales_and_rewrites_only_changed_periods(
    spark, tmp_path, rows_moved
):
    harness = RestatedStreamHarness(spark, "stream_sell_through", tmp_path)
    report = StoredTable(spark, f"{harness.output}/sell_through")
    harness.catalog = make_simple_catalog("A", "B")
    harness.deliver(
        hourly_sales=[make_sale("A", "2025-12-05", 1), make_sale("B", "2026-01-05", 1)]
        * 2000
    )
    harness.run()
    harness.run()
    assert report.version().number == 1
    harness.catalog["brand_hierarchy"][1]["catalog_brand"] = "Renamed"
    rows_read, _ = rows_moved(harness.run)
    assert rows_read < 100
    assert report.version().changed_periods == ["2026-01-01"]
    assert collect_sorted_rows(report.read(), "catalog_brand") == [("A",), ("Renamed",)]


def test_new_brand_rule_and_late_listing_restate_past_windows(spark, tmp_path):
    harness = RestatedStreamHarness(spark, "stream_rolling_run_rate", tmp_path)
    harness.catalog = make_simple_catalog("Acme 1")
    harness.deliver(
        hourly_sales=[
            make_sale("Acme 1", "2026-01-05", 6),
            make_sale("Acme 2", "2026-01-05", 12),
        ]
    )
    assert set(
        collect_sorted_rows(harness.run(), "catalog_brand", "units_run_rate")
    ) == {("Acme 1", 1), (None, 2)}
    harness.catalog = make_simple_catalog("Acme 1", "Acme 2")
    merged_df = harness.run(brand_rules=("Acme",))
    assert (
        collect_sorted_rows(merged_df, "catalog_brand", "units_run_rate")
        == [("Acme", 3)] * 6
    )


@pytest.mark.parametrize(
    ("name", "setting", "value"),
    [
        ("stream_sell_through", "start_day", date(2024, 1, 1)),
        ("stream_rolling_run_rate", "run_rate_weeks", 4),
        ("stream_daily_cancellations", "time_zone", "UTC"),
    ],
)
def test_rejects_settings_incompatible_with_stored_state(
    spark, tmp_path, name, setting, value
):
    harness = RestatedStreamHarness(spark, name, tmp_path)
    harness.deliver(**dict.fromkeys(FEEDS, []))
    assert collect_sorted_rows(harness.run()) == []
    with pytest.raises(ValueError, match=f"kept for other {setting}"):
        harness.run(**{setting: value})
