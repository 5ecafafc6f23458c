"""Tests that inventory loads are incremental and each stored day holds all of its source rows."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brandledger.plans.loads import load_inventory_snapshots
from brandledger.sources.stock_days import DailyInventoryStore
from brandledger.sources.tables import Tables
from brandledger.streaming.inventory import stream_latest_inventory
from tests.support import make_dataframe, make_table, collect_sorted_rows, stock

MONDAY = date(2026, 2, 9)
TUESDAY = date(2026, 2, 10)


class InventoryLoadHarness:
    """Writes inventory files to feed directories and loads them into a daily inventory store."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.output = str(base_dir / "store")
        self.store = DailyInventoryStore(spark, self.output)

    def send(self, name, *rows, feed="feed"):
        table_dir = Path(self.folder, feed, "daily_inventories.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_table("daily_inventories", rows), table_dir / f"{name}.parquet"
        )

    def load(self, feed="feed"):
        source = feed if isinstance(feed, Tables) else str(self.folder / feed)
        calendar_df = load_inventory_snapshots(
            self.spark, source, output_dir=self.output
        )
        return collect_sorted_rows(
            calendar_df.where("row_count > 0").drop("previous_item_count")
        )


@pytest.fixture
def depot(spark, tmp_path):
    return InventoryLoadHarness(spark, tmp_path)


def test_new_day_loads_incrementally_and_rerun_is_noop(depot, rows_moved):
    depot.send("monday", *(stock(f"item {n}", MONDAY, 1) for n in range(5000)))
    depot.load()
    depot.send("tuesday", stock("item 0", TUESDAY, 2), stock("item 0", None, 1))
    assert max(rows_moved(depot.load)) < 100
    assert rows_moved(depot.load)[1] == 0
    assert depot.load() == [("US", MONDAY, 5000, 5000), ("US", TUESDAY, 1, 1)]
    assert depot.store.quarantine.read().count() == 1


def test_stream_picks_up_new_days_and_late_arriving_regions(spark, depot, tmp_path):
    def get_latest_inventory():
        inventory_df = stream_latest_inventory(
            spark, depot.output, output_dir=str(tmp_path / "live")
        )
        return collect_sorted_rows(
            inventory_df, "region_code", "snapshot_date", "owned_units"
        )

    depot.send("monday", stock("A", MONDAY, 5))
    depot.load()
    assert get_latest_inventory() == [("US", MONDAY, 5)]
    late_rows = stock("A", MONDAY, 4, region_code="CA"), stock("A", MONDAY, 1)
    depot.send("tuesday", stock("A", TUESDAY, 3), *late_rows)
    assert depot.load() == [
        ("CA", MONDAY, 1, 1),
        ("US", MONDAY, 2, 1),
        ("US", TUESDAY, 1, 1),
    ]
    assert get_latest_inventory() == [("CA", MONDAY, 4), ("US", TUESDAY, 3)]


@pytest.mark.parametrize("commits", [2, 3, 4])
def test_corrected_file_rebuilds_affected_days_after_interrupted_load(
    depot, stop_after, commits
):
    depot.send(
        "east", stock("A", MONDAY, 1), stock(None, MONDAY, 1), stock("A", None, 1)
    )
    depot.send(
        "west", stock("B", MONDAY, 2), stock("B", "2026-02-08", 3), stock("B", None, 2)
    )
    depot.load()
    depot.send("east", stock("A", TUESDAY, 4), stock("A", None, 1))
    stop_after(commits, depot.load)
    assert [row[2] for row in depot.load()] == [1, 1, 1]
    assert collect_sorted_rows(depot.store.table.read(), "quantity") == [
        (2,),
        (3,),
        (4,),
    ]
    assert "2026-02-08" not in depot.store.table.version().changed_periods
    quarantined_rows = collect_sorted_rows(
        depot.store.quarantine.read(), "master_id", "snapshot_date"
    )
    assert quarantined_rows == [("A", None), ("B", None)]


def test_snapshot_from_different_source_overwrites_stored_day(spark, depot):
    depot.send(
        "monday", stock("A", MONDAY, 1), stock("A", TUESDAY, 2), stock("A", None, 9)
    )
    depot.load()
    depot.send("monday", stock("A", MONDAY, 3), stock("A", None, 9), feed="second")
    depot.load("second")
    assert depot.store.quarantine.read().count() == 1
    assert collect_sorted_rows(depot.store.table.read(), "quantity") == [(2,), (3,)]
    inventory_df = make_dataframe(spark, "daily_inventories", [stock("A", MONDAY, 4)])
    depot.load(Tables(daily_inventories=inventory_df))
    depot.send("monday", stock("A", MONDAY, 5), feed="third")
    depot.load("third")
    assert collect_sorted_rows(depot.store.table.read(), "quantity") == [(2,), (5,)]
