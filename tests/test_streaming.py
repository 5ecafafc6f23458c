"""Streaming results match batch results regardless of row arrival order or restarts."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from brandledger import Settings
from brandledger.jobs import JOBS
from tests.support import (
    add_file,
    make_dataframe,
    collect_sorted_rows,
    make_sale,
    stock,
)

FEEDS = {
    "stream_sell_through": ["hourly_sales"],
    "stream_rolling_run_rate": ["hourly_sales"],
    "stream_selling_spells": ["hourly_sales"],
    "stream_late_sales": ["hourly_sales"],
    "stream_daily_cancellations": ["order_headers", "order_items"],
    "stream_deduplicate_order_items": ["order_items"],
    "stream_open_order_backlog": ["order_headers"],
    "stream_latest_inventory": ["daily_inventories"],
}


class StreamHarness:
    """Test harness that runs a streaming job on an input directory, one file per micro-batch."""

    def __init__(self, spark, name, base_dir):
        self.spark, self.job = spark, JOBS[name]
        self.data_dir = str(base_dir / "feed")
        self.output_dir = str(base_dir / "output")

    def deliver(self, table, rows):
        add_file(self.data_dir, table, rows)

    def run(self, **settings):
        settings = Settings(stream_batch_bytes=1, **settings)
        return self.job(self.spark, self.data_dir, settings, self.output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_selling_spells",
        "stream_daily_cancellations",
        "stream_deduplicate_order_items",
        "stream_open_order_backlog",
        "stream_latest_inventory",
    ],
)
def test_single_row_batch_reads_and_writes_few_stored_rows(
    name, spark, tmp_path, rows_moved
):
    stream = StreamHarness(spark, name, tmp_path)
    id_date_pairs = [(n, f"2026-01-{n % 30 + 1:02d}") for n in range(6400)]
    rows_by_table = {
        "hourly_sales": [make_sale(f"listing {n}", day, 1) for n, day in id_date_pairs],
        "order_headers": [
            {"id": n, "purchase_date": day, "channel": "Zembrio-US"}
            for n, day in id_date_pairs
        ],
        "order_items": [{"order_id": n, "created_at": day} for n, day in id_date_pairs],
        "daily_inventories": [stock(f"item {n}", day, 1) for n, day in id_date_pairs],
    }
    for table in (*FEEDS[name], "seller_listings", "listings", "products"):
        stream.deliver(table, rows_by_table.get(table, []))
    stream.run()
    for table in FEEDS[name]:
        stream.deliver(table, rows_by_table[table][:1])
    rows_read, rows_written = rows_moved(stream.run)
    assert 0 < rows_read < len(id_date_pairs) / 10 > rows_written


def test_late_sale_merges_two_selling_spells(spark, tmp_path):
    stream = StreamHarness(spark, "stream_selling_spells", tmp_path)
    stream.deliver(
        "hourly_sales",
        [make_sale("L1", "2025-09-27", 1), make_sale("L1", "2025-10-11", 2)],
    )
    assert len(collect_sorted_rows(stream.run())) == 2
    stream.deliver("hourly_sales", [make_sale("L1", "2025-10-04", 4)])
    spells = collect_sorted_rows(stream.run())
    assert spells == [("L1", datetime(2025, 9, 27), datetime(2025, 10, 11), 3, 7)]


def test_batch_does_not_recompute_other_listings_in_same_bucket(spark, tmp_path):
    stream = StreamHarness(spark, "stream_selling_spells", tmp_path)
    settings = Settings(key_buckets=1)
    days = ["2025-09-01", "2025-09-11"]
    stream.deliver(
        "hourly_sales", [make_sale(listing, day, 1) for listing in "AB" for day in days]
    )
    stream.job(spark, stream.data_dir, settings, stream.output_dir)
    stream.deliver("hourly_sales", [make_sale("A", "2025-09-12", 1)])
    # A wider gap reveals which listings were recomputed, because their spells merge into one.
    spells_df = stream.job(
        spark, stream.data_dir, settings, stream.output_dir, gap_days=30
    )
    assert collect_sorted_rows(spells_df, "listing_id", "units") == [
        ("A", 3),
        ("B", 1),
        ("B", 1),
    ]


def test_late_rows_are_written_to_side_table_exactly_once(spark, tmp_path):
    stream = StreamHarness(spark, "stream_late_sales", tmp_path)
    for units, loaded_at in enumerate(["2026-01-02 23:59", "2026-01-03", "2026-02-01"]):
        stream.deliver(
            "hourly_sales",
            [make_sale("L1", "2026-01-01 23:00", units, loaded_at=loaded_at)],
        )
        stream.run()
    late_sales_df = spark.read.parquet(f"{stream.output_dir}/late_sales")
    assert collect_sorted_rows(late_sales_df, "quantity") == [(1,), (2,)]


def test_future_dated_inventory_is_excluded_until_as_of_date(spark, tmp_path):
    stream = StreamHarness(spark, "stream_latest_inventory", tmp_path)
    stream.deliver(
        "daily_inventories", [stock("A", "2026-02-10", 5), stock("A", "2026-02-12", 3)]
    )
    assert collect_sorted_rows(stream.run(), "owned_units") == [(5,)]
    assert collect_sorted_rows(stream.run(as_of=date(2026, 2, 12)), "owned_units") == [
        (3,)
    ]


def test_reads_input_files_from_partition_directories(spark, tmp_path):
    stream = StreamHarness(spark, "stream_latest_inventory", tmp_path)
    for day, units in [(date(2026, 2, 9), 5), (date(2026, 2, 10), 3)]:
        snapshot_df = make_dataframe(
            spark, "daily_inventories", [stock("A", day, units)]
        )
        feed_dir = f"{stream.data_dir}/daily_inventories.parquet"
        snapshot_df.write.parquet(feed_dir, mode="append", partitionBy="snapshot_date")
        assert collect_sorted_rows(stream.run(), "snapshot_date", "owned_units") == [
            (day, units)
        ]


def test_stream_can_start_with_empty_input_directory(spark, tmp_path):
    stream = StreamHarness(spark, "stream_deduplicate_order_items", tmp_path)
    Path(stream.data_dir, "order_items.parquet").mkdir(parents=True)
    assert collect_sorted_rows(stream.run()) == []
    stream.deliver("order_items", [{"order_id": 1}] * 2)
    assert collect_sorted_rows(stream.run(), "order_id") == [(1,)]
