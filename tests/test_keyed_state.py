"""Tests that keyed state updates scale with batch size and compaction preserves results."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest
from brandledger.sources.keyed_state import COMPACTION_FOLDER_THRESHOLD, KeyedState
from brandledger.sources.stored_table import StoredTable
from tests.support import collect_sorted_rows, make_sale, stock

NUM_KEYS = 6400


def make_daily_rows(keys, day):
    purchase_dates = {
        n: f"2026-01-{min(n * 30 // NUM_KEYS, 30) + 1:02d} {n % 24:02d}:00"
        for n in keys
    }
    common_fields = {"channel": "Zembrio-US", "updated_at": day}
    return {
        "hourly_sales": [make_sale(f"listing {n}", day, 1) for n in keys],
        "daily_inventories": [stock(f"item {n}", day, n) for n in keys],
        "order_items": [
            {"order_id": n, "seller_listing_id": n % 50, "quantity": 1} for n in keys
        ],
        "order_headers": [
            {
                "id": n,
                "purchase_date": purchase_date,
                "status": "Shipped" if purchase_date < day else "Pending",
            }
            | common_fields
            for n, purchase_date in purchase_dates.items()
        ],
    }


def test_compaction_scales_with_batch_size_and_preserves_results(
    spark, tmp_path, rows_moved
):
    def sum_units_by_key(df):
        return df.groupBy("key").sum("units").toDF("key", "units")

    def add_batch(keys):
        expected.update(keys)
        state.add(
            spark.sql(f"SELECT explode(array({str(keys)[1:-1]})) AS key, 1L AS units")
        )

    def max_folders_per_partition():
        return max(map(len, table.version().folders.values()))

    table = StoredTable(spark, str(tmp_path), "key % 16")
    state = KeyedState(table, ["key"], sum_units_by_key)
    expected = Counter()
    rng = random.Random(0)
    add_batch(list(range(3200)))
    for _ in range(COMPACTION_FOLDER_THRESHOLD + 1):
        assert rows_moved(partial(add_batch, rng.sample(range(3200), 32)))[1] < 320
    assert collect_sorted_rows(state.read()) == sorted(expected.items())
    add_batch(list(range(3200)))
    assert max_folders_per_partition() < COMPACTION_FOLDER_THRESHOLD
    state.fold()
    assert (max_folders_per_partition(), collect_sorted_rows(table.read())) == (
        1,
        sorted(expected.items()),
    )
