"""Stored table writes are atomic, partition-scoped and idempotent per batch."""

from __future__ import annotations

from pathlib import Path

import pytest

from brandledger.sources.schemas import SchemaError
from brandledger.sources.stored_table import StoredTable
from tests.support import PowerCut, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), "make_date(2026, month, 1)")


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        values_sql = ", ".join(
            f"({month or 'int(NULL)'}, {units}L)" for month, units in pairs
        )
        return spark.sql(f"VALUES {values_sql} AS rows(month, units)")

    return make_df


def add_up(both):
    return both.groupBy("month").sum("units").toDF("month", "units")


def test_replace_overwrites_only_written_or_specified_partitions(table, rows):
    table.replace(rows((1, 10), (2, 20), (3, 30), (None, 40)))
    table.replace(rows((2, 21)), periods=["2026-03-01"])
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 21), (None, 40)]
    assert collect_sorted_rows(table.read(["undated", "2026-09-01"])) == [(None, 40)]
    assert table.version().changed_periods == ["2026-02-01", "2026-03-01"]


def test_batch_writes_are_idempotent(table, rows):
    table.merge(rows((1, 10), (2, 20)), add_up, batch=1)
    january_dirs = table.version().folders["2026-01-01"]
    for _ in range(2):
        table.merge(rows((2, 5)), add_up, batch=2)
        table.append(rows((3, 30)), batch="extra")
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 25), (3, 30)]
    assert table.version().folders["2026-01-01"] == january_dirs


def test_accepts_out_of_order_batches_and_collapses_consecutive_batch_ids(table, rows):
    for batch_id in (0, 2):
        table.append(rows((1, batch_id)), batch_id)
    assert [table.holds(batch_id) for batch_id in range(-1, 4)] == [
        False,
        True,
        False,
        True,
        False,
    ]
    for batch_id in (1, 0, 2):
        table.append(rows((1, batch_id)), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 0), (1, 1), (1, 2)]
    assert (table.version().next_batch, table.version().batches) == (3, [])


def test_compaction_preserves_rows_and_committed_batch_ids(spark, table, rows):
    for batch_id in range(3):
        table.append(rows((1, batch_id)), batch_id)
    StoredTable(spark, table.folder).compact()
    assert collect_sorted_rows(table.read()) == [(1, 0), (1, 1), (1, 2)]
    assert len(table.version().folders["2026-01-01"]) == 1
    assert table.holds(2)


def test_reader_snapshot_is_isolated_from_failed_and_later_writes(
    table, rows, cut_power
):
    table.replace(rows((1, 10)))
    snapshot_df = table.read()
    cut_power(after_commit=False)
    with pytest.raises(PowerCut):
        table.replace(rows((1, 11)), batch=2)
    assert collect_sorted_rows(table.read()) == [(1, 10)]
    table.replace(rows((1, 12)), batch=2)
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, 10)],
        [(1, 12)],
    )
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]


def test_concurrent_write_is_detected_and_not_overwritten(spark, table, rows):
    def merge_with_concurrent_write(both):
        StoredTable(spark, table.folder, table.partition_by).append(rows((1, 100)))
        return add_up(both)

    table.replace(rows((1, 10)))
    with pytest.raises(RuntimeError, match="another writer"):
        table.merge(rows((1, 1)), merge_with_concurrent_write)
    assert collect_sorted_rows(table.read()) == [(1, 10), (1, 100)]


def test_rejects_partitioning_change(spark, table, rows):
    table.replace(rows((1, 10)))
    with pytest.raises(ValueError, match="already partitioned"):
        StoredTable(spark, table.folder).merge(rows((1, 1)), add_up)


def test_read_distinguishes_missing_table_from_empty_table(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, 10)).where("units < 0"))
    assert (table.read().columns, collect_sorted_rows(table.read())) == (
        ["month", "units"],
        [],
    )


def test_allows_schema_evolution_but_rejects_incompatible_types(table, rows):
    table.append(rows((1, 10)).selectExpr("*", "7 AS size", "'a' AS note"))
    table.append(rows((1, 20)))
    table.replace(
        rows((2, 30)).selectExpr("*", "5000000000 AS size", "true AS `Is.New`")
    )
    table.append(
        rows((3, 40)).selectExpr("month", "tinyint(1) AS size", "NULL AS note")
    )
    with pytest.raises(SchemaError, match="note is int, not string"):
        table.append(rows((1, 50)).selectExpr("*", "1 AS note"))
    assert table.read().columns == ["month", "units", "size", "note", "Is.New"]
    assert collect_sorted_rows(table.read()) == [
        (1, 10, 7, "a", None),
        (1, 20, None, None, None),
        (2, 30, 5_000_000_000, None, True),
        (3, None, 1, None, None),
    ]
