"""Tests for exactly-once sales ingestion across deliveries, rewrites, replays and interruptions."""

from __future__ import annotations

import os
import random
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brandledger import Settings
from brandledger.plans import closing, loads
from brandledger.plans.brand_history import refresh_daily_brand_sales
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import BRAND_CATALOG, Tables, open_tables
from tests.support import (
    add_file,
    make_dataframe,
    make_table,
    collect_sorted_rows,
    run_sql,
    make_sale,
    make_simple_catalog,
    write_tables,
)


@pytest.fixture
def folders(tmp_path):
    """Return the feed, catalog and output directory paths."""
    catalog_dir = write_tables(tmp_path / "catalog", **make_simple_catalog("Acme"))
    return str(tmp_path / "feed"), catalog_dir, str(tmp_path / "output")


def write_feed_file(feed_dir, filename, table):
    sales_dir = Path(feed_dir, "hourly_sales.parquet")
    sales_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, sales_dir / filename)


def make_random_sales(rng):
    """Generate low-cardinality sales to produce duplicate rows, zero sums and all-null groups."""
    return [
        make_sale(
            rng.choice(["Acme", "Bolt", "unknown"]),
            rng.choice(["2026-01-31 23:00", "2026-02-03", "2026-02-03", None]),
            rng.choice([1, -1, None]),
            rng.choice([2.5, None]),
            loaded_at=rng.choice([None, "2026-01-15", "2026-02-15", "2026-03-01"]),
        )
        for _ in range(rng.choice([0, 2, 5, 9]))
    ]


def run_full_recompute(data_dir, as_of):
    month_starts = [date(2026, as_of.month - offset, 1) for offset in (1, 0)]
    return run_sql(
        data_dir,
        """SELECT order_date::DATE, catalog_brand, sum(converted_revenue), sum(quantity)::BIGINT,
            max(1 + ifnull((loaded_at >= '{}')::INT + (loaded_at >= '{}')::INT, 0))
        FROM hourly_sales LEFT JOIN listings USING (listing_id)
        LEFT JOIN listing_prices ON l_id = listings.id
        LEFT JOIN brand_hierarchy ON catalog_brand_id = product_id
        WHERE order_date IS NOT NULL GROUP BY ALL""".format(
            *month_starts
        ),
    )


def test_dataframe_input_requires_explicit_incremental_or_full_copy_mode(
    spark, folders, stop_after
):
    _, catalog_dir, output_dir = folders

    def refresh(order_date, **options):
        sales_df = make_dataframe(
            spark, "hourly_sales", [make_sale("Acme", order_date, 7)]
        ).drop("loaded_at")
        tables = Tables(
            **vars(open_tables(spark, catalog_dir, *BRAND_CATALOG)),
            hourly_sales=sales_df,
        )
        daily_df = refresh_daily_brand_sales(
            spark, tables, output_dir=output_dir, **options
        )
        return [
            (sale_date.day, units)
            for sale_date, units in collect_sorted_rows(
                daily_df, "order_date", "quantity_sold"
            )
        ]

    with pytest.raises(ValueError, match="either delivery or full_copy"):
        refresh("2026-02-03")
    assert refresh("2026-02-03", delivery="Tuesday") == [(3, 7)]
    stop_after(1, partial(refresh, "2026-02-04", full_copy=True))
    assert refresh("2026-02-05", delivery="Thursday") == [(3, 7), (5, 7)]
    assert refresh("2026-02-06", full_copy=True) == [(6, 7)]


def test_rows_from_removed_files_are_retained_unless_feed_is_full_copy(spark, folders):
    feed_dir, catalog_dir, output_dir = folders

    def refresh(source_dir, **options):
        daily_df = refresh_daily_brand_sales(
            spark, [source_dir, catalog_dir], output_dir=output_dir, **options
        )
        return collect_sorted_rows(daily_df, "quantity_sold")

    for source_dir, units in ((feed_dir, 7), (f"{feed_dir}-later", 1)):
        add_file(source_dir, "hourly_sales", [make_sale("Acme", "2026-02-03", units)])
    assert (refresh(feed_dir), refresh(f"{feed_dir}-later")) == ([(7,)], [(8,)])
    assert refresh(f"{feed_dir}-later", full_copy=True) == [(1,)]


def test_close_reads_only_new_commits_from_stored_source(spark, folders, rows_moved):
    feed_dir, catalog_dir, output_dir = folders
    store_dir = f"{output_dir}-store"

    def load_sales(*rows):
        add_file(feed_dir, "hourly_sales", rows)
        loads.load_hourly_sales(spark, feed_dir, output_dir=store_dir)

    def run_close(day):
        settings = Settings(as_of=date(2026, 2, day))
        published_df = closing.close_day(
            spark, [output_dir, store_dir, catalog_dir], settings, output_dir
        )
        return collect_sorted_rows(published_df, "units")

    load_sales(
        make_sale("Acme", "2026-02-03", 7), *[make_sale("Acme", "2025-02-03", 1)] * 5000
    )
    assert [run_close(day) for day in (9, 10, 11)] == [[(7,)]] * 3
    load_sales(make_sale("Acme", "2026-02-03", 7))
    assert rows_moved(partial(run_close, 12))[0] < 500
    assert run_close(12) == [(14,)]
    load_sales(make_sale("Acme", "2026-02-03", 7))
    StoredTable(spark, f"{store_dir}/hourly_sales").compact()
    assert run_close(13) == [(21,)]
    with pytest.raises(ValueError, match="is fed from a stored table"):
        closing.close_day(
            spark,
            [feed_dir, catalog_dir],
            Settings(as_of=date(2026, 2, 14)),
            output_dir,
        )


def test_replace_months_rebuilds_month_from_all_feed_files(spark, folders):
    feed_dir, _, output_dir = folders
    load_sales = partial(
        loads.load_hourly_sales, spark, feed_dir, output_dir=output_dir
    )
    for units in (100, 5):
        add_file(feed_dir, "hourly_sales", [make_sale("Acme", "2026-01-05", units)])
    load_sales()
    os.utime(f"{feed_dir}/hourly_sales.parquet/1.parquet")
    assert collect_sorted_rows(
        load_sales(replace_months=[date(2026, 1, 1)]), "units"
    ) == [(105,)]
    write_feed_file(
        feed_dir,
        "1.parquet",
        make_table("hourly_sales", [make_sale("Acme", "2026-01-05", 6)]),
    )
    assert collect_sorted_rows(
        load_sales(replace_months=[date(2026, 1, 1)]), "units"
    ) == [(106,)]


def test_appended_rows_are_not_deduplicated_across_files(spark, folders):
    feed_dir, _, output_dir = folders
    row = make_sale("Acme", "2026-01-05", 1)
    for filename, num_copies in [("a", 3), ("b", 1), ("b", 2)]:
        write_feed_file(
            feed_dir, filename, make_table("hourly_sales", [row] * num_copies)
        )
        summary_df = loads.load_hourly_sales(spark, feed_dir, output_dir=output_dir)
    assert collect_sorted_rows(summary_df, "row_count") == [(5,)]


def test_load_preserves_all_columns_when_file_schemas_differ(spark, folders):
    feed_dir, _, output_dir = folders
    sales_table = make_table(
        "hourly_sales", [make_sale("Acme", "2026-01-05", 1, loaded_at="2026-01-06")]
    )
    write_feed_file(feed_dir, "a", sales_table)
    loads.load_hourly_sales(spark, feed_dir, output_dir=output_dir)
    without_loaded_at = sales_table.drop_columns("loaded_at")
    write_feed_file(
        feed_dir,
        "b",
        without_loaded_at.set_column(4, "quantity", pa.array([2], pa.int32())),
    )
    write_feed_file(
        feed_dir, "c", without_loaded_at.append_column("note", pa.array(["gift"]))
    )
    write_feed_file(feed_dir, "d", without_loaded_at)
    loads.load_hourly_sales(spark, feed_dir, output_dir=output_dir)
    stored_df = open_tables(spark, output_dir, "hourly_sales.loaded_at").hourly_sales
    assert collect_sorted_rows(
        stored_df.selectExpr("quantity", "day(loaded_at)", "note")
    ) == [
        (1, 6, None),
        (1, None, "gift"),
        (1, None, None),
        (2, None, None),
    ]
