"""Streams that read from a stored table process each committed row exactly once."""

from __future__ import annotations

from functools import partial

import pytest

from brandledger import cli
from brandledger.sources.stored_table import StoredTable
from brandledger.streaming.sales import stream_sell_through
from tests.support import (
    add_file,
    make_dataframe,
    collect_sorted_rows,
    make_sale,
    make_simple_catalog,
    write_tables,
)


class StoredStreamHarness:
    """Test harness that runs the sell-through stream on a stored sales table and a catalog."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.store = str(base_dir / "store")
        self.output = str(base_dir / "output")
        self.catalog = write_tables(base_dir / "catalog", **make_simple_catalog("Acme"))
        self.sales = StoredTable(
            spark, f"{self.store}/hourly_sales", "date(order_date)"
        )

    def sold(self, *quantities):
        return make_dataframe(
            self.spark,
            "hourly_sales",
            [make_sale("Acme", "2026-02-03", n) for n in quantities],
        )

    def units(self, source_dir=None):
        input_dirs = [source_dir or self.store, self.catalog]
        report_df = stream_sell_through(self.spark, input_dirs, output_dir=self.output)
        return sum(
            units for (units,) in collect_sorted_rows(report_df, "quantity_sold")
        )


@pytest.fixture
def shop(spark, tmp_path):
    return StoredStreamHarness(spark, tmp_path)


def test_reads_only_rows_committed_since_last_run(shop, stop_after, rows_moved):
    shop.sales.append(shop.sold())
    assert shop.units() == 0
    shop.sales.append(shop.sold(7, *[0] * 5000))
    assert [shop.units(), shop.units()] == [7, 7]
    stop_after(0, partial(shop.sales.append, shop.sold(1000)))
    shop.sales.append(shop.sold(1))
    shop.sales.compact()
    stop_after(0, shop.units)
    assert rows_moved(shop.units)[0] < 100
    assert shop.units() == 8


def test_stream_starts_from_current_snapshot_and_rejects_later_overwrite(shop):
    shop.sales.append(shop.sold(100))
    shop.sales.replace(shop.sold(7))
    assert shop.units() == 7
    shop.sales.replace(shop.sold(5))
    with pytest.raises(ValueError, match="commit 3 replaced rows"):
        shop.units()


def test_raises_when_retention_deletes_unread_rows(shop, monkeypatch):
    shop.sales.append(shop.sold(7))
    shop.units()
    shop.sales.append(shop.sold(1))
    shop.sales.compact()
    deleted_dirs = shop.sales.unused_folders()
    original_sees = StoredTable.sees
    monkeypatch.setattr(
        StoredTable,
        "sees",
        lambda table, path: path not in deleted_dirs and original_sees(table, path),
    )
    with pytest.raises(FileNotFoundError, match="removed before the stream read it"):
        shop.units()


@pytest.mark.parametrize(
    ("first", "then", "complaint"),
    [
        ("feed", "store", "is fed from files"),
        ("store", "feed", "is fed from a stored table"),
        ("store", "copy", "has followed .*/store/hourly_sales"),
    ],
)
def test_rejects_source_change_even_with_identical_rows(
    shop, tmp_path, first, then, complaint
):
    add_file(
        str(tmp_path / "feed"), "hourly_sales", [make_sale("Acme", "2026-02-03", 7)]
    )
    for name in ("store", "copy"):
        StoredTable(shop.spark, str(tmp_path / name / "hourly_sales")).append(
            shop.sold(7)
        )
    assert shop.units(str(tmp_path / first)) == 7
    with pytest.raises(ValueError, match=complaint):
        shop.units(str(tmp_path / then))


def test_cli_chains_load_and_streaming_jobs(shop, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: shop.spark)
    feed_dir = str(tmp_path / "feed")
    input_args = ["--input", shop.store, "--input", shop.catalog]
    for order_date in ("2026-01-03", "2026-02-03"):
        add_file(feed_dir, "hourly_sales", [make_sale("Acme", order_date, 7)])
        cli.main(
            ["run", "load_hourly_sales", "--input", feed_dir, "--output", shop.store]
        )
        cli.main(["run", "stream_sell_through", *input_args, "--output", shop.output])
    assert shop.units() == 14
