"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from brandledger.definitions import load_sql_definitions
from brandledger.sources.schemas import SCHEMAS


class PowerCut(Exception):
    """Raised to simulate a job crashing at a critical point."""


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw Arrow table from rows. Dates may be ISO strings; omitted columns are null."""
    schema = to_arrow_schema(SCHEMAS[name])
    typed_rows = [
        {key: _cast_value(v, schema.field(key).type) for key, v in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def write_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write all raw tables to `data_dir` as Parquet. Unspecified tables are written empty."""
    assert rows.keys() <= SCHEMAS.keys()
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_file(data_dir: str, name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a raw table as a new Parquet file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_table(name, rows), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the schema of the named raw table."""
    return spark.createDataFrame(make_table(name, rows), SCHEMAS[name])


def make_simple_catalog(*brands: str) -> dict[str, list[dict]]:
    """Build a valid catalog with one item and one listing per brand, both named after the brand."""
    indexed_brands = list(enumerate(brands))
    offer = {"country_code": "US", "marketplace_group": "Zembrio", "account_id": "main"}
    return {
        "listings": [
            {"id": n, "listing_id": brand, "product_id": n, "listing_is_active": True}
            for n, brand in indexed_brands
        ],
        "listing_prices": [{"l_id": n, **offer} for n, _ in indexed_brands],
        "products": [
            {"id": n, "master_id": brand, "partner_id": n}
            for n, brand in indexed_brands
        ],
        "brand_hierarchy": [
            {
                "id": n,
                "catalog_brand_id": n,
                "catalog_brand": brand,
                "is_terminal_level": True,
            }
            for n, brand in indexed_brands
        ],
    }


def make_sale(
    listing: str,
    ordered_at: object,
    units: int,
    revenue: float = 0,
    **overrides: object,
) -> dict:
    """Build an `hourly_sales` row for the US."""
    amounts = {"quantity": units, "converted_revenue": revenue}
    return {
        "listing_id": listing,
        "order_date": ordered_at,
        "country_code": "US",
        **amounts,
        **overrides,
    }


def weekly_forecast(
    item: str, week: object, units: float | None, **overrides: object
) -> dict:
    """Build an open `demand_forecasts` row for an allowed marketplace."""
    marketplace = {"marketplace_id": 1, "marketplace_name": "Zembrio-US"}
    return {
        "master_id": item,
        "week_start": week,
        "base_rate": units,
        **marketplace,
        **overrides,
    }


def make_plan_row(
    partner: str, month_label: str, units: float, scenario: str = "operating"
) -> dict:
    """Build a `finance_plans` row."""
    return {
        "partner": partner,
        "month_label": month_label,
        "units": units,
        "scenario": scenario,
    }


def stock(item: str, as_of: object, units: int, **overrides: object) -> dict:
    """Build a `daily_inventories` row for owned, sellable US inventory."""
    defaults = {
        "region_code": "US",
        "subsidiary_entity": "Retail US",
        "stock_condition": "Sellable",
    }
    return {
        "master_id": item,
        "snapshot_date": as_of,
        "quantity": units,
        **defaults,
        **overrides,
    }


def read_table(data_dir: str, name: str) -> pa.Table:
    """Read a raw table with PyArrow so expected results can be computed without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement or named SQL definition against the raw tables in DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(
            load_sql_definitions().get(statement, statement)
        ).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_row_sort_key)


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that pre-sorted `actual` matches `expected`, with duplicates and float tolerance."""
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_definition(
    result: DataFrame | pa.Table, data_dir: str, name: str
) -> None:
    """Assert that the result's columns, types and rows match the SQL definition `name`."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, name)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def day(text: str) -> date:
    """Parse an ISO date string."""
    return date.fromisoformat(text)


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    if pa.types.is_date(data_type):
        return day(str(value))
    return Decimal(str(value)) if pa.types.is_decimal(data_type) else value


def _row_sort_key(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
