"""Readers and schema validation for raw tables.

In a data directory, a table is either a Parquet file or directory named `<table>.parquet`, or a
stored table named `<table>` written by a load, an import or a daily close.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from brandledger.functions.dates import truncate_to_day, truncate_to_period
from brandledger.operators.timespans import DAY_SUFFIX
from brandledger.sources.parquet import read_parquet
from brandledger.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, check, widen_types
from brandledger.sources.stored_table import StoredTable

# Tables needed to join a sale to its item, brand and brand managers.
ITEM_SALES = ("hourly_sales", "listings", "products")
BRAND_CATALOG = ("listings", "listing_prices", "products", "brand_hierarchy")
BRAND_SALES = ("hourly_sales", *BRAND_CATALOG)
MANAGED_CATALOG = (*BRAND_CATALOG, "brand_assignments")
# Tables needed to join an order to its lines' vendors and brand owners.
ORDERS = ("order_headers", "order_items")
ORDER_STATES = ("order_headers.updated_at", "order_items")
SELLER_CATALOG = ("seller_listings", "listings", "products")
# Tables needed to join an item to its brand.
ITEM_BRANDS = ("products", "brand_hierarchy")
# The forecast table, including each version's effective dates.
FORECAST_VERSIONS = "demand_forecasts.effective_start_date"
# The event-time column of each fact table.
TIMESTAMP_COLUMNS = {
    "hourly_sales": "order_date",
    "order_headers": "purchase_date",
    "order_items": "created_at",
}
# The preferred date column for partitioning and sorting each large table.
DAY_COLUMNS = {
    table: ts_col + DAY_SUFFIX for table, ts_col in TIMESTAMP_COLUMNS.items()
} | {
    "demand_forecasts": "week_start",
    "daily_inventories": "snapshot_date",
}
# Lineage column recording a stored row's source file, partition or delivery.
SOURCE_INPUT_COLUMN = "source_input"


class Tables:
    """Raw tables by name, all validated and widened to their declared types before use.

    Batch jobs accept this in place of a data directory, so they can read from a catalog or any
    other format: `Tables(listings=spark.table("shop.listings"), ...)`.
    """

    def __init__(self, **dfs: DataFrame) -> None:
        _validate_schemas(dfs)
        vars(self).update(
            {name: widen_types(df, SCHEMAS[name]) for name, df in dfs.items()}
        )

    def __getattr__(self, name: str) -> DataFrame:
        raise AttributeError(
            f"table {name} is not among those opened: {', '.join(vars(self))}"
        )


# With multiple data directories, each table is read from the first one that contains it.
type Folders = str | Sequence[str]
type Source = Folders | Tables


def open_tables(spark: SparkSession, source: Source, *names: str) -> Tables:
    """Open the named tables, or raise a `SchemaError` listing all schema mismatches.

    A qualified name such as `hourly_sales.loaded_at` makes that optional column required.
    """
    table_names = list(dict.fromkeys(name.partition(".")[0] for name in names))
    if isinstance(source, Tables):
        dfs = [getattr(source, table) for table in table_names]
    else:
        dfs = [_read_table(spark, source, table) for table in table_names]
    _validate_schemas(dfs_by_name := dict(zip(table_names, dfs)), names)
    return Tables(**dfs_by_name)


def locate_table(
    spark: SparkSession, folders: Folders, table: str, unless: StoredTable | None = None
) -> StoredTable | str:
    """Resolve `table` to a stored table or a Parquet path, excluding the stored table `unless`."""
    for folder in [folders] if isinstance(folders, str) else folders:
        stored_table = StoredTable(spark, f"{folder}/{table}")
        path = f"{folder}/{table}.parquet"
        if stored_table.exists() and not (unless and stored_table.is_same(unless)):
            return stored_table
        if stored_table.sees(path):
            break
    return path


def get_fact_table(
    spark: SparkSession, folder: str, table: str, period: str
) -> StoredTable:
    """Return the stored table `open_tables` reads. Large ones are partitioned and sorted by date."""
    date_col = DAY_COLUMNS.get(table)
    return StoredTable(
        spark,
        f"{folder}/{table}",
        date_col and truncate_to_period(date_col, period),
        sort_by=date_col,
    )


def with_utc_day(rows: DataFrame, table: str) -> DataFrame:
    """Add the UTC date column used for data skipping, if the fact table needs one."""
    if table not in TIMESTAMP_COLUMNS:
        return rows
    return rows.withColumn(
        DAY_COLUMNS[table], expr(truncate_to_day(TIMESTAMP_COLUMNS[table]))
    )


def _read_table(spark: SparkSession, folders: Folders, table: str) -> DataFrame:
    location = locate_table(spark, folders, table)
    return (
        read_parquet(spark, location)
        if isinstance(location, str)
        else location.read().drop(SOURCE_INPUT_COLUMN)
    )


def _validate_schemas(
    dfs: Mapping[str, DataFrame], requested: Collection[str] = ()
) -> None:
    def get_required_fields(table: str) -> list[StructField]:
        skipped_cols = [
            c
            for c in OPTIONAL_COLUMNS.get(table, ())
            if f"{table}.{c}" not in requested
        ]
        return [field for field in SCHEMAS[table] if field.name not in skipped_cols]

    check({table: (df.schema, get_required_fields(table)) for table, df in dfs.items()})
