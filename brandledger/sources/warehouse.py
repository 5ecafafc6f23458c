"""Denormalise warehouse tables into the flat tables that jobs read, as views or imported copies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from brandledger.functions.expressions import literal, named
from brandledger.operators.grouping import union_by_name
from brandledger.sources.lookups import LOOKUPS, combine_scenarios, resolve_lookups
from brandledger.sources.parquet import read_parquet
from brandledger.sources.schemas import (
    SCHEMAS,
    STRING,
    LONG,
    check,
    columns,
    widen_types,
)
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import DAY_COLUMNS, Tables, get_fact_table, with_utc_day
from brandledger.sources.workspace import run_concurrently

# Flat table and column names mapped to their warehouse names, where they differ.
TABLE_NAMES = {
    "hourly_sales": "sales",
    "demand_forecasts": "forecasts",
    "daily_inventories": "inventory",
}
COLUMN_NAMES = {
    "product_name": "name",
    "month_label": "month",
    "snapshot_date": "date",
    "region_code": "region",
    "is_virtual": "virtual",
}
PLAN_TABLES = {"operating": "plan_operating", "estimate": "plan_estimate"}
# Columns that the warehouse doesn't record.
ABSENT_COLUMNS = (
    "loaded_at",
    "parent_id",
    "updated_at",
    "effective_start_date",
    "scenario",
)
FLAT_TABLES = tuple(name for name in SCHEMAS if name != "inventory_history")


def get_lookup_columns(table: str) -> list[str]:
    """Return the columns of a flat table that come from warehouse lookup tables."""
    lookup_cols = {name for lookup in LOOKUPS.get(table, ()) for name in lookup.columns}
    return [name for name in SCHEMAS[table].names if name in lookup_cols]


def _build_warehouse_schemas() -> dict[str, StructType]:
    schemas = {}
    for table in FLAT_TABLES:
        lookups = LOOKUPS.get(table, ())
        types = {
            field.name: field.dataType
            for field in SCHEMAS[table]
            if field.name not in ABSENT_COLUMNS
        }
        types |= {lookup.key: LONG for lookup in lookups}
        for lookup in lookups:
            schema = {
                name: types.pop(flat_name, STRING)
                for flat_name, name in lookup.columns.items()
            }
            schemas[lookup.table] = columns(id=LONG, **schema)
        is_plan = table == "finance_plans"
        warehouse_names = (
            PLAN_TABLES.values() if is_plan else [TABLE_NAMES.get(table, table)]
        )
        schema = columns(
            **{COLUMN_NAMES.get(name, name): dtype for name, dtype in types.items()}
        )
        schemas |= dict.fromkeys(warehouse_names, schema)
    return schemas


WAREHOUSE_SCHEMAS = _build_warehouse_schemas()


def open_warehouse(
    spark: SparkSession,
    names: Mapping[str, str],
    pattern: str = "{}",
    roles: Iterable[str] = tuple(WAREHOUSE_SCHEMAS),
) -> dict[str, DataFrame]:
    """Read each role's table from its entry in `names`, falling back to `pattern.format(role)`."""
    return {
        role: read_table_or_path(spark, names.get(role, pattern.format(role)))
        for role in roles
    }


def read_table_or_path(spark: SparkSession, name: str) -> DataFrame:
    """Read `name` as a Parquet path if it contains a slash, or else as a refreshed catalog table."""
    if "/" in name:
        return read_parquet(spark, name)
    # The cached file listing may be stale if another session has modified the table.
    spark.catalog.refreshTable(name)
    return spark.table(name)


def build_flat_tables(warehouse: Mapping[str, DataFrame]) -> Tables:
    """Build the flat tables as denormalised views of the given warehouse tables.

    All schemas are validated first, and extra columns are dropped. Lookup joins preserve row
    counts: an unmatched ID or a missing lookup table yields a null name, and a duplicate ID
    resolves to its maximum name.
    """
    check(
        {role: (df.schema, WAREHOUSE_SCHEMAS[role]) for role, df in warehouse.items()}
    )
    dfs = {role: _select_declared_columns(role, df) for role, df in warehouse.items()}
    if plan_dfs := {
        name: dfs[role] for name, role in PLAN_TABLES.items() if role in dfs
    }:
        dfs["finance_plans"] = combine_scenarios(**plan_dfs)
    flat_names = {name: flat_name for flat_name, name in COLUMN_NAMES.items()}
    prepared_dfs = {}
    for table in FLAT_TABLES:
        if (df := dfs.get(TABLE_NAMES.get(table, table))) is not None:
            for lookup in LOOKUPS.get(table, ()):
                if lookup.table in dfs:
                    prepared_dfs[lookup.table] = _deduplicate_by_id(dfs[lookup.table])
                else:
                    df = df.withColumns(dict.fromkeys(lookup.columns, lit(None)))
            prepared_dfs[table] = df.withColumnsRenamed(flat_names)
    return resolve_lookups(prepared_dfs)


def import_warehouse(
    spark: SparkSession, warehouse: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write the flat tables to `output_dir` as input for any job, and return a row count report.

    All schemas are validated before any write, and a rerun overwrites the tables. The report
    counts the stored rows per table and per value of each lookup column.
    """
    tables = build_flat_tables({role: warehouse[role] for role in WAREHOUSE_SCHEMAS})

    def import_table(table: str) -> DataFrame:
        df = getattr(tables, table)
        target = get_fact_table(spark, output_dir, table, "month")
        projected_df = df.select(
            [name for name in SCHEMAS[table].names if name in df.columns]
        )
        target.replace(
            with_utc_day(projected_df, table), periods=target.version().folders
        )
        return _build_import_report(table, target)

    return union_by_name(
        *run_concurrently(
            spark, *(partial(import_table, table) for table in FLAT_TABLES)
        )
    )


def _select_declared_columns(role: str, df: DataFrame) -> DataFrame:
    """Select and widen the declared columns, keeping any fact table date column for data skipping."""
    schema = WAREHOUSE_SCHEMAS[role]
    date_cols = (
        col
        for table, col in DAY_COLUMNS.items()
        if TABLE_NAMES.get(table, table) == role
    )
    selected_cols = dict.fromkeys(
        [*schema.names, *(col for col in date_cols if col in df.columns)]
    )
    return widen_types(df, schema).select(*selected_cols)


def _deduplicate_by_id(lookup_df: DataFrame) -> DataFrame:
    return lookup_df.groupBy("id").agg(
        *(F.max(name).alias(name) for name in lookup_df.columns[1:])
    )


def _build_import_report(table: str, stored_table: StoredTable) -> DataFrame:
    df = stored_table.read()
    count_exprs = named(row_count="count(*)")
    count_dfs = [
        df.agg(*named(column_name="string(NULL)", value="string(NULL)"), *count_exprs)
    ]
    if lookup_cols := get_lookup_columns(table):
        unpivoted_df = df.unpivot([], lookup_cols, "column_name", "value")
        count_dfs.append(unpivoted_df.groupBy(unpivoted_df.columns).agg(*count_exprs))
    return union_by_name(*count_dfs).select(*named(table_name=literal(table)), "*")
