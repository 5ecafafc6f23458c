"""Inventory snapshots partitioned by day, along with quarantined rows and daily load counts.

All three tables commit a delivery under its name, and the snapshot table commits last. A retry of
an interrupted load therefore sees the snapshots unchanged, recomputes the same changes, and skips
those already committed.
"""

from __future__ import annotations

from collections.abc import Sequence, Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brandledger.functions.expressions import literal, is_in
from brandledger.operators.grouping import union_by_name
from brandledger.operators.inventory import HAS_KEY, load_counts
from brandledger.sources.deliveries import Delivery, subtract_rows
from brandledger.sources.stored_table import UNDATED, Batch, StoredTable
from brandledger.sources.tables import SOURCE_INPUT_COLUMN, get_fact_table
from brandledger.sources.workspace import run_concurrently


class DailyInventoryStore:
    """`daily_inventories`, `inventory_quarantine` and `inventory_loads` in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table = get_fact_table(spark, folder, "daily_inventories", "day")
        self.quarantine = StoredTable(
            spark, f"{folder}/inventory_quarantine", "snapshot_date"
        )
        self.counts = StoredTable(spark, f"{folder}/inventory_loads")

    def inputs_on(self, days: Set[str]) -> set[str]:
        """Return the inputs with rows stored for `days`. An empty string denotes unknown inputs."""
        return {
            name
            for df in self._stored(days)
            for name in _collect_distinct_values(df, SOURCE_INPUT_COLUMN)
        }

    def days_with(self, inputs: Set[str]) -> set[str]:
        """Return the snapshot dates that have stored rows from `inputs`."""
        predicate = f"{is_in(SOURCE_INPUT_COLUMN, sorted(inputs))} AND snapshot_date IS NOT NULL"
        filtered_dfs = (
            df.where(predicate) for df in self._stored(None if inputs else set())
        )
        return {
            day
            for df in filtered_dfs
            for day in _collect_distinct_values(df, "snapshot_date")
        }

    def add(self, delivery: Delivery, days: Sequence[str]) -> None:
        """Append a delivery whose rows cover the given `days`."""
        valid_df = delivery.rows.where(HAS_KEY)
        full_days_df = (
            union_by_name(valid_df, self.table.read(days))
            if self.table.exists()
            else valid_df
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(
                _get_invalid_rows(delivery.rows), delivery.name
            ),
            lambda: self._count(full_days_df, delivery.name, days),
        )
        self.table.append(valid_df, delivery.name)

    def replace(self, df: DataFrame, batch: Batch | None, days: Sequence[str]) -> None:
        """Overwrite the partitions for `days` with the matching rows of `df`."""
        df = df.where(
            is_in(f"coalesce(string(snapshot_date), {literal(UNDATED)})", days)
        )
        valid_df, invalid_df = df.where(HAS_KEY), _get_invalid_rows(df)
        if self.quarantine.exists() and UNDATED in days:
            # Undated rows belong to no day, so no later delivery supersedes them.
            undated_df = self.quarantine.read([UNDATED]).drop(SOURCE_INPUT_COLUMN)
            invalid_df = union_by_name(
                invalid_df, subtract_rows(undated_df, invalid_df)
            )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.replace(invalid_df, batch, days),
            lambda: self._count(valid_df, batch, days),
        )
        self.table.replace(valid_df, batch, days)

    def _count(
        self, full_days_df: DataFrame, batch: Batch | None, days: Sequence[str]
    ) -> None:
        counts_df = load_counts(full_days_df)
        if self.counts.exists():
            other_days_predicate = f"NOT {is_in('string(snapshot_date)', days)}"
            counts_df = union_by_name(
                counts_df, self.counts.read().where(other_days_predicate)
            )
        self.counts.replace(counts_df, batch)

    def _stored(self, days: Set[str] | None) -> list[DataFrame]:
        """Read the valid and quarantined rows for `days`, or for all days if None.

        Each DataFrame includes `SOURCE_INPUT_COLUMN`. Tables with no matching partition are skipped.
        """
        dfs = []
        for table in (self.table, self.quarantine):
            partitions = table.version().folders.keys()
            if partitions := partitions if days is None else partitions & days:
                df = table.read(partitions)
                dfs.append(
                    df
                    if SOURCE_INPUT_COLUMN in df.columns
                    else df.withColumn(SOURCE_INPUT_COLUMN, lit(""))
                )
        return dfs


def _get_invalid_rows(df: DataFrame) -> DataFrame:
    return df.where(f"NOT {HAS_KEY}").withColumn("outcome", lit("no_key"))


def _collect_distinct_values(df: DataFrame, column: str) -> list[str]:
    distinct_df = df.selectExpr(f"coalesce(string({column}), '')").distinct()
    return [value for (value,) in distinct_df.collect()]
