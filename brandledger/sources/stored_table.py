"""Parquet tables with atomic commits.

Spark's overwrite mode deletes existing data first and can't record which batch it wrote, so a
failure mid-write can lose or duplicate rows. Here each write goes to a new directory under `data/`
and becomes visible when a small JSON commit file appears under `commits/`. That file lists the
table's current data directories and committed batches. Files are never overwritten or deleted. A
table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brandledger.sources.schemas import check, merge_schemas, widen_types
from brandledger.sources.workspace import materialize

PERIOD_COLUMN = "stored_period"
UNDATED = "undated"
# Extracts a row's partition value from its source file path.
FILE_PERIOD_EXPR = (
    f"coalesce(nullif(regexp_extract(_metadata.file_path, '/{PERIOD_COLUMN}=([^/]*)/[^/]*$'), ''),"
    f" '{UNDATED}')"
)

type Batch = int | str


@dataclass(frozen=True)
class TableVersion:
    """Snapshot of a table's metadata after a commit. Version 0 is a table with no commits."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    # Data directories by partition value: an ISO date, a bucket number or `UNDATED`.
    folders: dict[str, list[str]] = field(default_factory=dict)
    changed_periods: list[str] = field(default_factory=list)
    # Batches in [0, next_batch) are committed but not listed, keeping a stream's metadata bounded.
    next_batch: int = 0
    batches: list[Batch] = field(default_factory=list)
    # Whether the commit only rewrote existing rows into new directories.
    is_compaction: bool = False

    @property
    def paths(self) -> set[str]:
        """The data directories of all partitions."""
        return {path for paths in self.folders.values() for path in paths}

    def holds(self, batch: Batch | None) -> bool:
        """Return whether this version includes the batch."""
        return batch in self.batches or (
            isinstance(batch, int) and 0 <= batch < self.next_batch
        )


class StoredTable:
    """A versioned Parquet table in `folder`, on any file system that Spark supports.

    `partition_by` is an expression with bounded cardinality, such as a date's month or a key's
    bucket. Its values, called periods, identify the partitions that are read and overwritten as a
    unit. Within a partition, files are sorted by the `sort_by` column. Writes with a `batch` ID are
    idempotent: an already committed batch is skipped. Schema evolution is supported: the table has
    the union of all written columns, and missing values are read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def version(self, number: int | None = None) -> TableVersion:
        """Load the given table version, defaulting to the latest."""
        number = self._latest_number() if number is None else number
        if not number:
            return TableVersion()
        input_stream = self._files.open(self._commit_file(number))
        try:
            return TableVersion(**json.loads(input_stream.readAllBytes()))
        finally:
            input_stream.close()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._files.exists(self._commit_file(1))

    def sees(self, path: str) -> bool:
        """Return whether a path exists on the table's file system."""
        return self._files.exists(self._path(path))

    def is_same(self, other: StoredTable) -> bool:
        """Return whether both tables resolve to the same fully qualified path."""
        self_path, other_path = (
            t._files.makeQualified(t._path(t.folder)) for t in (self, other)
        )
        return self_path.equals(other_path)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has been committed."""
        return batch is not None and self.version().holds(batch)

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to the partitions in `periods`."""
        version = self.version()
        selected = version.folders if periods is None else sorted(set(periods))
        return self.read_folders(
            version, [f for p in selected for f in version.folders.get(p, [])]
        )

    def read_folders(self, version: TableVersion, folders: Iterable[str]) -> DataFrame:
        """Read the given data directories using the schema of `version`."""
        if not version.number:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        paths = [f"{self.folder}/{folder}" for folder in folders]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values that `df` would be written to."""
        if self.partition_by is None:
            return [UNDATED]
        return [
            period for (period,) in df.selectExpr(self._period).distinct().collect()
        ]

    def append(
        self, df: DataFrame, batch: Batch | None = None, *, is_balanced: bool = False
    ) -> None:
        """Append rows to the table.

        Set `is_balanced` to skip the shuffle when the rows span few table partitions and are
        already evenly distributed across tasks, for example after an aggregation.
        """
        base = self.version()
        if not base.holds(batch):
            schema = self._schema_with(base, df)
            written = self._write(base, widen_types(df, schema), is_balanced)
            updated = {
                period: base.folders.get(period, []) + new
                for period, new in written.items()
            }
            self._commit(base, schema, updated, batch)

    def replace(
        self, df: DataFrame, batch: Batch | None = None, periods: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in `df` and clear any others listed in `periods`."""
        base = self.version()
        if not base.holds(batch):
            self._replace(base, df, batch, periods)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Merge `updates_df`, which must already be at the table's grain, into the table.

        `combine` reduces the union of existing and new rows back to that grain. It receives only
        the affected partitions; all others are left unchanged.
        """
        base = self.version()
        if not base.number:
            self._replace(base, updates_df, batch, periods=())
        elif not base.holds(batch):
            if self.partition_by is not None:
                updates_df = materialize(updates_df)
            periods = self.periods_of(updates_df)
            self._replace(
                base,
                combine(self.read(periods).unionByName(updates_df)),
                batch,
                periods,
            )

    def compact(self) -> None:
        """Compact partitions that appends have fragmented across multiple directories."""
        base = self.version()
        if fragmented := [
            period for period, paths in base.folders.items() if len(paths) > 1
        ]:
            writer = StoredTable(
                self.spark, self.folder, base.partition_by, self.sort_by
            )
            writer._replace(
                base, self.read(fragmented), None, fragmented, is_compaction=True
            )

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest version, for retention cleanup.

        They are safe to delete once no running job reads or writes the table and all downstream
        streams have caught up.
        """
        used = {path.split("/")[1] for path in self.version().paths}
        return [
            f"{self.folder}/data/{name}"
            for name in self._list("data")
            if name not in used
        ]

    @property
    def _period(self) -> str:
        return f"coalesce(CAST({self.partition_by} AS string), '{UNDATED}') AS {PERIOD_COLUMN}"

    def _replace(
        self,
        base: TableVersion,
        df: DataFrame,
        batch: Batch | None,
        periods: Iterable[str],
        is_compaction: bool = False,
    ) -> None:
        cleared_partitions = {period: [] for period in periods}
        schema = df.schema if self.partition_by is None else self._schema_with(base, df)
        updated = cleared_partitions | self._write(base, widen_types(df, schema))
        self._commit(base, schema, updated, batch, is_compaction)

    def _schema_with(self, base: TableVersion, df: DataFrame) -> StructType:
        """Merge the table schema with the schema of `df`, raising on incompatible types."""
        incoming = df.schema.toNullable()
        schema = (
            merge_schemas(StructType.fromJson(base.schema), incoming)
            if base.number
            else incoming
        )
        check({self.folder: (merge_schemas(incoming, schema), schema)})
        return schema

    def _write(
        self, base: TableVersion, df: DataFrame, is_balanced: bool = False
    ) -> dict[str, list[str]]:
        if base.folders and base.partition_by != self.partition_by:
            raise ValueError(
                f"{self.folder} is already partitioned by {base.partition_by}"
            )
        data_dir = f"data/{uuid.uuid4().hex}"
        if self.partition_by is None:
            df.write.parquet(f"{self.folder}/{data_dir}")
            return {UNDATED: [data_dir]}
        # Rebalance to avoid small files and to split large partitions across tasks.
        sort_cols = [PERIOD_COLUMN, self.sort_by] if self.sort_by else [PERIOD_COLUMN]
        with_period_df = df.selectExpr("*", self._period)
        balanced_df = (
            with_period_df
            if is_balanced
            else with_period_df.hint("rebalance", *sort_cols)
        )
        writer = balanced_df.sortWithinPartitions(sort_cols).write.partitionBy(
            PERIOD_COLUMN
        )
        writer.parquet(f"{self.folder}/{data_dir}")
        prefix = f"{PERIOD_COLUMN}="
        partition_dirs = [
            name for name in self._list(data_dir) if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): [f"{data_dir}/{name}"] for name in partition_dirs
        }

    def _commit(
        self,
        base: TableVersion,
        schema: StructType,
        updated: dict[str, list[str]],
        batch: Batch | None,
        is_compaction: bool = False,
    ) -> None:
        batch_ids = [
            batch_id for batch_id in (*base.batches, batch) if batch_id is not None
        ]
        next_batch = base.next_batch
        while next_batch in batch_ids:
            batch_ids.remove(next_batch)
            next_batch += 1
        version = TableVersion(
            number=base.number + 1,
            schema=schema.jsonValue(),
            partition_by=self.partition_by,
            folders={
                period: paths
                for period, paths in (base.folders | updated).items()
                if paths
            },
            changed_periods=sorted(updated),
            next_batch=next_batch,
            batches=batch_ids,
            is_compaction=is_compaction,
        )
        temp_path = self._path(f"{self.folder}/commits/{uuid.uuid4().hex}.draft")
        commit_path = self._commit_file(version.number)
        output_stream = self._files.create(temp_path, False)
        try:
            output_stream.write(json.dumps(asdict(version)).encode())
        finally:
            output_stream.close()
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise RuntimeError(f"another writer has changed {self.folder}")

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, relying on contiguous commit numbers."""
        number, step = 0, 1
        while step:
            found = self._files.exists(self._commit_file(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        return number

    def _commit_file(self, number: int) -> JavaObject:
        return self._path(f"{self.folder}/commits/{number:010d}.json")

    def _list(self, subdir: str) -> list[str]:
        path = self._path(f"{self.folder}/{subdir}")
        entries = self._files.listStatus(path) if self._files.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)
