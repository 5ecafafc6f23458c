"""Incremental, exactly-once ingestion of a source, one delivery at a time.

A source consists of inputs: the files of a feed, the partitions of a stored table, or DataFrames
labelled by the caller. Progress is tracked per input rather than by row timestamps, which may be
late, null or wrong. Each consumer keeps a manifest of the files and folders it has ingested and
skips them on later runs. A delivery is recorded in the manifest before any of its rows are written,
so an interrupted job replays the same delivery.

A file removed from a feed is treated as archived, and its rows still count. A stored table retains
its own history, so a partition removed from it is treated as withdrawn.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence, Set
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from brandledger.functions.expressions import literal, named, is_in
from brandledger.operators.grouping import union_by_name
from brandledger.sources.parquet import read_files
from brandledger.sources.stored_table import FILE_PERIOD_EXPR, Batch, StoredTable
from brandledger.sources.tables import (
    SOURCE_INPUT_COLUMN,
    Folders,
    Source,
    Tables,
    locate_table,
    open_tables,
)

FILES = "files"
STORED = "a stored table"
FRAMES = "DataFrames"
NEW = "new"
RESENT = "resent"
WITHDRAWN = "withdrawn"


class _ManifestEntry(NamedTuple):
    """One version of a file, stored folder or DataFrame, and the `delivery` that ingested it."""

    source_input: str
    kind: str
    path: str
    stamp: str = ""
    delivery: int | None = None
    change: str | None = None


@dataclass(frozen=True)
class Delivery:
    """A batch of source rows, tagged with `SOURCE_INPUT_COLUMN`.

    `new` holds rows known to be new, and `resent` holds rows of previously ingested inputs.
    `superseded` pairs each resent or withdrawn input with every earlier delivery that contained it.
    """

    name: Batch | None
    new: DataFrame
    resent: DataFrame | None = None
    superseded: frozenset[tuple[str, int]] = frozenset()

    @property
    def rows(self) -> DataFrame:
        """The union of the new and resent rows."""
        return self.new if self.resent is None else union_by_name(self.new, self.resent)

    @property
    def changed_inputs(self) -> set[str]:
        """The names of the resent or withdrawn inputs."""
        return {name for name, _ in self.superseded}

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Delivery:
        """Return a copy of this delivery with `func` applied to its new and resent rows."""
        resent_df = None if self.resent is None else func(self.resent)
        return replace(self, new=func(self.new), resent=resent_df)

    def append_to(self, table: StoredTable) -> None:
        """Append the new rows, plus resent rows minus the copies already stored for their input."""
        deduplicated = self
        if self.resent is not None and table.exists():
            existing_df = table.read(table.periods_of(self.resent))
            deduplicated = replace(self, resent=subtract_rows(self.resent, existing_df))
        table.append(deduplicated.rows, self.name)


class IncrementalLoader:
    """Incrementally loads the raw table `name` into `target`.

    The caller completes each delivery by committing to `target` under the delivery's name.
    """

    def __init__(self, name: str, target: StoredTable) -> None:
        self.spark = target.spark
        self.name = name
        self.target = target
        self._ledger = StoredTable(
            self.spark, f"{target.folder}/deliveries", "entered_for"
        )

    def deliveries(
        self, source: Source, label: str | None = None, *, is_full_copy: bool = False
    ) -> Iterator[Delivery]:
        """Yield the source data that has not been committed to the target yet.

        With `is_full_copy`, the folder is a full snapshot, and inputs missing from it are withdrawn.

        A `Tables` source can't tell which rows were already ingested, so all are treated as resent,
        unless `label` identifies them as a single new delivery, which is then ingested once.
        """
        if not isinstance(source, Tables):
            feed = self._feed(source)
            if (entries := self._unfinished(feed)) is not None:
                yield self._delivery(feed, entries)
            entries = self._enter(feed.kind, feed.listing, is_full_copy)
            if entries or not self.target.exists():
                yield self._delivery(feed, entries)
        elif label is None:
            df = getattr(source, self.name)
            yield Delivery(None, df.limit(0), df)
        elif not self.target.holds(label):
            yield Delivery(
                label,
                getattr(source, self.name).withColumn(SOURCE_INPUT_COLUMN, lit(label)),
            )

    def hand_over(self, df: DataFrame, label: str, *, is_full_copy: bool) -> Delivery:
        """Register `df` as the input `label` and return its delivery.

        It supersedes the previous version of that input, or all inputs if `is_full_copy` is set.
        """
        listing_df = _entries_to_dataframe(
            self.spark, [_ManifestEntry(label, FRAMES, uuid.uuid4().hex)]
        )
        superseded = _superseded_inputs(self._enter(FRAMES, listing_df, is_full_copy))
        return Delivery(
            self._offset,
            df.withColumn(SOURCE_INPUT_COLUMN, lit(label)),
            None,
            superseded,
        )

    def everything(self, source: Source, inputs: Set[str] | None = None) -> DataFrame:
        """Read all ingested inputs still present in the source, optionally limited to `inputs`."""
        if isinstance(source, Tables):
            return getattr(source, self.name)
        feed = self._feed(source)
        return feed.read([row.path for row in self._present(feed, inputs)])

    def still_present(self, source: Source, inputs: Set[str]) -> set[str]:
        """Return the `inputs` whose ingested version is still present in the source."""
        if isinstance(source, Tables) or not inputs:
            return set()
        return {
            row[SOURCE_INPUT_COLUMN]
            for row in self._present(self._feed(source), inputs)
        }

    def _present(
        self, feed: _ParquetFileSource | _StoredTableSource, inputs: Set[str] | None
    ) -> list[Row]:
        present_df = self._beside_ledger(feed.listing).where("is_listed AND stands")
        if inputs is not None:
            requested_df = _entries_to_dataframe(
                self.spark, [_ManifestEntry(name, feed.kind, "") for name in inputs]
            )
            present_df = present_df.join(requested_df, SOURCE_INPUT_COLUMN, "left_semi")
        return present_df.select(SOURCE_INPUT_COLUMN, "path").collect()

    def _feed(self, source: Folders) -> _ParquetFileSource | _StoredTableSource:
        # Exclude the target: a job may list its own output folder as an input to read other tables.
        folders = [source] if isinstance(source, str) else source
        location = locate_table(self.spark, folders, self.name, unless=self.target)
        return (
            _ParquetFileSource if isinstance(location, str) else _StoredTableSource
        )(self.spark, self.name, location)

    @property
    def _offset(self) -> int:
        """The id of the first delivery not yet committed to the target."""
        return self.target.version().next_batch

    def _beside_ledger(self, listing_df: DataFrame) -> DataFrame:
        """Reconcile the source listing with the manifest, returning one row per input version.

        `is_listed` flags versions in the source, and `stands` flags those active in the target.
        """
        ingested_df = _entries_to_dataframe(self.spark, [])
        if self._ledger.exists():
            ingested_df = self._ledger.read(map(str, range(self._offset)))
        status_aggs = named(
            delivery="max(delivery)",
            is_listed="any(change IS NULL)",
            stands=f"count_if(change <> '{WITHDRAWN}') > count_if(change = '{WITHDRAWN}')",
        )
        combined_df = union_by_name(listing_df, ingested_df).repartition(
            SOURCE_INPUT_COLUMN
        )
        return combined_df.groupBy(SOURCE_INPUT_COLUMN, "kind", "path", "stamp").agg(
            *status_aggs
        )

    def _enter(
        self, kind: str, listing_df: DataFrame, is_full_copy: bool
    ) -> list[_ManifestEntry]:
        """Record the next delivery in the manifest: new input versions and those they supersede."""
        conflicting_kind = {FILES: STORED, STORED: FILES}.get(kind, "")
        # Inputs of these kinds are withdrawn when they are missing from the listing.
        snapshot_kinds = {FILES, STORED, FRAMES} if is_full_copy else {kind} & {STORED}
        differences = (
            self._beside_ledger(listing_df)
            .where("is_listed <> stands")
            .selectExpr(
                "*",
                f"any(is_listed) OVER (PARTITION BY {SOURCE_INPUT_COLUMN}) AS has_arrived",
            )
            .where(
                f"has_arrived OR {is_in('kind', [*snapshot_kinds, conflicting_kind])}"
            )
            .collect()
        )
        if not is_full_copy and any(
            row.kind == conflicting_kind for row in differences
        ):
            raise ValueError(
                f"{self.target.folder} is fed from {conflicting_kind}, not from {kind}"
            )
        delivery_id = self._offset
        entries = [
            _ManifestEntry(*row[:5], WITHDRAWN) for row in differences if row.stands
        ]
        known_inputs = {entry.source_input for entry in entries}
        new_versions = (row for row in differences if row.is_listed)
        entries += [
            _ManifestEntry(
                *r[:4],
                delivery_id,
                RESENT if r[SOURCE_INPUT_COLUMN] in known_inputs else NEW,
            )
            for r in new_versions
        ]
        # An interrupted job may have left an entry with this id for DataFrames it never wrote.
        if entries or str(delivery_id) in self._ledger.version().folders:
            entries_df = _entries_to_dataframe(self.spark, entries).withColumn(
                "entered_for", lit(delivery_id)
            )
            self._ledger.replace(entries_df, periods=[str(delivery_id)])
        return entries

    def _unfinished(
        self, feed: _ParquetFileSource | _StoredTableSource
    ) -> list[_ManifestEntry] | None:
        """Return the entries of an interrupted delivery, if any, that the feed can still replay."""
        if (partition := str(self._offset)) not in self._ledger.version().folders:
            return None
        listed_df = feed.listing.selectExpr("path", "true AS is_listed")
        rows = self._ledger.read([partition]).join(listed_df, "path", "left").collect()
        if any(row.kind != feed.kind for row in rows):
            return None
        replayable_rows = (
            row for row in rows if row.is_listed or row.change == WITHDRAWN
        )
        return [
            _ManifestEntry(*(row[name] for name in _ManifestEntry._fields))
            for row in replayable_rows
        ]

    def _delivery(
        self,
        feed: _ParquetFileSource | _StoredTableSource,
        entries: Sequence[_ManifestEntry],
    ) -> Delivery:
        new_paths, resent_paths = (
            [e.path for e in entries if e.change == change] for change in (NEW, RESENT)
        )
        resent_df = feed.read(resent_paths) if resent_paths else None
        return Delivery(
            self._offset, feed.read(new_paths), resent_df, _superseded_inputs(entries)
        )


def subtract_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Remove one matching row from `df` for each row of `other_df`.

    Extra columns in `other_df` may have changed, so it is first aligned to the schema of `df`.
    """
    return df.exceptAll(other_df.to(df.schema.toNullable()))


class _ParquetFileSource:
    """A feed of Parquet files, where each file is one input."""

    kind = FILES

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        self.spark = spark
        self.name = name
        self.folder = path.rpartition("/")[0]
        metadata_columns = named(
            **{SOURCE_INPUT_COLUMN: "_metadata.file_path"},
            kind=literal(FILES),
            path="path",
            stamp="concat(length, ' ', unix_micros(modificationTime))",
        )
        self.listing = (
            spark.read.format("binaryFile").load(path).select(metadata_columns)
        )

    def read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            df = getattr(open_tables(self.spark, self.folder, self.name), self.name)
            return df.withColumn(SOURCE_INPUT_COLUMN, lit("")).limit(0)
        df = read_files(self.spark, self.folder, paths)
        return _validate_schema(
            self.name, df.withColumn(SOURCE_INPUT_COLUMN, col("_metadata.file_path"))
        )


class _StoredTableSource:
    """A stored table as of one commit. Each partition is one input and grows by appended folders."""

    kind = STORED

    def __init__(self, spark: SparkSession, name: str, table: StoredTable) -> None:
        self.name = name
        self.table = table
        self.version = table.version()
        folders = self.version.folders
        entries = [
            _ManifestEntry(partition, STORED, path)
            for partition in folders
            for path in folders[partition]
        ]
        self.listing = _entries_to_dataframe(spark, entries)

    def read(self, paths: Sequence[str]) -> DataFrame:
        df = self.table.read_folders(self.version, paths)
        return _validate_schema(
            self.name, df.withColumn(SOURCE_INPUT_COLUMN, expr(FILE_PERIOD_EXPR))
        )


def _entries_to_dataframe(
    spark: SparkSession, entries: Sequence[_ManifestEntry]
) -> DataFrame:
    schema = pa.schema(
        dict.fromkeys(_ManifestEntry._fields, pa.string()) | {"delivery": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([e._asdict() for e in entries], schema)
    )


def _superseded_inputs(entries: Sequence[_ManifestEntry]) -> frozenset[tuple[str, int]]:
    return frozenset(
        (e.source_input, e.delivery) for e in entries if e.change == WITHDRAWN
    )


def _validate_schema(name: str, df: DataFrame) -> DataFrame:
    return getattr(Tables(**{name: df}), name)
