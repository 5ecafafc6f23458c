"""Streaming readers for raw tables backed by Parquet files or a stored table.

Spark's file source tracks processed files, so it only needs the input paths. A stored table's root
directory can't be used because it also contains uncommitted writes and compacted copies of old
rows. Instead, a stream reads the directories in its initial snapshot plus those appended by later
commits.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from brandledger.sources.parquet import escape_glob
from brandledger.sources.schemas import SCHEMAS
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import Folders, locate_table, open_tables

# Spark's checkpoint subdirectory within a stream's output directory.
PROGRESS = "progress"


def open_stream(
    spark: SparkSession, source: Folders, name: str, batch_bytes: int, output_dir: str
) -> DataFrame:
    """Open a table as a stream with its declared columns, validated as in `open_tables`.

    `output_dir` is the directory of the stream's target table. A stream can't retract rows, so this
    raises if rows in a stored source table were overwritten or the source differs from earlier runs.
    """
    table = name.partition(".")[0]
    try:
        open_tables(spark, source, name)
    except AnalysisException as error:
        # A directory with no files yet has no schema to validate.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxBytesPerTrigger=batch_bytes,
        # By default Spark ignores files more than a week older than the newest file seen.
        maxFileAge="36500d",
    )
    location = locate_table(spark, source, table)
    offset_table = StoredTable(spark, f"{output_dir}/bookmarks/{table}")
    if isinstance(location, StoredTable):
        if offset_table.sees(f"{output_dir}/{PROGRESS}") and not offset_table.exists():
            raise ValueError(f"{output_dir} is fed from files, not from a stored table")
        pattern = _build_glob_pattern(
            location.folder,
            _get_watched_folders(location, offset_table) or ["no-rows-yet"],
        )
        stream_df = reader.parquet(pattern, recursiveFileLookup=True)
    elif offset_table.exists():
        raise ValueError(f"{output_dir} is fed from a stored table, not from files")
    else:
        base_dir, _, entry = location.rpartition("/")
        # Micro-batches need basePath to discover partition columns from directory names.
        stream_df = reader.option("basePath", base_dir).parquet(
            _build_glob_pattern(base_dir, [entry])
        )
    return stream_df.select(SCHEMAS[table].names)


def _build_glob_pattern(base_dir: str, entries: list[str]) -> str:
    """Build a glob, which unlike a plain path can refer to single files and deleted directories."""
    return f"{escape_glob(base_dir)}/{{{','.join(entries)}}}"


def _get_watched_folders(table: StoredTable, offset_table: StoredTable) -> list[str]:
    """Return directories covering each row exactly once, advancing the offset past new commits."""
    latest = table.version()
    if not offset_table.exists():
        folders = sorted(latest.paths)
    else:
        source_dir, last_commit, folders = offset_table.read().first()
        if (
            not table.is_same(StoredTable(table.spark, source_dir))
            or last_commit > latest.number
        ):
            raise ValueError(
                f"the stream has followed {source_dir} up to its commit {last_commit}"
            )
        if last_commit == latest.number:
            return folders
        folders += _get_appended_folders(table, last_commit, latest.number)
    offset = {"source": [table.folder], "commit": [latest.number], "folders": [folders]}
    schema = "source string, commit bigint, folders array<string>"
    offset_table.replace(table.spark.createDataFrame(pa.table(offset), schema))
    return folders


def _get_appended_folders(
    table: StoredTable, base_version: int, end_version: int
) -> list[str]:
    """Return directories added in versions (base_version, end_version], skipping compactions."""
    added, previous = [], table.version(base_version)
    for version in map(table.version, range(base_version + 1, end_version + 1)):
        if not version.is_compaction:
            if previous.paths - version.paths:
                raise ValueError(
                    f"commit {version.number} replaced rows of {table.folder}, which a stream can't"
                    " take back; start it afresh in another output folder"
                )
            added += {
                "/".join(path.split("/")[:2]) for path in version.paths - previous.paths
            }
        previous = version
    if missing := [
        folder for folder in added if not table.sees(f"{table.folder}/{folder}")
    ]:
        raise FileNotFoundError(
            f"{table.folder}/{missing[0]} was removed before the stream read it"
        )
    return added
