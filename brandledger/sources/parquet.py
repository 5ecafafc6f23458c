"""Parquet readers that handle schema evolution across files, on any file system Spark supports."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brandledger.sources.schemas import merge_schemas

# The Parquet footer key under which Spark stores its own schema.
SPARK_SCHEMA_METADATA_KEY = "org.apache.spark.sql.parquet.row.metadata"
_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
_PARQUET_READER_CLASS = "org.apache.parquet.hadoop.ParquetFileReader"
_METADATA_CONVERTER_CLASS = (
    "org.apache.parquet.format.converter.ParquetMetadataConverter"
)
_SCHEMA_CONVERTER_CLASS = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder, merging the schemas of its first and last files in name order.

    By default, Spark infers the schema by running a job to read one file's footer. On a busy
    cluster that job waits for a free core, and it misses any columns added in later files.
    """
    hadoop_path, fs = get_hadoop_path_and_fs(spark, path)
    sample_files = (
        _find_first_and_last_files(spark, fs, fs.getFileStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )
    if not sample_files:
        return spark.read.parquet(path)
    return spark.read.schema(
        merge_schemas(
            *(_read_footer_schema(spark, file_status) for file_status in sample_files)
        )
    ).parquet(path)


def read_files(spark: SparkSession, base_path: str, paths: Sequence[str]) -> DataFrame:
    """Read the given files under `base_path`, merging all of their schemas."""
    reader = spark.read.option("basePath", base_path)
    escaped_paths = [escape_glob(path) for path in paths]
    try:
        return reader.parquet(*escaped_paths, mergeSchema=True)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    # Spark can read a column as a wider type, but mergeSchema won't widen types automatically.
    locations = (get_hadoop_path_and_fs(spark, path) for path in paths)
    schemas = (
        _read_footer_schema(spark, fs.getFileStatus(hadoop_path))
        for hadoop_path, fs in locations
    )
    return reader.schema(merge_schemas(*schemas)).parquet(*escaped_paths)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_hadoop_path_and_fs(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `Path` and `FileSystem` for `path`."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _find_first_and_last_files(
    spark: SparkSession, fs: JavaObject, root: JavaObject
) -> list[JavaObject]:
    def find_first_file(folder: JavaObject, direction: int) -> JavaObject | None:
        visible_glob = f"{escape_glob(folder.getPath().toString())}/[!_.]*"
        entries = fs.globStatus(getattr(spark._jvm, _HADOOP_PATH_CLASS)(visible_glob))
        for entry in (entries[index] for index in range(len(entries))[::direction]):
            candidate = (
                find_first_file(entry, direction) if entry.isDirectory() else entry
            )
            if candidate is not None and _is_complete(candidate):
                return candidate
        return None

    first_and_last = (
        [find_first_file(root, 1), find_first_file(root, -1)]
        if root.isDirectory()
        else [root]
    )
    return [file_status for file_status in first_and_last if file_status is not None]


def _is_complete(file_status: JavaObject) -> bool:
    return file_status.getLen() > 0 and not file_status.getPath().getName().endswith(
        "._COPYING_"
    )


def _read_footer_schema(spark: SparkSession, file_status: JavaObject) -> StructType:
    reader = getattr(spark._jvm, _PARQUET_READER_CLASS)
    metadata_converter = getattr(spark._jvm, _METADATA_CONVERTER_CLASS)
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(),
        file_status,
        metadata_converter.SKIP_ROW_GROUPS,
    )
    metadata = footer.getFileMetaData()
    if not (
        schema_json := metadata.getKeyValueMetaData().get(SPARK_SCHEMA_METADATA_KEY)
    ):
        schema_converter = getattr(spark._jvm, _SCHEMA_CONVERTER_CLASS)(spark._jconf)
        schema_json = schema_converter.convert(metadata.getSchema()).json()
    return StructType.fromJson(json.loads(schema_json))
