"""Publish tables to the Spark catalog so that SQL clients can query them by name."""

from __future__ import annotations

import json
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brandledger.functions.expressions import literal
from brandledger.sources.schemas import SchemaError

DAY_COLUMN = "as_of"


def validate_target_schema(rows: DataFrame, name: str) -> None:
    """Raise `SchemaError` if `name` exists with an incompatible schema, format or partitioning."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        return
    expected_dtypes = [*rows.dtypes, (DAY_COLUMN, "date")]
    metadata = _describe_table(spark, name)
    layout = metadata.get("provider", "").lower(), metadata.get("partition_columns")
    if spark.table(name).dtypes != expected_dtypes or layout != (
        "parquet",
        [DAY_COLUMN],
    ):
        columns = ", ".join(map(" ".join, expected_dtypes))
        raise SchemaError(
            f"{name} is no Parquet table of {columns}, partitioned by {DAY_COLUMN}"
        )


def publish_day(rows: DataFrame, name: str, day: date) -> None:
    """Replace the `day` partition of table `name` with `rows`, creating the table if needed.

    An in-place overwrite would leave the partition empty while the rows are computed. Instead,
    write to a new directory and swap the partition location, so readers always see a complete
    version. Cleanup of earlier versions is left to the storage retention policy.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        empty_df = rows.withColumn(DAY_COLUMN, lit(day)).limit(0)
        empty_df.write.partitionBy(DAY_COLUMN).saveAsTable(name, format="parquet")
    location = f"{_describe_table(spark, name)['location']}/{day.isoformat()}-{uuid.uuid4().hex}"
    rows.write.parquet(location)
    table = _identifier(name)
    partition = f"PARTITION ({DAY_COLUMN} = {literal(day)})"
    spark.sql(
        f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION {literal(location)}"
    )
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {literal(location)}")


def read_day(spark: SparkSession, name: str, day: date) -> DataFrame:
    """Read the `day` partition of table `name`, dropping the partition column."""
    return spark.table(name).where(col(DAY_COLUMN) == day).drop(DAY_COLUMN)


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {_identifier(name)} AS JSON").first()[0]
    )


def _identifier(name: str) -> str:
    return f"IDENTIFIER({literal(name)})"
