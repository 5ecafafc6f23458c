"""Helpers for applying vectorised Python functions to size-bounded Arrow sub-batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Processing a sub-batch takes dozens of bytes of memory per byte of text, and is fastest when the
# working set fits in the CPU cache.
SUB_BATCH_BYTES = 2**20
SUB_BATCH_ROWS = 4096
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return expr(f"make_valid_utf8(coalesce(CAST(`{column}` AS string), ''))").alias(
        "text"
    )


def runs(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into sub-batches with about `size` bytes of `column` and at least one row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + size // SUB_BATCH_ROWS
        )
        boundaries = np.flatnonzero(np.diff(cumulative_bytes // size, prepend=-1))
        for start, stop in pairwise([*boundaries, len(batch)]):
            yield batch.slice(start, stop - start)
        release_memory()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of a few sub-batches, unless the session sets its own limit.

    With the default size, several copies of a large batch are held outside the executor's heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * SUB_BATCH_BYTES)


def release_memory() -> None:
    """Release unused buffers to the OS. Arrow otherwise retains them, even in an idle worker."""
    pa.default_memory_pool().release_unused()


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Driver-only, as it requires a Spark session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Mapping[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with `schema` from named lists or arrays. Missing columns are null."""
    num_rows = len(next(iter(columns.values())))

    def to_array(values: object, dtype: pa.DataType) -> pa.Array:
        if values is None:
            return pa.nulls(num_rows, dtype)
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns.get(f.name), f.type) for f in schema], schema=schema
    )


def to_python_strings(array: pa.Array) -> list:
    """Convert a string or binary array to a list of Python objects."""
    return array.to_numpy(zero_copy_only=False).tolist()


def map_sub_batches(
    df: DataFrame, func: Callable[..., Mapping], output_ddl: str
) -> DataFrame:
    """Map `func` over each sub-batch of `df`, passing its columns as keyword arguments."""
    schema = arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in runs(batches):
            yield to_record_batch(
                func(**dict(zip(sub_batch.column_names, sub_batch.columns))), schema
            )

    return df.mapInArrow(process_batches, output_ddl)


def with_computed_columns(
    df: DataFrame, func: Callable[..., Mapping], output_ddl: str, **inputs: Column
) -> DataFrame:
    """Add the `output_ddl` columns by applying `func` to sub-batches of `text` and any `inputs`.

    Only the input columns are serialised to Python, so other columns may have any type or name.
    """
    schema = arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sub_batch in runs(map(pa.RecordBatch.from_struct_array, batches)):
            results = func(**dict(zip(sub_batch.column_names, sub_batch.columns)))
            yield to_record_batch(results, schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in a filter on its result.
    compute_udf = arrow_udf(process_batches, output_ddl).asNondeterministic()
    input_cols = [
        col.alias(name) for name, col in {"text": sanitize_text(), **inputs}.items()
    ]
    result_col = temp_column_name()
    return (
        df.withColumn(result_col, compute_udf(struct(*input_cols)))
        .withColumns({name: F.col(f"{result_col}.{name}") for name in schema.names})
        .drop(result_col)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"helper_{uuid.uuid4().hex}"
