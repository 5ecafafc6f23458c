"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder all executors share"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="brandledger-")
            )
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new checkpoint subdirectory for a run with no prior state."""
    return str(output_dir or f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage and return the checkpointed DataFrame."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_files(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, for iterative algorithms that join their own results.

    A checkpoint retains its plan's size estimate, which every join multiplies until huge integers
    slow down query planning. Parquet scans are estimated from their actual file size.
    """
    spark = df.sparkSession
    path = f"{get_checkpoint_dir(spark)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like `materialize_to_files`, but bucketed to avoid a shuffle when joining or grouping by `key`.

    Spark stores bucketing metadata only in its catalog, so the files are registered as an external
    table just long enough to open them. Dropping an external table doesn't delete its files.
    """
    spark = df.sparkSession
    table_name = f"step_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{get_checkpoint_dir(spark)}/{table_name}"
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
