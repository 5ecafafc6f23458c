"""Helpers for running a streaming query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brandledger.sources.editions import VersionedWeights
from brandledger.sources.keyed_state import KeyedState
from brandledger.sources.stored_table import Batch, StoredTable
from brandledger.sources.streams import PROGRESS
from brandledger.sources.workspace import materialize

NO_FILES_YET = -1
SMALL_STATE_PARTITIONS = 8


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Copy the session with few shuffle partitions, for streams with small state.

    Spark maintains and commits one state store per shuffle partition, and a cluster tuned for large
    joins has thousands of partitions.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A reused session may list static configs that were set too late to take effect.
            if not str(error.getCondition()).startswith("CANNOT_MODIFY"):
                raise
    session.conf.set("spark.sql.shuffle.partitions", SMALL_STATE_PARTITIONS)
    return session


def catch_up(
    stream_df: DataFrame,
    target: StoredTable | KeyedState,
    process_batch: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Run `process_batch` on all new micro-batches and return the updated contents of `target`.

    The checkpoint is stored inside the target directory so it always stays with the data.
    """
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{target.folder}/{PROGRESS}")
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        process_batch(
            stream_df.sparkSession.createDataFrame([], stream_df.schema), NO_FILES_YET
        )
    return target.read()


def restate_and_build_batch_handler(
    versioned_weights: VersionedWeights,
    weights_df: DataFrame,
    aggregate_batch: Callable[[DataFrame, int], DataFrame],
    update_totals: Callable[[DataFrame, Batch], None],
) -> Callable[[DataFrame, int], None]:
    """Restate existing totals using `weights_df` and return a handler for subsequent batches.

    `aggregate_batch` aggregates a micro-batch by catalog key, and `update_totals` merges the
    brand-attributed aggregates into the totals. The aggregates are also logged so restatements
    don't need to reread raw data.
    """
    totals = versioned_weights.totals
    aggregate_log = StoredTable(totals.spark, f"{totals.folder}/tallies")

    def restate() -> None:
        if batch_id := versioned_weights.unapplied():
            # Skip batches logged but not yet in the totals; they are replayed with the new weights.
            update_totals(
                versioned_weights.moves(
                    aggregate_log.read().where(f"batch < {totals.version().next_batch}")
                ),
                batch_id,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not totals.holds(batch_id):
            aggregated_df = materialize(aggregate_batch(batch_df, batch_id))
            aggregate_log.append(
                aggregated_df.withColumn("batch", lit(batch_id)), batch_id
            )
            update_totals(versioned_weights.weighted(aggregated_df), batch_id)

    restate()
    versioned_weights.enter(weights_df)
    restate()
    return process_batch
