"""Streaming job for inventory snapshots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brandledger.operators import inventory
from brandledger.plans.loads import hash_partitioned_table
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.keyed_state import KeyedState
from brandledger.sources.streams import open_stream
from brandledger.sources.tables import Folders
from brandledger.sources.workspace import resolve_output_dir
from brandledger.streaming.runner import catch_up


def stream_latest_inventory(
    spark: SparkSession,
    source: Folders,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest owned inventory per item and region, so late regions aren't dropped.

    Rows dated after the as-of date are kept in state, aggregated by day, and excluded from the
    result until a later run's as-of date includes them.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    table = hash_partitioned_table(
        spark, f"{base_dir}/latest_inventory", "master_id", settings
    )
    get_latest_stock = partial(inventory.last_known_stock, as_of=settings.as_of)
    state = KeyedState(table, inventory.ITEM_REGION, get_latest_stock)
    batch_bytes = settings.stream_batch_bytes
    stream_df = open_stream(
        spark, source, "daily_inventories", batch_bytes, state.folder
    )
    state_df = catch_up(inventory.owned_amounts(stream_df), state, state.add)
    return get_latest_stock(state_df.where(state_df.snapshot_date <= settings.as_of))
