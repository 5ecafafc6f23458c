"""Streaming jobs for order headers and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brandledger.functions.dates import truncate_to_day
from brandledger.operators import orders
from brandledger.operators.grouping import among, prefilter_by_keys, union_by_name
from brandledger.plans import loads
from brandledger.plans.orders import reported_orders, reported_sellers
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.editions import VersionedWeights
from brandledger.sources.keyed_state import KeyedState
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.streams import open_stream
from brandledger.sources.tables import SELLER_CATALOG, Folders, open_tables
from brandledger.sources.workspace import (
    run_concurrently,
    materialize,
    resolve_output_dir,
)
from brandledger.streaming.runner import catch_up, restate_and_build_batch_handler


def stream_daily_cancellations(
    spark: SparkSession,
    source: Folders,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the cancellations report from headers and lines, regardless of arrival order.

    Both are logged in tables range-partitioned by order ID. A header-line pair is counted in the
    batch where its second half arrives: new headers are joined to all lines, and earlier headers to
    new lines.

    If the catalog or excluded brands change, earlier days are restated first. Changing the channel,
    time zone or start day is rejected because the orders it would need were never stored.
    """
    weights_df = reported_sellers(open_tables(spark, source, *SELLER_CATALOG), settings)
    base_dir = resolve_output_dir(spark, output_dir)
    totals = loads.period_partitioned_table(
        spark, f"{base_dir}/cancellations", "order_date_pst", settings
    )
    report_state = KeyedState(
        totals, orders.STATUS_REPORT_KEY, orders.add_up_status_totals
    )
    scope = {
        name: getattr(settings, name) for name in ("channel", "time_zone", "start_day")
    }
    versioned_weights = VersionedWeights(
        totals, orders.ORDER_LINE_MEASURES, "seller_listing_id", "inner", **scope
    )
    headers_df = reported_orders(
        _feed(spark, source, "order_headers", settings, totals), settings
    )
    lines_df = orders.restore_ordered_values(
        _feed(spark, source, "order_items", settings, totals)
    )

    def read_prior_batches(
        log: StoredTable, keys_df: DataFrame, batch_id: int
    ) -> DataFrame:
        prior_df = log.read(log.periods_of(keys_df)).where(f"batch < {batch_id}")
        return prefilter_by_keys(prior_df.drop("batch"), keys_df, "order_id")

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_df = materialize(batch_df)
        header_log, line_log = (
            loads.order_range_partitioned_table(
                f"{base_dir}/{name}", batch_df, "order_id", settings
            )
            for name in ("cancellation_headers", "cancellation_lines")
        )
        new_headers_df = batch_df.where("is_header").select(headers_df.columns)
        new_lines_df = batch_df.where("NOT is_header").select(lines_df.columns)
        run_concurrently(
            spark,
            lambda: header_log.append(
                new_headers_df.withColumn("batch", lit(batch_id)), batch_id
            ),
            lambda: line_log.append(
                new_lines_df.withColumn("batch", lit(batch_id)), batch_id
            ),
        )
        joined_df = new_headers_df.join(new_lines_df, "order_id")
        if batch_id > 0:
            joined_df = union_by_name(
                joined_df,
                new_headers_df.join(
                    read_prior_batches(line_log, new_headers_df, batch_id), "order_id"
                ),
                new_lines_df.join(
                    read_prior_batches(header_log, new_lines_df, batch_id), "order_id"
                ),
            )
        return orders.ORDER_LINE_MEASURES.of(
            joined_df, "seller_listing_id", "order_date_pst", "status"
        )

    combined_df = union_by_name(
        headers_df.selectExpr("true AS is_header", "*"),
        lines_df.selectExpr("false AS is_header", "*"),
    )
    process_batch = restate_and_build_batch_handler(
        versioned_weights, weights_df, aggregate_batch, report_state.add
    )
    report_df = catch_up(
        combined_df.where("order_id IS NOT NULL"), report_state, process_batch
    )
    return report_df.select(
        *orders.STATUS_REPORT_KEY,
        *orders.ORDER_LINE_MEASURES.amounts,
        "total_gross_revenue",
    )


def stream_deduplicate_order_items(
    spark: SparkSession,
    source: Folders,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a deduplicated table of order lines, however often or late they are redelivered.

    Duplicates share a `created_at`, so each batch is compared only with its own date partitions.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    table = StoredTable(
        spark, f"{base_dir}/unique_order_items", truncate_to_day("created_at")
    )

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        if table.exists():
            new_df = materialize(new_df)
            partitions_df = table.read(table.periods_of(new_df))
            existing_df = union_by_name(
                prefilter_by_keys(partitions_df, new_df, "order_id"),
                partitions_df.where("order_id IS NULL"),
            )
            is_duplicate = [
                new_df[name].eqNullSafe(existing_df[name]) for name in new_df.columns
            ]
            new_df = new_df.join(existing_df, is_duplicate, "left_anti")
        table.append(new_df, batch_id)

    return catch_up(
        _feed(spark, source, "order_items", settings, table), table, append_new_lines
    )


def stream_open_order_backlog(
    spark: SparkSession,
    source: Folders,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain counts of orders awaiting shipment per channel and purchase date as states change.

    Each batch looks up the previous states of its orders, subtracts them from the counts and adds
    the latest states.
    """
    backlog_dir = f"{resolve_output_dir(spark, output_dir)}/open_order_backlog"
    table = loads.hash_partitioned_table(
        spark, f"{backlog_dir}/counts", ", ".join(orders.BACKLOG_KEY), settings
    )
    counts = KeyedState(table, orders.BACKLOG_KEY, orders.add_up_backlog)

    def update_backlog(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(orders.current_orders(batch_df))
        states = loads.order_states(backlog_dir, updates_df, settings)
        previous_df = updates_df.limit(0)
        if states.exists():
            partitions_df = states.table.read(states.table.periods_of(updates_df))
            matched_df = among(
                prefilter_by_keys(partitions_df, updates_df, "id"), updates_df, "id"
            )
            previous_df = materialize(orders.current_orders(matched_df))
        latest_df = orders.current_orders(union_by_name(previous_df, updates_df))
        # Commit the counts first: once the new states are committed, a retry can't compute the delta.
        counts.add(
            orders.backlog_changes(previous_df, latest_df, settings.time_zone), batch_id
        )
        states.add(updates_df, batch_id)

    stream_df = _feed(spark, source, "order_headers.updated_at", settings, table)
    return orders.open_order_backlog(catch_up(stream_df, counts, update_backlog))


def _feed(
    spark: SparkSession,
    source: Folders,
    name: str,
    settings: Settings,
    target: StoredTable,
) -> DataFrame:
    return open_stream(spark, source, name, settings.stream_batch_bytes, target.folder)
