"""Idempotent incremental load jobs that tolerate interruptions, reruns and duplicate batches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brandledger.functions.amounts import cast_to_money, total
from brandledger.functions.dates import truncate_to_month, truncate_to_period
from brandledger.functions.expressions import literal, matches, named, is_in
from brandledger.functions.periods import Period
from brandledger.operators import forecast, inventory, orders
from brandledger.operators.grouping import union_by_name
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.deliveries import IncrementalLoader
from brandledger.sources.keyed_state import KeyedState
from brandledger.sources.schemas import with_optional_columns
from brandledger.sources.stock_days import DailyInventoryStore
from brandledger.sources.stored_table import UNDATED, StoredTable
from brandledger.sources.tables import (
    FORECAST_VERSIONS,
    Source,
    get_fact_table,
    open_tables,
    with_utc_day,
)
from brandledger.sources.workspace import resolve_output_dir

# The rejection reason for an invalid sales row, or `loaded` for a valid one.
SALES_OUTCOME = f"""CASE
    WHEN order_date IS NULL THEN 'no_date'
    WHEN coalesce(trim(listing_id), '') = '' THEN 'no_listing'
    WHEN {matches("country_code", r"^[A-Z]{2}\z")} IS NOT TRUE THEN 'bad_country'
    WHEN quantity IS NULL OR converted_revenue IS NULL THEN 'no_amount'
    ELSE 'loaded' END"""
# Range partitions wrap around at this count, which only happens for ids far beyond the first load.
MAX_ID_RANGES = 2048


def load_hourly_sales(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    *,
    replace_months: Sequence[date] = (),
) -> DataFrame:
    """Load sales by month, quarantine invalid rows and return stored totals by outcome and month.

    Each batch is appended once to `hourly_sales` and `sales_quarantine`, and a redelivered file
    adds only its new rows. Existing rows are deleted only for `replace_months`, whose partitions
    are rebuilt from the full current feed.
    """
    open_tables(spark, source, "hourly_sales")
    base_dir = resolve_output_dir(spark, output_dir)
    month_expr = truncate_to_month("order_date")
    table = get_fact_table(spark, base_dir, "hourly_sales", "month")
    quarantine = StoredTable(spark, f"{base_dir}/sales_quarantine", month_expr)
    loader = IncrementalLoader("hourly_sales", table)

    def with_outcome(df: DataFrame) -> DataFrame:
        return with_utc_day(df, "hourly_sales").withColumn(
            "outcome", expr(SALES_OUTCOME)
        )

    transforms_by_target = {
        quarantine: lambda df: with_outcome(df).where("outcome <> 'loaded'"),
        table: lambda df: with_outcome(df).where("outcome = 'loaded'").drop("outcome"),
    }
    for batch in loader.deliveries(source):
        for target, transform in transforms_by_target.items():
            batch.transform(transform).append_to(target)
    if months := [day.replace(day=1).isoformat() for day in replace_months]:
        replacement_df = loader.everything(source).where(
            is_in(f"string({month_expr})", months)
        )
        for target, transform in transforms_by_target.items():
            target.replace(transform(replacement_df), periods=months)
    stored_df = union_by_name(
        table.read().selectExpr("*", "'loaded' AS outcome"), quarantine.read()
    )
    aggregations = named(
        row_count="count(*)",
        revenue=cast_to_money(total("converted_revenue")),
        units=total("quantity"),
    )
    return stored_df.groupBy("outcome", *named(month_start=month_expr)).agg(
        *aggregations
    )


def load_inventory_snapshots(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load inventory snapshots by day and report recent missing or low-volume loads per region.

    Only new and changed files are read. Each affected day in `daily_inventories` and
    `inventory_quarantine` is updated to match the current feed, so the feed must contain complete
    days. Append-only changes, such as a late-arriving region, rewrite nothing and are safe for
    streaming readers. Row counts are recorded at load time to avoid rescanning older days.
    """
    open_tables(spark, source, "daily_inventories")
    store = DailyInventoryStore(spark, resolve_output_dir(spark, output_dir))
    loader = IncrementalLoader("daily_inventories", store.table)
    for batch in loader.deliveries(source):
        affected_days = {
            *store.table.periods_of(batch.rows),
            *store.days_with(batch.changed_inputs),
        }
        previous_inputs = store.inputs_on(affected_days - {UNDATED})
        unchanged_inputs = loader.still_present(
            source, previous_inputs - batch.changed_inputs
        )
        if previous_inputs == unchanged_inputs and batch.resent is None:
            store.add(batch, sorted(affected_days))
        else:
            unchanged_dfs = (
                [loader.everything(source, unchanged_inputs)]
                if unchanged_inputs
                else []
            )
            store.replace(
                union_by_name(batch.rows, *unchanged_dfs),
                batch.name,
                sorted(affected_days),
            )
    report_period = Period.days_through(settings.as_of, settings.stock_calendar_days)
    return inventory.load_calendar(store.counts.read(), report_period)


def upsert_order_headers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert new order header extracts into the table of current order states.

    The backlog is loaded first, then the current month. Rows with a null id are quarantined.
    """
    open_tables(spark, source, "order_headers.updated_at")
    base_dir = resolve_output_dir(spark, output_dir)
    quarantine = StoredTable(spark, f"{base_dir}/order_headers_quarantine")
    # State upserts are safe to replay, so the quarantine write marks a batch as processed.
    for batch in IncrementalLoader("order_headers", quarantine).deliveries(source):
        extract = with_optional_columns(batch.rows, "order_headers")
        state_store = order_states(base_dir, extract, settings)
        for updates in _split_backlog_and_recent(extract, "updated_at", settings):
            state_store.add(updates)
        batch.transform(lambda df: df.where("id IS NULL")).append_to(quarantine)
    return read_current_orders(spark, base_dir)


def merge_forecast_versions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge published forecasts into a history table with one open version per item and week.

    The backlog is loaded first, then the current month. Rows with incomplete keys are quarantined.
    """
    open_tables(spark, source, FORECAST_VERSIONS)
    base_dir = resolve_output_dir(spark, output_dir)
    is_invalid = f"NOT {forecast.IS_PUBLICATION}"
    table = period_partitioned_table(
        spark, f"{base_dir}/forecast_history", "week_start", settings
    )
    quarantine = StoredTable(spark, f"{base_dir}/forecast_quarantine")
    for batch in IncrementalLoader("demand_forecasts", quarantine).deliveries(source):
        extract = with_optional_columns(batch.rows, "demand_forecasts")
        for updates in _split_backlog_and_recent(
            extract, "effective_start_date", settings
        ):
            versions = forecast.version_history(forecast.publications(updates))
            table.merge(versions, forecast.version_history)
        batch.transform(lambda df: df.where(is_invalid)).append_to(quarantine)
    return table.read()


def period_partitioned_table(
    spark: SparkSession, path: str, date_col: str, settings: Settings
) -> StoredTable:
    """Return a merge target table partitioned by `date_col` truncated to the merge period."""
    return StoredTable(spark, path, truncate_to_period(date_col, settings.merge_period))


def hash_partitioned_table(
    spark: SparkSession, path: str, key: str, settings: Settings
) -> StoredTable:
    """Return a state table hash-partitioned by `key`, so a key's rows never change partition."""
    return StoredTable(spark, path, f"pmod(xxhash64({key}), {settings.key_buckets})")


def order_range_partitioned_table(
    path: str, df: DataFrame, key: str, settings: Settings
) -> StoredTable:
    """Return a table range-partitioned by order id `key`, so recent orders span few partitions.

    The range width is derived from `df` on the first load and reused afterwards.
    """
    spark = df.sparkSession
    if (current_version := StoredTable(spark, path).version()).folders:
        return StoredTable(spark, path, current_version.partition_by)
    low, high = df.approxQuantile(key, [0.01, 0.99], 0.001) or (0, 0)
    range_width = max(
        math.ceil((high - low) / settings.key_buckets), settings.order_run_ids
    )
    return StoredTable(spark, path, f"pmod({key} DIV {range_width}, {MAX_ID_RANGES})")


def order_states(base_dir: str, headers: DataFrame, settings: Settings) -> KeyedState:
    """Return the store of current order states that `headers` can be upserted into."""
    table = order_range_partitioned_table(
        f"{base_dir}/current_orders", headers, "id", settings
    )
    return KeyedState(table, ["id"], orders.current_orders)


def read_current_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current orders table maintained by `upsert_order_headers`."""
    table = StoredTable(spark, f"{output_dir}/current_orders")
    return KeyedState(table, ["id"], orders.current_orders).read()


def _split_backlog_and_recent(
    df: DataFrame, date_col: str, settings: Settings
) -> list[DataFrame]:
    """Split `df` into backlog rows (`date_col` null or before this month) and recent rows."""
    is_recent = f"{date_col} >= {literal(settings.calendar.month().first)}"
    return [df.where(f"{date_col} IS NULL OR NOT {is_recent}"), df.where(is_recent)]
