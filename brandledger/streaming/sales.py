"""Structured Streaming jobs over the sales feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.dates import truncate_to_day
from brandledger.functions.expressions import named
from brandledger.operators import arrivals, catalog, sales
from brandledger.operators.sales import SALES_MEASURES
from brandledger.plans import inputs
from brandledger.plans.loads import hash_partitioned_table, period_partitioned_table
from brandledger.plans.sell_through import home_sales_since
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.editions import VersionedWeights
from brandledger.sources.keyed_state import KeyedState
from brandledger.sources.stored_table import Batch, StoredTable
from brandledger.sources.streams import open_stream
from brandledger.sources.tables import (
    BRAND_CATALOG,
    MANAGED_CATALOG,
    Folders,
    open_tables,
)
from brandledger.sources.workspace import resolve_output_dir
from brandledger.streaming.runner import (
    catch_up,
    restate_and_build_batch_handler,
    create_small_state_session,
)

# Spark can't prune source columns from inside a micro-batch, so select them on the stream.
SALE_COLUMNS = ["order_date", "listing_id", "converted_revenue", "quantity"]


def stream_sell_through(
    spark: SparkSession,
    source: Folders,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update daily sell-through from the start day onward as sales arrive.

    If the catalog or marketplace group has changed, earlier days are restated first. Changing the
    home country or start day is rejected because out-of-scope sales were never stored.
    """
    tables = open_tables(spark, source, *MANAGED_CATALOG)
    weights = catalog.sell_through_weights(tables, settings.marketplace_group)
    base_dir = resolve_output_dir(spark, output_dir)
    target = period_partitioned_table(
        spark, f"{base_dir}/sell_through", "order_date", settings
    )
    scope = {"home_country": settings.home_country, "start_day": settings.start_day}
    versioned_weights = VersionedWeights(
        target, SALES_MEASURES, "listing_id", "inner", **scope
    )

    def aggregate_by_day(df: DataFrame, _batch_id: int) -> DataFrame:
        return SALES_MEASURES.of(
            df, "listing_id", *named(order_date=truncate_to_day("order_date"))
        )

    def merge_batch(totals_df: DataFrame, batch: Batch) -> None:
        target.merge(
            sales.add_up_daily_sales(totals_df), sales.add_up_daily_sales, batch
        )

    sales_df = home_sales_since(
        _feed(spark, source, settings, target), settings
    ).select(SALE_COLUMNS)
    daily_df = catch_up(
        sales_df,
        target,
        restate_and_build_batch_handler(
            versioned_weights, weights, aggregate_by_day, merge_batch
        ),
    )
    return daily_df.select(*sales.DAY_BRAND, *SALES_MEASURES.amounts)


def stream_rolling_run_rate(
    spark: SparkSession,
    source: Folders,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each brand's run rate for all past and open trailing-week windows.

    If the catalog or a brand rule has changed, earlier windows are restated first. Changing the
    countries, week start or window length is rejected.
    """
    weights = inputs.brand_weights(open_tables(spark, source, *BRAND_CATALOG), settings)
    base_dir = resolve_output_dir(spark, output_dir)
    target = period_partitioned_table(
        spark, f"{base_dir}/rolling_run_rate", "window_start", settings
    )
    weeks = settings.run_rate_weeks
    countries = sorted(settings.countries)
    scope = {"run_rate_weeks": weeks, "week_starts_on": settings.week_starts_on}
    versioned_weights = VersionedWeights(
        target, SALES_MEASURES, "listing_id", "left", countries=countries, **scope
    )

    def aggregate_by_week(df: DataFrame, _batch_id: int) -> DataFrame:
        week_columns = named(week_start_date=settings.calendar.week_of("order_date"))
        return SALES_MEASURES.of(
            df.where("order_date IS NOT NULL"), "listing_id", *week_columns
        )

    def merge_batch(totals_df: DataFrame, batch: Batch) -> None:
        updates_df = arrivals.rolling_windows(totals_df, weeks)
        target.merge(updates_df, partial(arrivals.add_up_windows, weeks=weeks), batch)

    sales_df = sales.filter_countries(_feed(spark, source, settings, target), countries)
    batch_handler = restate_and_build_batch_handler(
        versioned_weights, weights, aggregate_by_week, merge_batch
    )
    return catch_up(sales_df.select(SALE_COLUMNS), target, batch_handler).drop(
        *SALES_MEASURES.measures
    )


def stream_selling_spells(
    spark: SparkSession,
    source: Folders,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    *,
    gap_days: int = 7,
) -> DataFrame:
    """Sessionize each listing's sales into continuous periods to detect inactive listings."""
    base_dir = resolve_output_dir(spark, output_dir)
    target = hash_partitioned_table(
        spark, f"{base_dir}/selling_spells", "listing_id", settings
    )
    state = KeyedState(
        target, ["listing_id"], partial(arrivals.merge_spells, gap_days=gap_days)
    )
    intervals_df = arrivals.single_sale_intervals(
        _feed(spark, source, settings, target)
    )
    return catch_up(intervals_df, state, state.add)


def stream_late_sales(
    spark: SparkSession,
    source: Folders,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Measure the sales that arrive after their day's report and write them to `late_sales`.

    The totals have one row per day and country, which is small at any scale, so they use a
    streaming aggregation in Spark's state store. Late rows are written by the Parquet file sink.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    timestamped_source = "hourly_sales.loaded_at"
    target = StoredTable(spark, f"{base_dir}/sales_lateness")
    lateness_df = arrivals.late_arrival_stats(
        _feed(
            create_small_state_session(spark),
            source,
            settings,
            target,
            timestamped_source,
        )
    )

    def get_latest_totals(combined_df: DataFrame) -> DataFrame:
        latest_row = named(newest="max_by(struct(*), row_count)")
        return (
            combined_df.groupBy("order_date", "country_code")
            .agg(*latest_row)
            .select("newest.*")
        )

    def upsert_totals(updates_df: DataFrame, _batch_id: int) -> None:
        # Don't skip replayed batches: Spark must run them again to rebuild its state.
        # This is safe because the upsert is idempotent.
        target.merge(updates_df, get_latest_totals)

    late_sales_query = (
        _feed(spark, source, settings, target)
        .where(arrivals.IS_LATE)
        .writeStream.option("checkpointLocation", f"{base_dir}/late_sales/_progress")
        .trigger(availableNow=True)
        .start(f"{base_dir}/late_sales", "parquet")
    )
    try:
        result_df = catch_up(lateness_df, target, upsert_totals)
        late_sales_query.awaitTermination()
    finally:
        late_sales_query.stop()
    return result_df


def _feed(
    spark: SparkSession,
    source: Folders,
    settings: Settings,
    target: StoredTable,
    name: str = "hourly_sales",
) -> DataFrame:
    return open_stream(spark, source, name, settings.stream_batch_bytes, target.folder)
