"""Order jobs: the cancellations report, its intermediate datasets and reconciliation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.periods import Period
from brandledger.operators import orders
from brandledger.operators.grouping import is_broadcastable, prefilter_by_keys
from brandledger.operators.timespans import filter_by_time_ranges
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.tables import (
    ORDER_STATES,
    ORDERS,
    SELLER_CATALOG,
    Source,
    Tables,
    open_tables,
)

TABLES = (*ORDERS, *SELLER_CATALOG)


def daily_cancellations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate originally ordered units and gross revenue by local date, brand and order status.

    Covers one channel from the start date onward, omits excluded brands, and sorts by brand and
    date. All statuses are included, and every recorded state of an order is counted.
    """
    tables = open_tables(spark, source, *TABLES)
    headers = reported_orders(tables.order_headers, settings)
    items = tables.order_items
    # Prefiltering adds a scan of the headers, so only do it when the join would shuffle the items.
    if not is_broadcastable(headers):
        items = prefilter_by_keys(items, headers, "order_id")
    lines = headers.join(orders.restore_ordered_values(items), "order_id")
    report = orders.order_status_rollup(lines, reported_sellers(tables, settings))
    return report.orderBy("partner_brand", "order_date_pst", "status")


def order_items_on_day(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all columns of the order lines whose stored UTC timestamp is on the extract date."""
    period = Period(settings.extract_day, settings.extract_day)
    return filter_by_time_ranges(
        open_tables(spark, source, "order_items").order_items, "created_at", period
    )


def localize_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return order states for purchases since the start date, dated in the reporting time zone."""
    headers = open_tables(spark, source, "order_headers").order_headers
    return orders.localize_orders(headers, settings.time_zone, settings.start_day)


def restore_ordered_values(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every order line with its pre-cancellation quantity and price."""
    return orders.restore_ordered_values(
        open_tables(spark, source, "order_items").order_items
    )


def enrich_order_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the order-line fact table with local date, status, brand and original order values."""
    tables = open_tables(spark, source, *TABLES)
    headers = orders.localize_orders(tables.order_headers, settings.time_zone)
    return orders.enrich_order_lines(headers, tables).drop("partner_name")


def scope_order_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the order lines aggregated by the cancellations report, for drill-down."""
    tables = open_tables(spark, source, *TABLES)
    headers = orders.localize_orders(
        tables.order_headers, settings.time_zone, settings.start_day
    )
    headers = orders.filter_channel(headers, settings.channel)
    items = prefilter_by_keys(tables.order_items, headers, "order_id")
    lines = orders.enrich_order_lines(
        headers, Tables(**vars(tables) | {"order_items": items})
    )
    in_scope = orders.scope_order_lines(
        lines, settings.channel, settings.excluded_brands
    )
    return in_scope.drop("partner_name")


def order_status_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cancellations report metrics for all channels, dates and known seller listings."""
    tables = open_tables(spark, source, *TABLES)
    headers = orders.localize_orders(tables.order_headers, settings.time_zone)
    lines = headers.join(orders.restore_ordered_values(tables.order_items), "order_id")
    weights = orders.seller_brand_weights(orders.seller_paths(tables))
    return orders.order_status_rollup(lines, weights)


def order_scope_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the order lines dropped by each cancellations report filter, by status."""
    tables = open_tables(spark, source, *TABLES)
    headers = orders.localize_orders(tables.order_headers, settings.time_zone)
    return orders.scope_audit(
        headers, tables, settings.start_day, settings.channel, settings.excluded_brands
    )


def cancellation_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly order and unit cancellation rates per vendor from current order states."""
    tables = open_tables(spark, source, *ORDER_STATES, "seller_listings")
    return orders.cancellation_rates(tables, settings.time_zone, settings.calendar)


def reconcile_orders_with_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find unit mismatches between the order system and the sales feed by listing and date."""
    tables = open_tables(
        spark, source, *ORDER_STATES, "seller_listings", "hourly_sales"
    )
    return orders.reconcile_with_sales(tables, settings.start_day)


def reported_orders(headers: DataFrame, settings: Settings) -> DataFrame:
    """Return localized orders for the report's channel and dates; `headers` may be a stream."""
    localized = orders.localize_orders(headers, settings.time_zone, settings.start_day)
    return orders.filter_channel(localized, settings.channel).drop("channel")


def reported_sellers(tables: Tables, settings: Settings) -> DataFrame:
    """Return the weight (join fan-out) per seller listing and brand, omitting excluded brands."""
    join_paths = orders.exclude_brands(
        orders.seller_paths(tables), settings.excluded_brands
    )
    return orders.seller_brand_weights(join_paths)
