"""Transformations for orders, order lines and cancellations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from brandledger.functions.amounts import cast_to_money, safe_divide, total
from brandledger.functions.dates import (
    truncate_to_day,
    to_local_date,
    local_midnight_in_utc,
)
from brandledger.functions.expressions import literal, matches, named, is_in
from brandledger.functions.periods import DAY, Period, ReportingCalendar
from brandledger.operators.catalog import sum_matches
from brandledger.operators.grouping import (
    among,
    count_occurrences,
    skewed_left_join,
    union_by_name,
    filter_by_key_range,
)
from brandledger.operators.joins import left_join_crowded
from brandledger.operators.tallies import AdditiveMeasures
from brandledger.operators.timespans import filter_by_time_ranges
from brandledger.sources.schemas import SCHEMAS
from brandledger.sources.tables import Tables

# Cancelling a line clears its quantity and price, so fall back to the initial values.
ORDERED_QUANTITY = "coalesce(nullif(quantity, 0), initial_quantity, 0)"
ORDERED_PRICE = "coalesce(item_price, initial_item_price)"
ORDERED_VALUES = {
    "ordered_quantity": ORDERED_QUANTITY,
    "ordered_price": ORDERED_PRICE,
    "promo_discount": "coalesce(item_promotion_discount, 0)",
}
PARTNER_BRAND = "coalesce(partner_name, vendor_name)"
IS_CANCELED = f"coalesce({matches('status', r'(?i)^ *cancell?ed *\z')}, false)"
OPEN_STATUSES = ("Pending", "Unshipped", "PartiallyShipped")
STATUS_REPORT_KEY = ("order_date_pst", "partner_brand", "status")
# Open orders are counted by purchase time, so that the oldest one can be retracted later.
BACKLOG_KEY = ("channel", "order_date_pst", "open_since")
ORDER_COUNT_MEASURES = AdditiveMeasures()
ORDER_LINE_MEASURES = AdditiveMeasures(
    {
        "tot_quantity": "ordered_quantity",
        "tot_item_price": cast_to_money("ordered_price"),
        "tot_promo_discount": cast_to_money("promo_discount"),
    }
)


def localize_orders(
    headers: DataFrame, timezone: str, start_date: date | None = None
) -> DataFrame:
    """Return headers with `order_id` and the local purchase date as `order_date_pst`.

    The optional `start_date` filter is applied to the stored UTC timestamp, so older rows are
    never converted.
    """
    if start_date is not None:
        headers = filter_by_time_ranges(
            headers, "purchase_date", Period.since(start_date - DAY)
        )
        headers = headers.where(
            f"purchase_date >= {local_midnight_in_utc(start_date, timezone)}"
        )
    local_date = to_local_date("purchase_date", timezone)
    return headers.selectExpr(
        "id AS order_id", f"{local_date} AS order_date_pst", "channel", "status"
    )


def restore_ordered_values(order_items: DataFrame) -> DataFrame:
    """Return lines with their original `ordered_quantity`, `ordered_price` and `promo_discount`.

    A quantity of 0 is treated as missing; a price of 0 is not.
    """
    return order_items.select("order_id", "seller_listing_id", *named(**ORDERED_VALUES))


def current_orders(headers: DataFrame) -> DataFrame:
    """Deduplicate headers to the latest record per order, dropping null ids.

    Ties on `updated_at` resolve to the greatest status, channel and purchase time, with nulls
    sorting lowest, so the result doesn't depend on row order.
    """
    # Select the id from the struct too, so Spark can still split skewed downstream joins on it.
    latest_record = "max(struct(updated_at, status, channel, purchase_date, id))"
    return (
        headers.where("id IS NOT NULL")
        .groupBy("id")
        .agg(*named(state=latest_record))
        .select(*(f"state.{name}" for name in SCHEMAS["order_headers"].names))
    )


def enrich_order_lines(orders: DataFrame, tables: Tables) -> DataFrame:
    """Join localized `orders` to their lines, vendors and brand owners, one row per match.

    An order without lines appears once, with 0 units.
    """
    sellers = (
        tables.seller_listings.selectExpr(
            "id AS seller_listing_id", "catalog_listing_id AS listing_id", "vendor_name"
        )
        .join(tables.listings.select("listing_id", "product_id"), "listing_id", "left")
        .join(
            tables.products.selectExpr("id AS product_id", "partner_name"),
            "product_id",
            "left",
        )
        .selectExpr(
            "seller_listing_id",
            "vendor_name",
            "partner_name",
            f"{PARTNER_BRAND} AS partner_brand",
        )
    )
    return (
        skewed_left_join(orders, restore_ordered_values(tables.order_items), "order_id")
        .fillna(0, ["ordered_quantity", "promo_discount"])
        .transform(left_join_crowded, sellers, "seller_listing_id")
        .select(*orders.columns, *sellers.columns, *ORDERED_VALUES)
    )


def filter_channel(orders: DataFrame, channel: str) -> DataFrame:
    """Filter orders or lines to one sales channel by exact match."""
    return orders.where(f"channel = {literal(channel)}")


def brand_exclusion_reason_expr(excluded_brands: Sequence[str]) -> str:
    """Build a SQL expression for a line's vendor or brand owner exclusion reason, else `kept`.

    The vendor is required; the brand owner may be null.
    """
    return (
        "CASE WHEN vendor_name IS NULL THEN 'no_vendor'"
        f" WHEN {is_in('vendor_name', excluded_brands)} THEN 'excluded_vendor'"
        f" WHEN {is_in('partner_name', excluded_brands)} THEN 'excluded_partner' ELSE 'kept' END"
    )


def exclude_brands(df: DataFrame, excluded_brands: Sequence[str]) -> DataFrame:
    """Drop rows with a null vendor, or with an excluded vendor or brand owner."""
    return df.where(f"{brand_exclusion_reason_expr(excluded_brands)} = 'kept'")


def scope_order_lines(
    lines: DataFrame, channel: str, excluded_brands: Sequence[str]
) -> DataFrame:
    """Filter enriched lines to the scope of the cancellations report."""
    return exclude_brands(filter_channel(lines, channel), excluded_brands)


def seller_paths(tables: Tables) -> DataFrame:
    """Return distinct join paths from seller listing to brand owner, with row counts per table."""
    sellers = count_occurrences(
        tables.seller_listings,
        "seller_rows",
        "id AS seller_listing_id",
        "catalog_listing_id AS listing_id",
        "vendor_name",
    )
    listings = count_occurrences(
        tables.listings, "listing_rows", "listing_id", "product_id"
    )
    products = count_occurrences(
        tables.products, "product_rows", "id AS product_id", "partner_name"
    )
    return sellers.join(listings, "listing_id", "left").join(
        products, "product_id", "left"
    )


def seller_brand_weights(join_paths: DataFrame) -> DataFrame:
    """Count `matches` per `seller_listing_id` and `partner_brand`."""
    return sum_matches(
        join_paths, "seller_listing_id", f"{PARTNER_BRAND} AS partner_brand"
    )


def order_status_rollup(order_lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum ordered units and amounts by local date, brand and status.

    `order_lines` is localized orders joined to restored lines. These are pre-aggregated by seller
    listing, so even a hot listing contributes only one row per date and status to the brand join.
    """
    listing_totals = order_lines.groupBy(
        "seller_listing_id", "order_date_pst", "status"
    ).agg(*named(**{name: f"sum({name})" for name in ORDERED_VALUES}))
    weighted_sums = named(
        tot_quantity="sum(ordered_quantity * matches)",
        tot_item_price=cast_to_money("sum(ordered_price * matches)"),
        tot_promo_discount=cast_to_money("sum(promo_discount * matches)"),
    )
    joined = listing_totals.join(weights, "seller_listing_id")
    return _with_gross_revenue(joined.groupBy(*STATUS_REPORT_KEY).agg(*weighted_sums))


def add_up_status_totals(tallies: DataFrame) -> DataFrame:
    """Sum `ORDER_LINE_MEASURES` deltas by local date, brand and status, dropping net-zero rows."""
    return _with_gross_revenue(ORDER_LINE_MEASURES.net(tallies, *STATUS_REPORT_KEY))


def _with_gross_revenue(totals: DataFrame) -> DataFrame:
    """Compute gross revenue by adding discounts back, since prices are net of promotions."""
    gross_revenue = named(
        total_gross_revenue=cast_to_money("tot_item_price + tot_promo_discount")
    )
    return totals.select("*", *gross_revenue)


def scope_audit(
    orders: DataFrame,
    tables: Tables,
    start_date: date,
    channel: str,
    excluded_brands: Sequence[str],
) -> DataFrame:
    """Count rows, orders and units by status and the first filter that excludes them, or `kept`."""
    header_outcome = (
        "CASE WHEN order_date_pst IS NULL THEN 'no_date'"
        f" WHEN order_date_pst < {literal(start_date)} THEN 'before_start'"
        f" WHEN channel IS DISTINCT FROM {literal(channel)} THEN 'other_channel' END"
    )
    headers = count_occurrences(
        orders, "copies", "order_id", "status", f"{header_outcome} AS header_outcome"
    )
    sellers = sum_matches(
        seller_paths(tables),
        "seller_listing_id",
        f"{brand_exclusion_reason_expr(excluded_brands)} AS line_outcome",
    )
    lines = (
        restore_ordered_values(tables.order_items)
        .join(sellers, "seller_listing_id", "left")
        .fillna({"matches": 1, "line_outcome": "no_vendor"})
        .groupBy("order_id", "line_outcome")
        .agg(*named(line_count="sum(matches)", units="sum(ordered_quantity * matches)"))
    )
    count_aggs = named(
        row_count="sum(copies * coalesce(line_count, 1))",
        order_count="count(DISTINCT order_id)",
        ordered_units=total("copies * units"),
    )
    return (
        headers.join(lines, "order_id", "left")
        .groupBy(
            *named(outcome="coalesce(header_outcome, line_outcome, 'no_lines')"),
            "status",
        )
        .agg(*count_aggs)
    )


def cancellation_rates(
    tables: Tables, timezone: str, calendar: ReportingCalendar
) -> DataFrame:
    """Compute current order and unit cancellation rates by local week, channel and vendor."""
    orders = localize_orders(current_orders(tables.order_headers), timezone).select(
        "order_id",
        "channel",
        *named(week_start=calendar.week_of("order_date_pst"), is_canceled=IS_CANCELED),
    )
    vendor_orders = (
        restore_ordered_values(tables.order_items)
        .join(
            _seller_values(tables.seller_listings, "vendor_name"), "seller_listing_id"
        )
        .groupBy("order_id", "vendor_name")
        .agg(*named(units="sum(ordered_quantity)"))
    )
    count_aggs = named(
        order_count="count(*)",
        canceled_orders="count_if(is_canceled)",
        ordered_units=total("units"),
        canceled_units=total("units", "is_canceled"),
    )
    rate_cols = named(
        order_rate=safe_divide("canceled_orders", "order_count"),
        unit_rate=safe_divide("canceled_units", "ordered_units"),
    )
    return (
        vendor_orders.join(orders.where("week_start IS NOT NULL"), "order_id")
        .groupBy("week_start", "channel", "vendor_name")
        .agg(*count_aggs)
        .select("*", *rate_cols)
    )


def reconcile_with_sales(tables: Tables, start_date: date) -> DataFrame:
    """Find unit mismatches between uncanceled orders and sales, by listing and UTC date.

    Covers dates from `start_date` on. Only listings present in the order system are compared, and
    returns are excluded.
    """
    listings = _seller_values(
        tables.seller_listings, "catalog_listing_id AS listing_id"
    )
    period = Period.since(start_date)
    recent_ids = filter_by_time_ranges(
        tables.order_headers, "purchase_date", period
    ).selectExpr("id", "id AS order_id")
    orders = (
        current_orders(filter_by_key_range(tables.order_headers, recent_ids, "id"))
        .where(f"{period.contains('purchase_date')} AND NOT {IS_CANCELED}")
        .select(*named(order_id="id", order_date=truncate_to_day("purchase_date")))
    )
    ordered_units = (
        restore_ordered_values(
            filter_by_key_range(tables.order_items, recent_ids, "order_id")
        )
        .join(orders, "order_id")
        .groupBy("seller_listing_id", "order_date")
        .agg(*named(ordered="sum(ordered_quantity)"))
        .join(listings, "seller_listing_id")
    )
    sold_units = (
        filter_by_time_ranges(tables.hourly_sales, "order_date", period)
        .where("quantity > 0")
        .select(
            "listing_id",
            *named(order_date=truncate_to_day("order_date"), sold="quantity"),
        )
    )
    return (
        union_by_name(ordered_units, sold_units)
        .groupBy("listing_id", "order_date")
        .agg(*named(ordered_units=total("ordered"), sold_units=total("sold")))
        .where("ordered_units <> sold_units")
        .transform(among, listings, "listing_id")
        .selectExpr("*", "sold_units - ordered_units AS units_gap")
    )


def backlog_changes(before: DataFrame, after: DataFrame, timezone: str) -> DataFrame:
    """Compute order count deltas per `BACKLOG_KEY` between two versions of `current_orders`."""
    key_cols = named(
        order_date_pst=to_local_date("purchase_date", timezone),
        open_since=f"if({is_in('status', OPEN_STATUSES)}, struct(purchase_date), NULL)",
    )
    old_counts, new_counts = (
        ORDER_COUNT_MEASURES.of(df, "channel", *key_cols) for df in (before, after)
    )
    return union_by_name(new_counts, ORDER_COUNT_MEASURES.times(old_counts, "-1"))


def add_up_backlog(changes: DataFrame) -> DataFrame:
    """Sum the deltas from `backlog_changes` into net counts per `BACKLOG_KEY`."""
    return ORDER_COUNT_MEASURES.net(changes, *BACKLOG_KEY)


def open_order_backlog(backlog_counts: DataFrame) -> DataFrame:
    """Count total and open orders by channel and local date from `add_up_backlog` output."""
    metrics = named(
        order_count="sum(row_count)",
        open_orders=total("row_count", "open_since IS NOT NULL"),
        oldest_open_purchase="min(open_since.purchase_date)",
    )
    return backlog_counts.groupBy("channel", "order_date_pst").agg(*metrics)


def _seller_values(seller_listings: DataFrame, column: str) -> DataFrame:
    pairs = seller_listings.selectExpr("id AS seller_listing_id", column)
    return pairs.dropna(subset=pairs.columns[1:]).distinct()
