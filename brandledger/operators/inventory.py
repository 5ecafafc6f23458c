"""Inventory metrics from daily snapshots: owned stock, weeks of supply and stockouts.

Stock levels are not additive across days. Window functions here run over one item's daily or weekly
aggregates, so partition size is bounded by the date range regardless of the item's raw row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc

from brandledger.functions.amounts import cast_to_money, rate, safe_divide, total
from brandledger.functions.dates import truncate_to_month
from brandledger.functions.expressions import literal, matches, named, is_in
from brandledger.functions.periods import DAY, Period, ReportingCalendar
from brandledger.operators.grouping import (
    fill_missing_dates,
    union_by_name,
    with_running_totals,
)
from brandledger.operators.timespans import find_latest_date

# Owner and condition patterns for third-party and on-order stock. They match loosely, so
# "Non-Orderable" counts as on order. Stock with a null owner or condition isn't owned either.
NOT_OWNED_PATTERN = "(?is)no.*ownership"
ON_ORDER_PATTERN = "(?is)on.*order"
IS_ON_ORDER = matches("stock_condition", ON_ORDER_PATTERN)
IS_OWNED = (
    f"(is_virtual IS NOT TRUE AND NOT {IS_ON_ORDER}"
    f" AND NOT {matches('subsidiary_entity', NOT_OWNED_PATTERN)})"
)
# Stock inbound from a supplier. The stricter regex avoids the false positives of ON_ORDER_PATTERN.
IS_INBOUND = (
    f"(is_virtual IS NOT TRUE AND {matches('stock_condition', '(?i)^on.order')}"
    f" AND NOT {matches('subsidiary_entity', NOT_OWNED_PATTERN)})"
)
ITEM_REGION = ["master_id", "region_code"]
HAS_KEY = (
    "(master_id IS NOT NULL AND region_code IS NOT NULL AND snapshot_date IS NOT NULL)"
)


def filter_regions(
    inventory: DataFrame, regions: Sequence[str], end_date: date
) -> DataFrame:
    """Filter inventory to the given regions, up to and including `end_date`."""
    date_filter = f"snapshot_date <= {literal(end_date)}"
    return inventory.where(f"{is_in('region_code', regions)} AND {date_filter}")


def latest_snapshot(
    inventory: DataFrame, regions: Sequence[str], as_of: date
) -> DataFrame:
    """Return the latest snapshot across `regions` up to `as_of`, omitting regions that lag."""
    history = filter_regions(inventory, regions, as_of)
    return history.where(
        col("snapshot_date") == find_latest_date(history, "snapshot_date", as_of)
    )


def latest_regional_snapshots(inventory: DataFrame, as_of: date) -> DataFrame:
    """Return each region's own latest snapshot up to `as_of`."""
    history = inventory.where(f"snapshot_date <= {literal(as_of)}")
    latest = history.groupBy("region_code").agg(
        *named(snapshot_date="max(snapshot_date)")
    )
    # Distinct dates are few enough to collect. As literals, they let the scan prune all other days.
    dates = [day for (day,) in latest.select("snapshot_date").distinct().collect()]
    return history.where(col("snapshot_date").isin(dates)).join(latest, latest.columns)


def owned_inventory(snapshot: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Join owned inventory to the brand map, returning one row per match."""
    key_cols = ["snapshot_date", *ITEM_REGION]
    amount_cols = ["quantity", "inventory_value_usd"]
    return (
        snapshot.where(IS_OWNED)
        .select(*key_cols, *amount_cols)
        .join(brand_map, "master_id")
        .select(*key_cols, "catalog_brand", *amount_cols)
    )


def inventory_by_brand(snapshot: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum owned units and inventory value by brand and snapshot date."""
    weighted_sums = named(
        inventory_units="sum(units * matches)",
        inventory_value_usd=cast_to_money("sum(value * matches)"),
    )
    return (
        snapshot.where(IS_OWNED)
        .groupBy("master_id", *named(inv_asof_date="snapshot_date"))
        .agg(*named(units="sum(quantity)", value="sum(inventory_value_usd)"))
        .join(weights, "master_id")
        .groupBy("catalog_brand", "inv_asof_date")
        .agg(*weighted_sums)
    )


def owned_units(inventory: DataFrame, *grain: str, **conditions: str) -> DataFrame:
    """Sum owned units as `stock` by `master_id` and `grain`, treating null quantities as 0.

    Each entry in `conditions` adds a column that sums the units of the rows matching its
    predicate. The sum is null if no matching row has a quantity.
    """
    filtered_sums = {
        name: f"sum(quantity) FILTER (WHERE {cond})"
        for name, cond in conditions.items()
    }
    return (
        inventory.where(f"master_id IS NOT NULL AND {IS_OWNED}")
        .groupBy("master_id", *grain)
        .agg(*named(stock=total("quantity"), **filtered_sums))
    )


def item_weeks_of_supply(
    snapshot: DataFrame, demand: DataFrame, weeks: int
) -> DataFrame:
    """Compute weeks of supply per item: owned stock divided by average demand over `weeks`."""
    agg_exprs = named(
        inventory_units=total("quantity"), forecast_units=rate(total("weekly_units"))
    )
    stock = snapshot.where(IS_OWNED).select("master_id", "quantity")
    return (
        union_by_name(stock, demand.select("master_id", "weekly_units"))
        .where("master_id IS NOT NULL")
        .groupBy("master_id")
        .agg(*agg_exprs)
        .select(
            "*",
            *named(
                wos_weeks=safe_divide(
                    "inventory_units", safe_divide("forecast_units", weeks)
                )
            ),
        )
    )


def replenishment_needs(
    snapshot: DataFrame,
    demand: DataFrame,
    forecast_errors: DataFrame,
    weeks: int,
    service_level: float,
) -> DataFrame:
    """Compute the order quantity per item and region needed to reach `service_level`.

    The service level is the probability of meeting demand. `demand` has `weeks` weeks of
    `weekly_units` by `region_code`, and `forecast_errors` has each item's `weekly_error`. Errors
    are assumed independent and normally distributed, so their variance scales with the number of
    weeks and is allocated to regions by their share of demand.
    """
    safety_factor = NormalDist().inv_cdf(service_level) * math.sqrt(weeks)
    position_aggs = {
        "owned_units": total("quantity", IS_OWNED),
        "inbound_units": total("quantity", IS_INBOUND),
        "forecast_units": rate(total("weekly_units")),
    }
    demand_share = safe_divide(
        "forecast_units", "sum(forecast_units) OVER (PARTITION BY master_id)"
    )
    safety_stock = (
        f"{literal(safety_factor)} * zeroifnull(weekly_error) * sqrt({demand_share})"
    )
    shortfall = "ceil(forecast_units - owned_units - inbound_units + safety_units)"
    return (
        union_by_name(snapshot, demand.select(*ITEM_REGION, "weekly_units"))
        .where("master_id IS NOT NULL")
        .groupBy(ITEM_REGION)
        .agg(*named(**position_aggs))
        .where("forecast_units > 0")
        .join(forecast_errors, "master_id", "left")
        .select(*ITEM_REGION, *position_aggs, *named(safety_units=safety_stock))
        .select("*", *named(order_units=shortfall))
        .where("order_units > 0")
    )


def stock_ages(inventory: DataFrame) -> DataFrame:
    """Split the last known owned stock per item and region into FIFO lots with their ages.

    The opening level and each increase count as a lot. Under FIFO the remaining stock comes from
    the latest receipts, so each lot retains the part of the last level that later lots don't
    cover. This avoids simulating a queue day by day.
    """
    item_window = "PARTITION BY master_id, region_code ORDER BY received_on DESC"
    later_lots_window = (
        f"{item_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    history_cols = named(
        previous=f"lead(level) OVER ({item_window})",
        last_seen=f"first(received_on) OVER ({item_window})",
        last_level=f"first(level) OVER ({item_window})",
        last_value=f"first(value) OVER ({item_window})",
    )
    unallocated_units = (
        f"last_level - zeroifnull(sum(received_units) OVER ({later_lots_window}))"
    )
    lot_cols = ("received_on", "last_seen", "received_units", "remaining_units")
    aging_cols = named(
        is_opening="previous IS NULL",
        age_days="datediff(last_seen, received_on)",
        remaining_value_usd=safe_divide(
            "double(last_value) * remaining_units", "last_level"
        ),
    )
    return (
        inventory.where(f"{HAS_KEY} AND {IS_OWNED} AND quantity IS NOT NULL")
        .groupBy(*ITEM_REGION, *named(received_on="snapshot_date"))
        .agg(
            *named(
                level="greatest(sum(quantity), 0)", value=total("inventory_value_usd")
            )
        )
        .select("*", *history_cols)
        .selectExpr("*", "level - zeroifnull(previous) AS received_units")
        .where("received_units > 0")
        .selectExpr(
            "*", f"least(received_units, {unallocated_units}) AS remaining_units"
        )
        .where("remaining_units > 0")
        .select(*ITEM_REGION, *lot_cols, *aging_cols)
    )


def runout_projection(snapshot: DataFrame, demand: DataFrame) -> DataFrame:
    """Project each item's weekly closing stock; `is_runout` flags its first week below 0."""
    running_window = "OVER (PARTITION BY master_id ORDER BY week_start)"
    closing_units = rate(f"coalesce(stock, 0) - sum(forecast_units) {running_window}")
    is_first_shortfall = (
        f"closing_units < 0 AND count_if(closing_units < 0) {running_window} = 1"
    )
    return (
        demand.where("master_id IS NOT NULL")
        .groupBy("master_id", "week_start")
        .agg(*named(forecast_units=rate("sum(weekly_units)")))
        .join(owned_units(snapshot), "master_id", "left")
        .select(
            "master_id",
            "week_start",
            "forecast_units",
            *named(closing_units=closing_units),
        )
        .select("*", *named(is_runout=is_first_shortfall))
    )


def stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots without owned stock, per item and region.

    Out-of-stock days are grouped by their next restock date, so days without a snapshot neither
    end an episode nor count towards it.
    """
    reverse_window = (
        "OVER (PARTITION BY master_id, region_code ORDER BY snapshot_date DESC)"
    )
    episode_aggs = {
        "first_day": "min(snapshot_date)",
        "last_day": "max(snapshot_date)",
        "out_days": "count(*)",
    }
    return (
        owned_units(inventory, "region_code", "snapshot_date")
        .select(
            "*",
            *named(
                restocked_on=f"min(if(stock > 0, snapshot_date, NULL)) {reverse_window}"
            ),
        )
        .where("stock <= 0")
        .groupBy(*ITEM_REGION, "restocked_on")
        .agg(*named(**episode_aggs))
        .select(*ITEM_REGION, *episode_aggs, "restocked_on")
    )


def lost_sales(inventory: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Estimate the units each item lost to stockouts, based on its in-stock sales rate.

    `daily_sales` has `units` per `master_id` and `snapshot_date`.
    """
    agg_exprs = named(
        stocked_days="count_if(stock > 0)",
        out_days="count_if(stock <= 0)",
        stocked_units=total("units", "stock > 0"),
        out_units=total("units", "stock <= 0"),
    )
    shortfall = "greatest(stocked_units * out_days - out_units * stocked_days, 0)"
    return (
        owned_units(inventory, "snapshot_date")
        .join(daily_sales, ["master_id", "snapshot_date"], "left")
        .groupBy("master_id")
        .agg(*agg_exprs)
        .where("stocked_days > 0 AND out_days > 0")
        .select("*", *named(lost_units=safe_divide(shortfall, "stocked_days")))
    )


def sell_through_rate(
    inventory: DataFrame, weekly_sales: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compute sold / (sold + closing) units per item, region and week with owned inventory.

    `weekly_sales` has `units` per `master_id`, `region_code` and reporting `week_start`.
    """
    join_keys = [*ITEM_REGION, "week_start"]
    available_units = "sold_units + closing_units"
    sell_through = (
        f"if({available_units} > 0, {safe_divide('sold_units', available_units)}, NULL)"
    )
    return (
        owned_units(inventory, "region_code", "snapshot_date")
        .groupBy(*ITEM_REGION, *named(week_start=calendar.week_of("snapshot_date")))
        .agg(*named(closing_units="max_by(stock, snapshot_date)"))
        .join(weekly_sales, join_keys, "left")
        .selectExpr(*join_keys, "coalesce(units, 0) AS sold_units", "closing_units")
        .select("*", *named(sell_through=sell_through))
    )


def turnover(
    inventory: DataFrame, weights: DataFrame, daily_sales: DataFrame
) -> DataFrame:
    """Compute owned inventory turnover by brand, region and month.

    `daily_sales` has `revenue` and `units` per `catalog_brand`, `region_code` and `snapshot_date`.
    Days without inventory rows are excluded from both sales and stock, so a missed load doesn't
    inflate turnover.
    """
    daily_keys = ["catalog_brand", "region_code", "snapshot_date"]

    def divide_if_positive(dividend: str, divisor: str) -> str:
        return f"if({divisor} > 0, {safe_divide(dividend, divisor)}, NULL)"

    agg_exprs = named(
        stock_days="count(*)",
        unit_days="sum(stock)",
        dollar_days="sum(value)",
        sold_units=total("units"),
        revenue=cast_to_money(total("revenue")),
    )
    metrics = named(
        stock_days="stock_days",
        avg_units=safe_divide("unit_days", "stock_days"),
        avg_value_usd=safe_divide("dollar_days", "stock_days"),
        sold_units="sold_units",
        revenue="revenue",
        annual_turns=divide_if_positive("365D * sold_units", "unit_days"),
        days_of_stock=divide_if_positive("unit_days", "sold_units"),
        annual_revenue_per_stock_usd=divide_if_positive("365 * revenue", "dollar_days"),
    )
    return (
        inventory.where(IS_OWNED)
        .groupBy(*ITEM_REGION, "snapshot_date")
        .agg(*named(stock=total("quantity"), value=total("inventory_value_usd")))
        .join(weights.where("catalog_brand IS NOT NULL"), "master_id")
        .groupBy(daily_keys)
        .agg(*named(stock="sum(stock * matches)", value="sum(value * matches)"))
        .join(daily_sales, daily_keys, "left")
        .groupBy(
            *daily_keys[:2], *named(month_start=truncate_to_month("snapshot_date"))
        )
        .agg(*agg_exprs)
        .select(*daily_keys[:2], "month_start", *metrics)
    )


def fill_calendar(inventory: DataFrame, period: Period) -> DataFrame:
    """Forward-fill stock per item and region over each day of `period`, regardless of owner."""
    next_snapshot_date = (
        f"lead(observed_on, 1, {literal(period.end)})"
        " OVER (PARTITION BY master_id, region_code ORDER BY observed_on)"
    )
    validity_range = named(
        first_day=f"greatest(observed_on, {literal(period.first)})",
        last_day=f"date_sub({next_snapshot_date}, 1)",
    )
    return (
        inventory.where(f"{HAS_KEY} AND snapshot_date <= {literal(period.last)}")
        .groupBy(*ITEM_REGION, *named(observed_on="snapshot_date"))
        .agg(*named(units=total("quantity")))
        .select("*", *validity_range)
        .where("first_day <= last_day")
        .selectExpr(
            *ITEM_REGION,
            "explode(sequence(first_day, last_day)) AS stock_date",
            "observed_on",
            "units",
        )
        .selectExpr("*", "datediff(stock_date, observed_on) AS age_days")
    )


def load_counts(inventory: DataFrame) -> DataFrame:
    """Count rows and distinct items by region and snapshot date."""
    return inventory.groupBy("region_code", "snapshot_date").agg(
        *named(row_count="count(*)", item_count="count(DISTINCT master_id)")
    )


def load_calendar(daily_counts: DataFrame, period: Period) -> DataFrame:
    """Return `load_counts` for each day of `period`, with the region's previous load item count."""
    count_cols = ("row_count", "item_count")
    padded_period = Period(period.first - DAY, period.last)
    # Assign the latest earlier load to the day before the period, so the lag can find it.
    bucket_date = f"greatest(loaded_on, {literal(padded_period.first)})"
    loads = (
        daily_counts.withColumnRenamed("snapshot_date", "loaded_on")
        .groupBy("region_code", *named(snapshot_date=bucket_date))
        .agg(*named(**{name: f"max_by({name}, loaded_on)" for name in count_cols}))
    )
    previous_item_count = (
        "lag(nullif(item_count, 0)) IGNORE NULLS"
        " OVER (PARTITION BY region_code ORDER BY snapshot_date)"
    )
    return (
        fill_missing_dates(
            loads,
            ["region_code"],
            "snapshot_date",
            padded_period.every("day"),
            *count_cols,
        )
        .select("*", *named(previous_item_count=previous_item_count))
        .where(period.contains("snapshot_date"))
    )


def owned_amounts(inventory: DataFrame) -> DataFrame:
    """Select `owned_units` and `owned_value_usd` per row; both are null for unowned stock."""
    amount_cols = named(
        owned_units=f"if({IS_OWNED}, quantity, NULL)",
        owned_value_usd=f"if({IS_OWNED}, inventory_value_usd, NULL)",
    )
    return inventory.where(HAS_KEY).select(*ITEM_REGION, "snapshot_date", *amount_cols)


def last_known_stock(amounts: DataFrame, as_of: date) -> DataFrame:
    """Sum `owned_amounts` per item and region on its latest date up to `as_of` and each later date.

    The input may include previous results, which allows incremental updates.
    """
    sum_aggs = {
        "owned_units": total("owned_units"),
        "owned_value_usd": cast_to_money(total("owned_value_usd")),
    }
    latest_aggs = {name: f"max_by({name}, day)" for name in sum_aggs}
    return (
        amounts.groupBy(*ITEM_REGION, *named(day="snapshot_date"))
        .agg(*named(**sum_aggs))
        .groupBy(*ITEM_REGION, *named(due_on=f"greatest(day, {literal(as_of)})"))
        .agg(*named(snapshot_date="max(day)", **latest_aggs))
        .drop("due_on")
    )


def abc_classes(item_revenue: DataFrame, a_percent: int, b_percent: int) -> DataFrame:
    """Rank items with positive `revenue` and assign ABC classes by preceding cumulative share."""
    ranked = with_running_totals(
        item_revenue.where("revenue > 0").select("master_id", "revenue"),
        [],
        [desc("revenue"), asc("master_id")],
        items="1",
        earned="revenue",
    )
    scaled_prior_revenue = "100 * (earned_so_far - revenue)"
    abc_class = (
        f"CASE WHEN {scaled_prior_revenue} < {literal(a_percent)} * earned_total THEN 'A'"
        f" WHEN {scaled_prior_revenue} < {literal(b_percent)} * earned_total THEN 'B' ELSE 'C' END"
    )
    ranking_cols = named(
        revenue_rank="items_so_far",
        cumulative_share=safe_divide("earned_so_far", "earned_total"),
        abc_class=abc_class,
    )
    return ranked.select("master_id", "revenue", *ranking_cols)
