"""Sales aggregations by brand, item and manager.

Sales are always pre-aggregated by listing before the catalog join. Even the hottest listing then
contributes only one row per period, and the join behaves the same whether or not the catalog is
small enough for Spark to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brandledger.functions.amounts import cast_to_money, total
from brandledger.functions.dates import truncate_to_day, truncate_to_month
from brandledger.functions.expressions import named, is_in
from brandledger.functions.periods import Period, ReportingCalendar
from brandledger.operators.joins import left_join_crowded
from brandledger.operators.tallies import AdditiveMeasures
from brandledger.operators.timespans import filter_by_time_ranges

# A sale counts once per catalog match, and once if its listing is unmatched.
WEIGHTED_REVENUE = "revenue * coalesce(matches, 1)"
WEIGHTED_UNITS = "units * coalesce(matches, 1)"
SALES_MEASURES = AdditiveMeasures(
    {
        "converted_revenue": cast_to_money("converted_revenue"),
        "quantity_sold": "quantity",
    }
)
DAY_BRAND = ("order_date", "catalog_brand")
# Spark sorts fast only with a high-cardinality leading key, which neither date nor brand provides.
DAY_BRAND_HASH = f"xxhash64({', '.join(DAY_BRAND)})"


def filter_countries(sales: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Filter sales to the given country codes by exact match."""
    return sales.where(is_in("country_code", countries))


def filter_periods(sales: DataFrame, *periods: Period) -> DataFrame:
    """Filter sales to those in any of the given periods."""
    return filter_by_time_ranges(sales, "order_date", *periods)


def trailing_complete_weeks(
    sales: DataFrame, calendar: ReportingCalendar, weeks: int
) -> DataFrame:
    """Filter sales to the last `weeks` complete planning weeks."""
    return filter_periods(sales, calendar.complete_planning_weeks(weeks))


def attribute_sales(sales: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Return each sale with its day and brand, once per match; unmatched sales get a null brand."""
    columns = ["listing_id", "country_code", "converted_revenue", "quantity"]
    return (
        sales.select(*named(order_date=truncate_to_day("order_date")), *columns)
        .transform(left_join_crowded, brand_map, "listing_id")
        .select("order_date", *columns[:2], "catalog_brand", *columns[2:])
    )


def listing_sales(sales: DataFrame, **grain: str) -> DataFrame:
    """Sum `revenue` and `units` by `listing_id` and the named expressions in `grain`."""
    return sales.groupBy("listing_id", *named(**grain)).agg(
        *named(revenue="sum(converted_revenue)", units="sum(quantity)")
    )


def brand_sales(
    sales: DataFrame, weights: DataFrame, how: str = "left", **grain: str
) -> DataFrame:
    """Sum `revenue` and `units` by `grain` and `catalog_brand`; all-null amounts sum to null.

    Listings missing from `weights` are grouped under a null brand, or dropped with `how="inner"`.
    """
    return (
        listing_sales(sales, **grain)
        .join(weights, "listing_id", how)
        .groupBy(*grain, "catalog_brand")
        .agg(
            *named(
                revenue=cast_to_money(f"sum({WEIGHTED_REVENUE})"),
                units=f"sum({WEIGHTED_UNITS})",
            )
        )
    )


def item_sales(sales: DataFrame, listing_items: DataFrame, **grain: str) -> DataFrame:
    """Sum `revenue` and `units` by `master_id` and `grain`, counting each sale once per item."""
    return (
        listing_sales(sales, **grain)
        .join(listing_items, "listing_id")
        .groupBy("master_id", *grain)
        .agg(*named(revenue=cast_to_money(total("revenue")), units=total("units")))
    )


def daily_brand_sales(
    sales: DataFrame, weights: DataFrame, how: str = "left", **grain: str
) -> DataFrame:
    """Sum `converted_revenue` and `quantity_sold` for each day, brand and `grain` with sales."""
    daily_sales = brand_sales(
        sales, weights, how, order_date=truncate_to_day("order_date"), **grain
    )
    return daily_sales.withColumnsRenamed(
        {"revenue": "converted_revenue", "units": "quantity_sold"}
    )


def add_up_daily_sales(tallies: DataFrame) -> DataFrame:
    """Sum `SALES_MEASURES` deltas by day and brand, dropping net-zero rows."""
    return SALES_MEASURES.net(tallies, *DAY_BRAND)


def compare_daily_sales(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Diff two `daily_brand_sales` tables, labeling each day and brand with an `outcome`."""
    before, after = (
        df.selectExpr(DAY_BRAND_HASH, *DAY_BRAND, *SALES_MEASURES.amounts).toDF(
            *(
                f"{prefix}_{name}"
                for name in ("hash", "day", "brand", "revenue", "units")
            )
        )
        for prefix, df in (("old", old_sales), ("new", new_sales))
    )
    outcome = """CASE WHEN old_hash IS NULL THEN 'added' WHEN new_hash IS NULL THEN 'removed'
        WHEN old_revenue <=> new_revenue AND old_units <=> new_units THEN 'same'
        ELSE 'changed' END"""
    join_condition = expr(
        "old_hash = new_hash AND old_day <=> new_day AND old_brand <=> new_brand"
    )
    return before.join(after, join_condition, "full").select(
        *named(
            order_date="nvl(old_day, new_day)",
            catalog_brand="nvl(old_brand, new_brand)",
        ),
        *("old_revenue", "old_units", "new_revenue", "new_units"),
        *named(outcome=outcome),
    )


def weekly_actuals(
    sales: DataFrame, weights: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Sum `revenue` and `units` by reporting week and brand; undated sales get a null week."""
    return brand_sales(sales, weights, week_start_date=calendar.week_of("order_date"))


def sales_cube(sales: DataFrame, weights: DataFrame) -> DataFrame:
    """Build a cube of sales totals and distinct listing counts over month, brand and country.

    `rolled_up` is the grouping ID, which distinguishes subtotal nulls from nulls in the data. It is
    a bitmask of the rolled-up dimensions: 4 for month, 2 for brand and 1 for country.

    A distinct count would shuffle every listing's rows once per grouping set. Instead, each listing
    is counted in only one of a subtotal's cells, which makes the counts additive.
    """
    dimensions = ["month_start", "catalog_brand", "country_code"]
    month_window = "OVER (PARTITION BY listing_id ORDER BY month_start, country_code)"
    country_window = "OVER (PARTITION BY listing_id, country_code ORDER BY month_start)"
    brand_window = "OVER (PARTITION BY listing_id ORDER BY catalog_brand)"
    listing_cells = (
        listing_sales(
            sales,
            month_start=truncate_to_month("order_date"),
            country_code="country_code",
        )
        .selectExpr("*", f"lag(struct(month_start)) {month_window} AS previous")
        .selectExpr("*", f"row_number() {country_window} AS month_no")
        .join(
            weights.selectExpr("*", f"row_number() {brand_window} AS brand_no"),
            "listing_id",
            "left",
        )
    )
    # For each grouping ID, a predicate that selects a listing's first row in that subtotal. When
    # brand is also rolled up, the row must belong to the listing's first brand as well.
    is_first = {
        0: "true",
        1: "previous IS DISTINCT FROM struct(month_start)",
        4: "month_no = 1",
        5: "previous IS NULL",
    }
    is_first |= {
        gid + 2: f"{cond} AND coalesce(brand_no, 1) = 1"
        for gid, cond in is_first.items()
    }
    count_aggs = {
        f"listings_{gid}": f"count(listing_id) FILTER (WHERE {is_first[gid]})"
        for gid in range(8)
    }
    base_cells = listing_cells.groupBy(dimensions).agg(
        *named(
            revenue=f"sum({WEIGHTED_REVENUE})",
            units=f"sum({WEIGHTED_UNITS})",
            **count_aggs,
        )
    )
    measures = {
        "revenue": cast_to_money(total("revenue")),
        "units": total("units"),
        "listing_count": f"array({', '.join(map(total, count_aggs))})[int(grouping_id())]",
    }
    cube = base_cells.cube(dimensions).agg(
        *named(rolled_up="int(grouping_id())", **measures)
    )
    return cube.select("rolled_up", *dimensions, *measures)


def manager_sell_through(
    sales: DataFrame, weights: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Roll up sales by planning week at three tiers: `manager`, `director` and `all`."""
    week = "week_start"
    director = "director_of_ecommerce"
    manager = "ecommerce_manager"
    tier = (
        f"CASE WHEN grouping({director}) = 1 THEN 'all'"
        f" WHEN grouping({manager}) = 1 THEN 'director' ELSE 'manager' END"
    )
    measures = {
        "converted_revenue": cast_to_money(total(WEIGHTED_REVENUE)),
        "quantity_sold": total(WEIGHTED_UNITS),
        "brand_count": "count(DISTINCT catalog_brand)",
    }
    grouping_sets = [[week, director, manager], [week, director], [week]]
    return (
        listing_sales(sales, week_start=calendar.planning_week_of("order_date"))
        .join(weights, "listing_id")
        .groupingSets(grouping_sets, week, director, manager)
        .agg(*named(tier=tier, **measures))
        .select(week, "tier", director, manager, *measures)
    )
