"""Aggregation and join helpers that preserve parallelism on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, zeroifnull

from brandledger.functions.expressions import named
from brandledger.sources.workspace import materialize

NUM_SALT_BUCKETS = 4096
ZONES, ZONE_KEYS = 2**20, 4096


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_occurrences(rows: DataFrame, count_column: str, *columns: str) -> DataFrame:
    """Group by `columns` and return each group's row count as `count_column`.

    Joining these results and multiplying their counts gives the cardinality of the raw join,
    without the row explosion of a many-to-many join.
    """
    return rows.groupBy(*map(F.expr, columns)).agg(*named(**{count_column: "count(*)"}))


def prepare_for_skew_join(lookup: DataFrame, key: str) -> DataFrame:
    """Make a DataFrame that was just grouped by its join key eligible for skew join optimisation.

    Spark splits a hot key only when both sides come directly from a shuffle, but would reuse the
    aggregation's partitioning here. Wrapping the key in a no-op expression prevents that reuse.
    """
    return lookup.withColumn(key, F.expr(f"greatest({key}, {key})"))


def among(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Left semi join `rows` to `others` on `key`, tolerating skew on either side."""
    return rows.join(
        prepare_for_skew_join(others.select(key).distinct(), key), key, "left_semi"
    )


def filter_by_key_range(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose `key` is between the minimum and maximum key in `others`.

    Matching rows are never dropped. When keys increase over time, as order ids tend to, this avoids
    shuffling all the older rows in a join with recent ones.
    """
    min_key, max_key = (
        others.selectExpr(f"{agg_func}({key})").scalar() for agg_func in ("min", "max")
    )
    return rows.where(col(key).between(min_key, max_key))


def prefilter_by_keys(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Prune rows whose integer `key` cannot occur in `others`, before any shuffle.

    A few outlier keys can defeat a range filter, so a row's zone (a bucket of consecutive keys)
    must also occur in `others`. Zone ids wrap around, which bounds the broadcast size.
    """
    zone = F.expr(f"({key} DIV {ZONE_KEYS}) & {ZONES - 1}")
    zones = broadcast(others.select(zone.alias("key_zone")).distinct())
    return filter_by_key_range(rows, others, key).join(
        zones, zone == col("key_zone"), "left_semi"
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the auto-broadcast join threshold."""
    size_in_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_in_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def skewed_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a key that may be heavily skewed on the right side.

    Spark can split a hot key on either side of an inner join, but never on the right side of a
    left join. Unmatched left rows therefore come from a separate anti join on the distinct keys.
    """
    unmatched = left.join(
        prepare_for_skew_join(right.select(key).distinct(), key), key, "left_anti"
    )
    return union_by_name(left.join(right, key), unmatched)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to each row, like a window function but not limited to a task per group.

    Each aggregate pairs `sum`, `min` or `max` with an expression. Groups are salted by the column
    `spread_by`, so the only window covers at most `NUM_SALT_BUCKETS` partial aggregates per group.
    Keys must not be null.
    """
    # Unlike modulo, a bit mask is non-nullable. The join then adds no null filter to one of the two
    # branches that read `rows`, and Spark can reuse their last shuffle.
    salted = rows.selectExpr(
        "*", f"xxhash64({spread_by}) & {NUM_SALT_BUCKETS - 1} AS salt"
    )
    partial_aggs = salted.groupBy(*keys, "salt").agg(
        *named(
            **{
                name: f"{agg_func}({expr})"
                for name, (agg_func, expr) in aggregates.items()
            }
        )
    )
    group_window = f"(PARTITION BY {', '.join(keys)})"
    final_exprs = {
        name: f"{agg_func}({name}) OVER {group_window}"
        for name, (agg_func, _) in aggregates.items()
    }
    return salted.join(
        partial_aggs.select(*keys, "salt", *named(**final_exprs)), [*keys, "salt"]
    ).drop("salt")


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], **metrics: str
) -> DataFrame:
    """Add a running total `<name>_so_far` and a group total `<name>_total` for each metric.

    Rows are evenly range-partitioned, and each partition's running sum is offset by the totals of
    preceding partitions. A window covers at most one partition, or one row per partition, so groups
    can be any size. Keys must not be null and `order_by` must have no ties. No keys means one group.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy(*keys, "slice").agg(
        *named(**{name: f"sum({expr})" for name, expr in metrics.items()})
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_totals.select(
        *keys,
        "slice",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
            for name in metrics
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in metrics),
    )
    partition_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far")
        + F.sum(F.expr(expr)).over(running_window)
        for name, expr in metrics.items()
    }
    return (
        partitioned.join(offsets, [*keys, "slice"])
        .withColumns(running_totals)
        .drop("slice")
    )


def collect_time_series(
    rows: DataFrame, keys: Sequence[str], date_column: str, dates: str, *metrics: str
) -> DataFrame:
    """Return one row per key, with the array `dates` as `date_column` and one array per metric.

    `rows` must have at most one row per key and date, so the calendar bounds group size. Missing
    and null values become 0. A key whose rows all fall outside `dates` still gets zero-filled
    arrays, and `first_seen` is the key's earliest date, whether or not it is in `dates`.
    """
    map_entry = f"if({date_column} IS NULL, NULL, struct({date_column}, struct({', '.join(metrics)})))"
    date_maps = rows.groupBy(*keys).agg(
        *named(
            known=f"map_from_entries(collect_list({map_entry}))",
            first_seen=f"min({date_column})",
        )
    )
    # Pass the map as a lambda argument; a direct reference would be inlined and rebuilt per date.
    zip_args = f"{dates}, array_repeat(known, size({dates})), (day, lookup)"
    series_exprs = {
        metric: f"zip_with({zip_args} -> coalesce(try_element_at(lookup, day).{metric}, 0))"
        for metric in metrics
    }
    return date_maps.select(
        *keys, "first_seen", *named(**{date_column: dates}, **series_exprs)
    )


def fill_missing_dates(
    rows: DataFrame, keys: Sequence[str], date_column: str, dates: str, *metrics: str
) -> DataFrame:
    """Explode the zero-filled arrays from `collect_time_series` to one row per key and date."""
    array_columns = ", ".join([date_column, *metrics])
    series = collect_time_series(rows, keys, date_column, dates, *metrics)
    return series.selectExpr(*keys, f"inline(arrays_zip({array_columns}))")
