"""Cluster brands by their monthly sales seasonality.

Implements k-means directly on DataFrames. Spark ML's initialization depends on partitioning and it
can produce empty clusters, whereas planners need non-empty clusters that are deterministic
regardless of how the input is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from brandledger.functions.chance import exponential_from_hash
from brandledger.functions.expressions import literal, named
from brandledger.functions.periods import Period
from brandledger.operators.grouping import collect_time_series
from brandledger.sources.workspace import materialize

# Maximum centroid shift at convergence. No brand is then closer to another centroid than to its
# own by more than twice this value.
CONVERGENCE_TOLERANCE = 0.0004
MAX_ITERATIONS = 300

type Centre = Sequence[float]


def seasonal_profiles(monthly_sales: DataFrame, year: Period) -> DataFrame:
    """Return `year_units` and a `profile` of monthly unit shares for each brand with sales."""
    monthly_units = monthly_sales.selectExpr(
        "catalog_brand", "month_start", "greatest(units, 0) AS units"
    )
    shares = named(profile="transform(units, month -> month / year_units)")
    return (
        collect_time_series(
            monthly_units,
            ["catalog_brand"],
            "month_start",
            year.every("month"),
            "units",
        )
        .selectExpr(
            "*", "aggregate(units, 0L, (so_far, month) -> so_far + month) AS year_units"
        )
        .where("catalog_brand IS NOT NULL AND year_units > 0")
        .select("catalog_brand", "year_units", *shares)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means, replacing `profile` with a `cluster_id` and the `distance` to its centroid.

    Returns fewer than `num_clusters` clusters only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    centroids = _seed_centroids(profiles, [], num_clusters)
    for _ in range(MAX_ITERATIONS):
        new_centroids = _compute_centroids(profiles, centroids)
        if len(new_centroids) < len(centroids):
            centroids = _seed_centroids(profiles, new_centroids, len(centroids))
        elif all(
            math.dist(old, new) <= CONVERGENCE_TOLERANCE
            for old, new in zip(centroids, new_centroids)
        ):
            distance = f"{_centroid_distances_expr(new_centroids)}[cluster_id]"
            return (
                _assign_clusters(profiles, centroids)
                .select("*", *named(distance=distance))
                .drop("profile")
            )
        else:
            centroids = new_centroids
    raise RuntimeError(f"the clusters did not settle within {MAX_ITERATIONS} passes")


def _centroid_distances_expr(centroids: Sequence[Centre]) -> str:
    centroid_arrays = ", ".join(
        f"array({', '.join(map(literal, centroid))})" for centroid in centroids
    )
    squared_diffs = (
        "zip_with(profile, centre, (own, theirs) -> (own - theirs) * (own - theirs))"
    )
    return (
        f"transform(CAST(array({centroid_arrays}) AS array<array<double>>),"
        f" centre -> sqrt(aggregate({squared_diffs}, 0D, (so_far, square) -> so_far + square)))"
    )


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Centre]) -> DataFrame:
    nearest_cluster = (
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_id"
    )
    with_distances = profiles.selectExpr(
        "*", f"{_centroid_distances_expr(centroids)} AS distances"
    )
    return with_distances.selectExpr(*profiles.columns, nearest_cluster)


def _compute_centroids(
    profiles: DataFrame, centroids: Sequence[Centre]
) -> list[Centre]:
    """Return the mean profile of each non-empty cluster."""
    if not centroids:
        return []
    # Round away floating-point noise that depends on the order in which task results are summed.
    mean_exprs = ", ".join(
        f"round(avg(profile[{month}]), 9)" for month in range(len(centroids[0]))
    )
    means = (
        _assign_clusters(profiles, centroids)
        .groupBy("cluster_id")
        .agg(*named(mean=f"array({mean_exprs})"))
    )
    return [row.mean for row in sorted(means.collect())]


def _seed_centroids(
    profiles: DataFrame, centroids: list[Centre], num_clusters: int
) -> list[Centre]:
    """Add centroids with k-means++ until there are `num_clusters` or every profile is a centroid.

    Profiles are sampled in proportion to their squared distance from the nearest existing centroid.
    """
    while len(centroids) < num_clusters:
        min_distance = f"coalesce(array_min({_centroid_distances_expr(centroids)}), 1)"
        sampling_score = f"pow({min_distance}, 2) / {exponential_from_hash(f'{len(centroids)}, profile')}"
        candidates = profiles.select("profile", *named(claim=sampling_score)).where(
            "claim > 0"
        )
        sampled_row = candidates.orderBy(desc("claim"), "profile").first()
        if sampled_row is None:
            break
        centroids = [*centroids, sampled_row.profile]
    return centroids
