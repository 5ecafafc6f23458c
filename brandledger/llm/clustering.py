"""K-means clustering (Lloyd's algorithm) of quantized embeddings; see `ptolemy` for the search.

Integer sums are order-independent, so the clusters are deterministic regardless of partitioning.
The vectors are materialized once with their pivot distances and never shuffled. In each iteration a
task emits one partial sum per centroid and component, regardless of cluster size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from brandledger.functions.expressions import literal, named
from brandledger.llm.batches import SUB_BATCH_ROWS, arrow_schema, to_record_batch
from brandledger.llm.ptolemy import NearestCentroids, Pivots, widen_to_avoid_overflow
from brandledger.sources.workspace import materialize_to_files

# Up to this magnitude, the difference of two components fits in 64 bits.
MAX_COMPONENT = 2.0**61
POINT_SCHEMA = "vec_id bigint, point array<bigint>, to_pivots array<double>"
TOTALS_SCHEMA = "cluster int, component int, total decimal(38, 0), members bigint"
MEMBER_SCHEMA = "vec_id bigint, cluster int, distance bigint, n_checked int"


@dataclass(frozen=True)
class ClusteringResult:
    """One row per vector in `members`, and one per cluster, including empty ones, in `clusters`.

    `members` has `vec_id`, `cluster`, the squared `distance`, and `n_checked`, the number of
    centroids not pruned by the bounds. `clusters` has `cluster`, `centroid`, `n_members`, and the
    sum of squared distances per cluster (`cluster_inertia`) and overall (`inertia`).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    vectors: DataFrame,
    *,
    length: int,
    clusters: int = 16,
    rounds: int = 3,
    scale: float = 64,
    pivots: int = 8,
    seed: int = 1,
) -> ClusteringResult:
    """Cluster `embedding` vectors of dimension `length`, quantized as `floor(scale * x)`.

    The initial centroids are the vectors with the lowest SHA-256 of `<seed>:<vec_id>`, in that
    order; null ids sort last, and duplicate ids sort by vector. Each iteration assigns every vector
    to its nearest centroid (the first on a tie), and updates each non-empty cluster's centroid to
    the mean of its members, rounded down. A final pass then reassigns the vectors.

    Vectors that are null, have another length, or contain a null, infinite or NaN component are
    dropped. Duplicate rows each count, the number of centroids is capped at the number of vectors,
    and other columns are ignored. Components are clipped to `MAX_COMPONENT` in magnitude, and a
    distance or sum of distances that overflows a bigint is null. `pivots` only affects performance.
    """
    if min(length, clusters) < 1:
        raise ValueError(f"length and clusters must be positive: {length}, {clusters}")
    valid_df = vectors.select(
        *named(vec_id="bigint(vec_id)", vector="CAST(embedding AS array<double>)")
    ).where(
        f"size(vector) = {literal(length)} AND forall(vector, x -> abs(x) < double('inf'))"
    )

    def quantize(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        values = _to_matrix(rows["vector"], length)
        limit = MAX_COMPONENT / scale
        return np.floor(scale * values.clip(-limit, limit)).astype(np.int64)

    hash_order = expr(
        f"sha2(concat({literal(f'{seed}:')}, vec_id), 256)"
    ).asc_nulls_last()
    centroids = quantize(
        valid_df.orderBy(hash_order, "vector").limit(clusters).toArrow()
    )
    fixed_pivots = Pivots.farthest_apart(centroids, pivots)
    schema = arrow_schema(POINT_SCHEMA)

    def prepare_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_sub_batches(batches):
            quantized = quantize(batch)
            columns = {
                "point": _to_list_array(quantized),
                "to_pivots": _to_list_array(fixed_pivots.distances(quantized)),
            }
            yield to_record_batch({"vec_id": batch["vec_id"], **columns}, schema)

    points_df = materialize_to_files(valid_df.mapInArrow(prepare_points, POINT_SCHEMA))
    for _ in range(rounds):
        centroids, previous_centroids = (
            _update_centroids(points_df, fixed_pivots, centroids),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    members_df = materialize_to_files(
        _assign_clusters(points_df, fixed_pivots, centroids)
    )
    return ClusteringResult(members_df, _summarize_clusters(members_df, centroids))


def _update_centroids(
    points: DataFrame, pivots: Pivots, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    schema = arrow_schema(TOTALS_SCHEMA)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids.shape, object)
        counts = np.zeros(centroids.shape, np.int64)
        for _, quantized, nearest in _iter_assignments(batches, pivots, centroids):
            for cluster in np.unique(nearest.cluster):
                (cluster_points,) = widen_to_avoid_overflow(
                    quantized[nearest.cluster == cluster]
                )
                totals[cluster] += cluster_points.sum(axis=0).astype(object)
                counts[cluster] += len(cluster_points)
        cluster, component = non_empty = np.nonzero(counts)
        sums = {"total": totals[non_empty].tolist(), "members": counts[non_empty]}
        yield to_record_batch(
            {"cluster": cluster, "component": component, **sums}, schema
        )

    partial_sums_df = points.mapInArrow(compute_partial_sums, TOTALS_SCHEMA)
    new_centroids = centroids.copy()
    totals_df = partial_sums_df.groupBy("cluster", "component").agg(
        F.sum("total"), F.sum("members")
    )
    for cluster, component, total, count in totals_df.collect():
        new_centroids[cluster, component] = int(total) // count
    return new_centroids


def _assign_clusters(
    points: DataFrame, pivots: Pivots, centroids: np.ndarray
) -> DataFrame:
    schema = arrow_schema(MEMBER_SCHEMA)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest in _iter_assignments(batches, pivots, centroids):
            overflow_mask = nearest.distance > np.iinfo(np.int64).max
            distance = pa.array(nearest.distance, pa.int64(), mask=overflow_mask)
            columns = {
                "cluster": nearest.cluster,
                "distance": distance,
                "n_checked": nearest.checked,
            }
            yield to_record_batch({"vec_id": ids, **columns}, schema)

    return points.mapInArrow(assign, MEMBER_SCHEMA)


def _iter_assignments(
    batches: Iterable[pa.RecordBatch], pivots: Pivots, centroids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, NearestCentroids]]:
    for batch in _iter_sub_batches(batches):
        quantized = _to_matrix(batch["point"], centroids.shape[1])
        pivot_distances = _to_matrix(batch["to_pivots"], len(pivots.points))
        yield batch["vec_id"], quantized, pivots.nearest(
            quantized, pivot_distances, centroids
        )


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroid_table = pa.table(
        {"cluster": np.arange(len(centroids)), "centroid": _to_list_array(centroids)}
    )
    # A null distance means bigint overflow, so every sum that includes it must overflow too.
    distance = f"CAST(coalesce(distance, {2**63}BD) AS decimal(38, 0))"
    totals_df = members.groupBy("cluster").agg(
        *named(n_members="count(*)", total=f"sum({distance})")
    )
    metrics = named(
        n_members="zeroifnull(n_members)",
        cluster_inertia="try_cast(zeroifnull(total) AS bigint)",
        inertia="try_cast(sum(total) OVER () AS bigint)",
    )
    centroids_df = members.sparkSession.createDataFrame(
        centroid_table, "cluster int, centroid array<bigint>"
    )
    return centroids_df.join(totals_df, "cluster", "left").select(
        "cluster", "centroid", *metrics
    )


def _iter_sub_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, SUB_BATCH_ROWS)
            for start in range(0, len(batch), SUB_BATCH_ROWS)
        )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
