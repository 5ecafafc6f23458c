"""Tests for k-means clustering, checked against Lloyd's algorithm in plain Python and SQL."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from brandledger.llm import queries
from brandledger.llm.clustering import cluster_embeddings
from brandledger.llm.ptolemy import Pivots
from tests.llm.support import (
    run_sql_definition,
    load_sample_table,
    table,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def squared_distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right))


def reference_kmeans(rows, clusters, n_iterations=3):
    """Return the expected `members` and `clusters` rows using brute-force k-means."""

    def sample_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def bigint_or_null(value):
        return value if value < 2**63 else None

    rows = sorted(rows, key=sample_key)
    points = [[math.floor(64 * x) for x in vector] for _, vector in rows]
    centroids = points[:clusters]
    for iteration in range(n_iterations + 1):
        nearest = [
            min((squared_distance(p, c), n) for n, c in enumerate(centroids))
            for p in points
        ]
        for n in range(len(centroids) if iteration < n_iterations else 0):
            if members := [
                p for p, (_, cluster) in zip(points, nearest) if cluster == n
            ]:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    cluster_distances = [
        [d for d, cluster in nearest if cluster == n] for n in range(len(centroids))
    ]
    inertia = bigint_or_null(sum(map(sum, cluster_distances)))
    return (
        [
            (vec_id, n, bigint_or_null(distance))
            for (vec_id, _), (distance, n) in zip(rows, nearest)
        ],
        [
            (n, centroids[n], len(distances), bigint_or_null(sum(distances)), inertia)
            for n, distances in enumerate(cluster_distances)
        ],
    )


def assert_clustered(
    spark, valid_rows, invalid_rows=(), *, length, clusters, **options
):
    vectors_df = table(spark, [*valid_rows, *invalid_rows], VECTOR_SCHEMA)
    vectors_df = with_extra_columns(
        vectors_df, "vector", "point", "cluster", "distance"
    )
    result = cluster_embeddings(vectors_df, length=length, clusters=clusters, **options)
    expected_members, expected_clusters = reference_kmeans(valid_rows, clusters)
    assert_same_rows(
        collect_sorted_rows(result.members, "vec_id", "cluster", "distance"),
        expected_members,
    )
    assert collect_sorted_rows(result.clusters) == expected_clusters
    return result


def test_bounds_prune_most_distance_computations_for_separated_clusters(spark):
    rng = np.random.default_rng(0)
    vectors = rng.choice(5 * rng.normal(size=(12, 6)), 900) + rng.normal(size=(900, 6))
    result = assert_clustered(
        spark, list(enumerate(vectors.tolist())), length=6, clusters=16
    )
    assert np.mean(collect_sorted_rows(result.members, "n_checked")) < 4


@pytest.mark.parametrize("pivots", [0, 8])
def test_assigns_ties_to_first_centroid_and_keeps_empty_clusters(spark, pivots):
    lattice = np.random.default_rng(1).integers(-1, 2, size=(300, 2)) / 64
    result = assert_clustered(
        spark, list(enumerate(lattice.tolist())), length=2, clusters=7, pivots=pivots
    )
    assert (0,) in collect_sorted_rows(result.clusters, "n_members")


@pytest.mark.parametrize("reach", [3, 2**20, 2**60])
@pytest.mark.parametrize("length", [1, 2, 64])
def test_lower_bounds_never_exceed_exact_distances_even_when_tight(reach, length):
    points = np.random.default_rng(length).integers(-reach, reach, size=(200, length))
    pivots = Pivots.farthest_apart(points[:20], 8)
    centroids = points[10:40]
    pivot_distances = pivots.distances(points)
    exact = np.array(
        [[squared_distance(p, c) for c in centroids.tolist()] for p in points.tolist()],
        object,
    )
    bounds = pivots.lower_bounds(pivot_distances, centroids)
    assert (bounds <= exact).all()
    assert length > 1 or np.allclose(bounds, exact.astype(float))
    assert np.array_equal(
        pivots.nearest(points, pivot_distances, centroids).cluster, exact.argmin(axis=1)
    )


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0]),
        (1, [1.0, 0]),
        (1, [-0.001, 2]),
        (None, [3.0, 3]),
        (2, [0.0, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2, 3],
        [1.0, None],
        [math.nan, 1],
        [-math.inf, 1],
    ]
    assert_clustered(
        spark, valid_rows, enumerate(invalid_vectors, 10), length=2, clusters=16
    )


@pytest.mark.parametrize("far", [3e7, 1e15])
def test_large_components_give_exact_results_within_bigint_range(spark, far):
    rows = [(n, [float(n % 5), 0.0]) for n in range(40)] + [
        (40, [far, 1.0]),
        (41, [1.0, -far]),
    ]
    assert_clustered(spark, rows, length=2, clusters=2)


def test_returns_no_rows_without_valid_vectors(spark):
    assert_clustered(spark, [], [(1, None)], length=64, clusters=16)
    assert_clustered(spark, [], length=64, clusters=16)


def test_report_matches_sql_definition(spark):
    expected = run_sql_definition(
        "embedding_clusters", embeddings=load_sample_table("embeddings")
    )
    report = queries.embedding_clusters(spark, get_sample_data_dir("sf0.01")).toArrow()
    assert report.schema.types[:6] == expected.schema.types
    assert collect_sorted_rows(report, *expected.column_names) == collect_sorted_rows(
        expected
    )
