"""Tests for the embedding similarity join, checked against an all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brandledger.llm import embedding_dedup, queries
from brandledger.llm.embedding_dedup import group_similar_embeddings
from brandledger.llm.subspaces import Subspaces
from tests.llm.support import (
    run_sql_definition,
    load_sample_table,
    table,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(length, count=900):
    """Generate vectors where a third are (near-)duplicates of one and many are near the threshold."""
    rng = np.random.default_rng(length)
    vectors = list(rng.normal(size=(count // 3, length)))
    vectors += [
        vectors[0] + rng.normal(size=length) * 0.2 * (n % 4 > 0)
        for n in range(count // 3)
    ]
    while len(vectors) < count:
        base_vector = rng.uniform(0.9, 1.1) * vectors[-rng.integers(600)]
        vectors.append(base_vector + rng.normal(0, 0.33, length))
    return np.array(vectors)


def brute_force_dedup(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, labels = normalized @ normalized.T >= 0.95, np.arange(len(normalized))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(normalized)).min(axis=1)
    ):
        labels = new_labels
    return [
        (n, adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(normalized))
    ]


@pytest.mark.parametrize(
    ("length", "cell_rows"), [(64, 60), (64, 12), (10, 10_000), (768, 5)]
)
def test_counts_each_similar_pair_once_across_cells_and_tiles(spark, length, cell_rows):
    vectors = make_clustered_vectors(length)
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert collect_sorted_rows(
        group_similar_embeddings(vectors_df, cell_values=length * cell_rows)
    ) == brute_force_dedup(vectors)


@pytest.mark.parametrize("cells", [1, 16, 700])
def test_range_join_matches_close_pairs_in_exactly_one_cell(cells):
    vectors = make_clustered_vectors(8)
    subspaces = Subspaces.fit(vectors, 0.95, width=4, cells=cells, seed=0)
    points = subspaces.project(vectors)[:, 0]
    row_ids, cell_ids, is_primary = subspaces.place(points, 0)
    match_counts = np.zeros((len(points), len(points)), int)
    for cell in set(cell_ids):
        primaries = row_ids[(cell_ids == cell) & is_primary]
        replicas = row_ids[(cell_ids == cell) & ~is_primary]
        for right_rows in (None, replicas):
            for left, right, is_close in subspaces.range_join(
                points, primaries, right_rows
            ):
                match_counts[np.ix_(left, right)] += is_close
    expected = ((points[:, None] - points) ** 2).sum(axis=2) <= subspaces.budget
    assert np.array_equal(match_counts + match_counts.T + np.eye(len(points)), expected)


def test_shuffles_only_vectors_in_candidate_pairs(spark, monkeypatch):
    original_tiles = embedding_dedup._tiles
    tile_inputs = []
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_inputs.append(args[0]) or original_tiles(*args),
    )
    vectors = np.random.default_rng(0).normal(size=(2000, 64))
    vectors[:10] = vectors[10:20] + 0.01
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert collect_sorted_rows(
        group_similar_embeddings(vectors_df, cell_values=4000)
    ) == brute_force_dedup(vectors)
    assert [df.select("node").distinct().count() for df in tile_inputs] == [2000, 20]
    assert "vector" not in tile_inputs[0].columns


@pytest.mark.parametrize("length", [3, 64, 768])
def test_pair_at_threshold_is_candidate_in_at_least_one_block(length):
    rng = np.random.default_rng(length)
    subspaces = Subspaces.fit(
        rng.normal(size=(9, length)), 0.95, width=None, cells=1, seed=0
    )
    # After rotation, the first vectors have one dominant coordinate, and each pair's
    # difference is spread evenly across the blocks.
    midpoints = np.vstack([subspaces.rotation.T, rng.normal(size=(500, length))])
    midpoints /= np.linalg.norm(midpoints, axis=1, keepdims=True)
    offsets = (
        rng.choice([-1, 1], (len(midpoints), subspaces.rotation.shape[1]))
        @ subspaces.rotation.T
    )
    offsets -= (offsets * midpoints).sum(axis=1, keepdims=True) * midpoints
    offsets *= math.tan(math.acos(0.95) / 2) / np.linalg.norm(
        offsets, axis=1, keepdims=True
    )
    diffs = subspaces.project(midpoints + offsets) - subspaces.project(
        midpoints - offsets
    )
    assert (diffs * diffs).sum(axis=2).min(axis=1).max() <= subspaces.budget


def test_handles_edge_case_and_invalid_vectors(spark):
    unit_vector = [1.0, 0, 0, 0, 0]
    invalid_vectors = [None, [], [0.0, 0], [1.0, None], [math.nan, 1], [math.inf, 1]]
    valid_rows = [
        (1, unit_vector),
        (1, unit_vector),
        (2, [19.0, 6, 1, 1, 1]),
        (3, [18.999, -6, -1, -1, -1]),
        (4, [1e300, 0, 0, 0, 0]),
        (5, [1.0, 0]),
        (6, [-1e-300, 0, 0, 0, 0]),
        (None, [3.0, 0]),
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(2 * invalid_vectors, 10)], VECTOR_SCHEMA
    )
    actual = collect_sorted_rows(
        group_similar_embeddings(
            with_extra_columns(vectors_df, "vector", "node", "kept", "length")
        )
    )
    duplicates = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (4, 3, 1, False)]
    singletons = [(n, 0, n, True) for n in (3, 6, *range(10, 22))]
    assert_same_rows(
        actual, [*duplicates, (5, 1, 5, True), (None, 1, 5, False), *singletons]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(group_similar_embeddings(table(spark, [], VECTOR_SCHEMA)))
        == []
    )


def test_report_matches_sql_definition(spark, tmp_path):
    sample = load_sample_table("embeddings").select(["vec_id", "embedding"])
    synthetic = {
        "vec_id": range(1000, 1150),
        "embedding": make_clustered_vectors(64)[::6].tolist(),
    }
    vectors = pa.concat_tables([sample, pa.table(synthetic, sample.schema)])
    pq.write_table(vectors, tmp_path / "embeddings.parquet")
    expected = collect_sorted_rows(
        run_sql_definition("embedding_duplicates", embeddings=vectors)
    )
    assert (
        collect_sorted_rows(queries.embedding_duplicates(spark, str(tmp_path)))
        == expected
    )
