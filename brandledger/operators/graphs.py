"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brandledger.functions.expressions import named
from brandledger.operators.grouping import union_by_name
from brandledger.sources.workspace import materialize_to_files

# At Spark's default batch size, a Python worker holds at most a million edges at a time.
BATCHES_PER_CHUNK = 100


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Pair each `member` with every other reachable `ancestor` and the shortest `distance` to it.

    `edges` holds direct `member` to `ancestor` edges; cycles and multiple parents are supported.
    Each iteration doubles the maximum distance covered by extending paths of exactly that length
    with every known path. In a tree, each new pair is generated only once.
    """
    direct_edges = edges.where("member <> ancestor").distinct()
    closure = materialize_to_files(
        direct_edges.selectExpr("member", "ancestor", "1 AS distance")
    )
    max_distance = 1
    while not (frontier := closure.where(f"distance = {max_distance}")).isEmpty():
        extended_paths = (
            frontier.selectExpr("member", "ancestor AS via")
            .join(closure.withColumnRenamed("member", "via"), "via")
            .where("member <> ancestor")
            .selectExpr("member", "ancestor", f"distance + {max_distance} AS distance")
        )
        pairs = union_by_name(closure, extended_paths).groupBy("member", "ancestor")
        closure = materialize_to_files(pairs.agg(*named(distance="min(distance)")))
        max_distance = 2 * max_distance
    return closure


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each endpoint `node` of the bigint edges `(node, neighbour)`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration assigns new
    pseudo-random ranks and merges every node into the lowest-ranked locally reachable node,
    shrinking the graph by a constant factor. Following all of a task's edges, not just those to
    direct neighbours, saves most iterations. No task needs a whole component or neighbourhood.
    """
    edges = materialize_to_files(edges.select("node", "neighbour"))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize_to_files(_select_representatives(edges, seed=len(mappings)))
        )
        edges = materialize_to_files(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        ).selectExpr("node", "coalesce(later, component) AS component")
    return labels


def union_find(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component after adding the 2 x N array `edges`.

    Nodes are numbered from 0, and `roots` holds each node's current root, initially itself. Union
    and path compression steps alternate until no edge connects two different trees.
    """
    roots, edge_roots = roots.copy(), roots[edges]
    while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edge_roots = roots[edge_roots]
    return roots


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CHUNK):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            ids, ranks = np.concatenate(columns).reshape(2, -1)
            ranks, first_indices, node_indices = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            ids = ids[first_indices]
            roots = union_find(np.arange(len(ranks)), node_indices.reshape(2, -1))
            yield pa.record_batch(
                {"node": ids, "root": ids[roots], "rank": ranks[roots]}
            )

    # The hash of a single bigint is one-to-one, so no two nodes share a rank.
    rank_exprs = [f"xxhash64({seed}, {endpoint})" for endpoint in ("node", "neighbour")]
    return (
        edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        .hint("rebalance", "node")
        .sortWithinPartitions("node")
        .selectExpr("node", "neighbour", *rank_exprs)
        .mapInArrow(find_local_roots, "node bigint, root bigint, rank bigint")
        .groupBy("node")
        .agg(*named(component="min_by(root, rank)"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("node", "here"), "node")
        .join(representatives.toDF("neighbour", "there"), "neighbour")
        .where("here <> there")
        .selectExpr("least(here, there) AS node", "greatest(here, there) AS neighbour")
        .distinct()
    )
