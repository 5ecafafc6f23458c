"""Rollups over each node's descendants in a hierarchy that may have cycles and multiple parents.

Where the hierarchy is a tree, subtrees are summed by pointer doubling, with one row per node per
iteration and O(log depth) iterations. A transitive closure is needed only for non-tree nodes
(`is_tangled`): nodes on cycles, and nodes with multiple parents along with their ancestors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandledger.functions.expressions import named
from brandledger.operators.graphs import transitive_closure
from brandledger.operators.grouping import among, union_by_name
from brandledger.sources.workspace import materialize_to_files


class Hierarchy:
    """A hierarchy of unique `nodes` (`node` plus metrics) and `member` to `ancestor` `edges`."""

    def __init__(self, nodes: DataFrame, edges: DataFrame) -> None:
        metrics = [name for name in nodes.columns if name != "node"]
        self._sums = {name: f"sum({name})" for name in ("family_size", *metrics)}
        nodes = materialize_to_files(nodes)
        edges = edges.where("member <> ancestor")
        valid_edges = among(edges, nodes.selectExpr("node AS ancestor"), "ancestor")
        parents = valid_edges.groupBy("member").agg(
            *named(parent="min(ancestor)", forks="min(ancestor) < max(ancestor)")
        )
        single_parent_nodes = parents.where("NOT forks").selectExpr(
            "member AS node", "parent"
        )
        multi_parent_endpoints = valid_edges.join(
            parents.where("forks"), "member"
        ).selectExpr("explode(array(member, ancestor)) AS node", "forks")
        initial_state = (
            union_by_name(
                nodes.selectExpr("*", "1L AS family_size"),
                single_parent_nodes,
                multi_parent_endpoints,
            )
            .groupBy("node")
            .agg(
                *named(
                    jump="max(parent)",
                    is_tangled="count(forks) > 0",
                    depth="0",
                    **self._sums,
                )
            )
        )
        # After iteration k, a node's totals cover descendants fewer than 2 ** k edges away, and
        # `jump` points 2 ** k levels up. Once the jump targets stop shrinking, all are on cycles.
        self._passes = [materialize_to_files(initial_state)]
        target_count = None
        while (
            target_count != (target_count := self._targets().count()) and target_count
        ):
            self._passes.append(materialize_to_files(self._doubled()))
        cycle_nodes = self._targets().selectExpr("jump AS node", "true AS cycles")
        self._subtrees = materialize_to_files(
            self._passes[-1]
            .join(cycle_nodes, "node", "left")
            .selectExpr(
                "node",
                "depth",
                *self._sums,
                "is_tangled OR cycles IS TRUE AS is_tangled",
            )
        )
        self._tangle = self._subtrees.where("is_tangled").select("node")
        self._tangled_pairs = union_by_name(
            self._tangle.selectExpr(
                "node AS member", "node AS ancestor", "0 AS distance"
            ),
            transitive_closure(
                among(valid_edges, self._tangle.toDF("member"), "member")
            ),
        )

    def totals(self) -> DataFrame:
        """Return the rolled-up metrics, `family_size` and maximum descendant `depth` per `node`."""
        tree_totals = self._subtrees.where("NOT is_tangled").drop("is_tangled")
        initial_state = self._passes[0]
        parent_contributions = tree_totals.join(
            initial_state.select("node", "jump"), "node"
        ).selectExpr("jump AS member", "depth + 1 AS depth", *self._sums)
        non_tree_totals = (
            union_by_name(
                initial_state.selectExpr("node AS member", "depth", *self._sums),
                parent_contributions,
            )
            .join(self._tangled_pairs, "member")
            .groupBy(*named(node="ancestor"))
            .agg(*named(depth="max(depth + distance)", **self._sums))
        )
        return union_by_name(tree_totals, non_tree_totals)

    def lineages(self, members: DataFrame) -> DataFrame:
        """Return the distinct (`member`, `ancestor`) pairs for `members`, including self-pairs."""
        reachable = (
            members.select("member").distinct().selectExpr("member", "member AS node")
        )
        for state in self._passes:
            reachable = reachable.join(state.select("node", "jump"), "node").selectExpr(
                "member", "explode(array_compact(array(node, jump))) AS node"
            )
        non_tree_ancestors = self._tangled_pairs.selectExpr(
            "member AS node", "ancestor"
        )
        pairs = reachable.join(non_tree_ancestors, "node", "left")
        return pairs.selectExpr(
            "member", "coalesce(ancestor, node) AS ancestor"
        ).distinct()

    def _targets(self) -> DataFrame:
        return self._passes[-1].select("jump").dropna().distinct()

    def _doubled(self) -> DataFrame:
        state = self._passes[-1]
        jump_distance = 2 ** (len(self._passes) - 1)
        next_jumps = state.select("node", "jump").join(
            state.selectExpr("node AS jump", "jump AS further"), "jump"
        )
        ancestor_contributions = state.where("jump IS NOT NULL").selectExpr(
            "jump AS node",
            f"depth + {jump_distance} AS depth",
            "is_tangled",
            *self._sums,
        )
        max_exprs = named(
            jump="max(further)", depth="max(depth)", is_tangled="max(is_tangled)"
        )
        return (
            union_by_name(state, next_jumps, ancestor_contributions)
            .groupBy("node")
            .agg(*max_exprs, *named(**self._sums))
        )
