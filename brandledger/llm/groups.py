"""Merge linked classes of exact duplicates into near-duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandledger.functions.expressions import named
from brandledger.operators.graphs import connected_components
from brandledger.operators.grouping import prepare_for_skew_join
from brandledger.sources.workspace import materialize_to_files


def with_group_minimum(
    members: DataFrame, edges: DataFrame, **expressions: str
) -> DataFrame:
    """Add the minimum of each named expression over the member's connected component in `edges`.

    Members with the same bigint `node` share a group, and edges are `(node, neighbour)`. A member
    with a null node gets null. Partial aggregation means no task has to hold a whole group.
    """
    components_df = materialize_to_files(connected_components(edges))
    labelled_df = members.join(components_df, "node", "left").selectExpr(
        *members.columns, "coalesce(component, node) AS component"
    )
    min_exprs = {name: f"min({expr})" for name, expr in expressions.items()}
    minima_df = labelled_df.groupBy("component").agg(*named(**min_exprs))
    return labelled_df.join(
        prepare_for_skew_join(minima_df, "component"), "component", "left"
    ).drop("component")
