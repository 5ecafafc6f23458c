"""Brand family rollups and duplicate product detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandledger.functions.amounts import cast_to_money, total
from brandledger.functions.expressions import named
from brandledger.operators.catalog import listing_products, terminal_brands
from brandledger.operators.graphs import connected_components
from brandledger.operators.grouping import among, union_by_name, with_group_totals
from brandledger.operators.hierarchies import Hierarchy
from brandledger.operators.sales import listing_sales
from brandledger.sources.tables import Tables
from brandledger.sources.workspace import materialize_to_files


def family_rollup(sales: DataFrame, tables: Tables) -> DataFrame:
    """Roll up family size, depth, `revenue` and `units`, counting each sale once per node.

    Most listings map to a single terminal node and are pre-aggregated by that node before the
    rollup. Listings that map to several are rolled up individually, so a sale that reaches an
    ancestor through multiple paths can be deduplicated without dropping distinct sales.
    """
    terminal_nodes = terminal_brands(tables.brand_hierarchy).selectExpr(
        "partner_id", "hierarchy_id AS member"
    )
    listing_nodes = (
        listing_products(tables, "partner_id")
        .join(terminal_nodes.distinct(), "partner_id")
        .select("listing_id", "member")
        .dropna()
        .distinct()
    )
    node_counts = listing_nodes.groupBy("listing_id").agg(
        *named(entry_count="count(*)")
    )
    sum_exprs = named(revenue=cast_to_money(total("revenue")), units=total("units"))
    member_sales = materialize_to_files(
        listing_sales(sales)
        .join(node_counts, "listing_id")
        .join(listing_nodes, "listing_id")
        .groupBy("member", *named(listing="if(entry_count > 1, listing_id, NULL)"))
        .agg(*sum_exprs)
    )
    edges = tables.brand_hierarchy.selectExpr("id AS member", "parent_id AS ancestor")
    single_node_sales = union_by_name(
        edges.select("member").dropna(), member_sales.where("listing IS NULL")
    )
    hierarchy = Hierarchy(
        single_node_sales.groupBy(*named(node="member")).agg(*sum_exprs), edges
    )
    multi_node_sales = member_sales.where("listing IS NOT NULL")
    ancestor_sales = multi_node_sales.join(
        hierarchy.lineages(multi_node_sales), "member"
    ).selectExpr("ancestor AS node", "listing", "revenue", "units")
    return (
        union_by_name(hierarchy.totals(), ancestor_sales.distinct())
        .groupBy(*named(id="node"))
        .agg(*named(family_size="max(family_size)", depth="max(depth)"), *sum_exprs)
    )


def product_identity_groups(tables: Tables) -> DataFrame:
    """Label each `product_id` with the minimum id and the size of its connected component.

    Products are linked by a shared item, listing or marketplace page. Each gets an edge to the
    minimum product id with the same identifier, which connects them without generating all pairs.
    """
    products = tables.products.where("id IS NOT NULL").withColumnRenamed("id", "node")
    nodes = products.select("node").distinct()
    listing_identifiers = tables.listings.selectExpr(
        "product_id AS node",
        "stack(2, 'listing', listing_id, 'page', listing_mp_page_id) AS (kind, value)",
    )
    identifiers = union_by_name(
        products.selectExpr("node", "'item' AS kind", "master_id AS value"),
        among(listing_identifiers, nodes, "node"),
    )
    edges = with_group_totals(
        identifiers.where("value <> ''").distinct(),
        ["kind", "value"],
        spread_by="node",
        neighbour=("min", "node"),
    )
    components = connected_components(edges.where("node <> neighbour"))
    members = nodes.join(components, "node", "left").selectExpr(
        "node AS product_id", "coalesce(component, node) AS component"
    )
    groups = with_group_totals(
        members,
        ["component"],
        spread_by="product_id",
        group_id=("min", "product_id"),
        group_size=("sum", "1"),
    )
    return groups.drop("component")
