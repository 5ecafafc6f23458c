"""Catalog jobs: dimensions, brand name canonicalization, brand families and duplicate products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandledger.operators import catalog, families, matching, sales
from brandledger.operators.grouping import count_occurrences, union_by_name
from brandledger.plans import inputs
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.tables import (
    BRAND_CATALOG,
    ITEM_SALES,
    MANAGED_CATALOG,
    Source,
    open_tables,
)


def enrich_listings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the listing dimension: active listings with product, brand, marketplace and managers."""
    extra_cols = (
        "listings.listing_mp_page_id",
        "listings.listing_mp_primary_id",
        "listing_prices.marketplace_id",
        "products.product_name",
        *(f"brand_assignments.{name}" for name in catalog.MANAGER_COLUMNS),
    )
    tables = open_tables(spark, source, *MANAGED_CATALOG, *extra_cols)
    return catalog.enrich_listings(
        tables, settings.marketplace_group, settings.main_marketplace_id
    )


def listing_brand_map(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each listing to its canonical brand, with a row per time the scorecard counts its sales."""
    tables = open_tables(spark, source, *BRAND_CATALOG)
    return catalog.listing_brand_map(tables, settings.brand_rules)


def canonicalize_brands(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each raw brand name in the catalog and finance plans to its canonical name."""
    tables = open_tables(spark, source, "brand_hierarchy", "finance_plans")
    brands = catalog.terminal_brands(tables.brand_hierarchy)
    raw_brands = union_by_name(
        brands.selectExpr("'catalog' AS origin", "catalog_brand AS raw_brand"),
        tables.finance_plans.selectExpr("'plan' AS origin", "partner AS raw_brand"),
    )
    brand_counts = count_occurrences(raw_brands, "row_count", "origin", "raw_brand")
    canonicalized = catalog.canonicalize_brands(
        brand_counts, "raw_brand", settings.brand_rules
    )
    return canonicalized.select("origin", "raw_brand", "catalog_brand", "row_count")


def match_plan_partners(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match unmatched plan partners to catalog brands, since a mismatch splits a brand's row."""
    tables = open_tables(spark, source, "brand_hierarchy", "finance_plans")
    partners = inputs.plan_lines(tables, settings)
    brands = catalog.terminal_brands(tables.brand_hierarchy, settings.brand_rules)
    name_dfs = (df.selectExpr("catalog_brand AS name") for df in (partners, brands))
    return matching.nearest_names(*name_dfs).toDF(
        "partner", "suggested_brand", "distance"
    )


def brand_family_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up year-to-date sales across all countries to every level of the brand hierarchy."""
    tables = open_tables(spark, source, *ITEM_SALES, "brand_hierarchy.parent_id")
    ytd_sales = sales.filter_periods(tables.hourly_sales, settings.calendar.ytd)
    rollup = families.family_rollup(ytd_sales, tables)
    return rollup.withColumnsRenamed({"revenue": "ytd_rev", "units": "ytd_units"})


def product_identity_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group products that share items, listings or pages as deduplication candidates."""
    tables = open_tables(spark, source, "products", "listings.listing_mp_page_id")
    return families.product_identity_groups(tables)
