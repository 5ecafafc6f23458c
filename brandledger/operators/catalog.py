"""Map listings and items to their brands.

No catalog join key is unique, so joins fan out and the reports count a fact once per combination of
matching catalog rows: a listing with two price rows doubles its sales. The row-level mappings keep
one row per combination. The `*_weights` tables collapse those into one row with a `matches` count,
so totals can be multiplied instead of duplicating fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brandledger.functions.brands import normalize_brand
from brandledger.functions.expressions import literal, named
from brandledger.operators.grouping import (
    count_occurrences,
    skewed_left_join,
    prepare_for_skew_join,
)
from brandledger.sources.tables import Tables

MANAGER_COLUMNS = (
    "ecommerce_manager",
    "ecommerce_manager_email",
    "director_of_ecommerce",
    "director_of_ecommerce_email",
)


def canonicalize_brands(df: DataFrame, column: str, rules: Sequence[str]) -> DataFrame:
    """Set `catalog_brand` to the brand name in `column`, normalized using `rules`."""
    return df.withColumn("catalog_brand", expr(normalize_brand(column, rules)))


def terminal_brands(brand_hierarchy: DataFrame, rules: Sequence[str] = ()) -> DataFrame:
    """Return the brand hierarchy's leaf rows, with `partner_id` as the join key to products."""
    return brand_hierarchy.where("is_terminal_level").selectExpr(
        "id AS hierarchy_id",
        "catalog_brand_id AS partner_id",
        "catalog_brand_id",
        f"{normalize_brand('catalog_brand', rules)} AS catalog_brand",
    )


def enrich_listings(
    tables: Tables, marketplace_group: str, main_marketplace_id: int
) -> DataFrame:
    """Join active listings with a known seller to their prices, products, brands and assignments."""
    marketplace_label = (
        f"if(marketplace_id = {literal(main_marketplace_id)}, {literal(marketplace_group)},"
        f" concat({literal(marketplace_group)}, ' ', country_code))"
    )
    offers = _offers(tables).selectExpr(
        "l_id AS id",
        "marketplace_id",
        "country_code",
        "marketplace_group",
        "account_id",
    )
    listings = _active_listings(tables).select(
        "id", "listing_id", "product_id", "listing_mp_page_id", "listing_mp_primary_id"
    )
    products = tables.products.selectExpr(
        "id AS product_id", "master_id", "product_name", "partner_id"
    )
    assignments = tables.brand_assignments.selectExpr(
        "vendor_id AS hierarchy_id", "country_code", *MANAGER_COLUMNS
    )
    return (
        offers.join(listings, "id")
        .join(products, "product_id", "left")
        .join(terminal_brands(tables.brand_hierarchy), "partner_id", "left")
        .join(assignments, ["hierarchy_id", "country_code"], "left")
        .selectExpr(
            "catalog_brand_id",
            "catalog_brand",
            "master_id AS master_product_id",
            "product_name",
            "listing_id",
            "listing_mp_page_id",
            f"{marketplace_label} AS catalog_marketplace_name",
            "account_id",
            "marketplace_group AS marketplace",
            "country_code",
            "listing_mp_primary_id",
            *MANAGER_COLUMNS,
        )
    )


def listing_brand_map(tables: Tables, rules: Sequence[str]) -> DataFrame:
    """Map every `listing_id` to its normalized `catalog_brand`, preserving join fan-out."""
    listings = tables.listings.select("id", "listing_id", "product_id")
    return (
        skewed_left_join(listings, tables.listing_prices.selectExpr("l_id AS id"), "id")
        .join(
            tables.products.selectExpr("id AS product_id", "partner_id"),
            "product_id",
            "left",
        )
        .join(terminal_brands(tables.brand_hierarchy, rules), "partner_id", "left")
        .select("listing_id", "catalog_brand")
    )


def listing_paths(tables: Tables, rules: Sequence[str] = ()) -> DataFrame:
    """Return each distinct listing-to-brand join path, with the matching row count at each join.

    `price_rows`, `product_rows` and `brand_rows` are null when the corresponding join has no match.
    """
    prices = count_occurrences(tables.listing_prices, "price_rows", "l_id AS id")
    return (
        count_occurrences(
            tables.listings, "listing_rows", "id", "listing_id", "product_id"
        )
        .join(prepare_for_skew_join(prices, "id"), "id", "left")
        .join(_product_partners(tables), "product_id", "left")
        .join(_partner_brands(tables, rules), "partner_id", "left")
    )


def sum_matches(paths: DataFrame, *keys: str) -> DataFrame:
    """Compute the join fan-out per key by summing the product of each path's `*_rows` counts."""
    counts = [
        f"coalesce({name}, 1)" for name in paths.columns if name.endswith("_rows")
    ]
    return paths.groupBy(*map(expr, keys)).agg(
        *named(matches=f"sum({' * '.join(counts)})")
    )


def listing_brand_weights(tables: Tables, rules: Sequence[str]) -> DataFrame:
    """Return the `listing_brand_map` row count per listing and brand as `matches`."""
    return sum_matches(listing_paths(tables, rules), "listing_id", "catalog_brand")


def sell_through_weights(
    tables: Tables, marketplace_group: str, *manager_cols: str
) -> DataFrame:
    """Return the `enrich_listings` row count per listing and raw brand as `matches`.

    Covers only `marketplace_group`. `manager_cols` are extra brand assignment columns to group by.
    """
    offers = _offers(tables).where(f"marketplace_group = {literal(marketplace_group)}")
    brands = count_occurrences(
        terminal_brands(tables.brand_hierarchy),
        "brand_rows",
        "partner_id",
        "hierarchy_id",
        "catalog_brand",
    )
    assignments = count_occurrences(
        tables.brand_assignments,
        "assignment_rows",
        "vendor_id AS hierarchy_id",
        "country_code",
        *manager_cols,
    )
    paths = (
        count_occurrences(
            _active_listings(tables), "listing_rows", "id", "listing_id", "product_id"
        )
        .join(
            count_occurrences(offers, "price_rows", "l_id AS id", "country_code"), "id"
        )
        .join(_product_partners(tables), "product_id", "left")
        .join(brands, "partner_id", "left")
        .join(
            prepare_for_skew_join(assignments, "hierarchy_id"),
            ["hierarchy_id", "country_code"],
            "left",
        )
    )
    return sum_matches(paths, "listing_id", "catalog_brand", *manager_cols)


def listing_products(tables: Tables, *columns: str) -> DataFrame:
    """Return distinct non-null combinations of `listing_id` and the given product `columns`."""
    listings = tables.listings.select("listing_id", "product_id").distinct()
    products = tables.products.selectExpr("id AS product_id", *columns).distinct()
    return (
        listings.join(products, "product_id")
        .select("listing_id", *columns)
        .dropna()
        .distinct()
    )


def branded_items(tables: Tables, rules: Sequence[str]) -> DataFrame:
    """Return distinct non-null combinations of `listing_id`, `master_id` and normalized brand."""
    brands = terminal_brands(tables.brand_hierarchy, rules).select(
        "partner_id", "catalog_brand"
    )
    products = listing_products(tables, "master_id", "partner_id")
    return (
        products.join(brands.dropna().distinct(), "partner_id")
        .drop("partner_id")
        .distinct()
    )


def item_brand_map(tables: Tables, rules: Sequence[str], how: str) -> DataFrame:
    """Map `master_id` to its normalized `catalog_brand`, preserving join fan-out.

    With `how="left"`, products without a terminal brand are kept with a null brand.
    """
    return (
        tables.products.select("master_id", "partner_id")
        .join(terminal_brands(tables.brand_hierarchy, rules), "partner_id", how)
        .select("master_id", "catalog_brand")
    )


def item_brand_weights(tables: Tables, rules: Sequence[str], how: str) -> DataFrame:
    """Return the `item_brand_map` row count per item and brand as `matches`."""
    products = count_occurrences(
        tables.products, "product_rows", "master_id", "partner_id"
    )
    paths = products.join(_partner_brands(tables, rules), "partner_id", how)
    return sum_matches(paths, "master_id", "catalog_brand")


def _active_listings(tables: Tables) -> DataFrame:
    return tables.listings.where("listing_is_active")


def _offers(tables: Tables) -> DataFrame:
    return tables.listing_prices.where("account_id IS NOT NULL")


def _partner_brands(tables: Tables, rules: Sequence[str]) -> DataFrame:
    brands = terminal_brands(tables.brand_hierarchy, rules)
    return count_occurrences(brands, "brand_rows", "partner_id", "catalog_brand")


def _product_partners(tables: Tables) -> DataFrame:
    return count_occurrences(
        tables.products, "product_rows", "id AS product_id", "partner_id"
    )
