"""Data quality checks for constraints that the reports assume but source tables don't enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandledger.operators import audits, catalog, forecast
from brandledger.operators.audits import ForeignKey, UniqueKey
from brandledger.plans import inputs
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import BRAND_SALES, Source, open_tables
from brandledger.sources.workspace import materialize, resolve_output_dir

UNIQUE_KEYS = (
    UniqueKey("listings", ("listing_id",)),
    UniqueKey("listing_prices", ("l_id", "marketplace_id", "seller_id")),
    UniqueKey("products", ("master_id",)),
    UniqueKey("brand_hierarchy", ("catalog_brand_id",), where="is_terminal_level"),
    UniqueKey("brand_assignments", ("vendor_id", "country_code")),
    UniqueKey("seller_listings", ("id",)),
    UniqueKey("order_headers", ("id",)),
    UniqueKey("demand_forecasts", tuple(forecast.KEY), where=forecast.IS_OPEN),
    UniqueKey(
        "daily_inventories",
        (
            "snapshot_date",
            "master_id",
            "region_code",
            "subsidiary_entity",
            "stock_condition",
        ),
    ),
)
FOREIGN_KEYS = (
    ForeignKey("hourly_sales", "listing_id", "listings", "listing_id"),
    ForeignKey("seller_listings", "catalog_listing_id", "listings", "listing_id"),
    ForeignKey("listing_prices", "l_id", "listings", "id"),
    ForeignKey("listings", "product_id", "products", "id"),
    ForeignKey(
        "products",
        "partner_id",
        "brand_hierarchy",
        "catalog_brand_id",
        where="is_terminal_level",
    ),
    ForeignKey("brand_assignments", "vendor_id", "brand_hierarchy", "id"),
    ForeignKey("order_items", "order_id", "order_headers", "id"),
    ForeignKey("order_headers", "id", "order_items", "order_id"),
    ForeignKey("order_items", "seller_listing_id", "seller_listings", "id"),
    ForeignKey("demand_forecasts", "master_id", "products", "master_id"),
    ForeignKey("daily_inventories", "master_id", "products", "master_id"),
)


def validate_source_keys(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize duplicate keys, which inflate metrics, by table; write each to `repeated_keys`."""
    columns = (f"{key.table}.{name}" for key in UNIQUE_KEYS for name in key.columns)
    tables = open_tables(spark, source, *columns)
    findings = materialize(audits.key_findings(tables, UNIQUE_KEYS))
    audit_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/repeated_keys"
    )
    audit_table.replace(
        findings.where("repeated_key IS NOT NULL").drop("null_key_rows")
    )
    return audits.key_summary(findings, UNIQUE_KEYS)


def validate_source_references(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize unmatched rows by foreign key; write each orphaned value to `orphan_keys`."""
    names = [name for fk in FOREIGN_KEYS for name in (fk.table, fk.target_table)]
    findings = materialize(
        audits.orphan_findings(open_tables(spark, source, *names), FOREIGN_KEYS)
    )
    audit_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/orphan_keys"
    )
    audit_table.replace(findings.where("orphan_key IS NOT NULL").drop("null_rows"))
    return audits.orphan_summary(findings, FOREIGN_KEYS)


def sales_fanout_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report listings whose scorecard sales are overcounted by join fan-out, and by how much."""
    tables = open_tables(spark, source, *BRAND_SALES)
    join_paths = catalog.listing_paths(tables)
    return audits.fanout_audit(inputs.reported_sales(tables, settings), join_paths)


def unbranded_sales_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize unbranded sales, which the scorecard total excludes, by month and reason."""
    tables = open_tables(spark, source, *BRAND_SALES)
    join_paths = catalog.listing_paths(tables)
    return audits.unbranded_audit(inputs.reported_sales(tables, settings), join_paths)
