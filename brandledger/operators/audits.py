"""Data quality audits that measure how source table issues affect the reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from brandledger.functions.amounts import cast_to_money, total
from brandledger.functions.dates import truncate_to_month
from brandledger.functions.expressions import literal, named
from brandledger.operators.catalog import sum_matches
from brandledger.operators.grouping import union_by_name
from brandledger.operators.sales import WEIGHTED_REVENUE, WEIGHTED_UNITS
from brandledger.sources.tables import Tables

SALES_TOTALS = {
    "sale_rows": "count(*)",
    "revenue": cast_to_money(total("converted_revenue")),
    "units": total("quantity"),
}


@dataclass(frozen=True)
class UniqueKey:
    """A uniqueness constraint on `columns`, applied to the rows matching `where`."""

    table: str
    columns: tuple[str, ...]
    where: str = "true"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint referencing the target table's rows that match `where`."""

    table: str
    column: str
    target_table: str
    target_column: str
    where: str = "true"


def fanout_audit(sales: DataFrame, paths: DataFrame) -> DataFrame:
    """Report the revenue and units overcounted for each listing with multiple catalog matches."""
    excess_cols = named(
        excess_revenue=cast_to_money("revenue * (matches - 1)"),
        excess_units="units * (matches - 1)",
    )
    return (
        sales.groupBy("listing_id")
        .agg(*named(**SALES_TOTALS))
        .join(sum_matches(paths, "listing_id").where("matches > 1"), "listing_id")
        .select(
            "listing_id", *named(match_count="matches"), *SALES_TOTALS, *excess_cols
        )
    )


def unbranded_audit(sales: DataFrame, paths: DataFrame) -> DataFrame:
    """Aggregate unbranded sales by month and the reason the brand lookup failed."""
    catalog_gap = (
        "CASE WHEN product_rows IS NULL THEN 'unknown_product'"
        " WHEN brand_rows IS NULL THEN 'no_terminal_brand'"
        " WHEN catalog_brand IS NULL THEN 'unnamed_brand' END"
    )
    reason = (
        "CASE WHEN listing_id IS NULL THEN 'no_listing_id'"
        " WHEN matches IS NULL THEN 'unknown_listing' ELSE gap END"
    )
    aggregates = named(
        row_count="sum(sale_rows * coalesce(matches, 1))",
        listing_count="count(DISTINCT listing_id)",
        revenue=cast_to_money(total(WEIGHTED_REVENUE)),
        units=total(WEIGHTED_UNITS),
    )
    return (
        sales.groupBy("listing_id", *named(month_start=truncate_to_month("order_date")))
        .agg(*named(**SALES_TOTALS))
        .join(
            sum_matches(paths, "listing_id", f"{catalog_gap} AS gap"),
            "listing_id",
            "left",
        )
        .select("*", *named(reason=reason))
        .where("reason IS NOT NULL")
        .groupBy("month_start", "reason")
        .agg(*aggregates)
    )


def key_findings(tables: Tables, keys: Sequence[UniqueKey]) -> DataFrame:
    """Return one row per duplicate key, plus one per table summarizing its remaining rows.

    `repeated_key` holds the duplicate key as JSON. Rows are compared by a 64-bit hash, so only keys
    and hashes are shuffled.
    """
    key_counts = union_by_name(
        *(_count_rows_per_key(getattr(tables, key.table), key) for key in keys)
    )
    return key_counts.groupBy("table_name", "repeated_key").agg(
        *named(
            row_count="sum(copies)",
            null_key_rows=total("copies", "has_null"),
            is_conflicting="bool_or(differs)",
        )
    )


def key_summary(findings: DataFrame, keys: Sequence[UniqueKey]) -> DataFrame:
    """Summarize `key_findings` per table, including empty tables."""
    is_duplicate = "repeated_key IS NOT NULL"
    counts = named(
        row_count=total("row_count"),
        null_key_rows=total("null_key_rows"),
        repeated_keys=f"count_if({is_duplicate})",
        surplus_rows=total("row_count - 1", is_duplicate),
        conflicting_keys=f"count_if({is_duplicate} AND is_conflicting)",
    )
    padded_findings = _with_check_placeholders(
        findings, "table_name", [key.table for key in keys]
    )
    return padded_findings.groupBy("table_name").agg(*counts)


def orphan_findings(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return one row per `orphan_key` (as a string), plus one per `child` for its remaining rows.

    Child and parent values of all foreign keys are counted together in one shuffle, without a join.
    """
    key_values = union_by_name(
        *(df for fk in foreign_keys for df in _foreign_key_values(tables, fk))
    )
    return (
        key_values.groupBy("child", "value")
        .agg(*named(copies="count_if(NOT is_target)", is_known="bool_or(is_target)"))
        .groupBy("child", *named(orphan_key="if(is_known, NULL, value)"))
        .agg(
            *named(row_count="sum(copies)", null_rows=total("copies", "value IS NULL"))
        )
    )


def orphan_summary(
    findings: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Summarize `orphan_findings` per child column, including those of empty tables."""
    counts = named(
        row_count=total("row_count"),
        null_rows=total("null_rows"),
        orphan_rows=total("row_count", "orphan_key IS NOT NULL"),
        orphan_keys="count(orphan_key)",
    )
    padded_findings = _with_check_placeholders(
        findings, "child", [_child_name(fk) for fk in foreign_keys]
    )
    return padded_findings.groupBy("child").agg(*counts)


def _count_rows_per_key(df: DataFrame, key: UniqueKey) -> DataFrame:
    # xxhash64 skips nulls, so without the null flags (x, NULL) and (NULL, x) would collide.
    hash_inputs = [
        f"`{name}`, isnull(`{name}`)" for name in df.columns if name not in key.columns
    ]
    row_hash = f"xxhash64({', '.join(hash_inputs)})"
    key_json = f"to_json(struct({', '.join(key.columns)}))"
    has_null = " OR ".join(f"{name} IS NULL" for name in key.columns)
    finding_cols = named(
        table_name=literal(key.table),
        has_null=has_null,
        repeated_key=f"if(copies = 1 OR {has_null}, NULL, {key_json})",
    )
    return (
        df.where(key.where)
        .groupBy(*key.columns)
        .agg(*named(copies="count(*)", differs=f"min({row_hash}) <> max({row_hash})"))
        .select("copies", "differs", *finding_cols)
    )


def _foreign_key_values(tables: Tables, fk: ForeignKey) -> tuple[DataFrame, DataFrame]:
    child_expr = f"{literal(_child_name(fk))} AS child"
    source = getattr(tables, fk.table)
    target = getattr(tables, fk.target_table).where(fk.where)
    return (
        source.selectExpr(
            child_expr, f"string({fk.column}) AS value", "false AS is_target"
        ),
        target.selectExpr(
            child_expr, f"string({fk.target_column}) AS value", "true AS is_target"
        ),
    )


def _child_name(fk: ForeignKey) -> str:
    return f"{fk.table}.{fk.column}"


def _with_check_placeholders(
    findings: DataFrame, column: str, names: Sequence[str]
) -> DataFrame:
    values_sql = ", ".join(f"({literal(name)})" for name in names)
    return union_by_name(
        findings, findings.sparkSession.sql(f"VALUES {values_sql} AS checks({column})")
    )
