"""Operators for the finance team's manually maintained monthly unit plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from brandledger.functions.amounts import rate, safe_divide
from brandledger.functions.dates import parse_month_label
from brandledger.functions.expressions import literal, named, is_in
from brandledger.functions.periods import Period
from brandledger.operators.catalog import canonicalize_brands

BRAND_MONTH = ["catalog_brand", "month_start"]


def normalize_plan(plans: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return plan lines with a canonical `catalog_brand` and `month_start` (null if unparsable)."""
    return canonicalize_brands(plans, "partner", rules).selectExpr(
        "scenario",
        "partner",
        "month_label",
        "catalog_brand",
        f"{parse_month_label('month_label')} AS month_start",
        "units",
    )


def filter_scenarios(plan: DataFrame, *scenarios: str) -> DataFrame:
    """Filter plan lines to the given scenarios."""
    return plan.where(is_in("scenario", scenarios))


def monthly_plan(plan: DataFrame, months: Period | None = None) -> DataFrame:
    """Compute `planned_units` per scenario, brand and valid month; null if all units are null."""
    month_filter = (
        months.contains("month_start") if months else "month_start IS NOT NULL"
    )
    return (
        plan.where(month_filter)
        .groupBy("scenario", *BRAND_MONTH)
        .agg(*named(planned_units=rate("sum(units)")))
    )


def branded_plan_targets(monthly_totals: DataFrame) -> DataFrame:
    """Drop `monthly_plan` rows without a brand and fill null units with 0."""
    return monthly_totals.where("catalog_brand IS NOT NULL").fillna(0, "planned_units")


def scenario_variance(
    plan: DataFrame,
    operating_scenario: str,
    estimate_scenario: str,
    plan_months: Period,
) -> DataFrame:
    """Return both scenarios' units and the variance (estimate - operating) per brand and month."""
    agg_exprs = {
        name: rate(f"sum(units) FILTER (WHERE scenario = {literal(scenario)})")
        for name, scenario in (
            ("operating_units", operating_scenario),
            ("estimate_units", estimate_scenario),
        )
    }
    variance_columns = named(
        units_change=rate("estimate_units - operating_units"),
        in_plan_months=plan_months.contains("month_start"),
    )
    return (
        filter_scenarios(plan, operating_scenario, estimate_scenario)
        .where("month_start IS NOT NULL")
        .groupBy(BRAND_MONTH)
        .agg(*named(**agg_exprs))
        .select("*", *variance_columns)
    )


def plan_attainment(targets: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Compute the ratio of actual to planned units, monthly and year to date for planned months."""
    ytd_window = "OVER (PARTITION BY scenario, catalog_brand, year(month_start) ORDER BY month_start)"
    actuals = monthly_sales.selectExpr(*BRAND_MONTH, "units AS actual_units")
    ratios = named(
        attainment=safe_divide("actual_units", "planned_units"),
        ytd_attainment=safe_divide(
            f"sum(actual_units) {ytd_window}", f"sum(planned_units) {ytd_window}"
        ),
    )
    return (
        targets.join(actuals, BRAND_MONTH, "left")
        .fillna(0, "actual_units")
        .select("scenario", *BRAND_MONTH, "planned_units", "actual_units", *ratios)
    )
