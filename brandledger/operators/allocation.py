"""Allocate each brand's monthly plan to days using its prior-year sales distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from brandledger.functions.amounts import safe_divide, total
from brandledger.functions.dates import is_leap_day, truncate_to_month
from brandledger.functions.expressions import literal, named
from brandledger.functions.periods import Period, ReportingCalendar
from brandledger.operators.finance import BRAND_MONTH
from brandledger.operators.grouping import collect_time_series, union_by_name

DAYS_OF_MONTH = "sequence(month_start, last_day(month_start))"
# Allocated units are floating point, so a weekly plan within this tolerance of 0 is treated as 0.
NEGLIGIBLE_UNITS = 1e-6


def expand_months_to_days(monthly: DataFrame, period: Period) -> DataFrame:
    """Explode each row into one row per `plan_date` of its month that falls within `period`."""
    day_cols = named(
        day_of_month="day(plan_date)", days_in_month="day(last_day(month_start))"
    )
    return (
        monthly.selectExpr("*", f"explode({DAYS_OF_MONTH}) AS plan_date")
        .where(period.contains("plan_date"))
        .select("*", *day_cols)
    )


def brand_day_shares(daily_sales: DataFrame) -> DataFrame:
    """Compute `share_brand`, each day's share of its brand's monthly units, for months with sales.

    Shares are null if the monthly total is not positive. Unbranded sales are not attributed to any
    brand: they form a separate null brand whose shares are all 0.
    """
    with_month = daily_sales.select(
        "*", *named(month_start=truncate_to_month("order_date"))
    )
    return (
        collect_time_series(
            with_month, BRAND_MONTH, "order_date", DAYS_OF_MONTH, "units"
        )
        .selectExpr(
            "*", "aggregate(units, 0L, (so_far, day) -> so_far + day) AS month_units"
        )
        .selectExpr(
            *BRAND_MONTH, "month_units", "posexplode(units) AS (days_before, day_units)"
        )
        .selectExpr(
            *BRAND_MONTH,
            "days_before + 1 AS day_of_month",
            f"{_share_expr('day_units', 'month_units')} AS share_brand",
        )
    )


def average_day_shares(shares: DataFrame) -> DataFrame:
    """Compute the unweighted mean of non-null brand shares per date, including the null brand."""
    return (
        shares.groupBy(_date_columns(shares))
        .agg(
            *named(
                brand_count="count(share_brand)", share_all_brands="avg(share_brand)"
            )
        )
        .where("brand_count > 0")
    )


def allocate_plan_to_days(
    monthly_plan: DataFrame, shares: DataFrame, period: Period
) -> DataFrame:
    """Allocate `daily_forecast_units` to each day in `period` using its prior-year share.

    `basis` records which share was used, in fallback order: `brand`, `average`, `uniform`.
    Shares are not renormalized, so leap days and unbranded sales cause a month's allocated total
    to differ from its plan.
    """
    allocation_cols = named(
        basis=(
            "CASE WHEN share_brand IS NOT NULL THEN 'brand'"
            " WHEN share_all_brands IS NOT NULL THEN 'average' ELSE 'uniform' END"
        ),
        daily_forecast_units=(
            "planned_units * coalesce(share_brand, share_all_brands, 1D / days_in_month) + 0D"
        ),
    )
    plan_days = _with_prior_year_shares(
        expand_months_to_days(monthly_plan, period), shares
    )
    return plan_days.select(*monthly_plan.columns, "plan_date", *allocation_cols)


def allocate_plan_to_months(
    monthly_plan: DataFrame, history: DataFrame, period: Period | None = None
) -> DataFrame:
    """Compute monthly `allocated_units` matching `allocate_plan_to_days`, without daily rows.

    The daily shares of a date range sum to the range's units divided by the month's. So `history`
    (`units` per brand and `order_date`) can be pre-aggregated, as long as it distinguishes months,
    leap days and the dates corresponding to `period`. If `period` is None, full months are allocated.
    """
    first_day = "month_start"
    last_day = "last_day(month_start)"
    is_included = f"NOT {is_leap_day('order_date')}"
    if period:
        first_day = f"greatest({first_day}, {literal(period.first)})"
        last_day = f"least({last_day}, {literal(period.last)})"
        is_included += f" AND {period.contains('add_months(order_date, 12)')}"
    shares = history.groupBy(
        "catalog_brand", *named(month_start=truncate_to_month("order_date"))
    ).agg(*named(share_brand=_share_expr(total("units", is_included), "sum(units)")))
    days_in_month = "day(last_day(month_start))"
    profile_share = f"coalesce(share_brand, share_all_brands) + int({is_leap_day(last_day)}) / {days_in_month}"
    uniform_share = f"(datediff({last_day}, {first_day}) + 1) / {days_in_month}"
    allocation_cols = named(
        allocated_units=f"planned_units * coalesce({profile_share}, {uniform_share}) + 0D"
    )
    return _with_prior_year_shares(monthly_plan, shares).select(
        *monthly_plan.columns, *allocation_cols
    )


def profile_periods(calendar: ReportingCalendar) -> list[Period]:
    """Return the prior-year periods whose totals are needed to allocate the plan to the horizon."""
    months = calendar.prior_plan_months.months()
    leap_days = [
        Period(month.last, month.last) for month in months if month.last.day == 29
    ]
    return [*months, *leap_days, calendar.horizon.year_earlier()]


def plan_horizon_total(
    monthly_plan: DataFrame, history: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Sum `plan_units` per brand over the horizon; null if units are null for all of its months.

    `history` has `units` per brand, either daily or pre-aggregated by `profile_periods`.
    """
    prior_year_sales = history.where(calendar.prior_plan_months.contains("order_date"))
    allocated = allocate_plan_to_months(
        monthly_plan, prior_year_sales, calendar.horizon
    )
    return allocated.groupBy("catalog_brand").agg(
        *named(plan_units="sum(allocated_units)")
    )


def forecast_vs_plan(
    weekly_forecast: DataFrame, daily_plan: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Return the forecast, allocated plan and their ratio per non-null brand and reporting week."""
    plan = daily_plan.select(
        "catalog_brand",
        *named(
            week_start=calendar.week_of("plan_date"), plan_units="daily_forecast_units"
        ),
    )
    has_plan = f"abs(plan_units) > {literal(NEGLIGIBLE_UNITS)}"
    ratio_expr = f"if({has_plan}, {safe_divide('forecast_units', 'plan_units')}, NULL)"
    return (
        union_by_name(weekly_forecast, plan)
        .where("catalog_brand IS NOT NULL")
        .groupBy("catalog_brand", "week_start")
        .agg(
            *named(
                forecast_units=total("forecast_units"), plan_units=total("plan_units")
            )
        )
        .select("*", *named(forecast_to_plan=ratio_expr))
    )


def _share_expr(units: str, month_units: str) -> str:
    branded_units = f"if(catalog_brand IS NULL, 0, {units})"
    return f"if({month_units} > 0, {safe_divide(branded_units, month_units)}, NULL)"


def _date_columns(shares: DataFrame) -> list[str]:
    return [
        name for name in shares.columns if name not in ("catalog_brand", "share_brand")
    ]


def _with_prior_year_shares(plan: DataFrame, shares: DataFrame) -> DataFrame:
    """Join the prior-year `share_brand` and cross-brand mean `share_all_brands` onto the plan."""
    date_cols = _date_columns(shares)
    shifted_shares = shares.withColumn(
        "month_start", expr("add_months(month_start, 12)")
    )
    # Both joins read the shares. A struct join key prevents an inferred null filter on the brand,
    # so the two subplans stay identical and Spark computes the shares once.
    brand_key = "struct(catalog_brand) AS brand_key"
    brand_shares = shifted_shares.selectExpr(
        brand_key,
        *date_cols,
        "if(catalog_brand IS NULL, NULL, share_brand) AS share_brand",
    )
    # Safe to broadcast: one row per calendar date, regardless of the number of brands.
    avg_shares = broadcast(average_day_shares(shifted_shares))
    keyed_plan = plan.selectExpr("*", brand_key)
    return keyed_plan.join(brand_shares, ["brand_key", *date_cols], "left").join(
        avg_shares, date_cols, "left"
    )
