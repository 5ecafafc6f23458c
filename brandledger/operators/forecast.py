"""Operators for the versioned weekly demand forecast per item and marketplace."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from brandledger.functions.amounts import rate, safe_divide
from brandledger.functions.expressions import literal, named, is_in
from brandledger.functions.periods import DAY, Period, ReportingCalendar
from brandledger.operators.joins import left_join_crowded

KEY = ["master_id", "marketplace_id", "week_start"]
# Weekly demand has three components. A planner override replaces the model value, even if it is 0.
MODEL_COLUMNS = {
    "base": "base_rate",
    "promo": "promo_increase",
    "seasonal": "seasonal_increase",
}
COMPONENTS = {
    f"{component}_units": f"coalesce({column}_overwrite, {column}, 0)"
    for component, column in MODEL_COLUMNS.items()
}
WEEKLY_UNITS = " + ".join(COMPONENTS.values())
MODEL_UNITS = " + ".join(f"coalesce({column}, 0)" for column in MODEL_COLUMNS.values())
IS_OVERRIDDEN = " OR ".join(
    f"{column}_overwrite IS NOT NULL" for column in MODEL_COLUMNS.values()
)
IS_OPEN = "effective_end_date IS NULL"
HAS_KEY = " AND ".join(f"{column} IS NOT NULL" for column in KEY)
IS_PUBLICATION = f"({HAS_KEY} AND effective_start_date IS NOT NULL)"


def units_as_of_expr(as_of: str) -> str:
    """Build a sum of weekly units over the versions effective on `as_of`; null if none match."""
    is_effective = f"effective_start_date <= {as_of} AND ({IS_OPEN} OR effective_end_date > {as_of})"
    return rate(f"sum({WEEKLY_UNITS}) FILTER (WHERE {is_effective})")


def restrict_marketplaces(
    forecasts: DataFrame, marketplaces: Sequence[str]
) -> DataFrame:
    """Filter to the given marketplaces by exact name match, dropping unknown marketplaces."""
    return forecasts.where(is_in("marketplace_name", marketplaces))


def with_region(forecasts: DataFrame, home_country: str) -> DataFrame:
    """Add `region_code` from the marketplace name's suffix, defaulting to `home_country`."""
    region_suffix = "regexp_substr(marketplace_name, '(?<=-)[A-Z]{2}$')"
    return forecasts.select(
        "*", *named(region_code=f"coalesce({region_suffix}, {literal(home_country)})")
    )


def resolve_current_forecast(
    forecasts: DataFrame, marketplaces: Sequence[str]
) -> DataFrame:
    """Return open versions in `marketplaces` with their demand components and `weekly_units`."""
    return restrict_marketplaces(forecasts.where(IS_OPEN), marketplaces).select(
        "master_id",
        "marketplace_id",
        "marketplace_name",
        "week_start",
        *named(**COMPONENTS, weekly_units=rate(WEEKLY_UNITS)),
    )


def forecast_keys(forecasts: DataFrame, horizon: Period) -> DataFrame:
    """Return the distinct (item, marketplace, week) keys in the horizon across all versions."""
    return (
        forecasts.where(f"{HAS_KEY} AND {horizon.contains('week_start')}")
        .select(KEY)
        .distinct()
    )


def forecast_spans(
    keys: DataFrame, current_forecast: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Split keys into `first_day` to `last_day` spans with their planning week's `weekly_units`.

    A key covers seven days, each allocated a seventh of its planning week's current forecast. A
    key that starts mid-week therefore yields two spans, and any other key one. Joining spans rather
    than days keeps the join a seventh of the size.
    """
    planning_week = calendar.planning_week_of("week_start")
    spans = keys.selectExpr(
        "*",
        f"explode(sequence({planning_week}, date_add(week_start, 6), INTERVAL 1 week)) AS week",
    ).selectExpr(
        "master_id",
        "marketplace_id",
        "greatest(week, week_start) AS first_day",
        "date_add(least(week, week_start), 6) AS last_day",
        "week AS week_start",
    )
    padded_horizon = Period(
        calendar.horizon.first - 6 * DAY, calendar.horizon.last + 6 * DAY
    )
    return spans.join(
        current_forecast.where(padded_horizon.contains("week_start")).select(
            *KEY, "weekly_units"
        ),
        KEY,
    )


def daily_forecast(spans: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Left join `forecast_spans` output to the brand map and explode it to one row per day."""
    return left_join_crowded(spans, brand_map, "master_id").selectExpr(
        "master_id",
        "marketplace_id",
        "explode(sequence(first_day, last_day)) AS forecast_date",
        "catalog_brand",
        f"{safe_divide('weekly_units', 7)} AS quantity",
    )


def brand_forecast(
    spans: DataFrame, weights: DataFrame, start_date: str, end_date: str, *grain: str
) -> DataFrame:
    """Compute `forecast_units` per brand and `grain` between two date expressions, inclusive.

    The result is null for a brand with no spans overlapping the date range.
    """
    overlap_days = (
        f"datediff(least(last_day, {end_date}), greatest(first_day, {start_date})) + 1"
    )
    return (
        spans.groupBy("master_id", *grain)
        .agg(
            *named(
                sevenths=f"sum(weekly_units * ({overlap_days})) FILTER (WHERE {overlap_days} > 0)"
            )
        )
        .join(weights, "master_id", "left")
        .groupBy("catalog_brand", *grain)
        .agg(
            *named(
                forecast_units=safe_divide("sum(sevenths * coalesce(matches, 1))", 7)
            )
        )
    )


def forecast_horizon_total(
    spans: DataFrame, weights: DataFrame, horizon: Period
) -> DataFrame:
    """Compute `forecast_units` per brand within the horizon; null if no span overlaps it.

    Planning weeks start a day after reporting weeks, so the horizon's first day is never forecast
    and the last planning week contributes only six days.
    """
    return brand_forecast(spans, weights, literal(horizon.first), literal(horizon.last))


def weekly_brand_forecast(
    spans: DataFrame, weights: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compute `forecast_units` per brand and reporting week in the horizon."""
    first_week = calendar.week_of("first_day")
    last_week = calendar.week_of("last_day")
    weekly_spans = (
        spans.drop("week_start")
        .selectExpr(
            "*",
            f"explode(sequence({first_week}, {last_week}, INTERVAL 1 week)) AS week_start",
        )
        .where(calendar.horizon.contains("week_start"))
    )
    return brand_forecast(
        weekly_spans, weights, "week_start", "date_add(week_start, 6)", "week_start"
    )


def forecast_revisions(
    forecasts: DataFrame, horizon: Period, old_as_of: date, new_as_of: date
) -> DataFrame:
    """Return the keys in the horizon whose forecast differs between the two as-of dates."""
    revision_type = (
        "CASE WHEN old_units IS NULL THEN 'added' WHEN new_units IS NULL THEN 'withdrawn'"
        " WHEN new_units > old_units THEN 'raised' ELSE 'lowered' END"
    )
    agg_exprs = named(
        old_units=units_as_of_expr(literal(old_as_of)),
        new_units=units_as_of_expr(literal(new_as_of)),
    )
    return (
        forecasts.where(f"{HAS_KEY} AND {horizon.contains('week_start')}")
        .groupBy(KEY)
        .agg(*agg_exprs)
        .where("old_units IS DISTINCT FROM new_units")
        .select("*", *named(revision=revision_type))
    )


def publications(forecasts: DataFrame) -> DataFrame:
    """Return `valid_from` and `weekly_units` for versions with a complete key and a start date."""
    version_columns = named(
        valid_from="effective_start_date", weekly_units=rate(WEEKLY_UNITS)
    )
    return forecasts.where(IS_PUBLICATION).select(*KEY, *version_columns)


def version_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each version is valid until the next one for its key.

    Versions with the same key and `valid_from` are deduplicated to the highest `weekly_units`. The
    input may include existing history, so late-arriving versions are inserted in order.
    """
    next_valid_from = (
        f"lead(valid_from) OVER (PARTITION BY {', '.join(KEY)} ORDER BY valid_from)"
    )
    return (
        versions.groupBy(*KEY, "valid_from")
        .agg(*named(weekly_units="max(weekly_units)"))
        .select(*KEY, "valid_from", *named(valid_to=next_valid_from), "weekly_units")
    )
