"""Python reference implementations and bounds checks for jobs that can't be expressed in SQL.

Each check is named after its job and takes the job's result and the data directory.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from brandledger.definitions import load_sql_definitions
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    read_table,
    collect_sorted_rows,
    run_sql,
)


def run_query(data_dir: str, statement: str, *definitions: str) -> list[tuple]:
    """Run a statement with the named SQL definitions as CTEs and return the sorted rows."""
    ctes = ", ".join(
        f"{name} AS ({load_sql_definitions()[name]})" for name in definitions
    )
    return collect_sorted_rows(
        run_sql(data_dir, f"WITH {ctes} {statement}" if ctes else statement)
    )


def area_under_curve(scores: Sequence[float], labels: Sequence[bool]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    scores = np.array(scores)
    labels = np.array(labels)
    score_diffs = scores[labels][:, None] - scores[~labels][None, :]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def product_identity_groups(result: pa.Table, data_dir: str) -> None:
    products = run_sql(data_dir, "FROM products WHERE id IS NOT NULL").to_pylist()
    groups = {row["id"]: {row["id"]} for row in products}
    products_by_key = defaultdict(set)
    for row in products:
        products_by_key["master_id", row["master_id"]].add(row["id"])
    for row in read_table(data_dir, "listings").to_pylist():
        for column in ("listing_id", "listing_mp_page_id"):
            products_by_key[column, row[column]] |= {row["product_id"]} & groups.keys()
    for (_, value), members in products_by_key.items():
        if value:
            merged = set().union(*(groups[member] for member in members))
            groups.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        collect_sorted_rows(result),
        [(product_id, min(group), len(group)) for product_id, group in groups.items()],
    )


def balance_forecast_to_plan(result: pa.Table, data_dir: str) -> None:
    cells = run_query(
        data_dir,
        """SELECT catalog_brand, marketplace_name, sum(weekly_units) AS units, planned_units
        FROM resolve_current_forecast JOIN products USING (master_id)
        JOIN merged_terminal_brands USING (partner_id) JOIN monthly_plan USING (catalog_brand)
        WHERE month_start = '2026-03-01' AND date_trunc('month', week_start) = month_start
        GROUP BY ALL HAVING units > 0 AND planned_units > 0""",
        "resolve_current_forecast",
        "merged_terminal_brands",
        "monthly_plan",
    )
    units = [float(cell[2]) for cell in cells]
    brand_targets = {brand: float(target) for brand, _, _, target in cells}
    market_targets = Counter()
    for cell, value in zip(cells, units):
        market_targets[cell[1]] += value / sum(units) * sum(brand_targets.values())
    for axis, targets in [(1, market_targets), (0, brand_targets)] * 20:
        sums = Counter()
        for cell, value in zip(cells, units):
            sums[cell[axis]] += value
        units = [
            v * targets[cell[axis]] / sums[cell[axis]] for cell, v in zip(cells, units)
        ]
    assert_same_rows(
        collect_sorted_rows(result),
        [(*cell[:3], value) for cell, value in zip(cells, units)],
    )


def calibrate_forecast_components(result: pa.Table, data_dir: str) -> None:
    observations_by_item = defaultdict(list)
    for item, *values in run_query(
        data_dir,
        """SELECT master_id, sum(base_units), sum(promo_units), sum(seasonal_units), max(actual)
        FROM past_forecasts WHERE effective_end_date IS NULL GROUP BY master_id, week_start""",
        "past_forecasts",
    ):
        observations_by_item[item].append([float(value) for value in values])
    # The ridge penalty equals three extra observations, each shrinking one weight toward 1.
    penalty = math.sqrt(10) * np.hstack([np.eye(3), np.ones((3, 1))])
    expected = []
    for item, observations in observations_by_item.items():
        system = np.vstack([observations, penalty])
        weights, *_ = np.linalg.lstsq(system[:, :3], system[:, 3])
        expected.append((item, len(observations), *weights))
    assert_same_rows(collect_sorted_rows(result), expected)


def smoothed_item_run_rate(result: pa.Table, data_dir: str) -> None:
    series = defaultdict(lambda: [0] * 52)
    for item, week, units in run_query(
        data_dir,
        """SELECT master_id, (order_date - DATE '2025-02-09') // 7, ifnull(quantity, 0)
        FROM item_sale_rows WHERE order_date BETWEEN '2025-02-09' AND '2026-02-07'""",
        "item_sale_rows",
    ):
        series[item][week] += units
    expected = []
    for item, (first, *rest) in series.items():
        fits = []
        for alpha in (tenths / 10 for tenths in range(1, 10)):
            level, loss = float(first), 0.0
            for units in rest:
                loss += (units - level) ** 2
                level += alpha * (units - level)
            fits.append((loss, alpha, level))
        loss, alpha, level = next(
            fit for fit in fits if fit[0] <= min(fits)[0] * (1 + 1e-9)
        )
        expected.append((item, alpha, level, math.sqrt(loss / 51)))
    assert_same_rows(collect_sorted_rows(result), expected)


def approx_selling_listings(result: pa.Table, data_dir: str) -> None:
    sold_listings = defaultdict(list)
    for country, week, listing in run_query(
        data_dir,
        """SELECT country_code, date_trunc('week', order_date::DATE + 1)::DATE - 1, listing_id
        FROM hourly_sales
        WHERE quantity > 0 AND COLUMNS('order_date|listing_id|country_code') IS NOT NULL""",
    ):
        sold_listings[country, week].append(listing)
    rows = collect_sorted_rows(result)
    assert [row[:3] for row in rows] == sorted(
        (*key, len(ids)) for key, ids in sold_listings.items()
    )
    for country, week, _, *estimates in rows:
        for estimate, weeks in zip(estimates, (1, 13), strict=True):
            window_listings = (
                sold_listings.get((country, week - timedelta(weeks=n)), [])
                for n in range(weeks)
            )
            assert estimate == pytest.approx(
                len(set().union(*window_listings)), rel=0.05, abs=2
            )


def approx_order_value_quantiles(result: pa.Table, data_dir: str) -> None:
    groups = run_query(
        data_dir,
        """SELECT currency_id, month_start, count(*), list(value) FROM (
            SELECT currency_id, date_trunc('month', min(created_at))::DATE AS month_start,
                sum(ifnull(item_price, initial_item_price)) AS value
            FROM order_items WHERE order_id IS NOT NULL AND created_at IS NOT NULL
            GROUP BY order_id, currency_id
        ) WHERE value IS NOT NULL GROUP BY ALL""",
    )
    for row, (*keys_and_count, values) in zip(
        collect_sorted_rows(result), groups, strict=True
    ):
        assert list(row[:3]) == keys_and_count
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)


def sample_order_items_for_audit(result: pa.Table, data_dir: str) -> None:
    line_counts = Counter(
        row
        for row in collect_sorted_rows(read_table(data_dir, "order_items"))
        if row[-1]
    )
    daily_counts = Counter(line[-1].date() for line in line_counts.elements())
    rows = collect_sorted_rows(result)
    assert Counter(row[2:] for row in rows) <= line_counts
    assert all(row[0] == row[-1].date() for row in rows)
    assert Counter(row[:2] for row in rows) == {
        (day, n): min(n, 20) for day, n in daily_counts.items()
    }


def brand_seasonality_clusters(result: pa.Table, data_dir: str) -> None:
    monthly_units = defaultdict(lambda: np.zeros(12))
    for brand, month, units in run_query(
        data_dir,
        """SELECT catalog_brand, month(order_date), sum(quantity) AS units FROM attribute_sales
        WHERE year(order_date) = 2025 AND catalog_brand IS NOT NULL
        GROUP BY ALL HAVING units > 0""",
        "attribute_sales",
    ):
        monthly_units[brand][month - 1] = units
    profiles = {brand: units / units.sum() for brand, units in monthly_units.items()}
    rows = collect_sorted_rows(result)
    assert [row[:2] for row in rows] == [
        (brand, units.sum()) for brand, units in monthly_units.items()
    ]
    clusters = range(min(4, len({tuple(profile) for profile in profiles.values()})))
    assert {row[2] for row in rows} == set(clusters)
    centroids = [
        np.mean([profiles[row[0]] for row in rows if row[2] == n], axis=0)
        for n in clusters
    ]
    for brand, _, cluster, distance in rows:
        distances = [math.dist(profiles[brand], centroid) for centroid in centroids]
        assert distance == pytest.approx(distances[cluster], abs=1e-6)
        assert distance <= min(distances) + 0.001


def brand_demand_model(result: pa.Table, data_dir: str) -> None:
    origin = date(2025, 11, 9)
    weekly_actuals = collect_sorted_rows(run_sql(data_dir, "weekly_actuals"))
    units_sold = {
        (brand, week): units or 0
        for week, brand, _, units in weekly_actuals
        if week and brand
    }

    def get_units(brand: str, week_offset: int) -> int:
        return units_sold.get((brand, origin + timedelta(weeks=week_offset)), 0)

    expected = [
        (brand, origin + timedelta(weeks=horizon), get_units(brand, horizon), run_rate)
        for brand in {brand for brand, week in units_sold if week < origin}
        for run_rate in [
            sum(get_units(brand, week_offset) for week_offset in range(-6, 0)) / 6
        ]
        for horizon in range(13)
    ]
    assert_same_rows([row[:4] for row in collect_sorted_rows(result)], expected)
    assert all(0 <= value < math.inf for value in result["predicted_units"].to_pylist())


def cancellation_risk_model(result: pa.Table, data_dir: str) -> None:
    expected = run_query(
        data_dir,
        "SELECT order_id, is_canceled FROM current_order_states WHERE year(purchase_date) >= 2026",
        "current_order_states",
    )
    assert collect_sorted_rows(result, "order_id", "is_canceled") == expected
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


def stockout_risk_model(result: pa.Table, data_dir: str) -> None:
    outcome_columns = [
        "as_of",
        "master_id",
        "stock_units",
        "snapshot_age_days",
        "ran_out",
    ]
    assert result.column_names == [
        *outcome_columns[:4],
        "weekly_sales",
        "weekly_forecast",
        "ran_out",
        "risk",
    ]
    assert_matches_definition(
        result.select(outcome_columns), data_dir, "stockout_outcomes"
    )
    for units, risk in collect_sorted_rows(result, "stock_units", "risk"):
        assert 0 <= risk <= 1 if units > 0 else risk == 1
