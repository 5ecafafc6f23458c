"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from brandledger import Settings
from brandledger.functions.periods import Period
from brandledger.models import demand, logistic, seasonality, stockout
from brandledger.plans import models
from brandledger.sources.schemas import SCHEMAS
from brandledger.sources.tables import Tables, open_tables
from tests.brute_force import area_under_curve
from tests.support import (
    make_dataframe,
    collect_sorted_rows,
    get_sample_data_dir,
    stock,
    weekly_forecast,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.01")


def make_modified_tables(spark, data_dir, table, column, expression):
    """Return the sample tables with one column replaced and its table repartitioned."""
    dfs = vars(open_tables(spark, data_dir, *SCHEMAS))
    modified_df = dfs[table].withColumn(column, F.expr(expression)).repartition(3)
    return Tables(**dfs | {table: modified_df})


def test_demand_forecast_beats_run_rate_baseline_without_leakage(spark, data_dir):
    result = models.brand_demand_model(spark, data_dir).toArrow()
    weekly_rows = collect_sorted_rows(
        result, "actual_units", "baseline_units", "predicted_units"
    )
    baseline_error, model_error = (
        sum(abs(row[n] - row[0]) for row in weekly_rows) for n in (1, 2)
    )
    assert model_error < 0.8 * baseline_error

    sales_spike_expr = "if(order_date >= DATE'2025-11-09', 50 * quantity, quantity)"
    tables = make_modified_tables(
        spark, data_dir, "hourly_sales", "quantity", sales_spike_expr
    )
    prediction_cols = ["catalog_brand", "week_start", "predicted_units"]
    rerun_df = models.brand_demand_model(spark, tables)
    assert collect_sorted_rows(rerun_df, *prediction_cols) == collect_sorted_rows(
        result, *prediction_cols
    )


def test_cancellation_risk_ranks_new_orders_without_label_leakage(
    spark, data_dir, tmp_path
):
    scored_rows = collect_sorted_rows(
        models.cancellation_risk_model(spark, data_dir, output_dir=str(tmp_path))
    )
    _, labels, risks = zip(*scored_rows)
    assert area_under_curve(risks, labels) > 0.6
    assert sum(risks) == pytest.approx(sum(labels), rel=0.25)

    assert (
        collect_sorted_rows(
            models.score_orders(spark, data_dir, str(tmp_path), date(2026, 1, 1))
        )
        == scored_rows
    )

    order_ids = ", ".join(str(order_id) for order_id, _, _ in scored_rows)
    all_canceled_expr = f"if(id IN ({order_ids}), 'Canceled', status)"
    tables = make_modified_tables(
        spark, data_dir, "order_headers", "status", all_canceled_expr
    )
    rescored_rows = collect_sorted_rows(models.cancellation_risk_model(spark, tables))
    assert rescored_rows == [
        (order_id, True, risk) for order_id, _, risk in scored_rows
    ]


def test_stockout_risk_trains_on_every_horizon_step_and_scores_owned_items(
    spark, tmp_path, monkeypatch
):
    original_fit = stockout.fit_logistic
    training_dfs = []
    monkeypatch.setattr(
        stockout,
        "fit_logistic",
        lambda *args: training_dfs.append(args[0]) or original_fit(*args),
    )
    today = Settings().as_of
    rows = [
        stock("cycling", today - timedelta(days=n), (n + 30) % 100) for n in range(365)
    ]
    rows += [stock("silent", "2025-03-01", 7)]
    rows += [stock("ordered", today, 9, stock_condition="On Order")]
    forecasts = [weekly_forecast("wanted", "2026-03-02", 5)]
    input_dir = write_tables(
        tmp_path, daily_inventories=rows, demand_forecasts=forecasts
    )
    scored_df = models.stockout_risk_model(spark, input_dir).where(
        col("as_of") == today
    )
    cyclic_item, stale_item = collect_sorted_rows(
        scored_df, "master_id", "snapshot_age_days", "risk"
    )
    assert stale_item[:2] == ("silent", 347)
    training_dfs.sort(key=lambda df: -df.count())
    assert 0 < cyclic_item[2] < 1
    assert {
        step
        for step, is_stockout in collect_sorted_rows(training_dfs[0], "step", "ran_out")
        if is_stockout
    } == {*range(1, 14)}
    assert min(collect_sorted_rows(training_dfs[0], "week_end")) == (date(2025, 2, 12),)


def test_stockout_risk_passes_backtest_without_leakage(spark, data_dir):
    dfs = vars(open_tables(spark, data_dir, *SCHEMAS))
    cutoff = "DATE'2025-11-12'"
    future_overrides = {
        "daily_inventories": {"quantity": "0L"},
        "inventory_history": {"quantity": f"if(snapshot_date > {cutoff}, 0, quantity)"},
        "hourly_sales": {"quantity": f"if(date(loaded_at) > {cutoff}, 1000, quantity)"},
        "demand_forecasts": {
            "base_rate": f"if(effective_start_date > {cutoff}, 1000, base_rate)",
            "effective_end_date": f"if(effective_end_date > {cutoff}, NULL, effective_end_date)",
        },
    }
    for name, overrides in future_overrides.items():
        dfs[name] = dfs[name].withColumns(
            {c: F.expr(expr) for c, expr in overrides.items()}
        )
    scored_df, rescored_df = (
        models.stockout_risk_model(spark, source).where(f"as_of = {cutoff}")
        for source in (data_dir, Tables(**dfs))
    )
    assert collect_sorted_rows(rescored_df.drop("ran_out")) == collect_sorted_rows(
        scored_df.drop("ran_out")
    )
    labelled_rows = collect_sorted_rows(
        scored_df.where("stock_units > 0 AND ran_out IS NOT NULL"), "risk", "ran_out"
    )
    assert area_under_curve(*zip(*labelled_rows)) > 0.75


def test_stock_levels_aggregate_to_one_row_per_item_and_week(spark):
    rows = [stock("tea", f"2026-02-{day:02}", day) for day in range(1, 11)]
    rows += [
        stock("tea", "2026-02-06", -6),
        stock("tea", "2026-02-10", 5, region_code="CA"),
    ]
    rows += [
        stock("tea", "2026-02-11", None),
        stock("tea", "2026-02-11", 9, is_virtual=True),
    ]
    period = Period.through(date(2026, 2, 11))
    levels_df = stockout.stock_levels(
        make_dataframe(spark, "daily_inventories", rows), period
    )
    assert collect_sorted_rows(
        levels_df, "week_end", "lowest_stock", "closing_stock", "last_day"
    ) == [
        (date(2026, 2, 4), 1, 4, date(2026, 2, 4)),
        (date(2026, 2, 11), 0, 15, date(2026, 2, 10)),
    ]


@pytest.fixture(scope="module")
def regression(spark):
    """Return labelled training data, feature expressions and reference weights from Spark ML."""
    features = {"wave": "sin(id)", "size": "ln(1 + id % 50)"}
    training_df = spark.range(8000).selectExpr(
        "id", "pmod(hash(id), 100) < 20 + 15 * sin(id) AS hit"
    )
    features_col = array_to_vector(array(*map(F.expr, features.values()))).alias(
        "features"
    )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1 / 8000)
    model = estimator.fit(
        training_df.select(F.expr("double(hit) AS label"), features_col)
    )
    weights = {
        logistic.INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients)),
    }
    return training_df, features, pytest.approx(weights, abs=1e-6)


def test_fit_logistic_does_not_checkpoint_training_data(regression, monkeypatch):
    training_df, features, expected_weights = regression
    monkeypatch.setattr(
        type(training_df), "checkpoint", lambda _: pytest.fail("examples were stored")
    )
    assert logistic.fit_logistic(training_df, "hit", features) == expected_weights


def test_fit_logistic_converges_in_few_full_passes_on_large_input(
    regression, monkeypatch
):
    training_df, features, expected_weights = regression
    original_derivatives = logistic._derivatives
    row_counts = []
    monkeypatch.setattr(logistic, "START_ROWS", 1000)
    monkeypatch.setattr(
        logistic,
        "_derivatives",
        lambda *args: row_counts.append(args[0].count()) or original_derivatives(*args),
    )
    assert logistic.fit_logistic(training_df, "hit", features) == expected_weights
    assert 1 <= row_counts.count(8000) <= 4


def test_fit_logistic_converges_from_poor_warm_start(regression, monkeypatch):
    training_df, features, expected_weights = regression
    monkeypatch.setattr(logistic, "START_ROWS", 4)
    assert logistic.fit_logistic(training_df, "hit", features) == expected_weights


def test_demand_forecast_reflects_peak_from_three_years_ago(spark):
    horizon = Period.weeks_from(date(2025, 11, 9), 13)
    weeks = Period(horizon.weeks_earlier(180).first, horizon.last).week_starts()
    peak_week = horizon.weeks_earlier(3 * 52 - 6).first
    rows = [("Acme", week, 1000 if week == peak_week else 100) for week in weeks]
    weekly_df = spark.createDataFrame(
        rows, "catalog_brand string, week_start date, units long"
    )
    predictions = collect_sorted_rows(
        demand.backtest_demand(weekly_df, horizon, 6), "week_start", "predicted_units"
    )
    assert predictions[0][1] == pytest.approx(100)
    # The oldest year has weight 1/7, and smoothing retains 1/3 of the spike in the peak week.
    assert predictions[6][1] == pytest.approx(100 + 900 / 21, abs=0.5)


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    rows = [("a", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [0.5, 0.5])]
    profiles_df = spark.createDataFrame(
        rows, "catalog_brand string, profile array<double>"
    )
    (_, cluster_a, _), (_, cluster_b, _), (_, cluster_c, distance) = (
        collect_sorted_rows(seasonality.cluster_profiles(profiles_df, 4))
    )
    assert cluster_a == cluster_b
    assert ({cluster_a, cluster_c}, distance) == ({0, 1}, 0)
