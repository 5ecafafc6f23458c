"""Small test cases with hand-calculated results, covering ties, boundaries and nulls."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from brandledger.jobs import JOBS
from tests.support import (
    assert_same_rows,
    day,
    make_plan_row,
    collect_sorted_rows,
    make_sale,
    make_simple_catalog,
    stock,
    weekly_forecast,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a catalog whose listings and items A to D all belong to brand A."""

    def run_job(job_name, **rows_by_table):
        catalog = make_simple_catalog(*"ABCD")
        catalog["products"] = [
            product | {"partner_id": 0} for product in catalog["products"]
        ]
        catalog["seller_listings"] = [
            {"id": 1, "catalog_listing_id": "A", "vendor_name": "V"}
        ] * 2
        return collect_sorted_rows(
            JOBS[job_name](spark, write_tables(tmp_path, **catalog | rows_by_table))
        )

    return run_job


def order(order_id, purchase_date, status, updated_at="2026-01-01"):
    return {
        "id": order_id,
        "purchase_date": purchase_date,
        "status": status,
        "updated_at": updated_at,
    }


def line(order_id, quantity, initial_quantity=None, **overrides):
    quantities = {"quantity": quantity, "initial_quantity": initial_quantity}
    return {"order_id": order_id, "seller_listing_id": 1, **quantities, **overrides}


def test_revenue_bridge_splits_change_into_four_effects(run):
    rows = [
        make_sale("A", "2025-02-07 23:00", 8, 100.04),
        make_sale("A", "2026-01-01", 9, 120),
        make_sale("A", "2026-02-08", 50, 5000),
        make_sale("B", "2026-02-07", 1, 7),
        make_sale("C", "2025-01-01", 2, 30),
        make_sale("C", "2026-01-09", None, 4),
    ]
    # The volume effect, one extra unit at last year's price of 12.505, rounds away from zero.
    expected_amounts = map(Decimal, ["130.04", "131", "12.51", "7.45", "7", "-26"])
    assert run("ytd_revenue_bridge", hourly_sales=rows) == [("A", *expected_amounts)]


def test_cube_distinguishes_subtotals_from_null_groups_and_counts_distinct_listings(
    run,
):
    rows = [
        make_sale("A", "2026-01-31 23:00", 1),
        make_sale("A", "2026-02-01", 2, country_code="CA"),
        make_sale("B", "2026-02-01", 4),
        make_sale(None, None, 8),
        make_sale("A", "2026-02-01", 99, country_code="GB"),
    ]
    cube = {row[:4]: row[5:] for row in run("sales_cube", hourly_sales=rows)}
    assert cube[7, None, None, None] == (15, 2)
    assert cube[5, None, "A", None] == (7, 2)
    assert cube[5, None, None, None] == cube[0, None, None, "US"] == (8, 0)
    assert cube[3, day("2026-02-01"), None, None] == (6, 2)
    assert cube[6, None, None, "US"] == (13, 2)


def test_item_starting_at_share_threshold_falls_in_next_abc_class(run):
    rows = [
        make_sale(item, "2025-02-09", 1, revenue)
        for item, revenue in zip("BACD", (40, 40, 15, 5))
    ]
    assert run(
        "item_abc_classes", hourly_sales=[*rows, make_sale("D", "2025-02-08", 1, 99)]
    ) == [
        ("A", 40, 1, 0.4, "A"),
        ("B", 40, 2, 0.8, "A"),
        ("C", 15, 3, 0.95, "B"),
        ("D", 5, 4, 1.0, "C"),
    ]


def test_plan_allocation_uses_largest_remainder_and_breaks_ties_by_item(run):
    rows = [
        make_sale(item, "2026-02-07", units)
        for item, units in zip("ABCD", (1, 1, 3, -2))
    ]
    plans = [make_plan_row("A", "2026-03", 6.5), make_plan_row("A", "2026-04", 0.4)]
    actual = run("allocate_plan_to_items", hourly_sales=rows, finance_plans=plans)
    assert [row[2:] for row in actual] == [("A", 2), ("B", 1), ("C", 4)]


def test_anomalies_must_exceed_five_deviations_and_include_days_without_sales(run):
    tuesdays = [day("2026-02-03") - timedelta(weeks=n) for n in range(30)]
    units_by_date = {tuesdays[1]: 25, tuesdays[2]: 26}
    rows = [
        make_sale("A", order_date, units_by_date.get(order_date, 20))
        for order_date in tuesdays
    ]
    assert run("daily_sales_anomalies", hourly_sales=rows) == [
        ("A", day("2026-01-20"), 26, 20, 0),
        ("A", day("2026-02-10"), 0, 20, 0),
    ]


def test_missing_snapshots_do_not_split_or_extend_stockout(run):
    units_by_day = {1: 3, 2: 0, 5: None, 6: 1, 11: -2, 12: 9}
    rows = [stock("A", f"2026-02-{n:02d}", units) for n, units in units_by_day.items()]
    rows.append(stock("A", "2026-02-03", 50, stock_condition="On Order"))
    assert run("stockout_episodes", daily_inventories=rows) == [
        ("A", "US", day("2026-02-02"), day("2026-02-05"), 2, day("2026-02-06")),
        ("A", "US", day("2026-02-11"), day("2026-02-11"), 1, None),
    ]


def test_runout_flags_only_first_week_with_negative_stock(run):
    weeks = [day("2026-02-16") + timedelta(weeks=n) for n in range(4)]
    forecasts = [
        weekly_forecast("A", week, units)
        for week, units in zip(weeks, (10, 0.5, -3, 9))
    ]
    actual = run(
        "inventory_runout_projection",
        daily_inventories=[stock("A", "2026-02-11", 10)],
        demand_forecasts=[*forecasts, weekly_forecast("B", weeks[0], None)],
    )
    expected = [(0, False), (-0.5, True), (2.5, False), (-6.5, False), (0, False)]
    assert [row[3:] for row in actual] == expected


def test_forecast_accuracy_uses_point_in_time_version(run):
    def make_forecast_version(item, units, start, end=None):
        effective_dates = {"effective_start_date": start, "effective_end_date": end}
        return weekly_forecast(item, "2026-02-02", units, **effective_dates)

    versions = [
        make_forecast_version("A", 20, "2026-01-05", "2026-01-26"),
        make_forecast_version("A", 7, "2026-01-26"),
        make_forecast_version("B", 2, "2026-01-06"),
        make_forecast_version("C", 99, None),
    ]
    sales = [make_sale("A", "2026-02-08 23:00", 10), make_sale("A", "2026-02-09", 99)]
    actual = run("forecast_accuracy", demand_forecasts=versions, hourly_sales=sales)
    assert [row[1:] for row in actual] == [
        (1, 2, 9, 10, 5, 0.5),
        (4, 1, 20, 10, 10, 1.0),
    ]


def test_cancellation_rates_use_latest_status_and_local_week(run):
    headers = [
        order(1, "2026-01-04 08:00", "Shipped"),
        order(1, "2026-01-04 08:00", " cancelled ", "2026-01-05"),
        order(2, "2026-01-06", None),
        order(3, "2026-01-04 07:59", "Canceled"),
    ]
    lines = [line(1, 0, 1), line(2, 2), line(2, 1), line(3, None)]
    assert run("cancellation_rates", order_headers=headers, order_items=lines) == [
        (day("2025-12-28"), None, "V", 1, 1, 0, 0, 1.0, None),
        (day("2026-01-04"), None, "V", 2, 1, 4, 1, 0.5, 0.25),
    ]


def test_reconciliation_excludes_cancellations_returns_and_matching_days(run):
    days = ["2025-11-01", "2025-11-02", "2025-11-03", "2025-10-31"]
    statuses = ["Shipped", "Canceled", "Pending", "Shipped"]
    sales = [
        make_sale("A", days[0], 3),
        make_sale("A", days[0], -1),
        make_sale("A", days[1], 2),
    ]
    assert run(
        "reconcile_orders_with_sales",
        order_headers=[
            order(n, *date_and_status)
            for n, date_and_status in enumerate(zip(days, statuses))
        ],
        order_items=[line(n, 3) for n in range(4)],
        hourly_sales=[*sales, make_sale("B", days[1], 9)],
    ) == [("A", day(days[1]), 0, 2, 2), ("A", day(days[2]), 3, 0, -3)]


def test_replenishment_uses_regional_demand_and_excludes_virtual_stock(run):
    on_order = {"stock_condition": "On Order"}
    rows = [
        stock("A", "2026-02-10", 1000, region_code="MX"),
        stock("A", "2026-02-11", 4),
        stock("B", "2026-02-11", 30, **on_order),
        stock("B", "2026-02-11", 500, **on_order, is_virtual=True),
        stock("B", "2026-02-10", 900),
    ]
    forecasts = [
        weekly_forecast("A", "2026-03-02", 100, marketplace_name="Zembrio-MX"),
        weekly_forecast("A", "2026-03-02", 9.5, marketplace_name="Bidrook"),
        weekly_forecast("B", "2026-03-02", 100),
    ]
    assert run(
        "replenishment_needs", daily_inventories=rows, demand_forecasts=forecasts
    ) == [
        ("A", "US", 4, 0, 9.5, 0, 6),
        ("B", "US", 0, 30, 100, 0, 70),
    ]


def test_refund_without_returned_units_does_not_reduce_gross_sales(run):
    units_and_revenue = [(10, 100), (-2, -20), (0, -7), (None, -1), (-1, None)]
    actual = run(
        "brand_return_rates",
        hourly_sales=[make_sale("A", "2026-01-09", *x) for x in units_and_revenue],
    )
    assert actual == [(day("2026-01-01"), "A", 10, 3, 100, 28, 0.3)]


def test_week_is_restated_only_by_rows_loaded_after_report_cutoff(run):
    revenue_by_load_time = {None: 10, "2026-01-14 23:59": 30, "2026-01-15": 20}
    rows = [
        make_sale("A", "2026-01-10", 1, revenue, loaded_at=ts)
        for ts, revenue in revenue_by_load_time.items()
    ]
    actual = run(
        "weekly_restatements", hourly_sales=[*rows, make_sale("A", "2026-01-11", 1, 5)]
    )
    assert actual == [(day("2026-01-04"), "A", 40, 2, 60, 3, 0.5)]


def test_quantiles_preserve_exact_order_values_beyond_double_precision(run):
    prices = [Decimal(f"1234567890123456.7{n}") for n in range(10)]
    lines = [
        line(n, 1, item_price=price, created_at="2026-01-05")
        for n, price in enumerate(prices)
    ]
    actual = run("approx_order_value_quantiles", order_items=lines)
    assert actual == [(None, day("2026-01-01"), 10, prices[4], prices[8], prices[9])]


def test_inventory_aging_applies_fifo_across_history_and_daily_tables(run):
    history_rows = [stock("A", "2025-12-01", 10), stock("A", "2025-12-05", 15)]
    history_rows.append(stock("B", "2025-12-01", -4))
    daily_rows = [
        stock("A", "2026-01-01", 7),
        stock("A", "2026-01-02", None),
        stock("A", "2026-01-04", 10, inventory_value_usd=50),
        stock("A", "2026-02-12", 0),
        stock("B", "2026-01-04", 2),
    ]
    latest_date = day("2026-01-04")
    assert_same_rows(
        run(
            "inventory_aging",
            inventory_history=history_rows,
            daily_inventories=daily_rows,
        ),
        [
            ("A", "US", day("2025-12-01"), latest_date, 10, 2, True, 34, 10.0),
            ("A", "US", day("2025-12-05"), latest_date, 5, 5, False, 30, 25.0),
            ("A", "US", latest_date, latest_date, 3, 3, False, 0, 15.0),
            ("B", "US", latest_date, latest_date, 2, 2, False, 0, 0.0),
        ],
    )
