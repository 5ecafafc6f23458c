"""Tests for restricting the weekly forecast and monthly plan to the forecast horizon."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from brandledger import Settings
from brandledger.plans import finance, forecast
from tests.support import (
    assert_same_rows,
    make_plan_row,
    collect_sorted_rows,
    make_sale,
    make_simple_catalog,
    weekly_forecast,
    write_tables,
)


def test_forecast_covers_90_days_and_requires_monday_week_start(spark, tmp_path):
    first_weeks = {"Mondays": date(2026, 2, 2), "Sundays": date(2026, 2, 1)}
    rows = [
        weekly_forecast(brand, first_week + timedelta(weeks=n), 70)
        for brand, first_week in first_weeks.items()
        for n in range(20)
    ]
    overrides = {"base_rate_overwrite": 0, "promo_increase": 7}
    rows += [
        weekly_forecast("Overridden", "2026-03-02", 70, **overrides),
        # A superseded version adds no units, but its days still count (five extra days here).
        weekly_forecast("Mid-week key", "2026-03-02", 70),
        weekly_forecast(
            "Mid-week key", "2026-03-04", 1, effective_end_date="2026-01-01"
        ),
    ]
    catalog = make_simple_catalog(*first_weeks, "Overridden", "Mid-week key")
    totals_df = forecast.forecast_horizon_total(
        spark, write_tables(tmp_path, **catalog, demand_forecasts=rows)
    )
    assert collect_sorted_rows(totals_df) == [
        ("Mid-week key", 120),
        ("Mondays", 900),
        ("Overridden", 7),
    ]


def get_reconciled_plan(spark, data_dir, as_of):
    """Return horizon plan totals per brand and the allocation basis per brand and day.

    Asserts that each brand's daily allocations sum to its total.
    """
    settings = Settings(as_of=as_of)
    totals = collect_sorted_rows(finance.plan_horizon_total(spark, data_dir, settings))
    daily_rows = collect_sorted_rows(
        finance.allocate_plan_to_days(spark, data_dir, settings)
    )
    sums = [
        (brand, sum(row[3] for row in daily_rows if row[0] == brand))
        for brand, _ in totals
    ]
    assert_same_rows(totals, sums)
    return dict(totals), {(brand, day): basis for brand, day, basis, _ in daily_rows}


def test_unbranded_sales_dilute_new_brand_allocation_profile(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **make_simple_catalog("Old"),
        hourly_sales=[
            make_sale("Old", "2000-07-04", 5),
            make_sale("unknown listing", "2000-07-05", 5),
        ],
        finance_plans=[
            make_plan_row("Old", "2001-07", 310),
            make_plan_row("New", "2001-07", 310),
            make_plan_row("Later", "2001-09", 300),
        ],
    )
    totals, basis = get_reconciled_plan(spark, data_dir, date(2001, 6, 13))
    assert totals == pytest.approx({"Old": 310, "New": 155, "Later": 150})
    assert basis["Old", date(2001, 7, 9)] == "brand"
    assert basis["New", date(2001, 7, 9)] == "average"
    assert basis["Later", date(2001, 9, 9)] == "uniform"


@pytest.mark.parametrize(
    ("as_of", "allocated"), [(date(2024, 1, 10), 300), (date(2025, 1, 8), 280)]
)
def test_plan_is_overallocated_in_leap_year_and_underallocated_next_year(
    spark, tmp_path, as_of, allocated
):
    prior_year_dates = [
        date(as_of.year - 1, 2, 1) + timedelta(days=n) for n in range(29)
    ]
    data_dir = write_tables(
        tmp_path,
        **make_simple_catalog("Acme"),
        hourly_sales=[
            make_sale("Acme", day, 1) for day in prior_year_dates if day.month == 2
        ],
        finance_plans=[make_plan_row("Acme", f"{as_of.year}-02", 290)],
    )
    totals, _ = get_reconciled_plan(spark, data_dir, as_of)
    assert totals == pytest.approx({"Acme": allocated})
