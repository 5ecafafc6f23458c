"""Scorecard tests on datasets small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest

from brandledger import Settings
from brandledger.plans.finance import allocate_plan_to_days
from brandledger.plans.scorecard import (
    BrandFacts,
    brand_scorecard_numeric,
    combine_brand_metrics,
)
from tests.support import (
    make_plan_row,
    make_sale,
    make_simple_catalog,
    stock,
    weekly_forecast,
    write_tables,
)

JUNE_SETTINGS = Settings(as_of=date(2001, 6, 13))
LAST_WEEK = date(2001, 6, 3)
YEAR_BEFORE = date(2000, 6, 4)


@pytest.fixture(scope="module")
def one_brand(tmp_path_factory):
    mondays = [date(2001, 6, 18) + timedelta(weeks=n) for n in range(13)]
    return write_tables(
        tmp_path_factory.mktemp("one_brand"),
        **make_simple_catalog("Acme"),
        hourly_sales=[
            make_sale("Acme", LAST_WEEK, 12, 1200),
            make_sale("Acme", "2001-04-29", 3, 300),
            make_sale("Acme", "2001-06-10", 99, 9900),
            make_sale("Acme", YEAR_BEFORE, 10, 1200),
            make_sale("Acme", "2000-06-20", 30, 3000),
            make_sale("Acme", LAST_WEEK, 8, country_code="DE"),
        ],
        demand_forecasts=[
            *(weekly_forecast("Acme", monday, 7) for monday in mondays),
            weekly_forecast("Acme", mondays[0], 14, marketplace_name="Elsewhere"),
        ],
        finance_plans=[
            make_plan_row("Acme", "2001-06", 400),
            make_plan_row("Acme", "JUL-2001", 310),
            make_plan_row("Acme", "JUL-2001", 62, "estimate"),
        ],
        daily_inventories=[
            stock("Acme", "2001-06-12", 180, inventory_value_usd="2500.50"),
            stock("Acme", "2001-06-12", 70, region_code="DE"),
        ],
    )


def test_run_rate_and_weekly_scorecards_for_single_brand(spark, one_brand):
    facts = BrandFacts.gather(spark, one_brand, JUNE_SETTINGS)
    common_values = "1,200 12 1,200 10 0% 20%   1,500 15 1,200 10 25% 50%   90 7 2 200%"
    expected = {
        facts.with_run_rates: f"250 3 200 2 25% 50%  {common_values}  610 47 2 1,933%  180 2,501 26 4",
        facts.with_single_weeks: (
            f"300 0 0 0 0 1,200  3 0 0 0 0 12  {common_values}  62 5 2 107%  180 2,501 26 38"
        ),
    }
    for build_report, expected_values in expected.items():
        assert build_report().collect() == [
            (brand, LAST_WEEK, *expected_values.split())
            for brand in ("All Brands", "Acme")
        ]


def test_settings_control_scope_and_periods(spark, one_brand):
    settings = replace(
        JUNE_SETTINGS,
        countries=("DE",),
        regions=("DE",),
        allowed_marketplaces=("Elsewhere",),
        plan_scenario="estimate",
        brand_rules=("AC",),
        run_rate_weeks=2,
        horizon_weeks=4,
    )
    row = (
        brand_scorecard_numeric(spark, one_brand, settings)
        .where("NOT is_total")
        .first()
    )
    assert (row.catalog_brand, row.last_2w_units_run_rate) == ("AC", 4)
    assert (row.fcst_4w_units_total_im, row.inventory_units, row.wos_weeks_im) == (
        14,
        70,
        20,
    )
    assert row.fcst_4w_units_total_ae == pytest.approx(62 * 14 / 31)


@pytest.mark.parametrize(
    "as_of",
    [date(2024, 11, 20), date(2025, 1, 2), date(2025, 2, 22), date(2028, 2, 20)],
)
def test_date_range_aggregation_matches_daily_aggregation(spark, tmp_path, as_of):
    days = [as_of - timedelta(days=offset) for offset in range(800)]
    units_by_day = {day: day.toordinal() % 97 for day in days}
    calendar = (settings := Settings(as_of=as_of)).calendar
    months = calendar.plan_months.months()
    data_dir = write_tables(
        tmp_path,
        **make_simple_catalog("Acme"),
        hourly_sales=[
            make_sale("Acme", day, units) for day, units in units_by_day.items()
        ],
        finance_plans=[
            make_plan_row("Acme", str(month.first), 1000) for month in months
        ],
    )
    (row,) = combine_brand_metrics(spark, data_dir, settings).collect()

    def sum_units(period):
        return sum(
            n for day, n in units_by_day.items() if period.first <= day <= period.last
        )

    for name in ("trailing", "last_week", "ytd"):
        actual = row[f"{name}_units"], row[f"{name}_units_yoy"]
        assert actual == tuple(map(sum_units, calendar.compared_periods()[name]))
    assert row.units_13w_yoy_actuals == sum_units(calendar.horizon.weeks_earlier())
    daily_plan = allocate_plan_to_days(spark, data_dir, settings).collect()
    assert row.plan_units == pytest.approx(
        sum(day.daily_forecast_units for day in daily_plan)
    )


@pytest.fixture(scope="module")
def quirks(spark, tmp_path_factory):
    """Return numeric and formatted rows by brand, with each brand named after its edge case."""
    catalog = make_simple_catalog(
        "Twice priced", "Unpriced", "Inactive", "Flat", "Dormant", "Late"
    )
    catalog["listing_prices"][1]["l_id"] = 0
    catalog["listings"][2]["listing_is_active"] = False
    data_dir = write_tables(
        tmp_path_factory.mktemp("quirks"),
        **catalog,
        hourly_sales=[
            make_sale("Twice priced", LAST_WEEK, 500),
            make_sale("Unpriced", LAST_WEEK, 9),
            make_sale("Inactive", LAST_WEEK, 9, country_code="MX"),
            make_sale("Flat", LAST_WEEK, 10, 40),
            make_sale("Flat", YEAR_BEFORE, 10, 40),
            make_sale("Dormant", "1995-03-01", 4),
            make_sale("unknown listing", LAST_WEEK, 7),
        ],
        finance_plans=[make_plan_row("Bad month", "n/a", 99)],
        daily_inventories=[
            stock("Flat", "2001-06-12", 20),
            stock("Flat", "2001-06-14", 30),
            stock("Flat", "2001-06-13", 40, region_code="MX"),
            stock("Late", "2001-06-11", 50, region_code="CA"),
        ],
    )
    facts = BrandFacts.gather(spark, data_dir, JUNE_SETTINGS)
    numeric, formatted = (
        {row.catalog_brand: row for row in report_df.collect()}
        for report_df in (facts.numeric(), facts.with_run_rates())
    )
    return numeric, formatted


def test_sale_counts_once_per_price_row_or_once_if_unpriced(quirks):
    numeric, _ = quirks
    assert numeric["Twice priced"].last_week_units == 1000
    assert numeric["Unpriced"].last_week_units == 9


def test_includes_inactive_listings_and_non_us_sales(quirks):
    numeric, _ = quirks
    assert numeric["Inactive"].last_week_units == 9


def test_unbranded_sales_report_zeros_and_are_excluded_from_total(quirks):
    numeric, _ = quirks
    assert (numeric[None].last_week_units, numeric[None].last_completed_week_start) == (
        0,
        None,
    )
    assert numeric["All Brands"].last_week_units == 1000 + 9 + 9 + 10


def test_zero_weekly_growth_is_null_only_in_numeric_brand_rows(quirks):
    numeric, formatted = quirks
    assert numeric["Flat"].last_week_rev_yoy_pct is None
    assert numeric["Flat"].last_6w_rev_run_rate_yoy_pct is None
    assert (
        numeric["Flat"].ytd_rev_yoy_pct
        == numeric["All Brands"].last_week_rev_yoy_pct
        == 0
    )
    assert formatted["Flat"].last_week_rev_yoy_pct == "0%"
    assert formatted["Unpriced"].last_week_units_yoy_pct is None


def test_includes_brands_with_no_recent_sales_or_unparseable_plan_months(quirks):
    numeric, _ = quirks
    assert numeric["Dormant"].last_completed_week_start == LAST_WEEK
    assert numeric["Bad month"].last_completed_week_start is None
    assert (
        numeric["Dormant"].ytd_units
        == numeric["Bad month"].fcst_13w_units_total_ae
        == 0
    )


def test_prior_year_horizon_without_sales_is_null_for_brand_and_zero_for_total(quirks):
    numeric, _ = quirks
    assert numeric["Flat"].fcst_13w_units_run_rate_yoy_im is None
    assert numeric["All Brands"].fcst_13w_units_run_rate_yoy_im == 0


def test_all_regions_use_same_snapshot_date(quirks):
    numeric, _ = quirks
    assert numeric["All Brands"].inventory_units == 20
    assert numeric["Flat"].wos_weeks_im is None
    assert "Late" not in numeric


def test_sorts_total_first_then_brands_by_numeric_units_and_name(quirks):
    _, formatted = quirks
    selling_brands = ["Twice priced", "Flat", "Inactive", "Unpriced"]
    assert list(formatted) == [
        "All Brands",
        *selling_brands,
        "Bad month",
        "Dormant",
        None,
    ]
