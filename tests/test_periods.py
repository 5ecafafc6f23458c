"""Tests for reporting periods and the settings that define them."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from brandledger import Settings
from brandledger.functions.periods import WEEK, Period
from tests.support import day


def period(first, last):
    return Period(day(first), day(last))


def calendar(as_of, **settings):
    return Settings(as_of=day(as_of), **settings).calendar


def test_compared_periods_for_midweek_date():
    assert calendar("2001-06-13").compared_periods() == {
        "last_week": (
            period("2001-06-03", "2001-06-09"),
            period("2000-06-04", "2000-06-10"),
        ),
        "trailing": (
            period("2001-04-29", "2001-06-09"),
            period("2000-04-30", "2000-06-10"),
        ),
        "ytd": (period("2001-01-01", "2001-06-09"), period("2000-01-01", "2000-06-09")),
        "horizon": (
            period("2001-06-17", "2001-09-15"),
            period("2000-06-18", "2000-09-16"),
        ),
        "plan_months": (
            period("2001-06-01", "2001-09-30"),
            period("2000-06-01", "2000-09-30"),
        ),
    }


def test_reporting_week_is_complete_on_sunday_but_planning_week_is_not():
    sunday_calendar = calendar("2026-02-08")
    assert sunday_calendar.last_week == period("2026-02-01", "2026-02-07")
    assert sunday_calendar.complete_planning_weeks(7) == period(
        "2025-12-15", "2026-02-01"
    )


def test_ytd_uses_prior_year_until_first_week_ends():
    assert calendar("2026-01-03").ytd == period("2025-01-01", "2025-12-27")
    assert calendar("2026-01-04").ytd == period("2026-01-01", "2026-01-03")


def test_year_earlier_maps_leap_day_to_february_28():
    assert calendar("2020-03-03").ytd.year_earlier() == period(
        "2019-01-01", "2019-02-28"
    )


def test_prior_plan_months_include_leap_day():
    assert calendar("2024-11-13").prior_plan_months == period(
        "2023-11-01", "2024-02-29"
    )


def test_week_start_day_is_configurable():
    monday_calendar = calendar("2026-02-11", week_starts_on="Monday")
    assert monday_calendar.last_week == period("2026-02-02", "2026-02-08")
    with pytest.raises(ValueError, match="Funday"):
        calendar("2026-02-11", week_starts_on="Funday")


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)))
def test_current_week_falls_between_actuals_and_horizon(as_of):
    periods = Settings(as_of=as_of).calendar
    assert periods.last_week.last < as_of < periods.horizon.first
    assert periods.horizon.first - periods.last_week.end == WEEK
    assert {start.strftime("%w") for start in periods.horizon.week_starts()} == {"0"}
    assert 3 <= len(periods.plan_months.months()) <= 5


def test_settings_load_from_toml(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('as_of = 2025-03-04\ncountries = ["DE", "GB"]\n')
    assert Settings.from_toml(path) == Settings(
        as_of=date(2025, 3, 4), countries=("DE", "GB")
    )
    path.write_text("country = 'DE'\n")
    with pytest.raises(ValueError, match="unknown settings.*country"):
        Settings.from_toml(path)


@pytest.mark.parametrize(
    "wrong",
    [
        {"countries": "US"},
        {"as_of": "2026-02-11"},
        {"horizon_weeks": 0},
        {"merge_period": "hour"},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises((TypeError, ValueError), match=next(iter(wrong))):
        Settings(**wrong)
