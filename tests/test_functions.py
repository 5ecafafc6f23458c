"""Table-driven tests for row-level SQL expressions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from brandledger.functions import amounts, dates, formatting
from brandledger.functions.brands import normalize_brand
from brandledger.functions.expressions import literal, is_in
from brandledger.functions.periods import Period, span_start
from brandledger.operators import inventory, orders


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, columns, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        sql_rows = [
            ", ".join("NULL" if v is None else literal(v) for v in row)
            for row in inputs
        ]
        input_df = spark.sql(f"VALUES ({'), ('.join(sql_rows)}) AS cases({columns})")
        actual = [value for (value,) in input_df.selectExpr(expression).collect()]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_expression_results


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\b\\",
        "' OR '1",
        "${env:HOME}",
        "two\nlines",
        "50%_\\%",
        1e-7,
        -3,
        date(1, 1, 1),
    ],
)
def test_literals_round_trip(spark, value):
    assert spark.sql(f"VALUES ({literal(value)})").first()[0] == value


def test_is_in_returns_false_for_empty_list(check):
    check(is_in("x", []), "x", {"a": False, None: False})


def test_normalize_brand_uses_first_case_insensitive_prefix_match(check):
    cases = {
        "ACME pro": "Acme Pro",
        "acmex": "Acme",
        " Acme": " Acme",
        "The Acme": "The Acme",
        "ÉCO+ line": "Éco+",
        "Écoo": "Écoo",
        None: None,
    }
    check(normalize_brand("x", ["Acme Pro", "Acme", "Éco+"]), "x", cases)


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION"])
def test_parse_month_label(check, spark_conf, policy):
    spark_conf({"spark.sql.legacy.timeParserPolicy": policy})
    valid_labels = [
        "2026-03-15",
        "2026-03-31\nnote",
        " 2026-03 ",
        "202603",
        "MAR-2026",
        "mar 2026",
    ]
    # Synthetic examples of data entry errors.
    invalid_labels = [
        *(
            "2026-13",
            "2026-02-30",
            "03/2026",
            "2026-3",
            "20260315",
            "2026-03\n",
            "2026-03 note",
        ),
        *(
            "March 2026",
            "Mrz-2026",
            "２０２６-03",
            "0000-03",
            "Mar-0000",
            "+2026-03",
            "",
            None,
        ),
    ]
    cases = dict.fromkeys(valid_labels, date(2026, 3, 1)) | dict.fromkeys(
        invalid_labels
    )
    check(dates.parse_month_label("x"), "x", cases | {"200001": date(2000, 1, 1)})


def test_to_local_date_handles_daylight_saving(check):
    cases = {
        datetime(2025, 11, 1, 6, 59, 59): date(2025, 10, 31),
        datetime(2025, 11, 2, 7): date(2025, 11, 2),
        datetime(2025, 11, 3, 7, 59, 59): date(2025, 11, 2),
        datetime(2025, 11, 3, 8): date(2025, 11, 3),
    }
    check(dates.to_local_date("x", "America/Los_Angeles"), "x", cases)


def test_spans_start_at_period_boundaries(check):
    periods = [Period(date(2026, 1, d), date(2026, 1, d + 9)) for d in (1, 6)]
    cases = {
        None: None,
        datetime(2025, 12, 31, 23): None,
        datetime(2026, 1, 5, 23): date(2026, 1, 1),
        datetime(2026, 1, 10, 23): date(2026, 1, 6),
        datetime(2026, 1, 11): date(2026, 1, 11),
        datetime(2030, 1, 1): date(2026, 1, 16),
    }
    check(span_start("x", periods), "x", cases)


def test_format_whole_number_rounds_half_away_from_zero(check):
    cases = {
        2.5: "3",
        -1234.5: "-1,235",
        -0.3: "0",
        2.4999999999: "3",
        2.499999: "2",
        None: None,
    }
    check(formatting.format_whole_number("x"), "x", cases)


def test_format_percent_change(check):
    cases = {
        (10, 10): "0%",
        (10, 0): None,
        (10, None): None,
        (610, 30): "1,933%",
        (7, 8): "-13%",
    }
    check(formatting.format_percent_change("now", "before"), "now, before", cases)


def test_divide_to_cents_rounds_only_once(check):
    cases = {
        ("0.01", 2): Decimal("0.01"),
        ("-0.01", 2): Decimal("-0.01"),
        ("10.00", 3): Decimal("3.33"),
        ("500.00", 100_001): Decimal("0.00"),
    }
    check(amounts.divide_to_cents(amounts.cast_to_money("x"), "n"), "x, n", cases)


def test_zero_or_null_quantity_falls_back_to_initial_quantity(check):
    cases = {(0, 3): 3, (None, 3): 3, (2, 3): 2, (-1, 3): -1, (None, None): 0}
    check(orders.ORDERED_QUANTITY, "quantity, initial_quantity", cases)


def test_is_canceled_matches_spelling_variants(check):
    cases = {
        "Canceled": True,
        " CANCELLED ": True,
        "canceled\n": False,
        "Sent": False,
        None: False,
    }
    check(orders.IS_CANCELED, "status", cases)


def test_is_owned_requires_eligible_owner_and_stock_condition(check):
    cases = {
        ("Retail US", "Sellable", None): True,
        ("Ownership Pending", "Order Hold", False): True,
        ("Retail US", "Sellable", True): False,
        ("Retail US", "Non-Orderable", False): False,
        ("Northern Co-Ownership", "Sellable", False): False,
        (None, "Sellable", False): False,
        ("Retail US", None, False): False,
    }
    check(
        f"{inventory.IS_OWNED} IS TRUE",
        "subsidiary_entity, stock_condition, is_virtual",
        cases,
    )
