"""Tests for sell-through, cancellations and the order item extract against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from brandledger import Settings
from brandledger.plans.orders import daily_cancellations, order_items_on_day
from brandledger.plans.sell_through import sell_through_since, sell_through_trailing
from brandledger.sources.tables import Tables
from tests.support import make_dataframe, make_sale, make_simple_catalog, write_tables

FIRST = date(2025, 11, 1)
SECOND = date(2025, 11, 2)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    catalog = make_simple_catalog(
        "Twice priced", "Unpriced", "Inactive", "two managers", "Abroad"
    )
    catalog["listing_prices"][1]["l_id"] = 0
    catalog["listing_prices"][4]["marketplace_group"] = "Bidrook"
    catalog["listings"][2]["listing_is_active"] = False
    catalog["listings"].append(
        {"id": 2, "listing_id": "No product", "listing_is_active": True}
    )
    listing_ids = [listing["listing_id"] for listing in catalog["listings"]]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        **catalog,
        brand_assignments=[
            {"vendor_id": 3, "country_code": code} for code in ("US", "US", "CA")
        ],
        hourly_sales=[
            *(
                make_sale(listing_id, "2025-11-02 23:00", 5, 1)
                for listing_id in listing_ids
            ),
            make_sale("Twice priced", FIRST, -1, None),
            make_sale("Twice priced", "2025-10-31 23:00", 100),
            make_sale("Abroad", "2025-10-26 23:00", 1, country_code="GB"),
            make_sale("Abroad", "2025-10-27 00:00", 2, country_code="GB"),
            make_sale("Abroad", "2025-11-03 00:00", 4, country_code="GB"),
        ],
    )


def test_sell_through_counts_every_join_match_and_sorts_null_brand_last(spark, shop):
    assert sell_through_since(spark, shop).collect() == [
        (FIRST, "Twice priced", None, -2),
        (SECOND, "Twice priced", 2, 10),
        (SECOND, "two managers", 2, 10),
        (SECOND, None, 1, 5),
    ]


def test_trailing_sell_through_respects_settings(spark, shop):
    settings = Settings(
        as_of=date(2025, 11, 9),
        sell_through_weeks=1,
        home_country="GB",
        marketplace_group="Bidrook",
    )
    report_df = sell_through_trailing(spark, shop, settings)
    assert report_df.collect() == [(date(2025, 10, 27), "Abroad", 0, 2)]


@pytest.fixture(scope="module")
def order_book(tmp_path_factory):
    def make_header(
        order_id, status, purchase_date="2025-11-02 06:59", channel="Zembrio-US"
    ):
        return {
            "id": order_id,
            "status": status,
            "purchase_date": purchase_date,
            "channel": channel,
        }

    def make_item(order_id, seller_listing_id, price, initial_price):
        prices = {
            "item_price": price,
            "initial_item_price": initial_price,
            "item_promotion_discount": 1,
        }
        return {
            "order_id": order_id,
            "seller_listing_id": seller_listing_id,
            "initial_quantity": 3,
            **prices,
        }

    vendor_partner_pairs = [
        ("Vendor", None),
        ("Vendor", "Owner"),
        (None, "Owner"),
        ("Vendor", "TORVAXEN"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("order_book"),
        seller_listings=[
            {"id": n, "vendor_name": vendor, "catalog_listing_id": str(n)}
            for n, (vendor, _) in enumerate(vendor_partner_pairs)
        ],
        listings=[{"listing_id": str(n), "product_id": n} for n in range(4)],
        products=[
            {"id": n, "partner_name": partner}
            for n, (_, partner) in enumerate(vendor_partner_pairs)
        ],
        order_headers=[
            make_header(1, "Canceled"),
            make_header(2, "Shipped", "2025-11-02 07:00"),
            make_header(3, "Pending"),
            make_header(4, "Shipped", "2025-11-01 06:59"),
            make_header(5, "Shipped", channel="Zembrio-CA"),
            make_header(6, "Without lines"),
        ],
        order_items=[
            make_item(1, 0, 0, 9),
            make_item(2, 0, None, 9),
            *(
                make_item(3, seller_listing_id, None, None)
                for seller_listing_id in (1, 2, 3)
            ),
            make_item(4, 0, 5, 5),
            make_item(5, 3, 5, 5),
        ],
    )


def test_cancellations_fall_back_to_initial_values_and_drop_items_without_vendor(
    spark, order_book
):
    assert daily_cancellations(spark, order_book).collect() == [
        (FIRST, "Owner", "Pending", 3, None, 1, None),
        (FIRST, "Vendor", "Canceled", 3, 0, 1, 1),
        (SECOND, "Vendor", "Shipped", 3, 9, 1, 10),
    ]


def test_cancellations_respect_settings(spark, order_book):
    settings = Settings(
        start_day=SECOND, time_zone="UTC", channel="Zembrio-CA", excluded_brands=()
    )
    report_df = daily_cancellations(spark, order_book, settings)
    assert report_df.collect() == [(SECOND, "TORVAXEN", "Shipped", 3, 5, 1, 6)]


def test_extract_filters_by_stored_date_and_preserves_all_columns(spark):
    timestamps = [
        "2025-10-31 23:59:59.999999",
        "2025-11-01",
        "2025-11-01 23:59:59",
        "2025-11-02",
        None,
    ]
    rows = [
        {"order_id": n, "created_at": created_at}
        for n, created_at in enumerate(timestamps)
    ]
    items_df = make_dataframe(spark, "order_items", rows).selectExpr(
        "*", "order_id * 10 AS extra"
    )
    extract_df = order_items_on_day(
        spark, Tables(order_items=items_df), Settings(extract_day=FIRST)
    )
    assert extract_df.columns == items_df.columns
    assert sorted(row.extra for row in extract_df.collect()) == [10, 20]
