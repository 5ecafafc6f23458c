"""Small synthetic raw tables with far more data quality issues than real data.

Ids have such low cardinality that every join is many-to-many. Every column contains nulls, and
timestamps cluster around reporting period boundaries.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

BRANDS = [
    "Acme",
    "Bolt's",
    "Çedille 日本",
    "QUOLVANE Pro",
    "quolvanex",
    " Quolvane",
    "Ortrenza",
    "All Brands",
]
PARTNERS = [*BRANDS, "acme ", "Acne", "Blot's", "Çedile 本", "Plan Only", ""]
MONTH_LABELS = [
    *(
        "2026-02-17 08:00",
        " 2026-02 ",
        "202603",
        "MAR-2026",
        "2026-03",
        "apr 2026",
        "2026-05-31",
    ),
    *("2025-02", "Dec-2025", "2025-11", "2026-01", "2026-09", "2024-02", "2028-02"),
    *(
        "2026-13",
        "2026-02-30",
        "03/2026",
        "2026-3",
        "2026-03\n",
        "0000-01",
        "March 2026",
        "",
    ),
]
PERIOD_BOUNDS = [
    *(
        "2024-02-29",
        "2024-12-29",
        "2025-01-01",
        "2025-02-02",
        "2025-02-08",
        "2025-02-09",
    ),
    *(
        "2025-02-15",
        "2025-02-16",
        "2025-05-17",
        "2025-05-18",
        "2025-06-09",
        "2025-06-10",
    ),
    *(
        "2025-11-01",
        "2025-11-09",
        "2025-12-22",
        "2025-12-28",
        "2026-01-01",
        "2026-02-01",
    ),
    *("2026-02-08", "2026-02-09"),
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every raw table, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: Sequence) -> list[dict]:
        rows = [
            {
                name: rng.choice(values)
                for name, values in choices.items()
                if rng.random() > 0.04
            }
            for _ in range(count)
        ]
        rows += rng.sample(rows, count // 10)
        rng.shuffle(rows)
        return rows

    listing_ids = ["", " ", *(f"L{n}" for n in range(30))]
    master_ids = ["", *(f"M{n}" for n in range(14))]
    countries = ["US"] * 6 + ["CA", "CA", "MX", "BR", "GB", "us", "US\n", ""]
    prices = [Decimal(cents) / 100 for cents in (0, 1, 5, 250, 999, 12345, -50, -999)]
    units = [1, 1, 1, 2, 3, 5, 40, 0, -1, -2]
    rates = [
        Decimal(text) for text in ("0", "0.0001", "0.5", "3.25", "7", "70", "-2.5")
    ]
    overrides = [None] * 20 + rates
    boundary_times = [
        datetime.fromisoformat(day) + timedelta(hours=hours, microseconds=offset_us)
        for day in PERIOD_BOUNDS
        for hours in (0, 7, 8)
        for offset_us in (-1, 0)
    ]
    recent_times = [datetime(2025, 9, 1) + timedelta(hours=12 * n) for n in range(330)]
    order_times = (
        boundary_times * 2
        + recent_times
        + [datetime(2024, 1, 1) + timedelta(days=n) for n in range(610)]
    )
    mondays = [date(2025, 11, 10) + timedelta(weeks=n) for n in range(29)]
    misaligned_starts = [
        date(2026, 2, 15),
        date(2026, 3, 4),
        date(2026, 5, 13),
        date(2026, 1, 7),
    ]
    publish_dates = [date(2025, 9, 3) + timedelta(weeks=n) for n in range(24)]
    vendors = ["Acme", "Acme", "Bolt Supply", "Brindlequay", "TORVAXEN", "Torvaxen"]
    staff_names = ["Ada", "Bo", "Cy"]

    plans = generate_rows(
        300, partner=PARTNERS, month_label=MONTH_LABELS, units=[*rates, 310, 1234.5]
    )

    def generate_snapshots(count: int, latest_date: date) -> list[dict]:
        return generate_rows(
            count,
            snapshot_date=[
                latest_date - timedelta(days=n * n + n // 2) for n in range(10)
            ],
            master_id=[*master_ids, "unknown"],
            region_code=["US", "US", "US", "CA", "MX", "us"],
            subsidiary_entity=["Retail US"] * 6
            + ["NO\nOwnership", "Northern Co-Ownership"],
            stock_condition=["Sellable"] * 6
            + ["Order Hold", "On Order", "Non-Orderable"],
            is_virtual=[False] * 5 + [None, True],
            quantity=[0, 0, 0, 0, -1, 2, 30, 900],
            inventory_value_usd=prices,
        )

    return {
        "hourly_sales": generate_rows(
            3000,
            order_date=order_times,
            listing_id=[*listing_ids, *["L1"] * 15, "unlisted", "l1"],
            country_code=countries,
            converted_revenue=prices,
            quantity=units,
            loaded_at=boundary_times + recent_times,
        ),
        "listings": generate_rows(
            45,
            id=range(35),
            listing_id=listing_ids,
            product_id=range(22),
            listing_is_active=[True, True, True, False],
            listing_mp_page_id=["", "", "L1", *(f"P{n}" for n in range(150))],
            listing_mp_primary_id=["SKU-1", "SKU-2"],
        ),
        "listing_prices": generate_rows(
            55,
            l_id=range(38),
            marketplace_id=[1, 1, 2, 3],
            country_code=["US", "US", "CA"],
            marketplace_group=["Zembrio"] * 4 + ["zembrio", "Bidrook"],
            seller_id=[1, 2],
            account_id=["first", "second"],
        ),
        "products": generate_rows(
            36,
            id=range(26),
            master_id=master_ids,
            product_name=['The "best"\nkettle', "茶"],
            partner_id=range(10),
            partner_name=[*vendors, None, None],
        ),
        "brand_hierarchy": generate_rows(
            26,
            id=range(20),
            catalog_brand_id=range(9),
            catalog_brand=[*BRANDS, None],
            is_terminal_level=[True, True, False],
            parent_id=range(23),
        ),
        "brand_assignments": generate_rows(
            35,
            vendor_id=range(22),
            country_code=["US", "US", "CA", "us"],
            ecommerce_manager=staff_names,
            ecommerce_manager_email=["manager@staff.invalid"],
            director_of_ecommerce=staff_names[:2],
            director_of_ecommerce_email=["director@staff.invalid"],
        ),
        "seller_listings": generate_rows(
            35,
            id=range(28),
            catalog_listing_id=[*listing_ids, "unlisted"],
            asin_id=range(9),
            vendor_name=vendors,
        ),
        "order_headers": generate_rows(
            400,
            id=range(250),
            purchase_date=boundary_times[60:] + recent_times,
            channel=["Zembrio-US"] * 4 + ["Zembrio-CA", "zembrio-us"],
            status=[
                "Shipped",
                "Shipped",
                "Canceled",
                " CANCELLED ",
                "Pending",
                "Unshipped",
            ],
            updated_at=boundary_times[-24:],
        ),
        "order_items": generate_rows(
            700,
            order_id=[*range(270), *[5] * 100],
            seller_listing_id=range(31),
            currency_id=[1, 1, 2],
            quantity=[*units, 0, None],
            initial_quantity=units,
            item_price=[*prices, None],
            initial_item_price=prices,
            item_promotion_discount=[None] * 8 + prices,
            created_at=boundary_times[60:84],
        ),
        "demand_forecasts": generate_rows(
            1500,
            master_id=[*master_ids, "unknown"],
            marketplace_id=[1, 2],
            marketplace_name=[
                "Zembrio-US",
                "Korvel's",
                "Tindro+",
                "Bidrook",
                "zembrio-us",
            ],
            week_start=mondays + misaligned_starts,
            base_rate=rates,
            base_rate_overwrite=overrides,
            promo_increase=rates,
            promo_increase_overwrite=overrides,
            seasonal_increase=rates,
            seasonal_increase_overwrite=overrides,
            effective_start_date=publish_dates,
            effective_end_date=[None] * 20 + publish_dates[10:],
        ),
        "finance_plans": [
            {
                **row,
                "scenario": rng.choice(["operating", "operating", "estimate", "draft"]),
            }
            for row in plans
        ],
        "daily_inventories": generate_snapshots(1500, date(2026, 2, 13)),
        "inventory_history": generate_snapshots(600, date(2025, 12, 17)),
    }
