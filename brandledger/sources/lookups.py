"""Denormalisation of a fully normalised warehouse that stores names in separate lookup tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from brandledger.functions.expressions import named
from brandledger.sources.schemas import SCHEMAS
from brandledger.sources.tables import Tables


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose `id` is referenced by the foreign key column `key`.

    `columns` maps each output column name to its source column in the lookup table.
    """

    table: str
    key: str
    columns: Mapping[str, str]


LOOKUPS = {
    "listing_prices": (
        Lookup(
            "marketplaces",
            "marketplace_id",
            {
                "country_code": "country_code",
                "marketplace_group_id": "marketplace_group_id",
            },
        ),
        Lookup(
            "marketplace_groups", "marketplace_group_id", {"marketplace_group": "name"}
        ),
        Lookup("sellers", "seller_id", {"account_id": "account_id"}),
    ),
    "products": (Lookup("partners", "partner_id", {"partner_name": "name"}),),
    "seller_listings": (
        Lookup("asins", "asin_id", {"vendor_id": "vendor_id"}),
        Lookup("vendors", "vendor_id", {"vendor_name": "name"}),
    ),
    "order_headers": (
        Lookup("sales_channels", "sales_channel_id", {"channel": "channel"}),
        Lookup("order_statuses", "order_status_id", {"status": "status"}),
    ),
    "demand_forecasts": (
        Lookup("forecast_marketplaces", "marketplace_id", {"marketplace_name": "name"}),
    ),
    "daily_inventories": (
        Lookup("subsidiaries", "subsidiary_id", {"subsidiary_entity": "entity"}),
        Lookup(
            "availability_statuses",
            "availability_detail_status_id",
            {"stock_condition": "condition"},
        ),
    ),
}


def resolve_lookups(dataframes: Mapping[str, DataFrame]) -> Tables:
    """Return the raw tables in `dataframes`, left-joined to the lookup tables provided with them.

    An id with no matching lookup row yields a null name. A lookup can be omitted if the raw table
    already has the name column.
    """
    resolved = {name: dataframes[name] for name in SCHEMAS if name in dataframes}
    for name in resolved:
        for lookup in LOOKUPS.get(name, ()):
            if lookup.table in dataframes:
                lookup_df = dataframes[lookup.table].select(
                    named(**{lookup.key: "id"}, **lookup.columns)
                )
                resolved[name] = resolved[name].join(lookup_df, lookup.key, "left")
    return Tables(**resolved)


def combine_scenarios(**plans: DataFrame) -> DataFrame:
    """Union the plans into one `finance_plans` table, using each keyword as the `scenario`."""
    scenario_dfs = (
        df.withColumn("scenario", lit(scenario)) for scenario, df in plans.items()
    )
    return reduce(DataFrame.unionByName, scenario_dfs)
