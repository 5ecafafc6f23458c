"""Keep stored sales in sync with a feed that resends, replaces and withdraws deliveries.

Sales are partitioned by delivery, so a single commit can overwrite any deliveries without rewriting
other rows. The daily totals then read that commit's changes incrementally, like any other consumer
of a stored table. Other jobs can use the output directory as their `hourly_sales` source.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brandledger.functions.amounts import cast_to_money
from brandledger.functions.dates import truncate_to_day, truncate_to_month
from brandledger.functions.expressions import named
from brandledger.operators.grouping import union_by_name
from brandledger.operators.tallies import AdditiveMeasures
from brandledger.sources.deliveries import IncrementalLoader
from brandledger.sources.journal import Journal
from brandledger.sources.schemas import SCHEMAS
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import (
    DAY_COLUMNS,
    SOURCE_INPUT_COLUMN,
    Tables,
    with_utc_day,
)

CORRECTION_MEASURES = AdditiveMeasures(
    amounts={"revenue": cast_to_money("converted_revenue"), "units": "quantity"},
    conditions={"stamped_rows": "loaded_at IS NOT NULL"},
)
DAY_COUNTRY = ("order_date", "country_code")
# A hex-encoded delivery name must fit within the directory name length limit.
MAX_NAME_BYTES = 120


def apply_sales_corrections(
    spark: SparkSession,
    output_dir: str,
    received: Mapping[str, DataFrame],
    withdrawn: Collection[str] = (),
) -> DataFrame:
    """Upsert and delete sales deliveries by name, and return totals per day and country.

    A delivery fully replaces its previous version, and unlisted deliveries are unchanged. Rows are
    stored as is, with nulls in columns that only other deliveries have. The update is atomic: an
    interrupted run applies all of its deliveries or none, and any later run updates the totals.
    """
    if conflicts := received.keys() & set(withdrawn):
        raise ValueError(f"delivery {min(conflicts)!r} is both received and withdrawn")
    partitions = [_period(name) for name in (*received, *withdrawn)]
    # Include an empty DataFrame so the table has every declared column, whatever was delivered.
    schema_placeholder = {"": spark.read.schema(SCHEMAS["hourly_sales"]).parquet()}
    sales_df = union_by_name(
        *(
            Tables(hourly_sales=delivery).hourly_sales.withColumn(
                SOURCE_INPUT_COLUMN, lit(name)
            )
            for name, delivery in (schema_placeholder | dict(received)).items()
        )
    )
    _sales_table(spark, output_dir).replace(
        with_utc_day(sales_df, "hourly_sales"), periods=partitions
    )

    totals = StoredTable(
        spark, f"{output_dir}/daily_sales_totals", truncate_to_month("order_date")
    )
    journal = Journal(spark, f"{totals.folder}/journal", CORRECTION_MEASURES)
    grain = (
        SOURCE_INPUT_COLUMN,
        *named(order_date=truncate_to_day("order_date")),
        "country_code",
    )
    for delivery in IncrementalLoader("hourly_sales", journal.table).deliveries(
        output_dir
    ):
        journal.post(delivery, CORRECTION_MEASURES.of(delivery.rows, *grain))
    for batch_id, entry in journal.unread_by(totals):
        totals.merge(
            _aggregate_by_day_and_country(entry),
            _aggregate_by_day_and_country,
            batch_id,
        )
    if not totals.exists():
        totals.replace(_aggregate_by_day_and_country(journal.table.read()))
    return totals.read().select(
        *DAY_COUNTRY,
        "row_count",
        *CORRECTION_MEASURES.conditions,
        *CORRECTION_MEASURES.amounts,
    )


def list_active_deliveries(spark: SparkSession, output_dir: str) -> list[str]:
    """Return the sorted names of deliveries that have rows in the sales table."""
    partitions = _sales_table(spark, output_dir).version().folders
    return sorted(bytes.fromhex(partition).decode() for partition in partitions)


def _sales_table(spark: SparkSession, base_dir: str) -> StoredTable:
    date_col = DAY_COLUMNS["hourly_sales"]
    return StoredTable(
        spark,
        f"{base_dir}/hourly_sales",
        f"hex({SOURCE_INPUT_COLUMN})",
        sort_by=date_col,
    )


def _period(name: str) -> str:
    if not 0 < len(name.encode()) <= MAX_NAME_BYTES:
        raise ValueError(
            f"a delivery's name must have 1 to {MAX_NAME_BYTES} bytes: {name!r}"
        )
    return name.encode().hex().upper()


def _aggregate_by_day_and_country(tallies: DataFrame) -> DataFrame:
    return CORRECTION_MEASURES.net(tallies, *DAY_COUNTRY)
