"""Tests for reading source tables and validating their schemas."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from brandledger.jobs import JOBS
from brandledger.sources.lookups import combine_scenarios, resolve_lookups
from brandledger.sources.parquet import read_parquet
from brandledger.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, SchemaError
from brandledger.sources.streams import open_stream
from brandledger.sources.tables import Tables, open_tables
from brandledger.sources.workspace import get_checkpoint_dir
from tests.support import (
    make_dataframe,
    make_table,
    make_plan_row,
    collect_sorted_rows,
    get_sample_data_dir,
    write_tables,
)


def test_reports_all_schema_mismatches_in_one_error(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    listings = make_table("listings", []).drop_columns("product_id")
    products = make_table("products", []).set_column(0, "id", pa.array([], pa.string()))
    pq.write_table(listings, tmp_path / "listings.parquet")
    pq.write_table(products, tmp_path / "products.parquet")
    message = "listings.product_id is missing; products.id is string, not bigint"
    with pytest.raises(SchemaError, match=message):
        open_tables(spark, data_dir, "listings", "hourly_sales", "products")


def test_allows_only_lossless_type_widening(spark):
    def make_sales_df(quantity):
        columns = "order_date, listing_id, country_code, converted_revenue, quantity"
        return spark.sql(
            f"VALUES (DATE'2026-01-05', 'L', NULL, 1.5, {quantity}) AS t({columns})"
        )

    widened_df = Tables(hourly_sales=make_sales_df("2")).hourly_sales
    assert [f.dataType for f in widened_df.schema] == [
        f.dataType for f in SCHEMAS["hourly_sales"][:5]
    ]
    assert collect_sorted_rows(widened_df) == [
        (datetime(2026, 1, 5), "L", None, 1.5, 2)
    ]
    with pytest.raises(SchemaError, match=r"quantity is decimal\(2,1\), not bigint"):
        Tables(hourly_sales=make_sales_df("2.5"))


@pytest.mark.parametrize(
    ("job", "column"),
    [
        ("weekly_restatements", "loaded_at"),
        ("brand_family_rollup", "parent_id"),
        ("cancellation_rates", "updated_at"),
        ("forecast_accuracy", "effective_start_date"),
        ("enrich_listings", "product_name"),
    ],
)
def test_optional_column_is_required_only_by_jobs_that_read_it(spark, job, column):
    minimal_dfs = {
        name: make_dataframe(spark, name, []).drop(*OPTIONAL_COLUMNS.get(name, ()))
        for name in SCHEMAS
    }
    assert JOBS["sell_through_since"](spark, Tables(**minimal_dfs)).columns
    with pytest.raises(SchemaError, match=f"{column} is missing"):
        JOBS[job](spark, Tables(**minimal_dfs))


def test_open_stream_rejects_missing_path_or_invalid_schema(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_stream(spark, str(tmp_path), "hourly_sales", 1, str(tmp_path / "result"))
    sales = make_table("hourly_sales", []).drop_columns("quantity")
    pq.write_table(sales, tmp_path / "hourly_sales.parquet")
    with pytest.raises(SchemaError, match="hourly_sales.quantity is missing"):
        open_stream(spark, str(tmp_path), "hourly_sales", 1, str(tmp_path / "result"))


def test_reads_partitioned_table_with_extra_columns(spark, tmp_path):
    df = make_dataframe(spark, "finance_plans", [make_plan_row("Acme", "2026-01", 1)])
    df.selectExpr("*", "'Ada' AS author").write.partitionBy("scenario").parquet(
        str(tmp_path / "finance_plans.parquet")
    )
    plans_df = open_tables(spark, str(tmp_path), "finance_plans").finance_plans
    assert collect_sorted_rows(plans_df, "partner", "scenario", "author") == [
        ("Acme", "operating", "Ada")
    ]


def test_resolves_names_through_chained_lookups(spark):
    def make_values_df(columns, *rows):
        return spark.sql(f"VALUES {', '.join(rows)} AS rows({columns})")

    tables = resolve_lookups(
        {
            "listing_prices": make_values_df(
                "l_id, marketplace_id, seller_id", "(1L,2L,3L)", "(4L,9L,9L)"
            ),
            "marketplaces": make_values_df(
                "id, country_code, marketplace_group_id", "(2, 'CA', 5)"
            ),
            "marketplace_groups": make_values_df("id, name", "(5, 'Zembrio')"),
            "sellers": make_values_df("id, account_id", "(3, 'main')"),
            "seller_listings": make_values_df(
                "id, catalog_listing_id, asin_id", "(1L, 'L1', 6L)"
            ),
            "asins": make_values_df("id, vendor_id", "(6, 7)"),
            "vendors": make_values_df("id, name", "(7, 'Acme')", "(7, 'Acme Ltd')"),
        }
    )
    prices = collect_sorted_rows(
        tables.listing_prices, "country_code", "marketplace_group", "account_id"
    )
    assert prices == [("CA", "Zembrio", "main"), (None, None, None)]
    assert collect_sorted_rows(tables.seller_listings, "id", "vendor_name") == [
        (1, "Acme"),
        (1, "Acme Ltd"),
    ]


def test_combines_plan_tables_with_scenario_column(spark):
    plan_df = make_dataframe(
        spark, "finance_plans", [make_plan_row("Acme", "2026-01", 1)]
    ).drop("scenario")
    combined_df = combine_scenarios(operating=plan_df, estimate=plan_df)
    assert collect_sorted_rows(combined_df, "scenario") == [
        ("estimate",),
        ("operating",),
    ]


def test_checkpoint_dir_uses_session_config(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_opens_and_validates_tables_without_triggering_spark_job(spark):
    scheduler = spark._jsc.sc().dagScheduler()
    data_dir = get_sample_data_dir("sf0.001")
    initial_stage_id = scheduler.nextStageId()
    tables = vars(open_tables(spark, f"file://{data_dir}", *SCHEMAS))
    assert scheduler.nextStageId() == initial_stage_id
    for name, df in tables.items():
        assert df.schema == spark.read.parquet(f"{data_dir}/{name}.parquet").schema


def test_read_parquet_merges_schemas_of_oldest_and_newest_files(spark, tmp_path):
    table_dir = tmp_path / "a feed"
    files = {
        "day=1/a": {"id": [1], "old": ["x"]},
        "day=2/b": {"id": [2], "new": [True]},
    }
    for name in ("day=1", "day=2", "day=3", "_temporary"):
        (table_dir / name).mkdir(parents=True)
        (table_dir / name / "_SUCCESS").write_text("not a table")
    for name, columns in files.items():
        pq.write_table(pa.table(columns), table_dir / name)
    df = read_parquet(spark, str(table_dir))
    assert df.columns == ["id", "old", "new", "day"]
    assert collect_sorted_rows(df) == [(1, "x", None, 1), (2, None, True, 2)]
