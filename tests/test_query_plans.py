"""Query plan tests for scan pruning, single-pass reads and skew join handling."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from brandledger.jobs import JOBS
from brandledger.operators import catalog, grouping, joins, sales
from brandledger.operators.timespans import find_latest_date
from brandledger.sources.tables import MANAGED_CATALOG, Tables, open_tables
from tests.support import collect_sorted_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(autouse=True)
def whole_plans(spark_conf):
    spark_conf({"spark.sql.maxMetadataStringLength": "2000"})


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df):
    """Execute the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).partition("\n+- == Initial Plan ==")[0]


def find_file_scans(plan, table):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


@pytest.mark.parametrize(
    ("job", "table", "pushed", "unread"),
    [
        (
            "sell_through_since",
            "hourly_sales",
            "GreaterThanOrEqual(order_date",
            "loaded_at",
        ),
        ("sell_through_trailing", "hourly_sales", "LessThan(order_date", "loaded_at"),
        ("sell_through_since", "products", "IsNotNull(id", "product_name"),
        ("prior_year_horizon", "hourly_sales", "In(country_code", "converted_revenue"),
        (
            "daily_cancellations",
            "order_headers",
            "GreaterThanOrEqual(purchase_date",
            "updated_at",
        ),
        (
            "forecast_horizon_total",
            "demand_forecasts",
            "LessThan(week_start",
            "effective_start",
        ),
        ("inventory_by_brand", "daily_inventories", "In(region_code", "product_name"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, data_dir, job, table, pushed, unread
):
    scans = find_file_scans(get_physical_plan(JOBS[job](spark, data_dir)), table)
    assert scans
    for scan in scans:
        assert pushed in scan.partition("PushedFilters")[2]
        assert unread not in scan.partition("ReadSchema")[2]


@pytest.mark.parametrize(
    "job",
    [
        "allocate_plan_to_days",
        "plan_horizon_total",
        "plan_allocation_leakage",
        "forecast_vs_plan_weekly",
        "approx_heavy_listings",
    ],
)
def test_reused_result_scans_sales_once(spark, data_dir, job):
    plan = get_final_adaptive_plan(JOBS[job](spark, data_dir))
    assert len(find_file_scans(plan, "hourly_sales")) == 1
    assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)


def test_scorecard_scans_sales_once(spark, data_dir, monkeypatch):
    dataframe_cls, plans = type(spark.range(1)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    plans.append(get_physical_plan(JOBS["brand_scorecard"](spark, data_dir)))
    assert len(find_file_scans("\n".join(plans), "hourly_sales")) == 1
    assert not re.search("Cartesian|NestedLoop|EvalPython", "\n".join(plans))


@pytest.mark.parametrize("job", ["top_listing_movers", "sample_order_items_for_audit"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, data_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(JOBS[job](spark, data_dir))
    )


@pytest.fixture
def skewed_ids(spark, spark_conf, spread_out):
    """Return a DataFrame in which a third of the rows have `hot` = 0.

    Lowers the AQE thresholds so that skewed partitions are split even on this small dataset.
    """
    spark_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    return spark.range(0, 9000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS hot"
    )


def has_skew_join_on(plan, join_key):
    return bool(re.search(rf"Join\(skew=true\) \[{join_key}#", plan))


def test_order_with_many_line_items_triggers_skew_join(skewed_ids):
    orders_df = skewed_ids.selectExpr("id AS hot")
    assert has_skew_join_on(
        get_final_adaptive_plan(
            grouping.skewed_left_join(orders_df, skewed_ids, "hot")
        ),
        "hot",
    )


def test_brand_with_many_products_triggers_skew_join(spark, data_dir, skewed_ids):
    def build_table(name, **exprs):
        dtypes = getattr(open_tables(spark, data_dir, name), name).dtypes
        casts = (
            f"CAST({exprs.get(column, 'id')} AS {dtype}) {column}"
            for column, dtype in dtypes
        )
        return skewed_ids.selectExpr(*casts)

    overrides = {
        "listing_prices": {"marketplace_group": "'Zembrio'", "country_code": "'US'"},
        "products": {"partner_id": "hot"},
        "brand_hierarchy": {"is_terminal_level": "true"},
        "brand_assignments": {"country_code": "'US'"},
    }
    tables = Tables(
        **{
            name: build_table(name, **overrides.get(name, {}))
            for name in MANAGED_CATALOG
        }
    )
    plan = get_final_adaptive_plan(catalog.sell_through_weights(tables, "Zembrio"))
    assert has_skew_join_on(plan, "partner_id")
    assert has_skew_join_on(plan, "hierarchy_id")


def test_key_skewed_on_both_sides_is_distributed_across_partitions(spark, spread_out):
    key_template = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % {} END AS key"
    fact_df = spark.range(300).selectExpr(key_template.format(50), "id % 40 AS amount")
    # Most lookup rows for the hot key are identical, so hashing their values cannot spread them.
    lookup_df = spark.range(6100).selectExpr(
        key_template.format(11), "nullif(int(id < 99), 0) AS name"
    )
    joined_df = joins.left_join_crowded(fact_df, lookup_df, "key")
    expected_df = fact_df.join(lookup_df, "key", "left")
    assert joined_df.columns == expected_df.columns
    actual, expected = (
        collect_sorted_rows(df.groupBy(joined_df.columns).count())
        for df in (joined_df, expected_df)
    )
    assert actual == expected
    hot_key_df = joined_df.withColumn("task", spark_partition_id()).where("key = 0")
    partition_sizes = [
        count
        for (count,) in collect_sorted_rows(hot_key_df.groupBy("task").count(), "count")
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("busiest", ["'0'", "'unknown'", "NULL"])
def test_skewed_listing_sales_are_distributed_across_partitions(
    spark, spread_out, busiest
):
    sales_df = spark.range(800_000).selectExpr(
        "TIMESTAMP_NTZ'2026-01-05' AS order_date",
        f"if(id % 4 > 0, {busiest}, string(id % 999 + 1)) AS listing_id",
        "'US' AS country_code",
        "id AS converted_revenue",
        "1 AS quantity",
    )
    brands_df = spark.range(900).selectExpr(
        "string(id % 700) AS listing_id", "id AS catalog_brand"
    )
    attributed_df = sales.attribute_sales(sales_df, brands_df)
    actual, expected = (
        collect_sorted_rows(
            df.groupBy(brands_df.columns).sum("converted_revenue", "quantity")
        )
        for df in (attributed_df, sales_df.join(brands_df, "listing_id", "left"))
    )
    assert actual == expected
    partition_sizes = [
        n
        for (n,) in collect_sorted_rows(
            attributed_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2
    assert "SortMergeJoin" not in get_physical_plan(attributed_df)


def test_find_latest_date_prunes_older_partitions(spark, tmp_path, rows_moved):
    today = date(2026, 2, 11)
    days_df = spark.range(4000).selectExpr(
        "id", f"date_sub('{today}', int(id % 40)) AS day"
    )
    days_df.coalesce(1).write.partitionBy("day").parquet(str(tmp_path / "days"))
    partitioned_df = spark.read.parquet(str(tmp_path / "days"))
    assert rows_moved(lambda: find_latest_date(partitioned_df, "day", today)) == (
        200,
        0,
    )
    for offset_days in (-5, 0, 2, 15, 16, 136, 9000):
        cutoff_date = today + timedelta(days=offset_days)
        assert find_latest_date(partitioned_df, "day", cutoff_date) == min(
            today, cutoff_date
        )
    assert find_latest_date(partitioned_df, "day", today - timedelta(days=40)) is None
