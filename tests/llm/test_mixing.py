"""Tests for source mixing, checked against plain Python and the SQL definition of the targets."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, log1p, sqrt

from brandledger.llm import queries
from brandledger.llm.mixing import apply_mix_plan, plan_mix
from tests.llm.support import (
    make_edge_case_rows,
    run_sql_definition,
    load_sample_table,
    table,
    with_extra_columns,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
TARGET_COLUMNS = ("doc_id", "size", "source_size", "target")


def make_skewed_corpus(count):
    """Generate documents where a third share one source and a few are 100x the typical length."""
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["", "B", "a", "é", "￿", "🙂", "z", None]
    lengths = (int(rng.lognormvariate(3, 1.5)) for _ in range(count))
    return [(n, "w " * length, rng.choice(sources)) for n, length in enumerate(lengths)]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def pareto_sample(rows, seed):
    """Return one source's doc IDs selected by Pareto sampling on their inclusion probabilities."""

    def rank(row):
        hash_seed = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
        uniform = (
            (xxhash.xxh64_intdigest(row.row_key.encode(), hash_seed) >> 12) + 0.5
        ) / 2**52
        return uniform / (1 - uniform) / (row.chance / (1 - row.chance))

    sampled_ids = {row.doc_id for row in rows if row.chance == 1}
    carry = 0
    size_buckets = group_by(
        (row for row in rows if 0 < row.chance < 1),
        lambda r: int(4 * math.log2(r.size)),
    )
    for _, bucket in sorted(size_buckets.items(), reverse=True):
        expected_size = sum(row.chance * row.size for row in bucket)
        mean_size = expected_size / sum(row.chance for row in bucket)
        count = min(
            max(math.floor((expected_size + carry) / mean_size + 0.5), 0), len(bucket)
        )
        sampled_ids |= {row.doc_id for row in sorted(bucket, key=rank)[:count]}
        carry += expected_size - count * mean_size
    return sampled_ids


def assert_near_targets(plan_rows, share=0.0):
    for source_rows in group_by(plan_rows, lambda row: row.source).values():
        tolerance = share * source_rows[0].target or 0.6 * max(
            row.size for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= tolerance
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def test_mix_combines_full_copies_with_weighted_pareto_samples(spark, spread_out):
    docs_df = table(spark, make_skewed_corpus(4000), DOCUMENT_SCHEMA)
    plan_rows = plan_mix(docs_df, (5, 2, 1), importance=sqrt("size"), seed=7).collect()
    assert_near_targets(plan_rows, share=0.02)
    assert {row.chance for row in plan_rows} > {0, 1}
    for source_rows in group_by(plan_rows, lambda row: row.source).values():
        full_copies, remainder = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        assert sum(row.chance * row.size for row in source_rows) == pytest.approx(
            remainder
        )
        scale_factors = [
            row.chance / math.sqrt(row.size)
            for row in source_rows
            if 0 < row.chance < 1
        ]
        assert scale_factors == pytest.approx(scale_factors[:1] * len(scale_factors))
        sampled_ids = pareto_sample(source_rows, seed=7)
        assert all(
            row.copies == (row.size and full_copies + (row.doc_id in sampled_ids))
            for row in source_rows
        )


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs_df = table(
        spark, [(n, "one two", "only") for n in range(9000)], DOCUMENT_SCHEMA
    )
    plan_df = plan_mix(docs_df, [1], budget=0.4, importance=col("doc_id") % 3 + 1)
    sample_counts = Counter(
        doc_id % 3
        for (doc_id,) in collect_sorted_rows(plan_df.where("copies = 1"), "doc_id")
    )
    assert sample_counts.total() == 3600
    assert [sample_counts[n] / 3000 for n in range(3)] == pytest.approx(
        [0.2, 0.4, 0.6], abs=0.025
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, spark_conf):
    docs_df = table(spark, make_skewed_corpus(600), DOCUMENT_SCHEMA)
    importance = log1p("size")
    baseline = collect_sorted_rows(
        plan_mix(docs_df, (0.5, 0.2, 0.1), importance=importance)
    )
    spark_conf({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_rows(
            plan_mix(docs_df.repartition(7), (0.5, 0.2, 0.1), importance=importance)
        )
        == baseline
    )
    assert (
        collect_sorted_rows(
            plan_mix(docs_df, (0.5, 0.2, 0.1), importance=importance, seed=1)
        )
        != baseline
    )


def test_redistributes_excess_until_all_targets_are_within_cap(spark):
    sizes = {"a": 10, "b": 100, None: 400, "unlisted": 90}
    docs_df = table(
        spark,
        [(1, "w " * size, source) for source, size in sizes.items()],
        DOCUMENT_SCHEMA,
    )
    weights = {"a": 7, "b": 2, None: 1}
    expected = [("a", 20), ("b", 200), ("unlisted", 0), (None, 680)]
    assert_same_rows(
        collect_sorted_rows(plan_mix(docs_df, weights), "source", "target"), expected
    )
    capped_plan_df = plan_mix(docs_df, weights, budget=9, max_copies=3)
    assert collect_sorted_rows(capped_plan_df, "source", "copies") == [
        ("a", 3),
        ("b", 3),
        ("unlisted", 0),
        (None, 3),
    ]


def test_plan_covers_edge_case_rows_and_mix_matches_plan(spark):
    rows = [
        (*row, [None, "a", "b", "c"][n % 4])
        for n, row in enumerate(make_edge_case_rows())
    ]
    rows += [(60, None, "no words"), *[(61, "the same row", "tied")] * 9]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    conflicting_df = with_extra_columns(
        docs_df, "size", "target", "copies", "source_key", "row_key", "importance"
    )
    plan_df = plan_mix(conflicting_df, (5, 2, 1))
    expected = run_sql_definition("source_targets", documents=docs_df.toArrow())
    assert_same_rows(
        collect_sorted_rows(plan_df, *TARGET_COLUMNS), collect_sorted_rows(expected)
    )
    assert_near_targets(plan_df.collect())
    mix_df = apply_mix_plan(conflicting_df, plan_df)
    planned_word_counts = Counter()
    actual_word_counts = Counter()
    for row in plan_df.collect():
        planned_word_counts[row.doc_id, row.source] += row.taken
    for row in mix_df.collect():
        actual_word_counts[row.doc_id, row.source] += len(words(row.text))
    assert (actual_word_counts, mix_df.columns) == (
        planned_word_counts,
        [*conflicting_df.columns, "copy"],
    )


def test_sample_can_select_subset_of_duplicate_rows(spark):
    docs_df = table(spark, [(None, "the same row", None)] * 10, DOCUMENT_SCHEMA)
    assert (
        collect_sorted_rows(plan_mix(docs_df, [1], budget=1.3), "copies")
        == [(1,)] * 7 + [(2,)] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, " ", "a"), (2, None, None)]])
def test_samples_nothing_from_input_without_words(spark, rows):
    plan_df = plan_mix(table(spark, rows, DOCUMENT_SCHEMA), (5, 2, 1))
    assert collect_sorted_rows(plan_df, *TARGET_COLUMNS, "taken") == [
        (row[0], 0, 0, 0, 0) for row in rows
    ]


def test_report_is_within_tolerance_of_sql_targets(spark):
    report_df = queries.source_mix(spark, get_sample_data_dir("sf0.01"))
    expected = run_sql_definition(
        "source_targets", documents=load_sample_table("documents")
    )
    assert [dtype for _, dtype in report_df.dtypes[:5]] == ["bigint"] * 3 + [
        "double",
        "bigint",
    ]
    assert_same_rows(
        collect_sorted_rows(report_df, *TARGET_COLUMNS), collect_sorted_rows(expected)
    )
    assert_near_targets(report_df.collect(), share=0.03)
