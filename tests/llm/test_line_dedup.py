"""Tests for line deduplication, checked against plain Python, SQL and handwritten cases."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from brandledger.llm import queries
from brandledger.llm.line_dedup import build_line_index, drop_repeated_lines
from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    prose,
    run_sql_definition,
    load_sample_table,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

FOOTER = "All rights reserved, even these."


def brute_force_dedup(rows, min_documents):
    """Return `(doc_id, kept_text, n_lines, n_dropped)` per row using an in-memory line index."""
    doc_ids_by_key, results = defaultdict(set), []
    keyed_docs = [
        (
            doc_id,
            [
                (line, lower(line.strip(" \t\n\v\f\r")))
                for line in (text or "").split("\n")
            ],
        )
        for doc_id, text in rows
    ]
    for doc_id, lines in keyed_docs:
        for _, key in lines:
            doc_ids_by_key[key].add(doc_id)
    canonical_doc_ids = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 20 and len(ids) >= min_documents
    }
    for doc_id, lines in keyed_docs:
        kept_lines = [
            line for line, key in lines if canonical_doc_ids.get(key, doc_id) == doc_id
        ]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def test_keeps_repeated_line_only_in_document_with_largest_id(spark):
    min_length_line = "é" * 20
    short_line = "é" * 19
    two_doc_line = "a line of only two documents"
    rows = [
        (
            1,
            f"{FOOTER}\nown\n{short_line}\n{min_length_line}\n{two_doc_line}\n{two_doc_line}\n{two_doc_line}",
        ),
        (2, f" \t{FOOTER.upper()}\r\n{short_line}\n{min_length_line}\n{two_doc_line}"),
        (3, f"{short_line}\n{min_length_line.upper()}\n{min_length_line}"),
        (9, f"{FOOTER}\n\n{FOOTER}"),
        (None, FOOTER),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(
        deduped_df, "doc_id", "kept_text", "n_lines", "n_dropped"
    ) == [
        (1, f"own\n{short_line}\n{two_doc_line}\n{two_doc_line}\n{two_doc_line}", 7, 2),
        (2, f"{short_line}\n{two_doc_line}", 4, 2),
        (3, rows[2][1], 3, 0),
        (9, rows[3][1], 3, 0),
        (None, "", 1, 1),
    ]


@pytest.mark.parametrize("min_documents", [2, 3])
def test_matches_brute_force_across_many_blocks_and_shards(spark, min_documents):
    rng = random.Random(0)
    line_pool = [prose(n, 2 + n % 9) for n in range(3000)]
    formatters = [str, str, str.upper, " \t{} \r".format]
    texts = (
        "\n".join(
            [
                FOOTER,
                *(rng.choice(formatters)(x) for x in rng.choices(line_pool, k=n % 3)),
            ]
        )
        for n in range(9000)
    )
    rows = [*make_edge_case_rows(400_000), *enumerate(texts, 100)]
    docs_df = documents(spark, rows)
    index = build_line_index(docs_df, shard_lines=64)
    partition_options = {"block_runs": 2, "task_probes": 400}
    deduped_df = drop_repeated_lines(
        docs_df, index, min_documents=min_documents, **partition_options
    )
    assert index.n_shards > 20
    actual = collect_sorted_rows(
        deduped_df, "doc_id", "kept_text", "n_lines", "n_dropped"
    )
    assert_same_rows(actual, brute_force_dedup(rows, min_documents))


def test_index_probing_matches_sql_definition_on_edge_cases(spark):
    shared_line_rows = [
        (100 + n, f"{prose(n % 40)}\n{FOOTER}\n{prose(50 + n % 3)}") for n in range(110)
    ]
    docs_df = documents(
        spark,
        make_edge_case_rows() + shared_line_rows,
        "n_lines",
        "document",
        "line",
        "shard",
        "version",
    )
    index = build_line_index(docs_df, shard_lines=16)
    deduped_df = drop_repeated_lines(docs_df, index, task_probes=500)
    report_df = deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256)"
    )
    assert index.n_shards > 5
    assert set(deduped_df.columns) == {*docs_df.columns, "kept_text", "n_dropped"}
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        run_sql_definition("repeated_lines", documents=docs_df.toArrow())
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    deduped_df = drop_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(
        deduped_df, "doc_id", "kept_text", "n_lines", "n_dropped"
    ) == brute_force_dedup(rows, 3)


def test_report_matches_sql_definition_without_shuffling_text(spark):
    report_df = queries.repeated_lines(spark, get_sample_data_dir("sf0.01"))
    expected = run_sql_definition(
        "repeated_lines", documents=load_sample_table("documents")
    )
    assert collect_sorted_rows(report_df) == collect_sorted_rows(expected)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan, _, scan = plan.partition("FileScan")
    assert "text#" in scan.partition("]")[0]
    assert "Exchange" not in plan_above_scan
    assert "Broadcast" not in plan
