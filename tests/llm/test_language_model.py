"""Tests for language-model scores, checked against a recursive reference and the SQL definition."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from brandledger.llm import queries
from brandledger.llm.frequent_keys import FrequentKeys
from brandledger.llm.language_model import score_language
from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    prose,
    run_sql_definition,
    load_sample_table,
    table,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def iter_bit_decisions(text, depth):
    data = (
        b"\xff" * depth
        + "".join(f"{word} " for word in words(lower(text))).encode()
        + b"\xff"
    )
    ngram_counts = Counter(
        data[pos - depth : pos + 1] for pos in range(depth, len(data))
    )
    for ngram, count in ngram_counts.items():
        bits = f"{ngram[-1]:08b}"
        yield from ((count, bits[:n], ngram[:-1], int(bits[n])) for n in range(8))


def build_reference_scorer(train_texts, depth):
    """Build a context-tree weighting (CTW) scorer.

    Each bit is scored by how one more occurrence would change the root's weighted probability.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for frequency, prefix, context, bit in (
        d for text in train_texts for d in iter_bit_decisions(text, depth)
    ):
        for n in range(depth + 1):
            counts[prefix, context[n:]][bit] += frequency
            children[prefix, context[n + 1 :]] |= {context[n:]} - {b""}

    @cache
    def weighted_log_prob(prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == n) for n, count in enumerate(counts[prefix, node])
        )
        node_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        node_log_prob -= math.log(math.pi)
        if len(node) == depth:
            return node_log_prob
        path_child = context and context[-len(node) - 1 :]
        children_log_prob = sum(
            weighted_log_prob(prefix, child)
            for child in children[prefix, node] - {path_child}
        )
        children_log_prob += (
            weighted_log_prob(prefix, path_child, context, bit) if path_child else 0
        )
        return max(node_log_prob, children_log_prob) + math.log(
            (1 + math.exp(-abs(node_log_prob - children_log_prob))) / 2
        )

    def score(text):
        decisions = iter_bit_decisions(text, depth)
        log_prob = sum(
            n * (weighted_log_prob(p, b"", *x) - weighted_log_prob(p, b""))
            for n, p, *x in decisions
        )
        return log_prob / math.log(10)

    return score


@pytest.mark.parametrize(("depth", "cache_keys"), [(2, 2**20), (4, 101)])
def test_edge_case_scores_match_reference_regardless_of_cache_size(
    spark, depth, cache_keys
):
    rows = make_edge_case_rows(long_words=300)
    docs_df = documents(spark, rows, "score", "learnt", "key", "row")
    scores_df = score_language(
        docs_df, expr("doc_id % 2 = 0"), depth=depth, cache_keys=cache_keys
    )
    train_mask = [doc_id is not None and doc_id % 2 == 0 for doc_id, _ in rows]
    texts = [text for _, text in rows]
    score = build_reference_scorer(
        [text for text, is_train in zip(texts, train_mask) if is_train], depth
    )
    indexed_docs = pa.table(
        {"doc_id": range(len(rows)), "text": texts, "learnt": train_mask}
    )
    base_rows = collect_sorted_rows(
        run_sql_definition("word_count_scores", documents=indexed_docs)
    )
    expected = [(rows[n][0], *metrics, score(texts[n])) for n, *metrics in base_rows]
    assert_same_rows(collect_sorted_rows(scores_df, *BASE_COLUMNS, "score"), expected)


def test_training_and_scoring_on_very_long_text_match_reference(spark):
    texts = [prose(1, 200_000), prose(2)]
    scores_df = score_language(
        documents(spark, enumerate(texts)), expr("doc_id = 0"), depth=2
    )
    actual = [score for _, score in collect_sorted_rows(scores_df, "doc_id", "score")]
    assert actual == pytest.approx(
        list(map(build_reference_scorer(texts[:1], 2), texts))
    )


@pytest.mark.parametrize("size", [0, 1, 2, 4096, 5000])
def test_cache_hits_stored_keys_and_misses_others(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**56, size + 1000)
    values, misses = FrequentKeys.of_entries(
        keys[:size], np.arange(size) + 1.0
    ).look_up(keys)
    assert values.tolist() == [*range(1, size + 1), *[0] * 1000]
    assert misses.tolist() == list(range(size, size + 1000))


@pytest.mark.parametrize(
    ("max_keys", "n_cached"), [(0, 0), (40, 40), (139, 40), (140, 140)]
)
def test_cache_misses_only_least_frequent_keys(spark, max_keys, n_cached):
    counts = [*(2**n for n in range(41, 1, -1)), *[1] * 100]
    counts_df = table(spark, enumerate(counts), "key bigint, count bigint").selectExpr(
        "*", "1d value"
    )
    _, misses = FrequentKeys.of_table(counts_df, max_keys).look_up(
        np.arange(len(counts))
    )
    assert misses.tolist() == list(range(n_cached, len(counts)))


def test_held_out_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    # The third text is scrambled on purpose.
    held_out_text = prose(1, 500)
    shuffled_text = "".join(random.Random(0).sample(held_out_text, 2000))
    rows = [(0, prose(0, 200_000)), (1, held_out_text), (2, shuffled_text)]
    scores_df = score_language(documents(spark, rows), expr("doc_id = 0"))
    (_, train_bpb), (_, held_out_bpb), (_, shuffled_bpb) = collect_sorted_rows(
        scores_df, "doc_id", "bits_per_byte"
    )
    assert held_out_bpb == pytest.approx(train_bpb, abs=0.1)
    assert held_out_bpb < 2 < 6 < shuffled_bpb


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores_df = score_language(
        documents(spark, [(1, "some text"), (2, None)]), lit(False)
    )
    actual = collect_sorted_rows(scores_df, *BASE_COLUMNS, "bits_per_byte")
    assert_same_rows(actual, [(1, 3, 0, 0, 0.0, 8.0), (2, 1, 0, 0, 0.0, 8.0)])
    assert collect_sorted_rows(score_language(documents(spark, []), lit(True))) == []


def test_report_base_columns_match_sql_definition(spark):
    docs = load_sample_table("documents")
    train_mask = [
        zlib.crc32(b"%d" % doc_id) % 7 != 2 for doc_id in docs["doc_id"].to_pylist()
    ]
    docs = docs.append_column("learnt", [train_mask])
    report = queries.language_scores(spark, get_sample_data_dir("sf0.01")).toArrow()
    expected = collect_sorted_rows(
        run_sql_definition("word_count_scores", documents=docs)
    )
    assert_same_rows(collect_sorted_rows(report, *BASE_COLUMNS), expected)
    assert [
        not held_out
        for _, held_out in collect_sorted_rows(report, "doc_id", "held_out")
    ] == train_mask
