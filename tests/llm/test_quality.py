"""Tests for the quality rules and the document-level and line-level quality models."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from brandledger.llm import queries
from brandledger.llm.fitting import sample_labelled_documents
from brandledger.llm.line_quality import score_line_quality, train_line_model
from brandledger.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality,
    train_quality_model,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    load_sample_table,
    table,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

LABEL_SCHEMA = "doc_id bigint, label int"


def counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        failed,
    )


def make_noisy_text(text):
    # Synthetic low-quality text for the tests.
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, make_noisy_text(prose(n)) if n % 3 == 0 else prose(n))
        for n in range(100, 220)
    ]
    return documents(spark, rows), table(
        spark, [(n, int(n % 3 > 0)) for n, _ in rows], LABEL_SCHEMA
    )


def test_training_sample_respects_limits_and_cleans_labels(spark, labelled):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")]
    )
    labels = [(1, 0), (1, 0), (1, 1), (2, None), (3, 1), (4, 7), (5, 1), (None, 1)]
    sample = sample_labelled_documents(docs, table(spark, labels, LABEL_SCHEMA), 9, 99)
    assert collect_sorted_rows(sample) == [("", 1), ("a", 0)]
    assert 10 < len(sample_labelled_documents(*labelled, 20, 10**6)) <= 20
    assert 2000 < sample_labelled_documents(*labelled, 200, 3000)["text"].nbytes <= 3100


def test_counts_match_brute_force_on_edge_cases(spark, labelled):
    fifty_words = " ".join(f"w{n}" for n in range(50))
    edge_cases = [
        fifty_words,
        fifty_words[3:],
        "a " * 50 + fifty_words,
        "a " * 51 + fifty_words,
        "x#\n \nx#\n \nx# \n<|>\nx#",
    ]
    rows = make_edge_case_rows() + list(enumerate(edge_cases, 70))
    docs = documents(spark, rows, "kept", "n_words", "label")
    result = (
        evaluate_quality(docs, train_quality_model(*labelled)).drop("text").toArrow()
    )
    actual = collect_sorted_rows(result, "doc_id", *COUNT_COLUMNS, "base_failed")
    assert_same_rows(actual, [(doc_id, *counts(text)) for doc_id, text in rows])
    for failed, probability, kept in collect_sorted_rows(
        result, "base_failed", "probability", "kept"
    ):
        assert kept == (not failed and probability >= 0.5)


def test_classifier_is_accurate_and_calibrated_on_held_out_data(spark):
    docs = queries.read_table(spark, get_sample_data_dir("sf0.01"), "documents")
    model = train_quality_model(
        docs, queries.read_quality_labels(spark, get_sample_data_dir("sf0.01"))
    )
    held_out_df = queries.read_quality_labels(
        spark, get_sample_data_dir("sf0.1")
    ).where("doc_id >= 5000")
    held_out_df = queries.read_table(
        spark, get_sample_data_dir("sf0.1"), "documents"
    ).join(held_out_df, "doc_id")
    labels, probabilities = np.array(
        collect_sorted_rows(
            evaluate_quality(held_out_df, model), "label", "probability"
        )
    ).T
    assert ((probabilities >= 0.5) == labels).mean() > 0.99
    assert ((probabilities - labels) ** 2).mean() < 0.01


def test_quality_verdicts_keep_only_clean_documents(spark):
    report = queries.quality_verdicts(spark, get_sample_data_dir("sf0.01")).toArrow()
    joined = report.join(load_sample_table("labels"), "doc_id", join_type="inner")
    for quality, failed, kept in collect_sorted_rows(
        joined, "quality", "base_failed", "kept"
    ):
        assert kept == (quality == 1 and not failed)


def test_lines_are_scored_individually_and_weighted_by_length(spark, labelled):
    text = "\n".join([prose(1, 60), make_noisy_text(prose(2, 60)), prose(3, 40)])
    result = score_line_quality(
        documents(spark, [(1, text)]), train_line_model(*labelled)
    ).first()
    assert np.round(result.line_scores).tolist() == [1, 1, 1, 0, 0, 0, 1, 1]
    line_lengths = [len(line.encode()) + 1 for line in text.split("\n")]
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=line_lengths)
    )


def test_edge_case_scores_depend_only_on_text(spark, labelled):
    docs = documents(spark, make_edge_case_rows(), "score", "line_scores", "label")
    scores = collect_sorted_rows(
        score_line_quality(docs, train_line_model(*labelled)), "text", "score"
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({(text or "", score) for text, score in scores}) == len(
        {t or "" for t, _ in scores}
    )


def test_models_trained_on_empty_data_return_neutral_scores(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "a")])
    labels = table(spark, [], LABEL_SCHEMA)
    quality_model = train_quality_model(empty_df, labels)
    line_model = train_line_model(empty_df, labels)
    assert collect_sorted_rows(
        evaluate_quality(docs, quality_model), "probability"
    ) == [(0.5,)]
    assert collect_sorted_rows(score_line_quality(docs, line_model), "score") == [
        (0.5,)
    ]
    assert (
        collect_sorted_rows(
            score_line_quality(evaluate_quality(empty_df, quality_model), line_model)
        )
        == []
    )


def test_line_quality_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = queries.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    report = queries.line_quality_scores(spark, data_dir).toArrow()
    assert collect_sorted_rows(report) == collect_sorted_rows(
        queries.line_quality_scores(spark, str(tmp_path))
    )
    joined = report.join(load_sample_table("labels"), "doc_id", join_type="inner")
    rows = collect_sorted_rows(joined, "doc_id", "held_out", "predicted", "quality")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    assert (
        np.mean(
            [
                predicted == quality
                for _, held_out, predicted, quality in rows
                if held_out
            ]
        )
        > 0.97
    )
