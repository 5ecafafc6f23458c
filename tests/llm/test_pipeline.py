"""Tests for each corpus pipeline stage. The email address and low-quality text are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from brandledger.llm import queries
from brandledger.llm.vocabularies import resolve_tokenizer_path
from brandledger.sources.workspace import materialize_to_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    table,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

FOOTER = "This footer appears on several pages."


def test_each_stage_applies_its_transformation(spark, tmp_path):
    clean = {n: prose(n) for n in range(100, 160)}
    noisy = {n: prose(n).replace(" ", "$$$ ") for n in range(200, 230)}
    injected = {
        **{n: f"{prose(n)}\n{FOOTER}" for n in (300, 301, 302)},
        310: prose(310, 5000),
        311: prose(310, 5000) + " Appended.",
        320: f"{prose(320)} ann@example.org",
    }
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(clean | noisy | injected).items(),
        (100, clean[100]),
    ]
    labels = [(n, int(n in clean)) for n in (*clean, *noisy) if n % 5]
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = documents(
        spark, [*rows, (None, prose(400))], "kept", "n_lines", "spans", "document"
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")

    stage_texts, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_files(stage(spark, docs, str(tmp_path)))
        actual = collect_sorted_rows(docs, "doc_id", "text", "n_chars")
        assert docs.dtypes == input_dtypes
        assert all(len(text) == n_chars for _, text, n_chars in actual)
        stage_texts.append({doc_id: text for doc_id, text, _ in actual})
    assert stage_texts[0] == clean | injected | {None: prose(400)}
    assert stage_texts[1] == stage_texts[0] | {300: prose(300), 301: prose(301)}
    assert stage_texts[2] == {
        doc_id: text for doc_id, text in stage_texts[1].items() if doc_id != 311
    }
    assert stage_texts[3] == stage_texts[2] | {320: f"{prose(320)} [EMAIL]"}
    assert len(actual) == len(stage_texts[3])

    token_ids = {}
    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    for doc_id, _, piece in collect_sorted_rows(pieces, "doc_id", "start", "ids"):
        token_ids.setdefault(doc_id, []).extend(np.frombuffer(piece, "<u4"))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    assert token_ids == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in stage_texts[3].items()
    }


def test_drops_documents_too_short_after_line_removal(spark):
    unique_texts = {1: "", 2: prose(2, 49), 3: prose(3, 50), 9: "the keeper"}
    rows = [(doc_id, f"{prose(0)}\n{text}") for doc_id, text in unique_texts.items()]
    cleaned_df = corpus_pipeline.remove_shared_lines(spark, documents(spark, rows), "")
    assert collect_sorted_rows(cleaned_df) == [(3, unique_texts[3]), rows[3]]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, stage):
    table(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    result = stage(
        spark,
        documents(spark, make_edge_case_rows(), "document", "block"),
        str(tmp_path),
    )
    if name == "packing":
        tokenizer = Tokenizer.from_file(
            resolve_tokenizer_path(queries.PACKING_TOKENIZER)
        )
        expected = [
            (doc_id, len(tokenizer.encode(text).ids) + 1) for doc_id, text in rows
        ]
        assert_same_rows(
            collect_sorted_rows(result.where("start = 0"), "doc_id", "doc_tokens"),
            expected,
        )
        return
    expected = {
        "quality_rules": [row for row in rows if len(words(row[1])) >= 50],
        "simhash_near_dedup": {(0, None), *(row for row in rows if words(row[1]))},
    }
    assert result.columns == ["doc_id", "text", "document", "block"]
    assert_same_rows(
        collect_sorted_rows(result, "doc_id", "text"), expected.get(name, rows)
    )


def test_pipeline_retains_most_sample_documents(spark):
    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, get_sample_data_dir("sf0.001")), "doc_id"
    )
    assert 130 < len(set(pieces)) < 180


def test_empty_input_returns_no_pieces(spark, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_table(
            spark, get_sample_data_dir("sf0.001"), name
        ).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
