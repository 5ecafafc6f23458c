"""Tests for size-limited sampling of classifier training data."""

from __future__ import annotations

from brandledger.llm.fitting import sample_labelled_documents
from tests.llm.support import documents, prose, table


def test_long_texts_do_not_displace_short_texts_under_byte_limit(spark):
    short_texts = [prose(seed, 10) for seed in range(200)]
    rows = list(enumerate(short_texts + ["x" * 40_000] * 20))
    labels = table(
        spark, [(doc_id, doc_id % 2) for doc_id, _ in rows], "doc_id bigint, label int"
    )
    sample = sample_labelled_documents(
        documents(spark, rows), labels, max_examples=1000, max_bytes=100_000
    )
    assert sorted(sample["text"].to_pylist()) == sorted(
        short_texts + ["x" * 40_000] * 2
    )
