"""Tests for the sharded lookup table of distinct chunks."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brandledger.llm.arrays import RaggedArray
from brandledger.llm.chunk_table import ID, PARCEL, ChunkTable, tokenize
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows


class ByteSegmenter:
    """Fake segmenter that uses a chunk's bytes as its token ids and counts calls per chunk."""

    def __init__(self):
        self.calls = Counter()

    def encode(self, chunks):
        self.calls.update(chunks)
        return RaggedArray.of_lengths(
            np.array(list(b"".join(chunks)), ID), list(map(len, chunks))
        )


def assert_chunk_token_ids(table, *batches):
    results = table.look_up([pa.array(batch, pa.large_binary()) for batch in batches])
    expected = [
        [np.array(list(chunk), ID).tobytes() for chunk in batch] for batch in batches
    ]
    assert [result.to_pylist() for result in results] == expected


def test_each_distinct_chunk_is_segmented_once():
    table = ChunkTable(segmenter := ByteSegmenter())
    for seed in range(20):
        assert_chunk_token_ids(table, prose(seed).encode().split(), [], [b"", b"the"])
    assert set(segmenter.calls.values()) == {1}


def test_long_chunk_is_not_truncated():
    table = ChunkTable(ByteSegmenter())
    for _ in range(2):
        assert_chunk_token_ids(table, [b"x" * 100_000, b"y"])


def test_small_table_size_adds_shards_and_still_segments_each_word_once(spark):
    class RandomSegmenter:
        """Fake segmenter that returns new random token ids on every call."""

        def split(self, texts):
            return pc.split_pattern(texts.cast(pa.binary()), " ")

        def encode(self, chunks):
            ids = np.frombuffer(os.urandom(8 * len(chunks)), ID)
            return RaggedArray.of_lengths(ids, [2] * len(chunks))

    texts = [prose(seed, 400) for seed in range(60)]
    table_bytes = 4000
    corpus = tokenize(
        documents(spark, enumerate(texts)), RandomSegmenter(), 1, table_bytes
    ).stored()
    encoded_df = corpus.map(
        lambda rows, ids: {"n": rows["doc_id"], "ids": ids}, "n long, ids binary"
    )
    encodings_by_word = defaultdict(set)
    for doc_id, ids in collect_sorted_rows(encoded_df):
        for word, pair in zip(
            texts[doc_id].split(" "), np.frombuffer(ids, "<u8"), strict=True
        ):
            encodings_by_word[word.encode()].add(pair)
    assert {len(pairs) for pairs in encodings_by_word.values()} == {1}
    n_shards = (
        corpus.answers.where(f"kind = {PARCEL}").select("number").distinct().count()
    )
    assert (
        0.9
        < n_shards * table_bytes / sum(5 * len(word) + 16 for word in encodings_by_word)
        < 1.1
    )
