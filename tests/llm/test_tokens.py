"""Test SentencePiece encoding and sequence packing against reference tokenizers on whole texts."""

from __future__ import annotations

import hashlib
import io
import random
import zlib
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brandledger.llm import chunk_table, packing, queries
from brandledger.llm.arrays import RaggedArray
from brandledger.llm.packing import WordSegmenter, assemble_sequences, pack_documents
from brandledger.llm.sentence_pieces import decode_pieces, encode_pieces
from brandledger.llm.vocabularies import read_file, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    load_sample_table,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

PIECE_MODEL_PATH = resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
PACKING_TOKENIZER_PATH = resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_random_documents():
    rng = random.Random(0)
    fragments = [*" " * 5, *"▁\n\t\r.'é中\xa0", "the", "ing", "'s", " " * 17]
    return [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 12))))
        for n in range(100, 400)
    ]


def round_trip(rows):
    tokenizer = SentencePieceProcessor(model_file=PIECE_MODEL_PATH)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_bos=True, add_eos=True)
        yield doc_id, pack_token_ids(ids), tokenizer.decode(ids)


def unpack_pieces(pieces, sequence_length):
    """Reassemble each document's token IDs, asserting that the packed pieces are contiguous."""
    columns = (
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
    )
    docs, stream = [], io.BytesIO()
    for (
        sequence_id,
        offset,
        doc_id,
        start,
        length,
        doc_tokens,
        ids,
    ) in collect_sorted_rows(pieces, *columns):
        assert stream.tell() == 4 * (sequence_id * sequence_length + offset)
        assert 0 < stream.write(ids) == 4 * length <= 4 * (sequence_length - offset)
        if start + length == doc_tokens:
            docs.append((doc_id, bytes(stream.getbuffer()[-4 * doc_tokens :])))
    assert sum(len(ids) for _, ids in docs) == stream.tell()
    return docs


def test_single_shard_matches_reference_across_multiple_rounds(spark, monkeypatch):
    monkeypatch.setattr(chunk_table, "ROUND_BYTES", 64)
    rows = make_random_documents()
    docs = documents(spark, rows).repartition(8)
    encoded_df = encode_pieces(docs, PIECE_MODEL_PATH, with_decoded=True, shards=1)
    assert_same_rows(collect_sorted_rows(encoded_df), list(round_trip(rows)))


def test_sentencepiece_round_trip_matches_reference_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(chunk_table, "RUNS_PER_BLOCK", 1)
    rows = make_edge_case_rows() + make_random_documents()
    encoded_df = encode_pieces(
        documents(spark, rows, "ids", "block", "number"), PIECE_MODEL_PATH, shards=5
    )
    assert_same_rows(
        collect_sorted_rows(decode_pieces(encoded_df, PIECE_MODEL_PATH)),
        round_trip(rows),
    )


def test_each_distinct_chunk_is_segmented_once(spark):
    chunk_count = spark.sparkContext.accumulator(0)

    class CountingSegmenter(WordSegmenter):
        def encode(self, chunks):
            chunk_count.add(len(chunks))
            return RaggedArray.of_lengths(
                np.zeros(len(chunks), "<u4"), [1] * len(chunks)
            )

    rows = [(n, prose(n)) for n in range(30)]
    segmenter = CountingSegmenter(
        read_file(spark, f"file://{PACKING_TOKENIZER_PATH}").decode()
    )
    chunk_table.tokenize(documents(spark, rows), segmenter).stored()
    assert chunk_count.value == len({word for _, text in rows for word in words(text)})


def test_encodes_empty_texts_and_empty_tables(spark):
    assert collect_sorted_rows(
        encode_pieces(documents(spark, [(1, None)]), PIECE_MODEL_PATH)
    ) == [(1, pack_token_ids([1, 2]))]
    assert (
        collect_sorted_rows(
            encode_pieces(documents(spark, []), PIECE_MODEL_PATH, with_decoded=True)
        )
        == []
    )
    assert (
        collect_sorted_rows(
            pack_documents(documents(spark, []), PACKING_TOKENIZER_PATH, end_id=1)
        )
        == []
    )


def test_round_trip_report_digests_match_reference(spark):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )
        for doc_id, ids, text in round_trip(
            collect_sorted_rows(load_sample_table("documents"), "doc_id", "text")
        )
    ]
    assert (
        collect_sorted_rows(
            queries.piece_round_trip(spark, get_sample_data_dir("sf0.01"))
        )
        == expected
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once_on_edge_cases(spark, name):
    rows = make_edge_case_rows() + make_random_documents()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    docs = documents(spark, rows, "start", "curve", "slice")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(name), end_id=1, sequence_length=256
    )
    assert Counter(unpack_pieces(pieces, 256)) == Counter(
        (
            doc_id,
            pack_token_ids(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            ),
        )
        for doc_id, text in rows
    )


def test_packing_clusters_similar_documents_regardless_of_partitioning(
    spark, spread_out
):
    rng = random.Random(1)
    topics = [
        "sea ship sail wave fish",
        "bread salt oven milk egg",
        "star moon sun orbit comet",
    ]
    rows = [(n, " ".join(rng.choices(topics[n % 3].split(), k=200))) for n in range(90)]
    docs = documents(spark, rows + list(enumerate(EDGE_CASE_TEXTS[:3], 90)))
    pieces, coalesced_pieces = (
        pack_documents(df, PACKING_TOKENIZER_PATH, end_id=1).toArrow()
        for df in (docs, docs.coalesce(1))
    )
    assert collect_sorted_rows(pieces) == collect_sorted_rows(coalesced_pieces)
    topic_order = [
        doc_id % 3 for doc_id, _ in unpack_pieces(pieces, 2048) if doc_id < 90
    ]
    assert sum(a != b for a, b in pairwise(topic_order)) < 10


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [
        (0, 2, 1, pack_token_ids([7])),
        (0, 0, 2, pack_token_ids([5, 6])),
        (1, 0, 2, pack_token_ids([8, 9])),
    ]
    pieces = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert collect_sorted_rows(
        assemble_sequences(pieces, pad_id=3, sequence_length=8)
    ) == [
        (0, 3, pack_token_ids([5, 6, 7, 3, 3, 3, 3, 3]), [0, 2]),
        (1, 2, pack_token_ids([8, 9]), [0]),
    ]


def test_packing_report_checksums_match_reference(spark):
    tokenizer = Tokenizer.from_file(PACKING_TOKENIZER_PATH)
    docs = load_sample_table("documents", "sf0.001")
    report = collect_sorted_rows(
        queries.packed_pieces(spark, get_sample_data_dir("sf0.001"))
    )
    pieces_by_doc = groupby(report, key=lambda piece: piece[0])
    for (_, text), (_, pieces) in zip(
        collect_sorted_rows(docs, "doc_id", "text"), pieces_by_doc, strict=True
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        next_start = 0
        for _, start, length, checksum, doc_tokens, _, _ in pieces:
            assert (start, doc_tokens) == (next_start, len(ids))
            assert checksum == zlib.crc32(
                pack_token_ids(ids[start : (next_start := start + length)])
            )
        assert next_start == len(ids)


def test_documents_are_packed_in_curve_key_order(spark, spread_out):
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = [(-n, prose(n % 150, n % 30)) for n in range(400)]
    projection = np.random.default_rng(0).standard_normal((2**packing.VECTOR_BITS, 4))

    def get_sort_key(row):
        ids = np.array(tokenizer.encode(row[1]).ids, chunk_table.ID)
        return (
            packing.compute_curve_keys(
                RaggedArray.of_lengths(ids, [len(ids)]), projection
            )[0],
            row[0],
        )

    pieces = pack_documents(
        documents(spark, rows), tokenizer_path, end_id=1, sequence_length=64
    )
    first_pieces = collect_sorted_rows(
        pieces.where("start = 0"), "sequence_id", "offset", "doc_id"
    )
    assert [piece[2] for piece in first_pieces] == [
        doc_id for doc_id, _ in sorted(rows, key=get_sort_key)
    ]
