"""Pack documents into training sequences along a space-filling curve.

Each document's hashed bag of tokens is projected to a low-dimensional space where similar documents
are close. Documents are sorted by Hilbert key, and the resulting token stream is split into
sequences. Only keys and lengths are sorted; each document is then split where it is stored.
"""

from __future__ import annotations

from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from brandledger.functions.expressions import named
from brandledger.llm.arrays import RaggedArray, repeat_row_indices
from brandledger.llm.chunk_table import ID, tokenize
from brandledger.llm.fitting import sigmoid
from brandledger.llm.hashing import hash128
from brandledger.llm.hilbert import compute_hilbert_keys
from brandledger.llm.text import concat_bytes
from brandledger.llm.vocabularies import read_file
from brandledger.operators.grouping import with_running_totals
from brandledger.sources.workspace import materialize_to_files

VECTOR_BITS = 9
DOC_STATS_SCHEMA = "block bigint, number int, doc_id bigint, doc_tokens bigint, curve bigint, digest bigint"
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
# A tokenizer ignores whitespace if it encodes this text the same in full and word by word.
_WHITESPACE_PROBE_TEXT = " It's  a probe:\tof 12 words,\n\nor so.\r\n"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class WordSegmenter:
    """Splits texts into words if the tokenizer ignores whitespace; otherwise leaves them intact."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        tokenizer = _load_tokenizer(definition)
        text_ids, *ids_per_word = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split())
        )
        self.by_word = text_ids == list(chain.from_iterable(ids_per_word))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self.definition)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's words if `by_word` is set, or else the full text as one chunk."""
        unsplit = pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        chunks = pc.ascii_split_whitespace(texts) if self.by_word else unsplit
        return chunks.cast(pa.list_(pa.binary()))

    def encode(self, chunks: list[bytes]) -> RaggedArray:
        """Return each chunk's token ids, encoding the chunks independently in a single call."""
        words = [chunk.decode() for chunk in chunks]
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return RaggedArray.of_lengths(np.array(encoded.ids, ID), lengths)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each and split them into pieces at sequence boundaries.

    Each piece has a `doc_id`, its `start` and `length` within that document's `doc_tokens`, its `ids`
    as little-endian uint32, a `sequence_id` and its `offset` in that sequence. Sequences are
    numbered from 0 and all but the last are full. An empty text yields only `end_id`. Hilbert key
    ties are broken by id and content, so the result doesn't depend on the input partitioning.
    """
    segmenter = WordSegmenter(read_file(docs.sparkSession, tokenizer_path).decode())
    projection = np.random.default_rng(seed).standard_normal(
        (2**VECTOR_BITS, dimensions)
    )
    eos_bytes = np.array([end_id], ID).tobytes()

    def compute_doc_stats(batch: pa.RecordBatch, ids: pa.Array) -> dict:
        tokens = RaggedArray.of_binary(ids, ID)
        return {
            **dict(zip(batch.column_names, batch.columns)),
            "doc_tokens": tokens.lengths + 1,
            "curve": compute_curve_keys(tokens, projection),
            "digest": hash128(ids)[:, 0].view(np.int64),
        }

    def split_docs(batch: pa.RecordBatch, ids: pa.Array) -> dict:
        tokens = RaggedArray.of_binary(concat_bytes(ids, eos_bytes), ID)
        stops = batch["tokens_so_far"].to_numpy()
        starts = stops - tokens.lengths
        pieces = repeat_row_indices(
            (stops - 1) // sequence_length - starts // sequence_length + 1
        )
        doc_idx = pieces.values
        sequence_ids = starts[doc_idx] // sequence_length + pieces.positions
        piece_starts = np.maximum(starts[doc_idx], sequence_ids * sequence_length)
        lengths = (
            np.minimum(stops[doc_idx], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_starts - starts[doc_idx],
            "length": lengths,
            "ids": RaggedArray.of_lengths(tokens.values, lengths).to_binary(),
            "doc_tokens": tokens.lengths[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
        }

    corpus = tokenize(docs, segmenter).stored()
    order = [col(name) for name in ("curve", "doc_id", "digest", "block", "number")]
    doc_stats = materialize_to_files(corpus.map(compute_doc_stats, DOC_STATS_SCHEMA))
    return corpus.map(
        split_docs,
        PIECE_SCHEMA,
        with_running_totals(doc_stats, [], order, tokens="doc_tokens"),
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, `ids` and piece `boundaries`.

    A short sequence is padded to `sequence_length`, unless its own length is a power of two.
    """
    padding = np.array([pad_id], ID).tobytes().hex()
    padded = f"rpad(ids, {ID.itemsize * sequence_length}, X'{padding}')"
    aggregations = named(
        n_tokens="sum(length)",
        ids="listagg(ids) WITHIN GROUP (ORDER BY `offset`)",
        boundaries="sort_array(collect_list(`offset`))",
    )
    sequences = pieces.groupBy("sequence_id").agg(*aggregations)
    return sequences.withColumn(
        "ids", expr(f"if(bit_count(n_tokens) = 1, ids, {padded})")
    )


def compute_curve_keys(tokens: RaggedArray, projection: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from the square roots of its hashed token frequencies."""
    n_buckets, dimensions = projection.shape
    cells = tokens.owners * n_buckets + (
        (tokens.values * _HASH_MULTIPLIER) >> (32 - VECTOR_BITS)
    )
    counts = np.bincount(cells, minlength=len(tokens) * n_buckets).reshape(
        -1, n_buckets
    )
    # The rows have unit norm, so their projections are approximately standard normal.
    points = np.sqrt(counts / np.maximum(tokens.lengths, 1)[:, None]) @ projection
    bits = min(63 // dimensions, 16)
    return compute_hilbert_keys(
        (sigmoid(1.7 * points) * (2**bits - 1)).astype(np.int64), bits
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
