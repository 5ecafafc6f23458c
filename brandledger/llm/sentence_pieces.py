"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct normalised words.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, so a trainer can
memory-map them directly: `numpy.frombuffer(ids, "<u4")`.
"""

from __future__ import annotations

from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor

from brandledger.llm.arrays import RaggedArray
from brandledger.llm.batches import with_computed_columns, to_python_strings
from brandledger.llm.chunk_table import ID, tokenize
from brandledger.llm.text import BLANK, concat_bytes
from brandledger.llm.vocabularies import read_file

WHITESPACE_MARKER = "▁"
# Appending this protobuf message to a model overrides three normaliser fields, disabling the
# character map, the dummy prefix and whitespace removal.
NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")


class SentencePieceSegmenter:
    """Splits normalised text before each run of whitespace markers, a boundary no piece can cross.

    If the vocabulary does contain a piece that spans words, each text is kept as a single chunk.
    """

    def __init__(self, model: bytes) -> None:
        self.model = model
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        self.by_word = WHITESPACE_MARKER in pieces and all(
            WHITESPACE_MARKER not in p.lstrip(WHITESPACE_MARKER) for p in pieces
        )
        self.begin, self.end = (
            np.array([n] if n >= 0 else [], ID).tobytes()
            for n in (processor.bos_id(), processor.eos_id())
        )

    @cached_property
    def _whole(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _literal(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model + NO_NORMALISATION)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into normalised words, replacing the three-byte marker with a space."""
        normalised = [
            self._whole.normalize(text).replace(WHITESPACE_MARKER, " ")
            for text in to_python_strings(texts)
        ]
        content = RaggedArray.of_binary(pa.array(normalised, pa.string()))
        is_boundary = np.zeros(len(content.values) + 1, bool)
        if self.by_word:
            is_space = content.values == BLANK
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[content.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = RaggedArray(content.values, boundaries).to_binary().cast(pa.binary())
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, content.offsets), chunks
        )

    def encode(self, chunks: list[bytes]) -> RaggedArray:
        """Encode already normalised chunks as token ids."""
        ids = self._literal.encode([chunk.decode() for chunk in chunks], num_threads=1)
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), ID), list(map(len, ids))
        )

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each token id sequence to text."""
        rows = RaggedArray.of_binary(ids, ID)
        return [
            self._whole.decode(rows.values[a:b].tolist())
            for a, b in pairwise(rows.offsets)
        ]


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    *,
    with_decoded: bool = False,
    shards: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching SentencePiece's output with BOS and EOS.

    Empty text encodes to just BOS and EOS. `with_decoded` adds the `decoded` text without sending
    the ids through Spark again. The table of distinct words has at least `shards` shards.
    """
    segmenter = SentencePieceSegmenter(read_file(docs.sparkSession, model_file))

    def build_output(rows: pa.RecordBatch, ids: pa.Array) -> dict:
        ids = concat_bytes(segmenter.begin, ids, segmenter.end)
        decoded = {"decoded": segmenter.decode(ids)} if with_decoded else {}
        return {"doc_id": rows["doc_id"], "ids": ids, **decoded}

    schema = "doc_id bigint, ids binary" + (", decoded string" if with_decoded else "")
    return tokenize(docs, segmenter, shards).map(build_output, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column. Null or empty ids give an empty string."""
    segmenter = SentencePieceSegmenter(read_file(encoded.sparkSession, model_file))

    def decode_batch(text: pa.Array) -> dict:
        return {"decoded": segmenter.decode(text)}

    return with_computed_columns(
        encoded, decode_batch, "decoded string", text=expr("coalesce(ids, X'')")
    )
