"""Tokenize a corpus by encoding each distinct chunk once.

When no token can cross a word boundary, a text's token ids are the concatenation of its chunks'
ids, and a corpus has far fewer distinct chunks than occurrences. A join with one row per occurrence
would shuffle several times the corpus size and skew on keys like "the", so it runs on blocks:

1. Each block of documents is dictionary-encoded: texts become indices into its distinct chunks.
2. The dictionaries are hash-partitioned into as many shards as the distinct chunks need, with one
   lookup request per block and shard. A shard encodes and caches each new chunk, and responds to
   each request with token ids in the same order.
3. The responses are grouped by block and restored to dictionary order to map indices to token ids.

A frequent chunk is therefore shuffled once per block, compressed, and the texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched, islice, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame

from brandledger.llm.arrays import RaggedArray, lengths_to_offsets
from brandledger.llm.batches import (
    SUB_BATCH_BYTES,
    arrow_schema,
    to_record_batch,
    release_memory,
    runs,
    to_python_strings,
    sanitize_text,
)
from brandledger.llm.hashing import hash_spans, mix
from brandledger.operators.grouping import union_by_name
from brandledger.sources.workspace import materialize_bucketed, materialize_to_files

# Larger blocks repeat fewer chunks, but a task holds a whole block's texts or ids in memory.
RUNS_PER_BLOCK = 21
ROUND_BYTES = 4 * SUB_BATCH_BYTES
# Memory budget for a shard's lookup table, enough for a million words or more.
TABLE_BYTES = 64 * 2**20
# This many samples per table estimate the distinct chunks' total size to within a few percent.
SAMPLES_PER_TABLE = 256
ID = np.dtype("<u4")
# Part types. SLOTS holds dictionary indices, ROUTES shard assignments, and PARCEL a lookup request
# or response. `number` is a document or sub-batch index within its block, a size, or a shard id.
DOCUMENT, SLOTS, CHUNKS, SAMPLE, ROUTES, PARCEL = range(6)
PART_SCHEMA = "block bigint, kind int, number int, data binary"


class Segmenter(Protocol):
    """A tokenizer with separate pre-tokenization and chunk encoding steps."""

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks, returned as binary values."""

    def encode(self, chunks: list[bytes]) -> RaggedArray:
        """Return the token ids for each chunk."""


class ChunkTable:
    """Per-shard cache of distinct `chunks` and their token `ids`."""

    def __init__(self, segmenter: Segmenter) -> None:
        self._segmenter = segmenter
        self.chunks = self.ids = pa.array([], pa.large_binary())

    def look_up(self, requests: Sequence[pa.Array]) -> Iterator[pa.Array]:
        """Return the token ids for each request's chunks in order, encoding any cache misses."""
        # Indices follow first appearance, so cached chunks keep theirs and new ones are appended.
        encoded = pa.concat_arrays([self.chunks, *requests]).dictionary_encode()
        n_cached = len(self.chunks)
        chunks = encoded.dictionary
        misses = (
            to_python_strings(chunks[n : n + 4096])
            for n in range(n_cached, len(chunks), 4096)
        )
        ids = pa.concat_arrays(
            [self.ids, *(self._segmenter.encode(x).to_binary() for x in misses)]
        )
        self.chunks, self.ids = chunks, ids
        offsets = n_cached + lengths_to_offsets([len(request) for request in requests])
        return (
            ids.take(encoded.indices[start:stop]) for start, stop in pairwise(offsets)
        )


@dataclass(frozen=True)
class TokenizedCorpus:
    """A dictionary-encoded corpus. `documents` has columns `block`, `number` and `doc_id`."""

    documents: DataFrame
    blocks: DataFrame
    answers: DataFrame

    def stored(self) -> TokenizedCorpus:
        """Return a copy with the token ids materialized, so repeated reads don't recompute them."""
        return replace(self, answers=materialize_to_files(self.answers))

    def map(
        self,
        function: Callable[[pa.RecordBatch, pa.Array], Mapping],
        schema_ddl: str,
        documents: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `function` to each sub-batch of documents and their token ids.

        A document's ids are one binary value of little-endian unsigned 32-bit integers. To give the
        function extra columns, pass all of this corpus's `documents` with those columns added.
        """
        schema = arrow_schema(schema_ddl)

        def map_block(texts: pa.Table, parts: pa.Table) -> pa.Table:
            texts = texts.sort_by("number")
            parts = parts.sort_by("number")
            results = []
            rows = (
                parts.filter(parts["kind"].is_null()).combine_chunks().to_batches()[0]
            )
            for ids in _iter_token_id_batches(texts, parts):
                results.append(
                    to_record_batch(function(rows.slice(0, len(ids)), ids), schema)
                )
                rows = rows.slice(len(ids))
            release_memory()
            return pa.Table.from_batches(results)

        parts_df = union_by_name(
            self.answers, self.documents if documents is None else documents
        )
        by_block = self.blocks.groupBy("block").cogroup(parts_df.groupBy("block"))
        return by_block.applyInArrow(map_block, schema_ddl)


def tokenize(
    docs: DataFrame,
    segmenter: Segmenter,
    shards: int | None = None,
    table_bytes: int = TABLE_BYTES,
) -> TokenizedCorpus:
    """Tokenize all texts, using enough shards for each lookup table to fit in `table_bytes`.

    `shards` is the minimum shard count, and defaults to the session's number of shuffle partitions.
    """
    sample_step = max(table_bytes // SAMPLES_PER_TABLE, 1)
    schema_ddl = f"{PART_SCHEMA}, doc_id bigint, hash bigint"
    schema = arrow_schema(schema_ddl)
    lookup_schema = arrow_schema(PART_SCHEMA)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_batches = (
            (_copy_array(batch["doc_id"]), segmenter.split(batch["text"]))
            for batch in runs(batches)
        )
        first_block = TaskContext.get().partitionId() << 24
        for block, block_batches in enumerate(
            batched(split_batches, RUNS_PER_BLOCK), first_block
        ):
            for kind, parts in _build_block_parts(*zip(*block_batches), sample_step):
                keys = np.full((len(parts["number"]), 2), (block, kind)).T
                yield to_record_batch(
                    {"block": keys[0], "kind": keys[1], **parts}, schema
                )
            del block_batches
            release_memory()

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "data"):
            for block, data in zip(
                batch["block"].to_pylist(), to_python_strings(batch["data"])
            ):
                yield to_record_batch(
                    _partition_chunks(block, _decompress_rows(data, np.uint8), shards),
                    lookup_schema,
                )

    def encode_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() == ROUTES:
            yield from batches
        table = ChunkTable(segmenter)
        pending = runs(batches, "data", ROUND_BYTES)
        # Each round rehashes the cached chunks, so rounds grow with the cache to keep work linear.
        while round_batches := list(
            islice(pending, 1 + table.chunks.nbytes // (4 * ROUND_BYTES))
        ):
            batch = pa.concat_batches(round_batches)
            requests = [
                _decompress_rows(data, np.uint8).to_binary()
                for data in to_python_strings(batch["data"])
            ]
            data = [
                _compress_rows(RaggedArray.of_binary(ids, ID))
                for ids in table.look_up(requests)
            ]
            columns = dict(zip(batch.column_names, batch.columns))
            yield to_record_batch(columns | {"data": data}, lookup_schema)

    texts_df = docs.select(docs["doc_id"].cast("bigint"), sanitize_text())
    parts_df = materialize_bucketed(
        texts_df.mapInArrow(build_blocks, schema_ddl), "block"
    )
    sample_df = parts_df.where(f"kind = {SAMPLE}").select("hash", "number").distinct()
    (required_shards,) = sample_df.selectExpr(
        f"zeroifnull(ceil(sum(number) / {table_bytes}))"
    ).first()
    shards = max(
        required_shards,
        shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    requests_df = (
        parts_df.where(f"kind = {CHUNKS}")
        .select("block", "data")
        .mapInArrow(build_requests, PART_SCHEMA)
    )
    return TokenizedCorpus(
        documents=parts_df.where(f"kind = {DOCUMENT}").select(
            "block", "number", "doc_id"
        ),
        blocks=parts_df.where(f"kind = {SLOTS}").drop("doc_id", "hash"),
        answers=requests_df.groupBy("kind", "number").applyInArrow(
            encode_shard, PART_SCHEMA
        ),
    )


def _build_block_parts(
    doc_ids: Sequence[pa.Array], chunk_batches: Sequence[pa.ListArray], sample_step: int
) -> Iterator[tuple[int, dict]]:
    doc_id = pa.concat_arrays(doc_ids)
    yield DOCUMENT, {"number": np.arange(len(doc_id)), "doc_id": doc_id}

    encoded = pa.chunked_array(
        [batch.flatten() for batch in chunk_batches]
    ).dictionary_encode()
    chunks = (
        encoded.chunks[-1].dictionary
        if len(encoded)
        else pa.array([], pa.large_binary())
    )
    indices = pa.chunked_array([part.indices for part in encoded.chunks], pa.int32())
    compressed = []
    for batch in chunk_batches:
        lengths = pc.list_value_length(batch).to_numpy()
        compressed.append(
            _compress_rows(
                RaggedArray.of_lengths(indices[: lengths.sum()].to_numpy(), lengths)
            )
        )
        indices = indices[lengths.sum() :]
    yield SLOTS, {"number": np.arange(len(compressed)), "data": compressed}

    dictionary = RaggedArray.of_binary(chunks)
    yield CHUNKS, {"number": [0], "data": [_compress_rows(dictionary)]}

    # A table entry holds the chunk's bytes, at most one id per byte, and two offsets. Sampling uses
    # only hash and size, so all blocks agree. Each sample represents at least `sample_step` bytes.
    hashes = _hash_chunks(dictionary)
    sizes = (1 + ID.itemsize) * dictionary.lengths + 16
    is_sampled = (mix(hashes) % np.uint64(sample_step)).view(np.int64) < sizes
    sample_weights = sizes[is_sampled].clip(sample_step, np.iinfo(np.int32).max)
    yield SAMPLE, {"number": sample_weights, "hash": hashes[is_sampled].view(np.int64)}


def _partition_chunks(block: int, chunks: RaggedArray, shards: int) -> dict:
    """Hash-partition a block's chunks into requests, plus a ROUTES row to restore their order."""
    shard_ids = (_hash_chunks(chunks) % np.uint64(shards)).astype(np.int32)
    used_shards, counts = np.unique(shard_ids, return_counts=True)
    sorted_chunks = chunks.to_binary().take(np.argsort(shard_ids, kind="stable"))
    requests = [
        _compress_rows(RaggedArray.of_binary(sorted_chunks[a:b]))
        for a, b in pairwise(lengths_to_offsets(counts))
    ]
    return {
        "block": [block] * (len(used_shards) + 1),
        "kind": [PARCEL] * len(used_shards) + [ROUTES],
        "number": [*used_shards, (block >> 24) % shards],
        "data": [
            *requests,
            _compress_rows(RaggedArray.of_lengths(shard_ids, [len(shard_ids)])),
        ],
    }


def _hash_chunks(chunks: RaggedArray) -> np.ndarray:
    hashes = np.empty(len(chunks), np.uint64)
    batch_size = 2**16
    for start in range(0, len(chunks), batch_size):
        offsets = chunks.offsets[start : start + batch_size + 1]
        data = chunks.values[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        hashes[start : start + batch_size] = hash_spans(data, offsets[:-1], offsets[1:])
    return hashes


def _iter_token_id_batches(
    texts: pa.Table, block_parts: pa.Table
) -> Iterator[pa.Array]:
    def decompress_parts(
        parts: pa.Table, kind: int, dtype: DTypeLike
    ) -> Iterator[RaggedArray]:
        payloads = parts["data"].filter(pc.equal(parts["kind"], kind))
        return (_decompress_rows(data.as_py(), dtype) for data in payloads)

    responses = [
        response.to_binary() for response in decompress_parts(block_parts, PARCEL, ID)
    ]
    shard_order = np.argsort(
        next(decompress_parts(block_parts, ROUTES, np.int32)).values, kind="stable"
    )
    inverse_order = np.empty_like(shard_order)
    inverse_order[shard_order] = np.arange(len(shard_order))
    ids = (
        pa.chunked_array(responses, pa.large_binary())
        .combine_chunks()
        .take(inverse_order)
    )
    for indices in decompress_parts(texts, SLOTS, np.int32):
        ids_by_chunk = RaggedArray.of_binary(ids.take(indices.values), ID)
        yield RaggedArray(
            ids_by_chunk.values, ids_by_chunk.offsets[indices.offsets]
        ).to_binary()


def _copy_array(array: pa.Array) -> pa.Array:
    """Copy an array, since a slice would keep its whole batch in memory, including the texts."""
    return array.take(np.arange(len(array)))


def _compress_rows(rows: RaggedArray) -> bytes:
    """Compress each byte plane separately, since high bytes compress far better than low bytes."""
    planes = [
        np.array([len(rows)], ID),
        *_to_byte_planes(rows.lengths.astype(ID)),
        *_to_byte_planes(rows.values),
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(plane.nbytes for plane in planes)
    )
    flush_modes = [zstandard.COMPRESSOBJ_FLUSH_BLOCK] * (len(planes) - 1)
    flush_modes.append(zstandard.COMPRESSOBJ_FLUSH_FINISH)
    return b"".join(
        stream.compress(p.tobytes()) + stream.flush(mode)
        for p, mode in zip(planes, flush_modes)
    )


def _decompress_rows(compressed: bytes, dtype: DTypeLike) -> RaggedArray:
    data = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    n_rows, data = np.split(data, [ID.itemsize])
    lengths, values = np.split(data, [int(n_rows.view(ID)[0]) * ID.itemsize])
    return RaggedArray.of_lengths(
        _from_byte_planes(values, dtype), _from_byte_planes(lengths, ID)
    )


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T


def _from_byte_planes(data: np.ndarray, dtype: DTypeLike) -> np.ndarray:
    return (
        np.stack(np.split(data, np.dtype(dtype).itemsize), axis=1).ravel().view(dtype)
    )
