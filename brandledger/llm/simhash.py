"""Near-duplicate text detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Standard locality-sensitive hashing can miss close pairs. Covering LSH has no false negatives: any
set of bits up to the Hamming radius is excluded by at least one mask, so every pair within the
radius shares a bucket. Only distinct fingerprints are searched, and each bucket emits a spanning
forest of its matches rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from brandledger.functions.expressions import named
from brandledger.llm.arrays import repeat_row_indices
from brandledger.llm.batches import with_computed_columns, temp_column_name
from brandledger.llm.groups import with_group_minimum
from brandledger.llm.text import TextBatch
from brandledger.operators.graphs import union_find
from brandledger.sources.workspace import materialize_to_files

SHINGLE_SEED = 42
ALL_BITS = -1
MAX_RADIUS = 5
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def group_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    skew_threshold: int = 256,
) -> DataFrame:
    """Group near duplicates, returning each row's `doc_id`, bigint `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, and each connected component
    is labeled with its minimum id. Texts without words have fingerprint 0, so they form one group.
    Rows with null ids are included, but `component_id` is null only if all ids in the group are.
    Buckets with more than `skew_threshold` fingerprints are split by a second round of masks,
    without losing any matches.
    """
    fingerprints = _with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    edges = find_fingerprint_edges(fingerprints, max_distance, skew_threshold)
    groups = with_group_minimum(fingerprints, edges, component_id="doc_id")
    return groups.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    skew_threshold: int = 256,
) -> DataFrame:
    """Keep exactly one row per `group_by_simhash` group: the one with the smallest id, nulls last.

    Ties are broken by content hash, and identical rows are deduplicated.
    """
    identity = expr(
        "struct(doc_id IS NULL, doc_id, xxhash64(CAST(struct(*) AS string)))"
    )
    fingerprints = _with_fingerprints(
        docs.select(identity.alias("identity"), "text"), shingle_words
    )
    edges = find_fingerprint_edges(fingerprints, max_distance, skew_threshold)
    groups = with_group_minimum(fingerprints, edges, first="identity")
    join_key = temp_column_name()
    # Join back only the keys to drop or deduplicate. Materializing them gives Spark accurate size
    # statistics, and as long as they can be broadcast, only exact duplicates have their text shuffled.
    duplicate_keys = materialize_to_files(
        groups.groupBy(col("identity").cast("string").alias(join_key))
        .agg(*named(stays="any(identity = first)", copies="count(*)"))
        .where("NOT stays OR copies > 1")
    )
    keyed_docs = docs.withColumn(join_key, identity.cast("string"))
    deduplicated = keyed_docs.join(
        duplicate_keys.where("stays"), join_key, "left_semi"
    ).dropDuplicates([join_key])
    return (
        keyed_docs.join(duplicate_keys, join_key, "left_anti")
        .union(deduplicated)
        .drop(join_key)
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are space-joined, ASCII-lowercased word n-grams. Repeated shingles count every time,
    and a text with fewer than `shingle_words` words is treated as a single shingle.
    """
    batch = TextBatch(pc.ascii_lower(texts))
    words = batch.spaced_words()
    word_counts = np.diff(batch.word_offsets)
    shingles = repeat_row_indices(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    starts = batch.word_offsets[shingles.values] + shingles.positions
    ends = starts + np.minimum(word_counts, shingle_words)[shingles.values]
    spans = map(
        slice, words.offsets[starts].tolist(), (words.offsets[ends] - 1).tolist()
    )
    shingle_bytes = map(words.values.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingle_bytes, repeat(SHINGLE_SEED)), "<u8"
    )
    # Counting byte values first takes eight passes instead of one per bit.
    bin_offsets = shingles.values * 256
    num_bins = len(texts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=num_bins).reshape(-1, 256)
        @ _BITS_OF_BYTE.astype(float)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingles.lengths[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def build_covering_masks(radius: int, bits: int = ALL_BITS) -> list[int]:
    """Build signed 64-bit masks within `bits` such that some mask excludes any given `radius` bits.

    Each bit is assigned a non-zero binary vector of length `radius + 1`. Each such vector defines
    a mask of the bits whose dot product with it is odd. For any `radius` vectors, there is a
    non-zero vector orthogonal to all of them.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the distance must be from 0 to {MAX_RADIUS}: {radius}")
    vectors = range(1, 2 ** (radius + 1))
    bit_positions = [position for position in range(64) if bits >> position & 1]
    masks = [
        sum(
            1 << p
            for n, p in enumerate(bit_positions)
            if (vectors[n % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int, skew_threshold: int
) -> DataFrame:
    """Return `(node, neighbour)` edges that connect the near-duplicate fingerprints in `node`.

    The edges give the same connected components as the full set of pairs within `radius`.

    At radius 2, fingerprints in a sub-bucket can differ in only 12 bits, so even a very large
    cluster of near duplicates puts at most 4,096 fingerprints in each sub-bucket.
    """
    masks = build_covering_masks(radius)
    refined_masks = [
        [mask | extra_bits for extra_bits in build_covering_masks(radius, ~mask)]
        for mask in masks
    ]
    bucket_expr = "xxhash64(mask, node & mask) AS bucket"
    bucketed = (
        fingerprints.select("node")
        .distinct()
        .selectExpr(
            "node", f"posexplode({_bigint_array_literal(masks)}) AS (table, mask)"
        )
        .selectExpr("*", bucket_expr)
    )
    # Materialize the skewed buckets so Spark picks the join strategy from accurate size statistics.
    skewed_buckets = materialize_to_files(
        bucketed.groupBy("bucket").count().where(f"count > {skew_threshold}")
    )
    final_masks = f"if(count IS NULL, array(mask), array({', '.join(map(_bigint_array_literal, refined_masks))})[table])"

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_rows = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [pending_rows, [column.to_numpy() for column in batch.columns]]
            )
            last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
            pending_rows = rows[:, last_bucket_start:]
            yield _build_spanning_forest(*rows[:, :last_bucket_start], radius)
        yield _build_spanning_forest(*pending_rows, radius)

    return (
        bucketed.join(skewed_buckets, "bucket", "left")
        .selectExpr("node", f"explode({final_masks}) AS mask")
        .selectExpr(bucket_expr, "node")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(generate_edges, "node bigint, neighbour bigint")
    )


def _with_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    def compute(text: pa.Array) -> dict:
        return {"node": compute_fingerprints(text, shingle_words)}

    return materialize_to_files(
        with_computed_columns(df, compute, "node bigint").drop("text")
    )


def _build_spanning_forest(
    buckets: np.ndarray, nodes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Build a spanning forest of matches by comparing rows at increasing lags within each bucket."""
    indices = np.arange(len(nodes))
    padded_bucket_ids = np.append(np.cumsum(np.diff(buckets, prepend=0) != 0), -1)
    roots, active, lag = indices, indices, 1
    while (
        active := active[padded_bucket_ids[active + lag] == padded_bucket_ids[active]]
    ).size:
        hamming_distances = np.bitwise_count(
            (nodes[active] ^ nodes[active + lag]).view(np.uint64)
        )
        if (matches := active[hamming_distances <= radius]).size:
            roots = union_find(roots, np.stack([matches, matches + lag]))
        lag += 1
    has_parent = roots != indices
    return pa.record_batch(
        {"node": nodes[has_parent], "neighbour": nodes[roots[has_parent]]}
    )


def _bigint_array_literal(values: list[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"
