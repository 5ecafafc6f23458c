"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over corpus n-gram counts.

A byte is encoded as eight binary decisions, each with its own tree of contexts: the preceding 0, 1,
... `depth` bytes. Every node predicts the next bit with the Krichevsky-Trofimov (KT) estimator, and
mixes that estimate with its children's, weighted by their likelihood on the training data.

An n-gram packs a byte and its context into one integer, oldest byte lowest. A node key packs a
leading 1 and the bits decided so far above its context, so dropping the low byte gives its parent.

From depth 2 on, contexts ending in the same two bytes form independent subtrees. These are
hash-partitioned into shards, whose number grows with the number of n-grams. The top two levels are
shared and have at most 257 * 255 nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandledger.llm.arrays import RaggedArray
from brandledger.llm.hashing import sliding_uint64
from brandledger.llm.text import concat_bytes

# This byte never occurs in UTF-8. It terminates each text and pads the context before its start.
BOUNDARY = b"\xff"
SHARED_LEVELS = 2
MAX_DEPTH = 6
NGRAMS_PER_SHARD = 2**18
SUM_COLUMNS = ("zeros", "ones", "weighted")


@dataclass(frozen=True)
class _TreeLevel:
    """Sorted nodes at one depth, with bit counts, log weighted probability and KT mixing weight."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    share: np.ndarray


def extract_byte_ngrams(texts: pa.Array, depth: int) -> RaggedArray:
    """Return each text's n-gram keys: one per byte, plus one for the end-of-text marker."""
    content = RaggedArray.of_binary(concat_bytes(texts, BOUNDARY))
    windows = sliding_uint64(
        np.concatenate([np.zeros(depth, np.uint8), content.values])
    )
    keys = (windows[: len(content.values)] & np.uint64(256 ** (depth + 1) - 1)).view(
        np.int64
    )
    for pos in range(depth):
        keys[content.offsets[:-1][content.lengths > pos] + pos] |= (
            256 ** (depth - pos) - 1
        )
    return RaggedArray(keys, content.offsets)


def compute_ngram_log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram `key` with the log10 conditional probability of its last byte as `value`.

    `counts` has one row per `key` with its `count` in the training texts, which may be 0.
    """
    if not SHARED_LEVELS <= depth <= MAX_DEPTH:
        raise ValueError(
            f"the depth must be from {SHARED_LEVELS} to {MAX_DEPTH}: {depth}"
        )
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, counts.count() // NGRAMS_PER_SHARD)
    subtree_key = f"shiftright(key, {8 * (depth - SHARED_LEVELS)}) & 65535"
    by_shard = counts.selectExpr(
        "*", f"pmod(hash({subtree_key}), {n_shards}) AS shard"
    ).groupBy("shard")

    def summarize_subtrees(table: pa.Table) -> pa.Table:
        roots = [levels[-1] for _, _, levels in _subtrees(table, depth)]
        sums = {
            name: np.concatenate([getattr(root, name) for root in roots])
            for name in SUM_COLUMNS
        }
        return pa.table(
            {"parent": np.concatenate([root.nodes >> 8 for root in roots]), **sums}
        )

    schema_ddl = "parent bigint, " + ", ".join(f"{name} double" for name in SUM_COLUMNS)
    totals_df = (
        by_shard.applyInArrow(summarize_subtrees, schema_ddl)
        .groupBy("parent")
        .agg(*map(F.sum, SUM_COLUMNS))
    )
    shared_levels = _build_weighted_levels(
        *(column.to_numpy() for column in totals_df.toArrow().columns), SHARED_LEVELS
    )

    def predict(table: pa.Table) -> pa.Table:
        log_probs = np.zeros(len(table))
        for nodes, bits, levels in _subtrees(table, depth):
            log_probs += np.log10(
                _predict_bit_probabilities(nodes, bits, [*levels, *shared_levels])
            )
        return pa.table({"key": table["key"], "value": log_probs})

    return by_shard.applyInArrow(predict, "key bigint, value double")


def _subtrees(
    table: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_TreeLevel]]]:
    """Yield the n-grams' leaf nodes, bit values and subtree levels for each of the eight bits."""
    symbols, contexts = np.divmod(table["key"].to_numpy(), 256**depth)
    counts = table["count"].to_numpy()
    for bit_index in range(8):
        leaves = (symbols + 256) >> (8 - bit_index) << 8 * depth | contexts
        bits = symbols >> (7 - bit_index) & 1
        levels = _build_weighted_levels(
            leaves, counts * (1 - bits), counts * bits, None, depth + 1 - SHARED_LEVELS
        )
        yield leaves, bits, levels


def _build_weighted_levels(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_probs: np.ndarray | None,
    height: int,
) -> list[_TreeLevel]:
    """Build `height` levels bottom-up, aggregating by `nodes` and then by their ancestors."""
    levels = []
    for _ in range(height):
        nodes, index = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(index, zeros)
        ones = np.bincount(index, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if log_probs is None:
            log_probs = log_kt
            kt_weights = np.ones(len(nodes))
        else:
            log_sum = np.logaddexp(log_kt, np.bincount(index, log_probs))
            log_probs = log_sum - math.log(2)
            kt_weights = np.exp(log_kt - log_sum)
        levels.append(_TreeLevel(nodes, zeros, ones, log_probs, kt_weights))
        nodes = nodes >> 8
    return levels


def _predict_bit_probabilities(
    nodes: np.ndarray, bits: np.ndarray, levels: list[_TreeLevel]
) -> np.ndarray:
    probabilities = np.zeros(len(nodes))
    for level in levels:
        indices = np.searchsorted(level.nodes, nodes)
        zeros = level.zeros[indices]
        ones = level.ones[indices]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        probabilities += level.share[indices] * (estimate - probabilities)
        nodes = nodes >> 8
    return probabilities


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    results = np.array([math.lgamma(value) for value in encoded.dictionary.to_numpy()])
    return results[encoded.indices.to_numpy()]
