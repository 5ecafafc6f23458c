"""Score documents with a byte-level context-tree weighting model and a word unigram baseline.

In both models, a document's log probability is a sum of per-key values learned from the whole
corpus, where a key is an n-gram or a word. The lookup tables grow with the corpus, so they stay
distributed. The most frequent keys are broadcast in a fixed-size cache, and only cache misses are
joined. This avoids both shuffling text and skew from hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from brandledger.functions.expressions import literal, named
from brandledger.llm.arrays import RaggedArray, lengths_to_offsets
from brandledger.llm.batches import map_sub_batches, release_memory, runs, sanitize_text
from brandledger.llm.context_tree import (
    compute_ngram_log_probabilities,
    extract_byte_ngrams,
)
from brandledger.llm.frequent_keys import FrequentKeys
from brandledger.llm.text import TextBatch
from brandledger.sources.workspace import materialize_to_files

SUB_BATCHES_PER_AGGREGATION = 32
# N-gram keys are non-negative, so word keys use the negative range: a 63-bit hash, or this
# end-of-text sentinel.
END_OF_TEXT = -1
# Multiples of this value sum exactly, so scores don't depend on summation order.
RESOLUTION = 2.0**-36
PARTIAL_SCORE_SCHEMA = (
    "doc_id bigint, learnt boolean, n_tokens bigint, n_bytes bigint, n_known bigint, "
    "word_sum double, gram_sum double, missed array<bigint>"
)


def score_language(
    docs: DataFrame, train_condition: Column, *, depth: int = 4, cache_keys: int = 2**20
) -> DataFrame:
    """Score every document with models trained on the rows matching `train_condition`.

    Both models use ASCII-lowercased words followed by an end-of-text token. Output columns:

    - `doc_id`: the document id.
    - `learnt`: whether the document was used for training. A null condition counts as false.
    - `score`: the log10 probability of the words' bytes, a space after each word, and the
      end-of-text token, under context-tree weighting with up to `depth` bytes of context.
    - `bits_per_byte`: `score` expressed as a code length per byte.
    - `base_score`: the log10 probability of the tokens under an add-one smoothed unigram model.
    - `n_tokens`: the number of tokens, including the end-of-text token.
    - `n_known`: the number of those tokens seen in training.
    - `train_tokens`: the total number of training tokens.

    With no training data, each byte costs eight bits. `cache_keys` limits the broadcast size
    (32 MB by default) and has no effect on the result.
    """
    is_train = coalesce(train_condition, lit(False)).alias("learnt")
    texts = docs.select(docs["doc_id"].cast("bigint"), is_train, sanitize_text())
    key_counts = materialize_to_files(_count_keys(texts, depth))
    word_counts = key_counts.where("key < 0 AND count > 0")
    train_tokens, vocab_size = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    ngram_counts = key_counts.where("key >= 0")
    ngram_scores = compute_ngram_log_probabilities(ngram_counts, depth).join(
        ngram_counts, "key"
    )
    rounded_expr = (
        f"rint(value / {literal(RESOLUTION)}) * {literal(RESOLUTION)} AS value"
    )
    key_scores = (
        word_counts.selectExpr("*", "log10(count + 1) AS value")
        .unionByName(materialize_to_files(ngram_scores))
        .selectExpr("key", "count", rounded_expr)
    )

    partial_scores = _sum_cached_scores(
        texts, FrequentKeys.of_table(key_scores, cache_keys), depth
    )
    partial_scores = materialize_to_files(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    uncached_aggs = named(
        late_known="count_if(key < 0)",
        late_words="sum(value) FILTER (WHERE key < 0)",
        late_grams="sum(value) FILTER (WHERE key >= 0)",
    )
    cache_misses = partial_scores.selectExpr("row", "explode(missed) AS key")
    uncached_scores = (
        cache_misses.join(key_scores, "key").groupBy("row").agg(*uncached_aggs)
    )
    log_normalizer = literal(math.log10(train_tokens + vocab_size + 1))
    return (
        partial_scores.drop("missed")
        .join(uncached_scores, "row", "left")
        .selectExpr(
            "doc_id",
            "learnt",
            "n_tokens",
            "n_known + zeroifnull(late_known) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"word_sum + zeroifnull(late_words) - n_tokens * {log_normalizer} AS base_score",
            "gram_sum + zeroifnull(late_grams) AS score",
            "-score * log2(10) / n_bytes AS bits_per_byte",
        )
    )


def _extract_keys(text: pa.Array, depth: int) -> tuple[RaggedArray, RaggedArray]:
    """Return the word keys and byte n-gram keys of each text."""
    texts = TextBatch(pc.ascii_lower(text))
    hashes = texts.words.values.view(np.int64) | np.int64(-(2**63))
    tokens = np.insert(hashes, texts.word_offsets[1:], END_OF_TEXT)
    word_bytes = texts.spaced_words()
    normalized = RaggedArray(
        word_bytes.values, word_bytes.offsets[texts.word_offsets]
    ).to_binary()
    return RaggedArray.of_lengths(tokens, texts.words.lengths + 1), extract_byte_ngrams(
        normalized, depth
    )


def _count_keys(texts: DataFrame, depth: int) -> DataFrame:
    """Return each `key` with its training `count`, which is 0 for n-grams not seen in training."""

    def count_sub_batch(sub_batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for keys in _extract_keys(sub_batch["text"].filter(sub_batch["learnt"]), depth):
            yield pa.table(
                pc.value_counts(pa.array(keys.values)).flatten(), ["key", "count"]
            )
        _, holdout_ngrams = _extract_keys(
            sub_batch["text"].filter(pc.invert(sub_batch["learnt"])), depth
        )
        holdout_keys = pc.unique(pa.array(holdout_ngrams.values))
        yield pa.table(
            {"key": holdout_keys, "count": np.zeros(len(holdout_keys), np.int64)}
        )

    def merge_counts(tables: tuple[pa.Table, ...]) -> pa.RecordBatch:
        batches = [
            batch for batch in pa.concat_tables(tables).to_batches() if len(batch)
        ]
        encoded_chunks = (
            pa.chunked_array([batch["key"] for batch in batches])
            .dictionary_encode()
            .chunks
        )
        totals = np.zeros(len(keys := encoded_chunks[-1].dictionary), np.int64)
        for batch, chunk in zip(batches, encoded_chunks, strict=True):
            np.add.at(totals, chunk.indices.to_numpy(), batch["count"].to_numpy())
        return pa.record_batch({"key": keys, "count": totals})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batch_counts = (
            pa.concat_tables(count_sub_batch(sub_batch)) for sub_batch in runs(batches)
        )
        yield from map(
            merge_counts, batched(sub_batch_counts, SUB_BATCHES_PER_AGGREGATION)
        )
        release_memory()

    partial_counts = texts.drop("doc_id").mapInArrow(
        count_partition, "key bigint, count bigint"
    )
    return partial_counts.groupBy("key").agg(*named(count="sum(count)"))


def _sum_cached_scores(
    texts: DataFrame, frequent_keys: FrequentKeys, depth: int
) -> DataFrame:
    """Sum the scores of each text's cached keys, and list the cache misses in `missed`."""
    cache = texts.sparkSession.sparkContext.broadcast(frequent_keys)

    def look_up(keys: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores, miss_indices = cache.value.look_up(keys.values)
        miss_rows = np.searchsorted(keys.offsets, miss_indices, "right") - 1
        return keys.sums(scores), miss_rows, keys.values[miss_indices]

    def score_batch(doc_id: pa.Array, learnt: pa.Array, text: pa.Array) -> dict:
        tokens, byte_ngrams = _extract_keys(text, depth)
        (word_sum, ngram_sum), miss_rows, missed_keys = zip(
            look_up(tokens), look_up(byte_ngrams)
        )
        n_word_misses, n_ngram_misses = (
            np.bincount(rows, minlength=len(text)) for rows in miss_rows
        )
        sorted_misses = np.concatenate(missed_keys)[
            np.argsort(np.concatenate(miss_rows), kind="stable")
        ]
        return {
            "doc_id": doc_id,
            "learnt": learnt,
            "n_tokens": tokens.lengths,
            "n_bytes": byte_ngrams.lengths,
            "n_known": tokens.lengths - n_word_misses,
            "word_sum": word_sum,
            "gram_sum": ngram_sum,
            "missed": pa.ListArray.from_arrays(
                lengths_to_offsets(n_word_misses + n_ngram_misses), sorted_misses
            ),
        }

    return map_sub_batches(texts, score_batch, PARTIAL_SCORE_SCHEMA)
