"""Quality filtering with count-based heuristics and a calibrated classifier on hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brandledger.llm.arrays import RaggedArray
from brandledger.llm.batches import with_computed_columns, runs
from brandledger.llm.fitting import (
    SparseRows,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from brandledger.llm.text import TextBatch, build_byte_mask, hash_word_ngrams

BUCKET_BITS = 18
N_BUCKETS = 2**BUCKET_BITS
WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
# Features are small relative frequencies, so regularisation must be weak to allow large weights.
L2_PENALTY = 0.003
CALIBRATION_FRACTION = 0.25
REPEAT_WINDOW = 3
MIN_WORDS = 50
IS_SYMBOL = build_byte_mask(b"#*$%&|<>")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualityModel:
    """One weight per hash bucket, then the intercept; `slope` and `shift` calibrate the margin."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, texts: TextBatch) -> np.ndarray:
        """Return the uncalibrated log-odds that each text is high quality."""
        logits = np.full(len(texts.bytes), self.weights[-1])
        for ngrams in _iter_ngram_buckets(texts):
            logits += ngrams.sums(self.weights.take(ngrams.values)) / np.maximum(
                ngrams.lengths, 1
            )
        return logits

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the calibrated probability that each text is high quality."""
        return sigmoid(self.slope * self.margins(texts) + self.shift)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4000,
    max_bytes: int = 12 * 2**20,
) -> QualityModel:
    """Fit a logistic regression to `labels` (`doc_id` and `label`, where 1 means high quality).

    Trains on a sample of at most `max_examples` labelled documents and `max_bytes` of text. A
    quarter of the sample is held out to calibrate the probabilities with Platt scaling. With no
    labels, the model predicts 0.5 for every text.
    """
    sample = sample_labelled_documents(docs, labels, max_examples, max_bytes)
    model = QualityModel(np.zeros(N_BUCKETS + 1))
    n_calibration = int(CALIBRATION_FRACTION * len(sample))
    training = sample.slice(n_calibration)
    calibration = sample.slice(0, n_calibration)
    if len(training):
        targets = training["label"].to_numpy()
        model = QualityModel(
            fit_logistic(
                _build_feature_matrix(training), targets, model.weights, L2_PENALTY
            )
        )
    return (
        _calibrate_model(model, calibration)
        if len(calibration["label"].unique()) == 2
        else model
    )


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the count columns, `base_failed`, the model's `probability` and the `kept` flag.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols` (characters in
    `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words`
    (words in trigrams that occur more than once in the text). A text fails the base rules if it has
    too few words, as empty text does, or too many repeated words. It is kept if it passes the rules
    and reaches `min_probability`. No shuffle is required.
    """

    def evaluate_batch(text: pa.Array) -> dict:
        texts = TextBatch(text)
        n_words = texts.words.lengths
        probability = model.probabilities(texts)
        n_repeat_words = texts.words.sums(texts.in_repeated_window(REPEAT_WINDOW))
        failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        return {
            "n_words": n_words,
            "word_chars": texts.bytes.sums(
                _is_utf8_start_byte(texts.data) & ~texts.is_space
            ),
            "n_symbols": texts.bytes.sums(IS_SYMBOL.take(texts.data)),
            "n_dup_lines": texts.lines.sums(texts.repeats_earlier_line()),
            "n_repeat_words": n_repeat_words,
            "base_failed": failed,
            "probability": probability,
            "kept": ~failed & (probability >= min_probability),
        }

    count_fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return with_computed_columns(
        docs,
        evaluate_batch,
        f"{count_fields}, base_failed boolean, probability double, kept boolean",
    )


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _iter_ngram_buckets(texts: TextBatch) -> Iterator[RaggedArray]:
    """Yield the per-text hash buckets for each word and character n-gram size."""
    # Replace a word that repeats the previous one with a sentinel hash, so consecutive repeats
    # share features regardless of the word.
    hashes = texts.words.values
    is_repeat = (hashes == np.roll(hashes, 1)) & (texts.words.positions > 0)
    words = RaggedArray(np.where(is_repeat, np.uint64(0), hashes), texts.word_offsets)
    for width in WORD_NGRAMS:
        ngrams = hash_word_ngrams(words, width)
        yield RaggedArray(
            (ngrams.values >> (64 - BUCKET_BITS)).view(np.int64), ngrams.offsets
        )

    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    characters = RaggedArray.of_lengths(
        code_points, texts.bytes.sums(_is_utf8_start_byte(texts.data))
    )
    state = code_points * _HASH_MULTIPLIER
    for width in range(2, max(CHARACTER_NGRAMS) + 1):
        prev_state = np.roll(state, 1)
        prev_state[characters.offsets[:-1]] = 0
        state = ((prev_state ^ (prev_state >> 15)) + code_points) * _HASH_MULTIPLIER
        if width in CHARACTER_NGRAMS:
            yield RaggedArray(state >> (32 - BUCKET_BITS), characters.offsets)


def _build_feature_matrix(sample: pa.Table) -> SparseRows:
    """Build the sparse feature matrix that `QualityModel.margins` uses implicitly."""
    columns, values, lengths = [], [], []
    for batch in runs(sample.to_batches()):
        intercepts = RaggedArray(
            np.full(len(batch), N_BUCKETS), np.arange(len(batch) + 1)
        )
        keys, frequencies = [], []
        for ngrams in (*_iter_ngram_buckets(TextBatch(batch["text"])), intercepts):
            unique_keys, counts = np.unique(
                ngrams.owners << 32 | ngrams.values, return_counts=True
            )
            keys.append(unique_keys)
            frequencies.append(counts / ngrams.lengths[unique_keys >> 32])
        order = np.argsort(keys := np.concatenate(keys), kind="stable")
        columns.append(keys[order].astype(np.int32))
        values.append(np.concatenate(frequencies)[order].astype(np.float32))
        lengths.append(np.bincount(keys >> 32))
    rows = RaggedArray.of_lengths(np.concatenate(columns), np.concatenate(lengths))
    return SparseRows(rows, np.concatenate(values))


def _calibrate_model(model: QualityModel, sample: pa.Table) -> QualityModel:
    margins = np.concatenate(
        [model.margins(TextBatch(b["text"])) for b in runs(sample.to_batches())]
    )
    is_positive = sample["label"].to_numpy() == 1
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    # Platt's smoothed targets keep the coefficients finite when the classes are separable.
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    columns = SparseRows.of_indicators([(0, 1)] * len(margins)).columns
    features = SparseRows(
        columns, np.column_stack([margins, np.ones(len(margins))]).ravel()
    )
    slope, shift = fit_logistic(features, targets, np.array([1.0, 0.0]), 1.0)
    return replace(model, slope=slope, shift=shift)
