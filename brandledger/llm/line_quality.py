"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its emission score uses its own shape and word features and the
shape features of the previous and next lines. Learned transition weights model the dependency
between adjacent labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brandledger.llm.arrays import RaggedArray, lengths_to_offsets
from brandledger.llm.batches import with_computed_columns, runs
from brandledger.llm.chain import Posterior, forward_backward
from brandledger.llm.fitting import SparseRows, sample_labelled_documents, minimize
from brandledger.llm.text import TextBatch, build_byte_mask

WORD_BITS = 16
SENTENCE_MARKS = ".,;:?'\"()-"
# A line's shape features include the fraction of its bytes in each of these classes.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    SENTENCE_MARKS.encode(),
    bytes(ord(char) for char in string.punctuation if char not in SENTENCE_MARKS),
    string.whitespace.encode(),
    bytes(range(128, 256)),
)
N_SHAPE_FEATURES = len(BYTE_CLASSES) + 10
SHAPE_PENALTY, WORD_PENALTY = 0.1, 0.3
# Concatenate labelled documents so that training sees transitions between good and bad lines.
DOCUMENTS_PER_CHAIN = 4

_CLASS_OF_BYTE = sum(
    (i + 1) * build_byte_mask(members) for i, members in enumerate(BYTE_CLASSES)
)
_ENDS_SENTENCE = build_byte_mask(b'.?"')
_IS_CAPITAL = build_byte_mask(BYTE_CLASSES[0])


@dataclass(frozen=True)
class LineModel:
    """CRF weights for transitions, shape features (three-line window plus bias) and words."""

    transitions: np.ndarray
    shape_weights: np.ndarray
    word_weights: np.ndarray

    @classmethod
    def of_vector(cls, weights: np.ndarray) -> LineModel:
        """Build a model from a flat weight vector."""
        transitions, shape_weights, word_weights = np.split(
            weights, [4, len(weights) - 2**WORD_BITS]
        )
        return cls(transitions.reshape(2, 2), shape_weights, word_weights)


@dataclass(frozen=True)
class _ChainFeatures:
    """Features of consecutive lines, with the start offset of each chain."""

    shapes: np.ndarray
    words: SparseRows
    offsets: np.ndarray

    @classmethod
    def of_lines(
        cls, shapes: np.ndarray, words: RaggedArray, offsets: np.ndarray
    ) -> _ChainFeatures:
        prev_shapes = np.roll(shapes, 1, axis=0)
        next_shapes = np.roll(shapes, -1, axis=0)
        # At chain boundaries, pad the missing neighbour with the line's own features.
        prev_shapes[offsets[:-1]], next_shapes[offsets[1:] - 1] = (
            shapes[offsets[:-1]],
            shapes[offsets[1:] - 1],
        )
        inverse_lengths = np.repeat(1 / np.maximum(words.lengths, 1), words.lengths)
        features = np.column_stack(
            [prev_shapes, shapes, next_shapes, np.ones(len(shapes))]
        )
        return cls(features, SparseRows(words, inverse_lengths), offsets)

    def infer(self, model: LineModel) -> tuple[np.ndarray, Posterior]:
        scores = (self.shapes * model.shape_weights).sum(axis=1)
        scores += self.words.times(model.word_weights)
        return scores, forward_backward(
            RaggedArray(scores, self.offsets), model.transitions
        )


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4000,
    max_bytes: int = 12 * 2**20,
) -> LineModel:
    """Fit the CRF to `labels` (`doc_id` and `label`, where 1 is good) by maximum likelihood.

    Training uses a sample of at most `max_examples` labelled documents and `max_bytes` of text.
    Each line inherits its document's label. With no labels, every score is 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_examples, max_bytes)
    penalty = np.repeat(
        [1.0, SHAPE_PENALTY, WORD_PENALTY], [4, 3 * N_SHAPE_FEATURES + 1, 2**WORD_BITS]
    )
    initial_weights = np.zeros(len(penalty))
    if not len(sample):
        return LineModel.of_vector(initial_weights)
    chains, states = _build_training_chains(sample)
    target_idx = np.flatnonzero(RaggedArray(states, chains.offsets).positions)
    transition_counts = np.bincount(
        2 * states[target_idx - 1] + states[target_idx], minlength=4
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores, posterior = chains.infer(LineModel.of_vector(weights))
        residuals = posterior.marginals - states
        l2_gradient = penalty * weights
        gradients = [
            posterior.transitions.ravel() - transition_counts,
            residuals @ chains.shapes,
            chains.words.transposed_times(residuals, 2**WORD_BITS),
        ]
        nll = (
            posterior.log_partition - scores @ states - weights[:4] @ transition_counts
        )
        return nll + l2_gradient @ weights / 2, np.concatenate(gradients) + l2_gradient

    return LineModel.of_vector(minimize(compute_loss_and_gradient, initial_weights))


def score_line_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add `line_scores`, each line's probability of being good, and their weighted mean `score`.

    Lines are weighted by byte length including the newline, so an empty text (one empty line) also
    gets a score. Scores depend only on the text, and no shuffle is needed.
    """

    def score_batch(text: pa.Array) -> dict:
        texts = TextBatch(text)
        lines = texts.lines
        weights = texts.line_bytes.lengths
        _, posterior = _ChainFeatures.of_lines(
            *_extract_line_features(texts), lines.offsets
        ).infer(model)
        return {
            "line_scores": pa.ListArray.from_arrays(lines.offsets, posterior.marginals),
            "score": np.clip(
                lines.sums(posterior.marginals * weights) / lines.sums(weights), 0, 1
            ),
        }

    return with_computed_columns(
        docs, score_batch, "line_scores array<double>, score double"
    )


def _extract_line_features(texts: TextBatch) -> tuple[np.ndarray, RaggedArray]:
    """Return each line's shape features, scaled to roughly [0, 1], and its word hash buckets."""
    lines = texts.line_bytes
    words = texts.line_words
    n_classes = len(BYTE_CLASSES) + 1
    bin_idx = lines.owners * n_classes + _CLASS_OF_BYTE.take(texts.data)
    class_counts = np.bincount(bin_idx, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )[:, 1:]
    word_lengths = texts.word_ends - texts.word_starts
    n_words = np.maximum(words.lengths, 1)
    repeats_prev_word = (words.values == np.roll(words.values, 1)) & (
        texts.words.positions > 0
    )
    word_features = (
        np.minimum(word_lengths, 20) / 10,
        word_lengths <= 3,
        repeats_prev_word,
        texts.in_repeated_window(3),
        _IS_CAPITAL[texts.data[texts.word_starts]],
    )
    shapes = [
        *(class_counts.T / lines.lengths),
        *(words.sums(feature) / n_words for feature in word_features),
        np.log1p(words.lengths) / 5,
        words.lengths == 0,
        texts.repeats_earlier_line(),
        _IS_CAPITAL[texts.data[lines.offsets[:-1]]],
        _ENDS_SENTENCE[texts.data[lines.offsets[1:] - 2]],
    ]
    buckets = (words.values >> (64 - WORD_BITS)).view(np.int64)
    return np.column_stack(shapes), RaggedArray(buckets, words.offsets)


def _build_training_chains(sample: pa.Table) -> tuple[_ChainFeatures, np.ndarray]:
    batch_features = []
    for sub_batch in runs(sample.to_batches()):
        shapes, words = _extract_line_features(texts := TextBatch(sub_batch["text"]))
        batch_features.append(
            (shapes, words.values, words.lengths, texts.lines.lengths)
        )
    shapes, buckets, n_words, n_lines = map(np.concatenate, zip(*batch_features))
    doc_offsets = lengths_to_offsets(n_lines)
    chain_offsets = np.append(doc_offsets[:-1:DOCUMENTS_PER_CHAIN], doc_offsets[-1])
    chains = _ChainFeatures.of_lines(
        shapes, RaggedArray.of_lengths(buckets, n_words), chain_offsets
    )
    return chains, np.repeat(sample["label"].to_numpy(), n_lines)
