"""Sample size-bounded training sets and fit small linear models to them."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, xxhash64

from brandledger.functions.expressions import named
from brandledger.llm.arrays import RaggedArray
from brandledger.llm.batches import sanitize_text
from brandledger.operators.grouping import among
from brandledger.sources.workspace import materialize_to_files

SAMPLE_HASH_RANGE = 2**40
# A text counts as long if it exceeds this fraction of the sample's byte budget.
LONG_TEXT_FRACTION = 0.01


def sample_rows(df: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample at most `size` rows by hashing the expression `key`.

    Rows are first filtered to about `2 * size` in total, to keep the final sort small.
    """
    sample_hash = expr(f"pmod(xxhash64({key}), {SAMPLE_HASH_RANGE})")
    fraction = min(1.0, 2 * size / max(df.count(), 1))
    return (
        df.where(sample_hash < int(fraction * SAMPLE_HASH_RANGE))
        .orderBy(sample_hash)
        .limit(size)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample the `text` and `label` of at most `max_examples` documents, within `max_bytes` total.

    `labels` has `doc_id` and a `label` of 0 or 1; other values and unknown ids are ignored. Ids are
    deduplicated and labelled by majority vote, with ties resolved to 1. Long texts only use the
    budget left after the others, so a few of them can't displace the rest.
    """
    valid_labels_df = among(
        labels.where("label IN (0, 1)").select("doc_id", "label"), docs, "doc_id"
    )
    majority_labels_df = valid_labels_df.groupBy("doc_id").agg(
        *named(label="int(avg(label) >= 0.5)")
    )
    sampled_labels_df = sample_rows(majority_labels_df, "doc_id", max_examples)
    texts_df = materialize_to_files(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text()).alias("text"))
    )
    window_spec = (
        f"ORDER BY size > {int(LONG_TEXT_FRACTION * max_bytes)}, xxhash64(doc_id)"
    )
    within_budget_df = (
        texts_df.selectExpr("doc_id", "octet_length(text) AS size")
        .where(f"size <= {max_bytes}")
        .selectExpr("doc_id", f"sum(size) OVER ({window_spec}) AS so_far")
        .where(f"so_far <= {max_bytes}")
    )
    sample_df = texts_df.join(broadcast(within_budget_df), "doc_id").orderBy(
        xxhash64("doc_id")
    )
    return sample_df.select("text", "label").toArrow()


@dataclass(frozen=True)
class SparseRows:
    """A sparse (CSR) matrix with each row's column indices in `columns` and values in `amounts`."""

    columns: RaggedArray
    amounts: np.ndarray

    @classmethod
    def of_indicators(cls, rows: Sequence[Sequence[int]]) -> SparseRows:
        """Build an indicator matrix with a 1 in each row's listed columns."""
        values = np.array([column for row in rows for column in row], np.int64)
        return cls(
            RaggedArray.of_lengths(values, [len(row) for row in rows]),
            np.ones(len(values)),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return self.columns.sums(weights.take(self.columns.values) * self.amounts)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector, returning `n_columns` values."""
        repeated = np.repeat(vector, self.columns.lengths)
        return np.bincount(self.columns.values, repeated * self.amounts, n_columns)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    prior: np.ndarray,
    penalty: float | np.ndarray,
    sample_weight: float | np.ndarray = 1.0,
) -> np.ndarray:
    """Fit logistic regression weights to `targets` in [0, 1], with L2 `penalty` toward `prior`."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.times(weights)
        l2_gradient = penalty * (weights - prior)
        log_loss = sample_weight * (np.logaddexp(0, margins) - targets * margins)
        gradient = features.transposed_times(
            sample_weight * (sigmoid(margins) - targets), len(prior)
        )
        return (
            log_loss.sum() + l2_gradient @ (weights - prior) / 2,
            gradient + l2_gradient,
        )

    return minimize(objective, prior.astype(float))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iterations: int = 60,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a smooth convex `objective`, which returns its value and gradient, using L-BFGS."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    value, gradient = objective(point)
    for _ in range(max_iterations):
        step = -_precondition(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            if np.abs(step := step / 4).max() < 1e-12:
                return point
        if step @ (gradient_delta := trial[1] - gradient) > 0:
            history.append((step, gradient_delta))
        improvement, point, (value, gradient) = value - trial[0], point + step, trial
        if improvement <= tolerance * abs(value):
            break
    return point


def _precondition(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_delta @ result / (step @ gradient_delta)) * step
    return result
