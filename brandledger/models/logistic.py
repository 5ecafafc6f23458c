"""Logistic regression, fitted by Spark aggregations and applied as a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from brandledger.functions.amounts import total
from brandledger.functions.expressions import literal, named
from brandledger.sources.workspace import materialize

INTERCEPT = "intercept"
# Beyond this precision, weights depend on task completion order.
ROUNDING_DIGITS = 6
MAX_STEPS, TOLERANCE = 25, 1e-4
START_ROWS = 250_000
MIN_THINNING = 8
MAX_STEPS_FROM_START = 6


def fit_logistic(
    rows: DataFrame, label: str, features: Mapping[str, str]
) -> dict[str, float]:
    """Fit an `INTERCEPT` and one weight per named feature expression to predict a boolean `label`.

    Each Newton step runs one aggregation over `rows`, which is not cached. Materialize it first if
    it is expensive to compute, but not if it is just a fan-out of a stored table.

    If either class is missing, returns an intercept-only model of the smoothed base rate.
    """
    feature_exprs = {
        f"x{n}": f"zeroifnull(double({x}))"
        for n, x in enumerate(["1", *features.values()])
    }
    examples = rows.select(*named(label=f"double({label})", **feature_exprs))
    num_positives, num_negatives = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not num_positives or not num_negatives:
        return {
            INTERCEPT: math.log((num_positives + 1) / (num_negatives + 1)),
            **dict.fromkeys(features, 0.0),
        }
    zero_weights = np.zeros(len(feature_exprs))
    converged = False
    # For large inputs, warm-start from a fit on a sample to reduce passes over the full dataset.
    if (
        downsample_factor := (num_positives + num_negatives) // START_ROWS
    ) >= MIN_THINNING:
        sample = materialize(examples.where(f"xxhash64(*) % {downsample_factor} = 0"))
        initial_weights, converged = _run_newton_steps(sample, zero_weights, MAX_STEPS)
        if converged:
            weights, converged = _run_newton_steps(
                examples, initial_weights, MAX_STEPS_FROM_START
            )
    if not converged:
        weights, _ = _run_newton_steps(examples, zero_weights, MAX_STEPS)
    named_weights = zip((INTERCEPT, *features), weights)
    return {
        name: round(float(weight), ROUNDING_DIGITS) for name, weight in named_weights
    }


def probability(weights: Mapping[str, float], features: Mapping[str, str]) -> str:
    """Return a SQL expression for the predicted probability of the positive class."""
    terms = [f"{literal(weights[name])} * ({expr})" for name, expr in features.items()]
    return f"(1 / (1 + exp(-({' + '.join([literal(weights[INTERCEPT]), *terms])}))))"


def _run_newton_steps(
    examples: DataFrame, weights: np.ndarray, max_steps: int
) -> tuple[np.ndarray, bool]:
    """Run up to `max_steps` Newton steps and return the new weights and whether they converged."""
    for _ in range(max_steps):
        gradient, neg_hessian = _derivatives(examples, weights)
        if not neg_hessian.any():
            break
        step = np.linalg.lstsq(neg_hessian, gradient)[0]
        weights = weights + step
        if np.abs(step).max() < TOLERANCE:
            return weights, True
    return weights, False


def _derivatives(
    examples: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the penalized log-likelihood's gradient and negative Hessian in one aggregation."""
    columns = [f"x{n}" for n in range(len(weights))]
    upper_indices = np.triu_indices(len(weights))
    margin = " + ".join(f"{literal(float(w))} * {x}" for w, x in zip(weights, columns))
    # Sums are cheaper when Spark knows that their inputs are non-nullable.
    predictions = examples.selectExpr(
        "*", f"zeroifnull(1 / (1 + exp(-({margin})))) AS chance"
    )
    predictions = predictions.selectExpr(
        "*", "label - chance AS error", "chance * (1 - chance) AS variance"
    )
    count, gradient, upper_triangle = predictions.selectExpr(
        "count(*)",
        f"array({', '.join(total(f'error * {x}') for x in columns)}) AS gradient",
        f"array({', '.join(total(f'variance * x{i} * x{j}') for i, j in zip(*upper_indices))}) AS half",
    ).first()
    neg_hessian = np.zeros((len(weights), len(weights)))
    neg_hessian[upper_indices] = neg_hessian.T[upper_indices] = upper_triangle
    # The L2 penalty excludes the intercept and has the strength of one example, which is enough to
    # keep the weights of constant or perfectly separating features finite.
    penalty = np.full(len(weights), neg_hessian[0, 0] / max(count, 1))
    penalty[0] = 0
    return gradient - penalty * weights, neg_hessian + np.diag(penalty)
