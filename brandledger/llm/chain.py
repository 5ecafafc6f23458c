"""Vectorised forward-backward algorithm for batches of two-state chains."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from brandledger.llm.arrays import RaggedArray


@dataclass(frozen=True)
class Posterior:
    """Per-step marginals of state 1, with log Z and expected transitions summed over all chains."""

    marginals: np.ndarray
    log_partition: float
    transitions: np.ndarray


def forward_backward(scores: RaggedArray, transitions: np.ndarray) -> Posterior:
    """Compute state posteriors, treating each row of `scores` as one chain.

    The log weight of a label sequence is the sum of `scores` over its steps in state 1, plus
    `transitions[previous, current]` for each pair of adjacent states.
    """
    shift = np.maximum(scores.values, 0)
    emissions = np.exp(np.stack([-shift, scores.values - shift]))
    transition_weights = np.exp(transitions)
    positions = scores.positions
    reverse_positions = np.repeat(scores.lengths, scores.lengths) - 1 - positions
    forward = _forward_filter(emissions, transition_weights, positions)
    backward = _forward_filter(
        emissions[:, ::-1], transition_weights.T, reverse_positions[::-1]
    )[:, ::-1]

    noninitial = np.flatnonzero(positions)
    predicted = np.ones_like(emissions)
    predicted[:, noninitial] = transition_weights.T @ forward[:, noninitial - 1]
    joint = predicted * backward
    normalizer = joint.sum(axis=0)
    return Posterior(
        marginals=joint[1] / normalizer,
        log_partition=(np.log((predicted * emissions).sum(axis=0)) + shift).sum(),
        transitions=transition_weights
        * (forward[:, noninitial - 1] @ (backward / normalizer)[:, noninitial].T),
    )


def _forward_filter(
    emissions: np.ndarray, transition_weights: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute each step's state distribution given the observations up to and including it.

    This is a prefix scan over 2 x 2 matrix products. Each pass doubles the span of every product,
    so a chain of a million steps takes only about twenty vectorised passes.
    """
    products = np.where(positions > 0, transition_weights[:, :, None], 1.0) * emissions
    active, span = np.arange(len(positions)), 1
    while (active := active[positions[active] >= span]).size:
        left = products.take(active - span, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products[0] / products[0].sum(axis=0)
