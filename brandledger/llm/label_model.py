"""Estimate labeler accuracy from votes, without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

import numpy as np

from brandledger.llm.fitting import sigmoid

# The prior strength is PRIOR_VOTES pseudo-counts plus PRIOR_SHARE of the labeler's own vote count.
# Labelers that rarely overlap give little evidence about each other, so without the prior their
# estimated accuracies would drift to chance level.
PRIOR_VOTES, PRIOR_SHARE = 20, 0.25
MAX_ITERATIONS = 500


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    `votes` has one row per distinct pattern of 1, -1 and 0 (abstain), and `counts` holds the
    frequency of each pattern.
    """
    n_votes = counts @ np.abs(votes)
    prior_strength = PRIOR_VOTES + PRIOR_SHARE * n_votes
    accuracies = prior
    for _ in range(MAX_ITERATIONS):
        posterior = compute_posterior(votes, accuracies)
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        previous = accuracies
        accuracies = (n_correct + prior_strength * prior) / (n_votes + prior_strength)
        if np.allclose(previous, accuracies, rtol=0, atol=1e-9):
            break
    return accuracies


def compute_posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes, assuming a uniform prior."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
