"""Exact nearest centroids, with Ptolemaic pivot bounds (Hetland, Skopal, Lokoč and Beecks, 2013).

For a point x, a centroid c and two pivots p and q, Ptolemy's inequality gives

    |xc| >= abs(|xp| |cq| - |xq| |cp|) / |pq|.

Pivots are fixed, so point-to-pivot distances are computed once and reused to bound the distance
to any centroid in any iteration. Points have integer coordinates. Only the bounds are floating
point, and they are rounded down so that a nearest or tied centroid is never pruned.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Well above the few rounding errors, of 2 ** -53 each, that a bound can accumulate.
ROUNDING_MARGIN = 2.0**-40


@dataclass(frozen=True)
class NearestCentroids:
    """Each point's `cluster`, its squared `distance`, and how many centroids were `checked`."""

    cluster: np.ndarray
    distance: np.ndarray
    checked: np.ndarray


@dataclass(frozen=True)
class Pivots:
    """Distinct, fixed pivot `points`. At least two are needed for a non-zero bound."""

    points: np.ndarray

    @classmethod
    def farthest_apart(cls, candidates: np.ndarray, count: int) -> Pivots:
        """Select up to `count` pivots from `candidates` by farthest-first traversal."""
        selected = []
        min_dists = np.full(len(candidates), np.inf)
        while len(selected) < count and min_dists.any():
            selected.append(min_dists.argmax())
            min_dists = np.minimum(
                min_dists, cls(candidates[selected[-1:]]).distances(candidates)[:, 0]
            )
        return cls(candidates[selected])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each point to each pivot."""
        points, pivots = widen_to_avoid_overflow(points, self.points)
        squared_dists = np.array(
            [squared_distances(points, pivot) for pivot in pivots], float
        )
        return np.sqrt(squared_dists).reshape(len(pivots), len(points)).T

    def lower_bounds(
        self, point_dists: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        """Return lower bounds on squared point-centroid distances, using cached pivot distances."""
        centroid_dists = self.distances(centroids)
        pivot_dists = self.distances(self.points)
        bounds = np.zeros((len(point_dists), len(centroids)))
        for p, q in combinations(range(len(self.points)), 2):
            term_pq = np.outer(
                point_dists[:, p], centroid_dists[:, q] / pivot_dists[p, q]
            )
            term_qp = np.outer(
                point_dists[:, q], centroid_dists[:, p] / pivot_dists[p, q]
            )
            np.maximum(
                bounds,
                np.abs(term_pq - term_qp) - ROUNDING_MARGIN * (term_pq + term_qp),
                out=bounds,
            )
        return bounds * bounds

    def nearest(
        self, points: np.ndarray, point_dists: np.ndarray, centroids: np.ndarray
    ) -> NearestCentroids:
        """Find each point's nearest centroid, breaking ties by lowest index.

        Centroids are checked in ascending order of lower bound, until the next bound exceeds the
        smallest distance found.
        """
        bounds = self.lower_bounds(point_dists, centroids)
        points, centroids = widen_to_avoid_overflow(points, centroids)
        cluster, *remaining = np.argsort(bounds, axis=1).T
        distance = squared_distances(points, centroids[cluster])
        n_checked = np.ones(len(points), np.int32)
        rows = np.arange(len(points))
        for candidates in remaining:
            rows = rows[bounds[rows, candidates[rows]] <= distance[rows]]
            candidate = candidates[rows]
            exact = squared_distances(points[rows], centroids[candidate])
            is_better = (exact < distance[rows]) | (
                (exact == distance[rows]) & (candidate < cluster[rows])
            )
            cluster[rows[is_better]], distance[rows[is_better]] = (
                candidate[is_better],
                exact[is_better],
            )
            n_checked[rows] += 1
        return NearestCentroids(cluster, distance, n_checked)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise squared Euclidean distances. `others` may be a single point."""
    diffs = points - others
    return np.einsum("ij,ij->i", diffs, diffs)


def widen_to_avoid_overflow(*matrices: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cast the matrices to Python integers if a squared distance could overflow int64."""
    max_abs = max(int(np.abs(matrix).max(initial=0)) for matrix in matrices)
    fits_int64 = matrices[0].shape[1] * (2 * max_abs) ** 2 < 2**63
    return (
        matrices if fits_int64 else tuple(matrix.astype(object) for matrix in matrices)
    )
