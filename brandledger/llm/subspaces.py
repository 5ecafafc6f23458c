"""Projection, grid partitioning and range search for the subspace pigeonhole join.

Unit vectors with cosine similarity `c` have squared distance `2 - 2c`. When their coordinates are
split into blocks, at least one block contributes no more than its proportional share of that
distance, so a range join in each low-dimensional block finds every close pair. A random rotation
is applied first to spread the data evenly across the blocks.

Rotated coordinates are quantized to one byte each, and the distance threshold is widened to allow
for rounding. Distances within a block are then exact, so all tasks agree on the first block in
which a pair matches, and the pair is counted only there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from brandledger.llm.arrays import repeat_row_indices

# A typical coordinate spans this many quantization steps; about four times that fits in a byte.
TYPICAL_STEPS, MAX_STEPS = 32, 127
# Up to this width, squared distances stay below 2 ** 24, where single precision is exact.
MAX_WIDTH = 64
# At this fixed-point scale, pairwise products and their sums are exact in double precision.
FINE_GRID = 2.0**24
STRIP_ROWS, STRIP_COLUMNS = 256, 4096


@dataclass(frozen=True)
class Subspaces:
    """A `rotation` into equal-width blocks, each partitioned by a grid.

    `budget` is the squared distance threshold within a block, and `cuts` holds the grid boundaries
    for each coordinate.
    """

    rotation: np.ndarray
    width: int
    budget: float
    cuts: tuple[tuple[np.ndarray, ...], ...] = ()

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        min_cosine: float,
        width: int | None,
        cells: float,
        seed: int,
    ) -> Subspaces:
        """Partition each block into about `cells` grid cells at the sample's quantiles.

        A larger width gives fewer blocks and fewer false positives, but makes each cut less
        selective. The default width is about twice the square root of the vector dimension.
        """
        dimension = sample.shape[1]
        num_blocks = math.ceil(
            dimension / min(width or 2 * math.sqrt(dimension), MAX_WIDTH)
        )
        width = math.ceil(dimension / num_blocks)
        gaussian_matrix = np.random.default_rng(seed).standard_normal(
            (num_blocks * width, dimension)
        )
        rotation = np.rint(np.linalg.qr(gaussian_matrix).Q.T * FINE_GRID)
        # Allow for a rounding error of just over half a step per coordinate in both points.
        radius = (TYPICAL_STEPS * math.sqrt(2 - 2 * min_cosine) + 1.1) * math.sqrt(
            width
        )
        subspaces = cls(rotation, width, math.ceil(radius**2))
        bins_per_axis = [1] * width
        while math.prod(bins_per_axis) < cells and len(sample):
            bins_per_axis[bins_per_axis.index(min(bins_per_axis))] += 1
        cuts = tuple(
            tuple(
                _compute_quantile_cuts(values, num_bins, radius)
                for values, num_bins in zip(block, bins_per_axis)
            )
            for block in subspaces.project(sample).transpose(1, 2, 0)
        )
        return replace(subspaces, cuts=cuts)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors, indexed by (vector, block, coordinate)."""
        normalized = np.rint(vectors * (FINE_GRID / row_norms(vectors))[:, None])
        scale = TYPICAL_STEPS * math.sqrt(self.rotation.shape[1]) / FINE_GRID**2
        # Clipping never increases the distance between two points.
        points = (
            np.rint(normalized @ self.rotation * scale)
            .clip(-MAX_STEPS, MAX_STEPS)
            .astype("f4")
        )
        return points.reshape(
            len(vectors), self.rotation.shape[1] // self.width, self.width
        )

    def place(
        self, points: np.ndarray, block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign a block's points to grid cells so that each close pair is compared once.

        Returns row indices, cell ids and home-cell flags. Each point has one home cell and is
        replicated to other cells within the radius. Replication between two cells is one-way, with
        the direction chosen by the parity of their ids to balance the load.
        """
        rows = np.arange(len(points))
        cells = np.zeros_like(rows)
        home_cells = np.zeros_like(rows)
        sq_distances = np.zeros(len(rows))
        for values, cuts in zip(points.T, self.cuts[block]):
            home_cells = home_cells * (len(cuts) + 1) + np.searchsorted(cuts, values)
            coords = values[rows]
            remaining_radius = np.sqrt(np.maximum(self.budget - sq_distances, 0))
            first_bin = np.searchsorted(cuts, coords - remaining_radius)
            replicas = repeat_row_indices(
                np.searchsorted(cuts, coords + remaining_radius) - first_bin + 1
            )
            sources = replicas.values
            bins = first_bin[replicas.values] + replicas.positions
            edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            gap = (
                np.clip(coords[sources], edges[bins], edges[bins + 1]) - coords[sources]
            )
            rows = rows[sources]
            cells = cells[sources] * (len(cuts) + 1) + bins
            sq_distances = sq_distances[sources] + gap**2
        home_cells = home_cells[rows]
        keep = (cells == home_cells) | (
            (cells > home_cells) == ((cells + home_cells) % 2 == 0)
        )
        return rows[keep], cells[keep], (cells == home_cells)[keep]

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the left-right pairs whose squared distance is at most `budget`."""
        thresholds = (self.budget - (left * left).sum(axis=1))[:, None]
        augmented_right = np.column_stack([-2 * right, (right * right).sum(axis=1)])
        return (
            np.column_stack([left, np.ones(len(left), left.dtype)]) @ augmented_right.T
            <= thresholds
        )

    def range_join(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield close pairs in batches of bounded size, self-joining `left` if `right` is None.

        Each batch holds left row indices, right row indices and a boolean match matrix. Both sides
        are swept along the last coordinate, so each batch is compared only with rows in range.
        """
        sort_key = points[:, -1]
        radius = math.sqrt(self.budget)
        is_self_join = right is None
        left = left[np.argsort(sort_key[left])]
        right = left if is_self_join else right[np.argsort(sort_key[right])]
        right_keys = sort_key[right].astype(float)
        for left_start in range(0, len(left), STRIP_ROWS):
            left_batch = left[left_start : left_start + STRIP_ROWS]
            low, high = sort_key[left_batch[[0, -1]]] + np.array(
                [-radius - 1, radius + 1]
            )
            range_start = (
                left_start if is_self_join else np.searchsorted(right_keys, low)
            )
            range_end = np.searchsorted(right_keys, high)
            for right_start in range(range_start, range_end, STRIP_COLUMNS):
                right_batch = right[
                    right_start : min(right_start + STRIP_COLUMNS, range_end)
                ]
                is_close = self.are_close(points[left_batch], points[right_batch])
                if is_self_join and right_start == left_start:
                    is_close[:, : len(left_batch)] = np.triu(
                        is_close[:, : len(left_batch)], 1
                    )
                rows = np.flatnonzero(is_close.any(axis=1))
                columns = np.flatnonzero(is_close.any(axis=0))
                if rows.size:
                    yield left_batch[rows], right_batch[columns], is_close[rows][
                        :, columns
                    ]


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((vectors * vectors).sum(axis=1))


def _compute_quantile_cuts(
    values: np.ndarray, num_bins: int, radius: float
) -> np.ndarray:
    """Compute the boundaries of up to `num_bins` quantile bins, each at least `radius` wide.

    Narrower bins would only increase replication. Cuts fall between quantized values, so no point
    lies on a boundary.
    """
    cuts: list[float] = []
    for quantile in np.arange(1, num_bins) / num_bins:
        cut = math.floor(np.quantile(values, quantile)) + 0.5
        if not cuts or cut - cuts[-1] >= radius:
            cuts.append(cut)
    return np.array(cuts)
