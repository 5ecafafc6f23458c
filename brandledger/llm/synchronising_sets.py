"""Periodic run detection using string synchronising sets (Kempa and Kociumaka, 2019).

At scale `t`, a position is synchronising if the first or last `t`-symbol window in its `2t`-symbol
context has the minimum hash. This samples about two in every `t` positions, consistently across
equal contexts. A run with four or more repeats of a period between `t` and `2t - 1` therefore
contains two such positions, one period apart and with equal contexts, and only those pairs need to
be verified. The scale doubles at each iteration, so the total cost is `O(n log n)`.

Highly periodic windows (four or more repeats) are excluded because they would tie with their
neighbours and inflate the set. The periods skipped at a given scale are recovered from the highly
periodic regions themselves: the shortest by direct comparison, and the rest at smaller scales.

Hashes only generate candidates. Each run is verified symbol by symbol, so collisions do not affect
the result.
"""

from __future__ import annotations

import numpy as np

from brandledger.llm.arrays import repeat_row_indices
from brandledger.llm.hashing import GOLDEN_RATIO_64, mix

MIN_REPEATS = 4
FIRST_SCALE = 8
_EXCLUDED = np.iinfo(np.uint64).max


def find_runs(symbols: np.ndarray, max_length: int) -> np.ndarray:
    """Find maximal runs whose smallest period repeats at least `MIN_REPEATS` times.

    `symbols` holds concatenated sequences of at most `max_length` 64-bit symbols, each followed by
    a unique sentinel. Returns `(start, end, period)` rows sorted by start and period, with
    exclusive ends.
    """
    runs = find_highly_periodic_regions(symbols)
    window_hashes = mix(symbols)
    scale = 1
    while MIN_REPEATS * scale <= max_length:
        context_hashes = mix(
            window_hashes[:-scale] * GOLDEN_RATIO_64 + window_hashes[scale:]
        )
        if scale >= FIRST_SCALE:
            positions = find_synchronising_positions(window_hashes, scale, runs)
            candidates = _find_equal_context_pairs(
                positions, context_hashes[positions], scale
            )
            runs = np.concatenate(
                [runs, _verify_candidate_runs(symbols, *candidates, scale)]
            )
        window_hashes, scale = context_hashes, 2 * scale
    # Deduplicate runs that were also detected at a multiple of their period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[np.sort(np.unique(runs[:, :2], axis=0, return_index=True)[1])]


def find_highly_periodic_regions(symbols: np.ndarray) -> np.ndarray:
    """Find runs with a period shorter than `FIRST_SCALE` by direct comparison."""
    regions = []
    for period in range(1, FIRST_SCALE):
        first, stop = _find_true_ranges(symbols[:-period] == symbols[period:])
        regions.append(_filter_by_min_repeats(first, stop, np.full_like(first, period)))
    return np.concatenate(regions)


def find_synchronising_positions(
    window_hashes: np.ndarray, scale: int, runs: np.ndarray
) -> np.ndarray:
    """Compute the synchronising set from the window hashes and the `runs` with shorter periods."""
    start, end, period = runs.T
    has_periodic_window = (MIN_REPEATS * period <= scale) & (end - start >= scale)
    hashes = window_hashes >> 1
    hashes[
        range_coverage_mask(
            start[has_periodic_window],
            end[has_periodic_window] - scale + 1,
            len(window_hashes),
        )
    ] = _EXCLUDED
    min_hashes = _sliding_minimum(hashes, scale + 1)
    is_min_at_boundary = np.minimum(hashes[:-scale], hashes[scale:]) == min_hashes
    return np.flatnonzero(is_min_at_boundary & (min_hashes != _EXCLUDED))


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any of the half-open ranges."""
    if not starts.size:
        return np.zeros(size, bool)
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _find_equal_context_pairs(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and distances of contexts that recur `[scale, 2 * scale)` later."""
    pairs = [np.empty((2, 0), np.int64)]
    left = np.arange(len(positions) - 1)
    lag = 1
    while left.size:
        distance = positions[left + lag] - positions[left]
        in_range = distance < 2 * scale
        is_candidate = (
            in_range
            & (distance >= scale)
            & (context_hashes[left] == context_hashes[left + lag])
        )
        pairs.append(np.stack([positions[left[is_candidate]], distance[is_candidate]]))
        lag += 1
        left = left[in_range & (left + lag < len(positions))]
    candidates = np.concatenate(pairs, axis=1)
    return tuple(candidates[:, np.lexsort(candidates)])


def _verify_candidate_runs(
    symbols: np.ndarray, positions: np.ndarray, period: np.ndarray, scale: int
) -> np.ndarray:
    """Return the verified runs around the candidates, which must be sorted by period and position.

    A run produces at least one candidate per period, so it extends at most one period beyond its
    candidates' contexts. Overlapping search ranges are merged before comparison.
    """
    low = np.maximum(positions - period, 0)
    high = np.minimum(positions + 2 * scale + period, len(symbols) - period)
    is_range_start = np.ones(len(positions), bool)
    is_range_start[1:] = (period[1:] != period[:-1]) | (low[1:] > high[:-1])
    ranges = repeat_row_indices(high[np.roll(is_range_start, -1)] - low[is_range_start])
    indices = low[is_range_start][ranges.values] + ranges.positions
    shift = period[is_range_start][ranges.values]
    is_match = symbols[indices] == symbols[indices + shift]
    is_match[ranges.offsets[1:] - 1] = False
    first, stop = _find_true_ranges(is_match)
    return _filter_by_min_repeats(indices[first], indices[stop], shift[first])


def _find_true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def _filter_by_min_repeats(
    first: np.ndarray, stop: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Convert ranges whose symbols recur one period later to runs of at least `MIN_REPEATS`."""
    is_run = stop - first >= (MIN_REPEATS - 1) * period
    return np.column_stack([first, stop + period, period])[is_run]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute sliding-window minima from the suffix and prefix minima of `width`-sized blocks."""
    padded = np.pad(values, (0, -len(values) % width), mode="edge")
    prefix_min = np.minimum.accumulate(padded.reshape(-1, width), axis=1).ravel()
    suffix_min = np.minimum.accumulate(padded[::-1].reshape(-1, width), axis=1).ravel()[
        ::-1
    ]
    return np.minimum(
        suffix_min[: len(values) - width + 1], prefix_min[width - 1 : len(values)]
    )
