"""Hilbert curve indexing (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def compute_hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, which must be below `2 ** bits`.

    Consecutive indices map to adjacent cells, so rows with similar keys are spatially close. A
    row's coordinates may use at most 63 bits in total.
    """
    axes = coords.T.astype(np.int64, order="C")
    if len(axes) * bits > 63:
        raise ValueError(
            f"{len(axes)} coordinates of {bits} bits don't fit into one key"
        )
    # From the coarsest level down, undo the reflection or swap that orients each sub-cube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * is_bit_set
    gray = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
