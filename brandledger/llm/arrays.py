"""NumPy views of variable-length Arrow data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """View a string or binary array as rows of `dtype`. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which has one entry per value, by row. Empty rows sum to 0."""
        dtype = np.int64 if weights.dtype == bool else weights.dtype
        nonempty_rows = np.flatnonzero(self.lengths)
        totals = np.zeros(len(self), dtype)
        totals[nonempty_rows] = np.add.reduceat(
            weights, self.offsets[nonempty_rows], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Return the rows as an Arrow binary array, without copying contiguous values."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def repeat_row_indices(counts: np.ndarray) -> RaggedArray:
    """Build rows that each repeat their index `counts[i]` times; `positions` numbers the copies."""
    return RaggedArray.of_lengths(np.repeat(np.arange(len(counts)), counts), counts)
