"""Vectorised hash functions that are deterministic across processes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from brandledger.llm.arrays import repeat_row_indices
from brandledger.llm.batches import to_python_strings

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range by summing its mixed eight-byte lanes."""
    lanes = repeat_row_indices((ends - starts + 7) // 8)
    lane_starts = starts[lanes.values] + 8 * lanes.positions
    remaining_bytes = ends[lanes.values] - lane_starts
    lane_data = (
        sliding_uint64(data)[lane_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return lanes.sums(
        mix(lane_data + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)
    )


def hash128(values: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per string.

    The collision probability is negligible even for a trillion strings.
    """
    digests = b"".join(
        map(xxhash.xxh3_128_digest, to_python_strings(values.cast(pa.large_binary())))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2)
