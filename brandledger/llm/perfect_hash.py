"""A minimal perfect hash function over 128-bit keys (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array. Keys without collisions set their bit, and the rest are rehashed
into the next, smaller array. A key's slot is the number of set bits before its own, so `n` keys map
exactly to slots 0 to `n - 1`, using about 3.3 bits per key and without storing the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from brandledger.llm.arrays import lengths_to_offsets
from brandledger.llm.hashing import mix

BITS_PER_KEY = 2


class PerfectHash:
    """Per-level bit arrays concatenated into 64-bit `words`, with their `sizes` in bits."""

    def __init__(self, words: np.ndarray, sizes: Sequence[int]) -> None:
        self.words, self.sizes = words, list(sizes)
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Index distinct keys, each a row of two unsigned 64-bit integers."""
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == 64:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = 64 * (BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_to_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.concatenate([np.empty(0, bool), *levels])
        return cls(
            np.packbits(bits, bitorder="little").view("<u8"), [len(x) for x in levels]
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. A key that was not indexed gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        start = 0
        for level, size in enumerate(self.sizes):
            word, bit = np.divmod(
                start + _hash_to_positions(keys[pending], level, size), 64
            )
            # Shift the key's bit into the most significant position, keeping the preceding bits.
            prefix = self.words[word] << (63 - bit).view(np.uint64)
            hit = prefix >> 63 == 1
            slots[pending[hit]] = (
                self._set_before[word[hit]] + np.bitwise_count(prefix[hit]) - 1
            )
            pending, start = pending[~hit], start + size
            if not pending.size:
                break
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix(keys[:, 0] + mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)
    ).view(np.int64)
