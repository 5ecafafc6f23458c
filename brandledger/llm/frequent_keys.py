"""A size-bounded hash table of a DataFrame's most frequent keys, for broadcast lookups.

Keys are selected by frequency alone and are never evicted by a collision. Any key missing from the
table is therefore rare, and can be joined without skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from brandledger.llm.hashing import GOLDEN_RATIO_64

# Sentinel for an empty slot. No real key may equal it.
EMPTY_KEY = 2**62
ENTRY_DTYPE = np.dtype([("key", np.int64), ("value", float)])
# Eight buckets per doubling of the count, so there are at most 512.
FREQUENCY_BUCKET_EXPR = "int(8 * log2(count + 1))"


@dataclass(frozen=True)
class FrequentKeys:
    """A linear-probing hash table. `slots` has a power-of-two size and is at most half full."""

    slots: np.ndarray

    @classmethod
    def of_table(cls, table: DataFrame, max_keys: int) -> FrequentKeys:
        """Build from the `key` and `value` of the top whole `count` buckets within `max_keys`."""
        buckets = (
            table.selectExpr(f"{FREQUENCY_BUCKET_EXPR} AS band")
            .groupBy("band")
            .count()
            .collect()
        )
        buckets.sort(reverse=True)
        running_totals = accumulate(size for _, size in buckets)
        cutoff = next(
            (bucket for (bucket, _), n in zip(buckets, running_totals) if n > max_keys),
            -1,
        )
        frequent = (
            table.where(f"{FREQUENCY_BUCKET_EXPR} > {cutoff}")
            .select("key", "value", "count")
            .toArrow()
        )
        frequent = frequent.sort_by([("count", "descending")])
        return cls.of_entries(frequent["key"].to_numpy(), frequent["value"].to_numpy())

    @classmethod
    def of_entries(cls, keys: np.ndarray, values: np.ndarray) -> FrequentKeys:
        """Build from distinct keys and their values. On a collision, the first key gets the slot."""
        size = 2 << max(len(keys) - 1, 0).bit_length()
        slots = np.full(size, np.array((EMPTY_KEY, 0.0), ENTRY_DTYPE))
        indices = _hash_to_slots(keys, size)
        while keys.size:
            target_slots, first_positions = np.unique(indices, return_index=True)
            inserted = first_positions[slots["key"][target_slots] == EMPTY_KEY]
            slots["key"][indices[inserted]], slots["value"][indices[inserted]] = (
                keys[inserted],
                values[inserted],
            )
            collided = slots["key"][indices] != keys
            keys = keys[collided]
            values = values[collided]
            indices = (indices[collided] + 1) % size
        return cls(slots)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's value (0 if missing) and the positions of the missing keys."""
        indices = _hash_to_slots(keys, len(self.slots))
        results = self.slots.take(indices)
        pending = mismatched = np.flatnonzero(results["key"] != keys)
        while (pending := pending[results["key"][pending] != EMPTY_KEY]).size:
            indices[pending] += 1
            results[pending] = entries = self.slots.take(indices[pending], mode="wrap")
            pending = pending[entries["key"] != keys[pending]]
        return results["value"], mismatched[results["key"][mismatched] == EMPTY_KEY]


def _hash_to_slots(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys.view(np.uint64) * GOLDEN_RATIO_64) >> (65 - size.bit_length())).view(
        np.int64
    )
