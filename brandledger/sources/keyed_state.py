"""Merge-on-read storage for large keyed state, where each batch writes only its own keys.

A typical daily batch touches a few keys in every partition, so rewriting the affected partitions
would rewrite the whole table. The states stored here can be merged in any order, such as an order's
latest state or the sum of two totals. Batches are therefore only appended, and readers merge keys
that have multiple rows. Each batch also compacts a few partitions, roughly in proportion to its own
size, which keeps read amplification bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brandledger.operators.grouping import union_by_name
from brandledger.sources.stored_table import Batch, StoredTable

# A partition is eligible for compaction once it has this many folders.
COMPACTION_FOLDER_THRESHOLD = 6
# A batch may compact this multiple of its own row count, and always one eligible partition.
COMPACTION_BUDGET = 6


@dataclass(frozen=True)
class KeyedState:
    """The rows of `table`, merged on `keys` by `combine`. Each key must stay in one partition.

    `combine` must process keys independently, and return the same result no matter how often it was
    already applied to subsets of its input.
    """

    table: StoredTable
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    @property
    def folder(self) -> str:
        """The folder where the state is stored."""
        return self.table.folder

    def exists(self) -> bool:
        """Return whether any batch has been added, even an empty one."""
        return self.table.exists()

    def add(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Merge `df` into the state, unless `batch` is already committed."""
        if not self.table.holds(batch):
            self.table.append(self.combine(df), batch)
            self.fold(self._affordable_periods())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current state, merging only the keys changed since their last compaction."""
        version = self.table.version()
        partition_folders = [
            version.folders[p]
            for p in (version.folders if partitions is None else partitions)
        ]
        base_df = self.table.read_folders(
            version, [base_path for base_path, *_ in partition_folders]
        )
        if not (
            delta_paths := [path for _, *paths in partition_folders for path in paths]
        ):
            return base_df
        delta_df = self.table.read_folders(version, delta_paths)
        changed_keys_df = delta_df.select(
            *(col(key).alias(f"changed_{key}") for key in self.keys)
        )
        join_condition = [
            col(key).eqNullSafe(col(f"changed_{key}")) for key in self.keys
        ]
        stale_df, unchanged_df = (
            base_df.join(changed_keys_df, join_condition, how)
            for how in ("left_semi", "left_anti")
        )
        return union_by_name(
            unchanged_df, self.combine(union_by_name(stale_df, delta_df))
        )

    def fold(self, partitions: Sequence[str] | None = None) -> None:
        """Compact `partitions` (default: all). A fully compacted table needs no merge on read."""
        if partitions is None:
            partitions = [
                name
                for name, paths in self.table.version().folders.items()
                if paths[1:]
            ]
        if partitions:
            self.table.replace(self.read(partitions), periods=partitions)

    def _affordable_periods(self) -> list[str]:
        """Select partitions to compact within the latest batch's budget, most fragmented first."""
        version = self.table.version()
        folders = version.folders
        candidates = [
            partition
            for partition in folders
            if len(folders[partition]) >= COMPACTION_FOLDER_THRESHOLD
        ]
        if len(candidates) < 2:
            return candidates
        candidates.sort(key=lambda partition: -len(folders[partition]))
        batch_df = self.table.read_folders(
            version, [folders[p][-1] for p in version.changed_periods]
        )
        return candidates[
            : max(
                COMPACTION_BUDGET
                * batch_df.count()
                // self.table.read(candidates[:1]).count(),
                1,
            )
        ]
