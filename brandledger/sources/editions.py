"""Versioned catalog weights, used to restate stored totals when the catalog changes.

Brand totals are per-listing aggregates multiplied by the catalog's weights. When a listing's
weights change, the totals are adjusted by its aggregates times the weight delta, and other listings
are unaffected. A new version (`edition`) is recorded before the totals are updated, so an
interrupted job replays the same change.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from brandledger.functions.expressions import named
from brandledger.operators.grouping import is_broadcastable, union_by_name
from brandledger.operators.tallies import AdditiveMeasures
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.workspace import materialize_to_files


class VersionedWeights:
    """Version history of the weights applied to `totals`: a `matches` count per `key` and brand.

    Aggregates for a key without weights count once under the null brand, or are dropped when
    `how="inner"`. `scope` holds the settings used to filter and date the aggregated rows. Rows
    outside the scope were never stored, so totals built with a different scope are rejected.
    """

    def __init__(
        self,
        totals: StoredTable,
        measures: AdditiveMeasures,
        key: str,
        how: str,
        **scope: object,
    ) -> None:
        self.totals = totals
        self.tally = measures
        self.key = key
        self.how = how
        self._table = StoredTable(totals.spark, f"{totals.folder}/catalogs", "edition")
        # The scope is persisted as the batch name of the first version.
        self._scope = json.dumps(scope, default=str)
        first_batch, *_ = self._table.version().batches or [self._scope]
        stored_scope = json.loads(first_batch)
        requested_scope = json.loads(self._scope)
        for name, value in requested_scope.items():
            if stored_scope.get(name) != value:
                raise ValueError(
                    f"{totals.folder} is kept for other {name}: {stored_scope.get(name)}"
                )

    def enter(self, weights_df: DataFrame) -> None:
        """Record the weights as a new version if they changed. Requires no `unapplied` version."""
        latest_version, batch = self._latest, self._scope
        if latest_version:
            weights_df = materialize_to_files(weights_df)
            if _weight_deltas(self._weights(latest_version), weights_df).isEmpty():
                return
            # A batch name marks a version that requires existing totals to be restated.
            batch = f"catalog {latest_version + 1}" if self.totals.exists() else None
        self._table.append(
            weights_df.withColumn("edition", lit(latest_version + 1)), batch
        )

    def unapplied(self) -> str | None:
        """Return the batch name for the latest version's `moves`, or None if none are pending."""
        batch = f"catalog {self._latest}"
        return (
            batch if self._table.holds(batch) and not self.totals.holds(batch) else None
        )

    def weighted(
        self, aggregates_df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Attribute per-key aggregates to brands using `version`'s weights (default: latest)."""
        return self._times(
            aggregates_df, self._weights(version or self._latest), self.how
        )

    def moves(self, aggregates_df: DataFrame) -> DataFrame:
        """Return the signed adjustments the latest version makes to these aggregates' totals."""
        latest_version = self._latest
        old_df = self._weights(latest_version - 1)
        new_df = self._weights(latest_version)
        if self.how == "left":
            old_df, new_df = self._with_unbranded(old_df, new_df), self._with_unbranded(
                new_df, old_df
            )
        return self._times(
            aggregates_df, materialize_to_files(_weight_deltas(old_df, new_df)), "inner"
        )

    @property
    def _latest(self) -> int:
        return self._table.version().number

    def _weights(self, version: int) -> DataFrame:
        return self._table.read([str(version)]).drop("edition")

    def _with_unbranded(self, weights_df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Add one match under the null brand for each key that appears only in `other_df`."""
        missing_keys_df = (
            other_df.select(self.key).distinct().join(weights_df, self.key, "left_anti")
        )
        return union_by_name(weights_df, missing_keys_df.withColumn("matches", lit(1)))

    def _times(
        self, aggregates_df: DataFrame, weights_df: DataFrame, how: str
    ) -> DataFrame:
        # Each key has few weights but many aggregate rows; a hash join avoids sorting them.
        lookup_df = (
            weights_df
            if is_broadcastable(weights_df)
            else weights_df.hint("shuffle_hash")
        )
        return self.tally.times(
            aggregates_df.join(lookup_df, self.key, how), "coalesce(matches, 1)"
        )


def _weight_deltas(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the non-zero differences in `matches`, computed as new minus old."""
    signed_df = union_by_name(new_df, old_df.withColumn("matches", -col("matches")))
    deltas_df = signed_df.groupBy(new_df.drop("matches").columns).agg(
        *named(matches="sum(matches)")
    )
    return deltas_df.where("matches <> 0")
