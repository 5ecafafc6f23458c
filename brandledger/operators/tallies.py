"""Additive aggregates that support retraction.

A sum alone can't distinguish a group that nets to zero from one with only null amounts or with no
remaining rows. Each aggregate therefore also tracks its row count and a non-null count per sum. All
of these are additive, so a contribution is retracted by adding its negation.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from brandledger.functions.expressions import named


@dataclass(frozen=True)
class AdditiveMeasures:
    """A set of measures: `row_count`, a sum per named amount and a count per named condition."""

    amounts: Mapping[str, str] = field(default_factory=dict)
    conditions: Mapping[str, str] = field(default_factory=dict)

    @property
    def measures(self) -> dict[str, str]:
        """The aggregate expression for each measure column."""
        return {
            "row_count": "count(*)",
            **{
                name: f"count_if({condition})"
                for name, condition in self.conditions.items()
            },
            **{name: f"sum({amount})" for name, amount in self.amounts.items()},
            **{
                f"{name}_values": f"count({amount})"
                for name, amount in self.amounts.items()
            },
        }

    def sums(self, over_clause: str = "") -> dict[str, str]:
        """Return expressions that merge partial aggregates, windowed if given an `OVER` clause."""
        sums = {name: f"sum({name}) {over_clause}" for name in self.measures}
        for name in self.amounts:
            amount = f"coalesce({sums[name]}, 0)"
            sums[name] = (
                f"if({sums[f'{name}_values']} = 0 AND {amount} = 0, NULL, {amount})"
            )
        return sums

    def of(self, df: DataFrame, *keys: str | Column) -> DataFrame:
        """Group `df` by `keys` and compute the measures."""
        return df.groupBy(*keys).agg(*named(**self.measures))

    def times(self, aggregates: DataFrame, factor: str) -> DataFrame:
        """Multiply every measure by `factor`, which may be negative, preserving column types."""
        dtypes = dict(aggregates.dtypes)
        scaled = {
            name: expr(f"{name} * {factor}").cast(dtypes[name])
            for name in self.measures
        }
        return aggregates.withColumns(scaled)

    def add_up(self, aggregates: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
        """Merge partial aggregates by `keys`, also computing any `extra_aggs`.

        A sum with no non-null values is null, as if recomputed from the remaining rows.
        """
        return aggregates.groupBy(*keys).agg(*named(**self.sums(), **extra_aggs))

    def net(self, aggregates: DataFrame, *keys: str) -> DataFrame:
        """Merge like `add_up`, then drop groups whose measures all net to zero."""
        return self.add_up(aggregates, *keys).where(
            " OR ".join(f"{m} <> 0" for m in self.measures)
        )
