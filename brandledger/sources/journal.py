"""A journal of each input's contribution to totals, so it can be retracted without its source rows.

A delivery appends its inputs' aggregates and, in the same commit, reversals for any inputs it
supersedes. The journal is append-only and always sums to a full recomputation over the active
inputs. Totals tables consume it entry by entry and track their own offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from brandledger.operators.grouping import union_by_name
from brandledger.operators.tallies import AdditiveMeasures
from brandledger.sources.deliveries import Delivery
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import SOURCE_INPUT_COLUMN

ENTRY_ID_EXPR = "concat(lpad(delivery, 10, '0'), '-', batch)"


class Journal:
    """Signed aggregates stored in `folder`, with one entry per batch of each delivery."""

    def __init__(
        self, spark: SparkSession, folder: str, measures: AdditiveMeasures
    ) -> None:
        self.tally = measures
        # An existing journal keeps its original partition expression; the entry ids are the same.
        partition_expr = (
            StoredTable(spark, folder).version().partition_by or ENTRY_ID_EXPR
        )
        self.table = StoredTable(spark, folder, partition_expr)

    def post(
        self, delivery: Delivery, aggregates_df: DataFrame, batch: str = "1"
    ) -> None:
        """Commit a delivery's aggregates, grouped by `SOURCE_INPUT_COLUMN` and any other keys.

        `batch` is a SQL expression over those keys that splits the delivery into entries. It must
        evaluate to a value from 1 to 9.
        """
        superseded_ids = {delivery_id for _, delivery_id in delivery.superseded}
        if entry_ids := [
            entry_id
            for entry_id in self._entries()
            if int(entry_id[:10]) in superseded_ids
        ]:
            superseded_keys = pa.table(
                dict(zip((SOURCE_INPUT_COLUMN, "delivery"), zip(*delivery.superseded)))
            )
            posted_df = self.table.read(entry_ids).where("row_count > 0")
            superseded_df = posted_df.join(
                self.table.spark.createDataFrame(superseded_keys),
                superseded_keys.column_names,
            )
            aggregates_df = union_by_name(
                aggregates_df,
                self.tally.times(superseded_df.select(aggregates_df.columns), "-1"),
            )
        entry_columns = {"delivery": lit(delivery.name), "batch": expr(batch)}
        self.table.append(
            aggregates_df.withColumns(entry_columns), delivery.name, is_balanced=True
        )

    def unread_by(self, totals: StoredTable) -> Iterator[tuple[int, DataFrame]]:
        """Yield each entry not yet applied to `totals`, with the batch id to commit it under."""
        offset = totals.version().next_batch
        for batch_id, entry_id in enumerate(self._entries()[offset:], offset):
            yield batch_id, self.table.read([entry_id])

    def _entries(self) -> list[str]:
        return sorted(self.table.version().folders)
