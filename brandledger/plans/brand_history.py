"""Incrementally maintained daily brand sales for the scorecards, equivalent to a full recompute.

The table is a join of sales and the catalog, and either side may change. Sales are journalled per
listing and day, a grain independent of the catalog. A new or corrected input is joined only to the
catalog; a changed catalog is joined only to the journal, and only for listings whose brands changed.
Neither update rereads previously ingested sales, and each is applied in a single commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandledger.functions.dates import truncate_to_day, truncate_to_month
from brandledger.functions.expressions import literal, named
from brandledger.operators import sales
from brandledger.operators.sales import DAY_BRAND, SALES_MEASURES
from brandledger.plans import inputs
from brandledger.plans.loads import period_partitioned_table
from brandledger.settings import DEFAULTS, Settings
from brandledger.sources.deliveries import Delivery, IncrementalLoader
from brandledger.sources.editions import VersionedWeights
from brandledger.sources.journal import Journal
from brandledger.sources.schemas import with_optional_columns
from brandledger.sources.stored_table import Batch
from brandledger.sources.tables import (
    BRAND_CATALOG,
    SOURCE_INPUT_COLUMN,
    Source,
    Tables,
    open_tables,
)
from brandledger.sources.workspace import resolve_output_dir

_LOAD_STRUCT = f"struct(loaded_in, {', '.join(SALES_MEASURES.measures)})"


class BrandHistory:
    """Maintains the `daily_brand_sales` table along with its journal and catalog versions."""

    def __init__(self, spark: SparkSession, base_dir: str, settings: Settings) -> None:
        self.settings = settings
        self.table = period_partitioned_table(
            spark, f"{base_dir}/daily_brand_sales", "order_date", settings
        )
        self.journal = Journal(spark, f"{self.table.folder}/journal", SALES_MEASURES)
        countries = sorted(settings.countries)
        self._catalog = VersionedWeights(
            self.table, SALES_MEASURES, "listing_id", "left", countries=countries
        )

    def adopt(self, weights: DataFrame) -> None:
        """Apply the given listing-to-brand weights retroactively to the full history."""
        self._restate()
        self.catch_up()
        self._catalog.enter(weights)
        self._restate()

    def add(self, delivery: Delivery) -> None:
        """Ingest a sales delivery, replacing any inputs it supersedes."""
        sales_df = sales.filter_countries(delivery.rows, self.settings.countries)
        sales_df = with_optional_columns(sales_df, "hourly_sales").where(
            "order_date IS NOT NULL"
        )
        grain = named(
            order_date=truncate_to_day("order_date"),
            loaded_in=truncate_to_month("loaded_at"),
        )
        aggregates = SALES_MEASURES.of(
            sales_df, SOURCE_INPUT_COLUMN, "listing_id", *grain
        )
        self.journal.post(delivery, aggregates, batch=self._batch("loaded_in"))
        self.catch_up()

    def catch_up(self) -> None:
        """Merge each unapplied journal entry into the partitions it affects."""
        for batch_id, entry in self.journal.unread_by(self.table):
            self._merge(self._catalog.weighted(entry), batch_id)
        if self.journal.table.exists() and not self.table.exists():
            self.table.replace(
                _aggregate_by_day_and_brand(
                    self._catalog.weighted(self.journal.table.read())
                )
            )

    def read(self) -> DataFrame:
        """Return totals per day and brand, with the highest load batch contributing to each."""
        last_batch = named(last_batch=self._batch("array_max(loads.loaded_in)"))
        return self.table.read().select(
            *DAY_BRAND, *SALES_MEASURES.amounts, *last_batch
        )

    def _restate(self) -> None:
        """Reattribute sales of listings changed by the latest catalog, unless already applied."""
        if batch := self._catalog.unapplied():
            self._merge(
                self._catalog.moves(
                    self.journal.table.read().drop(SOURCE_INPUT_COLUMN)
                ),
                batch,
            )

    def _merge(self, aggregates: DataFrame, batch: Batch) -> None:
        if not self.table.exists():
            self.table.replace(_aggregate_by_day_and_brand(aggregates), batch)
            return
        # Keep one row per load month here; the merge collects them into one array per day and brand.
        load_totals = SALES_MEASURES.net(aggregates, *DAY_BRAND, "loaded_in")
        changes = load_totals.selectExpr(
            *DAY_BRAND, *SALES_MEASURES.measures, f"array({_LOAD_STRUCT}) AS loads"
        )
        self.table.merge(changes, _merge_daily_totals, batch)

    def _batch(self, month_expr: str) -> str:
        prior_month, current_month = (
            literal(self.settings.calendar.month(n).first) for n in (-1, 0)
        )
        return f"CASE WHEN {month_expr} >= {current_month} THEN 3 WHEN {month_expr} >= {prior_month} THEN 2 ELSE 1 END"


def refresh_daily_brand_sales(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    *,
    delivery: str | None = None,
    full_copy: bool = False,
) -> DataFrame:
    """Merge newly loaded sales into the daily brand sales table, correcting historical days.

    New sales are read once and merged in three batches by `loaded_at`: 1 is null or before last
    month, 2 is last month and 3 is anything later. A changed file or stored partition replaces all
    of its previous contribution. A changed catalog or brand rule restates the history first.
    Changing the countries is rejected, since sales for other countries were never stored.

    With `full_copy`, the source is a full snapshot and anything missing from it is retracted;
    otherwise a file removed from the feed is treated as archived. A `Tables` source must be either
    a full snapshot or an increment named by `delivery`, which replaces any earlier one of that name.
    """
    if (delivery is not None) != (isinstance(source, Tables) and not full_copy):
        raise ValueError(
            "give either delivery or full_copy for Tables; folders take no delivery"
        )
    tables = open_tables(spark, source, "hourly_sales", *BRAND_CATALOG)
    history = BrandHistory(spark, resolve_output_dir(spark, output_dir), settings)
    history.adopt(inputs.brand_weights(tables, settings))
    loader = IncrementalLoader("hourly_sales", history.journal.table)
    if isinstance(source, Tables):
        history.add(
            loader.hand_over(
                tables.hourly_sales, delivery or "", is_full_copy=full_copy
            )
        )
    else:
        for new_delivery in loader.deliveries(source, is_full_copy=full_copy):
            history.add(new_delivery)
    return history.read()


def restate_brand_history(
    spark: SparkSession, source: Source, settings: Settings, output_dir: str
) -> DataFrame:
    """Apply the source's catalog and the brand rules to the stored history and return the diff.

    No sales input is required. The result has a row for each day and brand in either version, with
    its old and new totals and an `outcome`: added, removed, changed or same.
    """
    weights = inputs.brand_weights(open_tables(spark, source, *BRAND_CATALOG), settings)
    history = BrandHistory(spark, output_dir, settings)
    history.catch_up()
    before = history.read()
    history.adopt(weights)
    return sales.compare_daily_sales(before, history.read())


def _aggregate_by_day_and_brand(aggregates: DataFrame) -> DataFrame:
    """Aggregate to one row per day and brand, with a breakdown by load month in `loads`.

    Both aggregation levels share one shuffle. `loads` is bounded at one entry per calendar month,
    and a window collects it in one sorted pass, whereas an aggregate would sort and serialize twice.
    """
    load_totals = SALES_MEASURES.net(
        aggregates.repartition(*DAY_BRAND), *DAY_BRAND, "loaded_in"
    )
    window_spec = f"PARTITION BY {', '.join(DAY_BRAND)} ORDER BY loaded_in"
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    window_cols = named(
        **SALES_MEASURES.sums(unbounded_window),
        loads=f"collect_list({_LOAD_STRUCT}) {unbounded_window}",
        place=f"row_number() OVER ({window_spec})",
    )
    return load_totals.select(*DAY_BRAND, *window_cols).where("place = 1").drop("place")


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    return _aggregate_by_day_and_brand(days.selectExpr(*DAY_BRAND, "inline(loads)"))
