"""Order cancellation risk model, using only features available when the order is placed.

Vendor cardinality is too high for one-hot encoding, so each categorical feature (vendor, channel
and hour) is target encoded as a log lift: the category's historical cancellation rate relative to
the overall rate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from brandledger.functions.amounts import total
from brandledger.functions.expressions import literal, named
from brandledger.models.logistic import fit_logistic, probability
from brandledger.operators.grouping import prepare_for_skew_join, union_by_name
from brandledger.operators.orders import IS_CANCELED, current_orders
from brandledger.sources.stored_table import StoredTable
from brandledger.sources.tables import Tables
from brandledger.sources.workspace import materialize

CATEGORICAL_FEATURES = {
    "vendor": "main_vendor",
    "channel": "channel",
    "hour": "string(hour(purchase_date))",
}
FEATURES = {
    **{feature: f"coalesce({feature}_lift, 0)" for feature in CATEGORICAL_FEATURES},
    "has_price": "if(price > 0, 1, 0)",
    **{
        f"log_{column}": f"log1p(greatest({column}, 0))"
        for column in ("lines", "units", "price")
    },
}
N_FOLDS = 5
# Pseudo-count of orders used to smooth each category's rate towards the overall rate.
PRIOR_ORDERS = 100


def build_order_facts(tables: Tables) -> DataFrame:
    """Return each order's label, categorical features, and initial line count, units and price.

    The order's vendor is taken from its highest-priced line.
    """
    grouped_listings = tables.seller_listings.groupBy(*named(seller_listing_id="id"))
    vendors = prepare_for_skew_join(
        grouped_listings.agg(*named(vendor_name="min(vendor_name)")),
        "seller_listing_id",
    )
    line_aggs = named(
        lines="count(*)",
        units="sum(initial_quantity)",
        price="double(sum(initial_item_price))",
        main_vendor="max(struct(initial_item_price, vendor_name)).vendor_name",
    )
    lines = tables.order_items.join(vendors, "seller_listing_id", "left")
    categorical_exprs = {
        feature: f"coalesce({expr}, '')"
        for feature, expr in CATEGORICAL_FEATURES.items()
    }
    order_columns = named(order_id="id", is_canceled=IS_CANCELED, **categorical_exprs)
    return (
        current_orders(tables.order_headers)
        .join(lines.groupBy(*named(id="order_id")).agg(*line_aggs), "id", "left")
        .select(*order_columns, "purchase_date", "lines", "units", "price")
    )


@dataclass(frozen=True)
class CancellationModel:
    """Logistic regression `weights` and target encodings (`lifts`) keyed by `trait` and `value`."""

    weights: dict[str, float]
    lifts: DataFrame

    @classmethod
    def fit(cls, facts: DataFrame) -> CancellationModel:
        """Fit the model on `build_order_facts` rows for orders whose outcome is final.

        The weights are trained on out-of-fold encodings. Otherwise an order's label would leak
        into its own features and make rare vendors look informative.
        """
        facts_with_folds = facts.selectExpr(
            "*", f"pmod(xxhash64(order_id), {N_FOLDS}) AS fold"
        )
        counts = materialize(
            facts_with_folds.unpivot(
                ["fold", "is_canceled"], list(CATEGORICAL_FEATURES), "trait", "value"
            )
            .groupBy("trait", "value", "fold")
            .agg(*named(canceled="count_if(is_canceled)", placed="count(*)"))
        )
        base_rate_df = counts.selectExpr(
            f"({total('canceled')} + 1) / ({total('placed')} + 2) AS rate"
        )
        base_rate = literal(base_rate_df.first().rate)

        def build_lift_columns(canceled: str, placed: str) -> list[Column]:
            smoothed_lift = f"(({canceled}) / {base_rate} + {PRIOR_ORDERS}) / ({placed} + {PRIOR_ORDERS})"
            return named(lift=f"ln({smoothed_lift})")

        window = "OVER (PARTITION BY trait, value)"
        out_of_fold_lift = build_lift_columns(
            f"sum(canceled) {window} - canceled", f"sum(placed) {window} - placed"
        )
        examples = _with_lifts(
            facts_with_folds,
            counts.select("trait", "value", "fold", *out_of_fold_lift),
            "fold",
        )
        lifts = counts.groupBy("trait", "value").agg(
            *build_lift_columns("sum(canceled)", "sum(placed)")
        )
        training_df = materialize(examples.select("is_canceled", *named(**FEATURES)))
        return cls(
            fit_logistic(training_df, "is_canceled", {name: name for name in FEATURES}),
            lifts,
        )

    def score(self, facts: DataFrame) -> DataFrame:
        """Return `order_id`, `is_canceled` and predicted `risk` for `build_order_facts` rows."""
        risk = probability(self.weights, FEATURES)
        return _with_lifts(facts, self.lifts).select(
            "order_id", "is_canceled", *named(risk=risk)
        )

    def save(self, table: StoredTable) -> None:
        """Save lifts and weights in one table so that readers never see a mix of two models."""
        weight_rows = ", ".join(
            f"('weight', {literal(k)}, {literal(v)})" for k, v in self.weights.items()
        )
        table.replace(
            union_by_name(
                self.lifts,
                table.spark.sql(f"VALUES {weight_rows} AS w(trait, value, lift)"),
            )
        )

    @classmethod
    def load(cls, table: StoredTable) -> CancellationModel:
        """Load the model most recently saved to `table`."""
        model_df = table.read()
        weights = dict(
            model_df.where("trait = 'weight'").select("value", "lift").collect()
        )
        return cls(weights, model_df.where("trait <> 'weight'"))


def _with_lifts(facts: DataFrame, lifts: DataFrame, *join_keys: str) -> DataFrame:
    for feature in CATEGORICAL_FEATURES:
        feature_lifts = lifts.where(f"trait = {literal(feature)}")
        lookup = feature_lifts.selectExpr(
            f"value AS {feature}", *join_keys, f"lift AS {feature}_lift"
        )
        facts = facts.join(lookup, [feature, *join_keys], "left")
    return facts
