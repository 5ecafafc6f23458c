"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), in pure Spark SQL.

Each source is first replicated as many whole times as fit in its target. The remainder gives each
document an inclusion probability for one extra copy, proportional to its importance. Documents
whose probability reaches 1 are always included. The others are ranked by the odds of a uniform
random value divided by their inclusion odds, and a fixed-size sample is taken in ascending order.

A fixed document count yields a fixed word count only if lengths are similar. Sampling is therefore
stratified by length, and each stratum's sample size is computed deterministically.

Only ids and counts are shuffled. Ranks and running totals are computed in slices, which handles
both heavily skewed sources and as many sources as documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    xxhash64,
    zeroifnull,
)

from brandledger.functions.expressions import literal, named
from brandledger.llm.batches import temp_column_name, sanitize_text
from brandledger.operators.grouping import union_by_name, with_running_totals
from brandledger.sources.workspace import materialize_to_files

# Document lengths within a length class differ by less than 20%.
CLASSES_PER_DOUBLING = 4
STRATUM_KEYS = ["source_key", "length_class"]
# Non-null key that sorts sources by code point, with the null source last.
SOURCE_KEY_EXPR = "coalesce(concat('0', string(source)), '1')"

type Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.5,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each (`doc_id`, `source`, `text`) row to include in the mix.

    `budget` times the total word count is allocated to sources by `weights`: either a mapping, where
    missing sources get weight 0, or a sequence cycled over sources in code-point order, null last.
    Each `target` is capped at `max_copies` times its `source_size`, and the excess is redistributed
    by weight. `size` is a row's word count and `taken` is its total across copies. `chance` is the
    inclusion probability for one extra copy and scales with `importance`, an expression over `size`
    and the input columns that defaults to 1 if null or omitted and is clamped to [1e-6, 1e6].

    A source deviates from its target by at most about half its longest document, and less when
    shorter ones can compensate. Rows without words are never sampled. Every row gets a result,
    which is deterministic for the same rows and `seed`. Duplicate rows share a `row_key` and tie in
    rank, so a sample may include only some of them. Other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if min(weight_values, default=-1) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "a mix needs weights and a budget of 0 or more, and at least one copy"
        )
    importance_col = coalesce(lit(None) if importance is None else importance, lit(1.0))
    doc_stats = materialize_to_files(
        docs.withColumn("size", word_count()).select(
            "doc_id",
            "source",
            "size",
            expr(SOURCE_KEY_EXPR).alias("source_key"),
            _row_key().alias("row_key"),
            least(greatest(importance_col, lit(1e-6)), lit(1e6)).alias("importance"),
        )
    )
    targets = materialize_to_files(_targets(doc_stats, weights, budget, max_copies))
    probabilities = _with_inclusion_probabilities(doc_stats, targets)
    needs_sampling = "chance > 0 AND chance < 1"
    sampled = _pareto_sample(probabilities.where(needs_sampling), seed)
    certain = probabilities.where(f"NOT ({needs_sampling})").selectExpr(
        "*", "chance = 1 AS is_drawn"
    )
    copies = "if(size = 0, 0, whole_copies + int(is_drawn))"
    return union_by_name(sampled, certain).select(
        *("doc_id", "source", "row_key", "size", "source_size", "target"),
        *named(chance="double(chance)", copies=copies, taken=f"size * {copies}"),
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row as specified by `plan_mix`, adding a 1-based `copy` number.

    Rows with the same id, source and text are deduplicated and their copy counts are summed.
    """
    key_col = temp_column_name()
    copies_col = temp_column_name()
    grouped_plan = plan.where("copies > 0").groupBy(col("row_key").alias(key_col))
    distinct_docs = docs.withColumn(key_col, _row_key()).dropDuplicates([key_col])
    return (
        distinct_docs.join(grouped_plan.agg(F.sum("copies").alias(copies_col)), key_col)
        .withColumn("copy", explode(sequence(lit(1), copies_col)))
        .drop(key_col, copies_col)
    )


def word_count(column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(sanitize_text(column), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def _row_key() -> Column:
    return expr(
        f"concat_ws(' ', string(doc_id), xxhash64({SOURCE_KEY_EXPR}, string(text)))"
    )


def _targets(
    doc_stats: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target, `whole_copies` and remaining word budget (`left`)."""
    sources = doc_stats.groupBy("source_key").agg(*named(source_size="sum(size)"))
    numbered = with_running_totals(
        sources, [], [col("source_key")], n="1", words="source_size"
    )
    if isinstance(weights, Mapping):
        keys = ("1" if source is None else f"0{source}" for source in weights)
        pairs = (
            f"{literal(k)}, {literal(float(w))}" for k, w in zip(keys, weights.values())
        )
        weight = f"zeroifnull(try_element_at(map({', '.join(pairs)}), source_key))"
    else:
        cycle = ", ".join(literal(float(weight)) for weight in weights)
        weight = f"array({cycle})[int((n_so_far - 1) % {len(weights)})]"
    buckets = numbered.selectExpr(
        "source_key",
        "source_size",
        f"{literal(float(budget))} * words_total AS amount",
        f"{literal(max_copies)} * source_size AS capacity",
        f"CAST({weight} AS decimal(28, 15)) AS weight",
    )
    level = _solve_water_filling(buckets, []).scalar()
    whole_copies = "int(floor(zeroifnull(try_divide(target, source_size))))"
    return (
        buckets.withColumn(
            "target", least("capacity", zeroifnull(level) * col("weight"))
        )
        .selectExpr(
            "source_key", "source_size", "target", f"{whole_copies} AS whole_copies"
        )
        .selectExpr("*", "target - whole_copies * source_size AS left")
    )


def _with_inclusion_probabilities(
    doc_stats: DataFrame, targets: DataFrame
) -> DataFrame:
    """Join the source targets and add `chance`, scaled to sample an expected `left` words each."""
    buckets = (
        doc_stats.groupBy("source_key", "importance")
        .agg(*named(capacity="sum(size)"))
        .join(
            targets.selectExpr("source_key", "left AS amount").where("amount > 0"),
            "source_key",
        )
        .selectExpr("*", "CAST(capacity * importance AS decimal(28, 6)) AS weight")
    )
    # Materialize so that Spark has accurate size statistics when choosing a join strategy.
    levels = materialize_to_files(
        targets.join(
            _solve_water_filling(buckets, ["source_key"]), "source_key", "left"
        )
    )
    probability = "if(size = 0, 0, least(zeroifnull(level) * importance, 1))"
    return doc_stats.join(levels, "source_key").selectExpr(
        "*", f"CAST({probability} AS decimal(13, 12)) AS chance"
    )


def _solve_water_filling(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each group's `level` at which `least(capacity, level * weight)` sums to its `amount`.

    Buckets saturate in order of capacity / weight. Treating those before a given bucket as saturated
    and the rest as unbounded gives a lower bound on the level, which is exact for the first
    unsaturated bucket. Weights are decimals, so their sums don't depend on row order.
    """
    order = [expr("capacity / double(weight)"), xxhash64(*buckets.columns)]
    eligible = buckets.where("weight > 0")
    running = with_running_totals(
        eligible, keys, order, room="capacity", width="weight"
    )
    level = "(amount - (room_so_far - capacity)) / double(width_total - width_so_far + weight)"
    return running.groupBy(*keys).agg(*named(level=f"max({level})"))


def _pareto_sample(df: DataFrame, seed: int) -> DataFrame:
    """Flag the sampled rows with `is_drawn`. Every `chance` must be strictly between 0 and 1."""
    df = df.selectExpr("*", f"int(log2(size) * {CLASSES_PER_DOUBLING}) AS length_class")
    uniform = (
        f"(shiftrightunsigned(xxhash64({literal(seed)}, row_key), 12) + 0.5D) / {2**52}"
    )
    order = [expr(f"{_odds(uniform)} / {_odds('double(chance)')}"), col("row_key")]
    ranked = with_running_totals(df, STRATUM_KEYS, order, rank="1")
    with_sizes = ranked.join(
        materialize_to_files(_compute_sample_sizes(df)), STRATUM_KEYS
    )
    return with_sizes.selectExpr("*", "rank_so_far <= sample_size AS is_drawn")


def _odds(probability: str) -> str:
    return f"({probability} / (1 - {probability}))"


def _compute_sample_sizes(df: DataFrame) -> DataFrame:
    """Compute each stratum's `sample_size` as the rounded sum of its inclusion probabilities.

    Length classes are processed longest first, carrying the rounding error in words to the next. A
    source has at most on the order of a hundred classes.
    """
    strata = df.groupBy(STRATUM_KEYS).agg(
        *named(
            members="count(*)",
            words="double(sum(chance * size))",
            mean="double(sum(chance * size)) / double(sum(chance))",
        )
    )
    count = (
        "least(greatest(bigint(round((c.words + done.carry) / c.mean)), 0), c.members)"
    )
    sizes = f"""aggregate(
        classes,
        struct(0D AS carry, CAST(array() AS array<bigint>) AS sizes),
        (done, c) -> struct(
            done.carry + c.words - {count} * c.mean AS carry,
            array_append(done.sizes, {count}) AS sizes
        )
    ).sizes"""
    longest_first = (
        "sort_array(collect_list(struct(length_class, members, words, mean)), false)"
    )
    return (
        strata.groupBy("source_key")
        .agg(*named(classes=longest_first))
        .selectExpr("source_key", "classes.length_class", f"{sizes} AS sample_size")
        .selectExpr("source_key", "inline(arrays_zip(length_class, sample_size))")
    )
