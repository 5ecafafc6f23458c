"""Fuzzy name matching by edit distance, with exact results and no cross join.

Two strings within edit distance 2 become equal after deleting at most two characters from each
(symmetric delete). The deletions can always be made at the first mismatch from the start and from
the end. So a name of any length needs deletion variants only at its branch positions: the few
positions where it diverges from another name with the same prefix or suffix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandledger.functions.expressions import named
from brandledger.operators.grouping import among, union_by_name
from brandledger.sources.workspace import materialize


def nearest_names(names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return the closest known name as `suggestion`, with its `distance`, for each unknown name.

    Names are lowercased and trimmed for comparison. Both columns are null unless a known name is
    within edit distance 2. Ties resolve to the first name in byte order.
    """
    distinct_names = (
        union_by_name(
            names.select("name"), known_names.selectExpr("name", "true AS is_known")
        )
        .where("name IS NOT NULL")
        .groupBy("name")
        .agg(*named(is_known="count(is_known) > 0", text=_normalize_name_expr("name")))
    )
    variants = _deletion_variants(materialize(_with_branch_positions(distinct_names)))
    # Known names that differ only in the deleted characters match equally well for those deletions,
    # so keep only the first. This leaves few candidates per variant even if many names are similar.
    candidates = (
        variants.where("is_known")
        .groupBy("variant", "first_cut", "second_cut")
        .agg(*named(suggestion="min(name)"))
        .select("variant", "suggestion")
    )
    # With a threshold, levenshtein exits early and returns -1 for pairs that exceed it.
    distance = f"levenshtein(text, {_normalize_name_expr('suggestion')}, 2)"
    return (
        variants.where("NOT is_known")
        .join(candidates, "variant", "left")
        .select("name", "suggestion", *named(distance=distance))
        .groupBy("name")
        .agg(
            *named(
                best="min(struct(distance, suggestion)) FILTER (WHERE distance >= 0)"
            )
        )
        .select("name", "best.suggestion", "best.distance")
    )


def _normalize_name_expr(column: str) -> str:
    return f"lower(trim({column}))"


def _repartition_names(names: DataFrame) -> DataFrame:
    # The input is small, so Spark would use few partitions, but each name explodes into many rows.
    return names.repartition(names.sparkSession.sparkContext.defaultParallelism)


def _with_branch_positions(names: DataFrame) -> DataFrame:
    """Add each name's prefix (`early_forks`) and suffix (`late_forks`) branch positions."""
    hashed_names = names.selectExpr("*", "xxhash64(text) AS text_key")
    # `stem` is a hashed prefix or suffix; `position` is the index of the adjacent character.
    affixes_expr = """stack(2,
        true, xxhash64(true, left(text, shared)), shared + 1,
        false, xxhash64(false, right(text, shared)), length(text) - shared
    ) AS (is_early, stem, position)"""
    char_hash = "xxhash64(if(position = 0, '', substr(text, position, 1)))"
    affixes = (
        _repartition_names(hashed_names)
        .selectExpr("*", "explode(sequence(0, length(text))) AS shared")
        .selectExpr("*", affixes_expr)
        .select("text_key", "is_early", "stem", "position", *named(letter=char_hash))
    )
    branching_affixes = (
        affixes.groupBy("stem")
        .agg(*named(differ="min(letter) < max(letter)"))
        .where("differ")
    )
    position_aggs = named(
        early_forks="collect_set(position) FILTER (WHERE is_early)",
        late_forks="collect_set(position) FILTER (WHERE NOT is_early)",
    )
    branch_positions = (
        among(affixes, branching_affixes, "stem")
        .groupBy("text_key")
        .agg(*position_aggs)
    )
    return hashed_names.join(branch_positions, "text_key", "left")


def _deletion_variants(names: DataFrame) -> DataFrame:
    """Emit a hashed `variant` per name and pair of deletions; out-of-range deletions are no-ops."""
    first_positions = "array_union(array(0), coalesce(early_forks, array()))"
    second_positions = "array_union(array(first_cut + 1, length(text) + 1), coalesce(late_forks, array()))"
    variant_text = """concat(
        left(text, first_cut - 1),
        substr(text, first_cut + 1, second_cut - first_cut - 1),
        substr(text, second_cut + 1))"""
    return (
        _repartition_names(names)
        .selectExpr("*", f"explode({first_positions}) AS first_cut")
        .selectExpr("*", f"explode({second_positions}) AS second_cut")
        .where("first_cut < second_cut")
        .select("*", *named(variant=f"xxhash64({variant_text})"))
    )
