"""A salted left join that handles key skew on either side.

Spark splits a hot key in a left join only on the left side, and only if its compressed size is
large, so one task may still have to sort millions of rows. A key with thousands of lookup rows also
fans out even a few left rows into more than one task can write. Both kinds of key are salted in two
dimensions (fragment and replicate): lookup rows are hashed into fragments and left rows into
slices, and each (fragment, slice) pair of this salt grid is joined separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, broadcast, coalesce, explode, expr, lit

from brandledger.functions.expressions import named
from brandledger.operators.grouping import (
    count_occurrences,
    is_broadcastable,
    union_by_name,
)
from brandledger.sources.workspace import materialize_to_files

FRAGMENT_ROWS, SLICE_ROWS = 256, 50_000
# A key exceeds MAX_SLICES only if its left row count requires more slices.
MAX_FRAGMENTS, MAX_SLICES = 1024, 8
# Salt only the most skewed keys to bound the broadcast size. Other keys join as usual.
MAX_HOT_KEYS = 10_000


def left_join_crowded(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the same rows as `rows.join(lookup, key, "left")`, salting hot keys across tasks.

    Salts depend only on row content, so they are deterministic across task retries. Duplicate
    lookup rows would hash alike, so they are counted and the count is split across fragments.
    Tasks hold only lookup rows in memory; `rows` is the streamed side and is never sorted.
    """
    non_null_lookup = lookup.where(f"{key} IS NOT NULL")
    lookup_counts = materialize_to_files(
        count_occurrences(non_null_lookup, "copies", *lookup.columns)
    )
    join_strategy = "broadcast" if is_broadcastable(lookup_counts) else "shuffle_hash"
    salt_grids = broadcast(_hot_key_salt_grids(rows, lookup_counts, key))

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(salt_grids, key, "left").fillna({"fragments": 1, "slices": 1})

    row_hash = f"hash({', '.join(rows.columns)})"
    salted_left = with_salt_counts(rows).selectExpr(
        *rows.columns,
        "fragments > 1 AS is_crowded",
        # Null keys never match, so those rows can go to any partition.
        f"if({key} IS NULL, {row_hash}, if(slices = 1, 0, pmod({row_hash}, slices))) AS slice",
        "explode(sequence(0, fragments - 1)) AS fragment",
    )
    salted_right = (
        with_salt_counts(lookup_counts)
        .selectExpr(
            "*", f"int(least(ceil(copies / {FRAGMENT_ROWS}), fragments)) AS pieces"
        )
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
        .selectExpr(
            *lookup.columns,
            "int((copies + piece) DIV pieces) AS copies",
            f"(pmod(hash({', '.join(lookup.columns)}), fragments) + piece) % fragments AS fragment",
            "explode(sequence(0, slices - 1)) AS slice",
        )
    )
    return (
        salted_left.join(
            salted_right.hint(join_strategy), [key, "fragment", "slice"], "left"
        )
        .where("copies IS NOT NULL OR NOT is_crowded")
        .withColumn(
            "copy", explode(array_repeat(lit(True), coalesce("copies", lit(1))))
        )
        .select(*dict.fromkeys([key, *rows.columns, *lookup.columns]))
    )


def _hot_key_salt_grids(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Compute `fragments` and `slices` for the most skewed keys; `lookup` needs `copies` counts."""
    num_fragments = (
        f"int(least(ceil(coalesce(sum(copies), 1) / {FRAGMENT_ROWS}), {MAX_FRAGMENTS}))"
    )
    min_slices = f"int(ceil(count_if(copies IS NULL) / {SLICE_ROWS}))"
    num_slices = f"greatest(least({num_fragments}, {MAX_SLICES}), {min_slices})"
    return (
        union_by_name(rows.select(key), lookup.select(key, "copies"))
        .where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*named(fragments=num_fragments, slices=num_slices))
        .where("slices > 1")
        .orderBy(expr("bigint(fragments) * slices").desc(), key)
        .limit(MAX_HOT_KEYS)
    )
