"""Deterministic sampling that depends on the data and a seed, not on row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from brandledger.functions.chance import exponential_from_hash
from brandledger.functions.dates import truncate_to_day
from brandledger.functions.expressions import literal, named
from brandledger.operators.grouping import count_occurrences

NUM_BUCKETS = 1024


def sample_per_day(
    df: DataFrame, timestamp_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows per `day` of `timestamp_col`, adding the day's count as `day_rows`.

    Sampling is uniform and without replacement, and duplicate rows count individually. It runs in
    two stages to minimize the shuffle: row counts determine the sample size of each hash bucket
    within a day, then rows are sampled from the selected buckets only.
    """
    if size < 1:
        raise ValueError(f"a sample needs a positive size, not {size}")
    bucketed = df.where(f"{timestamp_col} IS NOT NULL").select(
        *named(
            day=truncate_to_day(timestamp_col),
            bucket=f"pmod(xxhash64(*), {NUM_BUCKETS})",
            line="struct(*)",
        )
    )
    bucket_counts = count_occurrences(bucketed, "copies", "day", "bucket").select(
        "*",
        *named(day_rows="sum(copies) OVER (PARTITION BY day)", wanted=literal(size)),
    )
    bucket_samples = _sample_without_replacement(
        bucket_counts, ["day"], "bucket", size, seed
    )
    selected_buckets = count_occurrences(
        bucket_samples, "wanted", "day", "bucket", "day_rows"
    )
    # Safe to broadcast: at most one row per calendar day and bucket, regardless of table size.
    candidates = bucketed.join(broadcast(selected_buckets), ["day", "bucket"])
    row_counts = count_occurrences(candidates, "copies", *candidates.columns)
    # The hash skips nulls, so include the JSON to distinguish rows differing only in null position.
    sampled = _sample_without_replacement(
        row_counts, ["day", "bucket"], "struct(line, to_json(line))", size, seed
    )
    return sampled.select("day", "day_rows", "line.*")


def _sample_without_replacement(
    counts: DataFrame, group_cols: Sequence[str], id_expr: str, max_size: int, seed: int
) -> DataFrame:
    """Sample `wanted` items (at most `max_size`) per group, where a row represents `copies` items.

    Each item gets an exponentially distributed arrival time, and the earliest are selected. A
    row's interarrival time is also exponential, divided by its number of remaining items. Only the
    first few arrivals of the first few rows are therefore computed, regardless of the item count.
    """
    keys = ", ".join(group_cols)

    def interarrival_time(index: str) -> str:
        return f"{exponential_from_hash(f'luck, {index}')} / (copies - {index})"

    def rank_by(time_expr: str) -> str:
        return f"row_number() OVER (PARTITION BY {keys} ORDER BY {time_expr}, luck)"

    arrival_time = f"aggregate(sequence(0L, ball), 0D, (so_far, turn) -> so_far + {interarrival_time('turn')})"
    return (
        counts.select("*", *named(luck=f"xxhash64({literal(seed)}, {keys}, {id_expr})"))
        .select("*", *named(lot_place=rank_by(interarrival_time("0L"))))
        .where(f"lot_place <= {literal(max_size)}")
        .selectExpr("*", "explode(sequence(0L, least(copies, wanted) - 1)) AS ball")
        .select("*", *named(ball_place=rank_by(arrival_time)))
        .where("ball_place <= wanted")
    )
