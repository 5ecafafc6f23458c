"""Detect and collapse repeated word sequences produced by faulty generators and scrapers.

See `synchronising_sets` for the search algorithm. Each text is processed within its partition, so
no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from brandledger.llm.arrays import RaggedArray, lengths_to_offsets
from brandledger.llm.batches import with_computed_columns
from brandledger.llm.synchronising_sets import (
    MIN_REPEATS,
    range_coverage_mask,
    find_runs,
)
from brandledger.llm.text import TextBatch

RUN_SCHEMA = "struct<start bigint, length bigint, period bigint>"


def collapse_periodic_runs(
    docs: DataFrame, *, min_repeats: int = MIN_REPEATS, min_words: int = 6
) -> DataFrame:
    """Add each text's periodic `runs`, and `collapsed_text` with only the first period of each run.

    A run is a maximal span in which words `period` apart are identical, using the smallest such
    period. Its `length` is at least `min_words` words and `min_repeats` periods, and its `start` is
    a 0-based word index. Runs may overlap or nest, and are sorted by start and then period. A word
    is removed if it is in any run past that run's first period, and the remaining words are joined
    with single spaces. A text without words has no runs and collapses to "".
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"a run needs at least {MIN_REPEATS} repeats: {min_repeats}")

    def collapse_batch(text: pa.Array) -> dict:
        batch = TextBatch(text)
        words = batch.spaced_words().to_binary()
        offsets = batch.word_offsets
        start, length, period = _find_word_runs(words, offsets)
        is_long_enough = length >= np.maximum(min_words, min_repeats * period)
        start = start[is_long_enough]
        length = length[is_long_enough]
        period = period[is_long_enough]

        by_text = RaggedArray(start, np.searchsorted(start, offsets))
        fields = {
            "start": start - offsets[by_text.owners],
            "length": length,
            "period": period,
        }
        runs = pa.ListArray.from_arrays(
            by_text.offsets, pa.record_batch(fields).to_struct_array()
        )
        keep_mask = ~range_coverage_mask(start + period, start + length, len(words))
        filtered = RaggedArray.of_binary(words.filter(keep_mask))
        joined = RaggedArray(
            filtered.values, filtered.offsets[lengths_to_offsets(keep_mask)[offsets]]
        ).to_binary()
        return {
            "runs": runs,
            "collapsed_text": pc.ascii_rtrim(joined.cast(pa.large_string()), " "),
        }

    return with_computed_columns(
        docs, collapse_batch, f"runs array<{RUN_SCHEMA}>, collapsed_text string"
    )


def _find_word_runs(
    words: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start indices in `words`, lengths and periods of the runs within each text."""
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text_indices = np.arange(len(offsets) - 1)
    symbols = np.insert(codes, offsets[1:], -1 - text_indices)
    start, end, period = find_runs(symbols, np.diff(offsets).max()).T
    return (
        start - np.searchsorted(offsets[1:] + text_indices, start),
        end - start,
        period,
    )
