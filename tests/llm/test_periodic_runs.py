"""Tests for periodic run detection on synthetic text, checked against brute force."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brandledger.llm import queries, synchronising_sets
from brandledger.llm.hashing import mix
from brandledger.llm.periodic_runs import collapse_periodic_runs
from brandledger.llm.synchronising_sets import find_runs, find_synchronising_positions
from tests.llm.support import documents, make_edge_case_rows, words
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_runs(tokens, min_repeats=4, min_length=6):
    """Return `(start, length, period)` runs by comparing the sequence to itself at every period."""
    periods = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(tokens, tokens[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_length, min_repeats * period):
                periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def collapse_runs(tokens, runs):
    dropped_positions = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(tokens) if n not in dropped_positions)


def build_expected_report_row(doc_id, tokens):
    runs = brute_force_runs(tokens)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=(None,) * 3)
    texts = (
        "".join("{},{},{}\n".format(*run) for run in runs),
        collapse_runs(tokens, runs),
    )
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
    return (
        doc_id,
        len(runs),
        *top_run,
        1000 * top_run[1] // top_run[2] if runs else None,
        *digests,
    )


def nested_loops(seed, size=700):
    """Generate nested repetitions over a small alphabet, many of them about four periods long."""
    rng = random.Random(seed)

    def generate_segment(length):
        if length < 4 or rng.random() < 0.15:
            return rng.choices(range(2 + seed % 3), k=length)
        if rng.random() < 0.4:
            return generate_segment(
                split := rng.randrange(1, length)
            ) + generate_segment(length - split)
        pattern = generate_segment(
            max(length // rng.choice([3, 4, 4, 4, 5, 9, 30]) + rng.randint(0, 1), 1)
        )
        return (pattern * length)[:length]

    return generate_segment(size)


def detect_runs(tokens):
    runs = find_runs(np.array([*tokens, -1], np.int64), len(tokens)).tolist()
    return [(start, end - start, period) for start, end, period in runs]


@pytest.mark.parametrize(
    "seeds", [range(n, n + 40) for n in range(0, 160, 40)], ids=str
)
def test_detects_all_nested_and_overlapping_runs(seeds):
    for tokens in map(nested_loops, seeds):
        assert detect_runs(tokens) == brute_force_runs(tokens, min_length=0)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=20), st.integers(1, 6)),
        max_size=6,
    )
)
def test_matches_brute_force_on_arbitrary_repetitions(repetitions):
    tokens = [token for pattern, count in repetitions for token in pattern * count]
    assert detect_runs(tokens) == brute_force_runs(tokens, min_length=0)


def test_detection_threshold_is_four_repeats_for_every_period():
    for period in range(1, 140):
        for pattern in (list(range(period)), [0] * (period - 1) + [1]):
            assert (0, 4 * period, period) in detect_runs(pattern * 4)
            assert period not in [run[2] for run in detect_runs((pattern * 4)[1:])]


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(
        synchronising_sets, "mix", lambda values: mix(values) % np.uint64(6)
    )
    for tokens in map(nested_loops, range(30)):
        assert detect_runs(tokens) == brute_force_runs(tokens, min_length=0)


def test_synchronising_set_is_sparse_consistent_and_skips_highly_periodic_regions():
    window_size = 32
    passage = random.Random(0).choices(range(1000), k=3000)
    tokens = [*passage, *[1, 2, 3] * 400, *passage]
    hashes = np.array(
        [
            hash(tuple(tokens[n : n + window_size]))
            for n in range(len(tokens) - window_size + 1)
        ]
    )
    positions = find_synchronising_positions(
        mix(hashes), window_size, np.array([[3000, 4200, 3]])
    )
    prefix_positions = positions[positions <= 3000 - 2 * window_size]
    suffix_positions = positions[positions >= 4200]
    assert np.array_equal(prefix_positions, suffix_positions - 4200)
    assert (
        np.diff(prefix_positions).max()
        <= window_size
        < 3 * np.diff(prefix_positions).mean()
    )
    assert not ((positions >= 3000) & (positions <= 4200 - 2 * window_size)).any()


def test_drops_words_repeated_by_any_run(spark):
    text = "go  a a a a a a\nb a b a b a b a\tstop A a A a a"
    (row,) = collapse_periodic_runs(documents(spark, [(1, text)])).collect()
    assert [tuple(run) for run in row.runs] == [(1, 6, 1), (6, 9, 2)]
    assert row.collapsed_text == "go a b stop A a A a a"


def test_report_matches_brute_force_on_edge_cases_and_ties(spark):
    periodic_rows = [
        (100 + n, " ".join("aäb🙂"[x] for x in nested_loops(n, 300))) for n in range(40)
    ]
    # Runs with equal exponents, and texts that would form a run only if concatenated.
    tie_and_boundary_rows = [
        (200, "x " * 6 + "a b " * 6 + "y " * 6),
        *((201, "z z z") for _ in range(12)),
    ]
    rows = [*make_edge_case_rows(3000), *periodic_rows, *tie_and_boundary_rows]
    report_df = queries.periodic_run_report(
        documents(spark, rows, "runs", "top", "start", "length")
    )
    assert_same_rows(
        collect_sorted_rows(report_df),
        [build_expected_report_row(doc_id, words(text)) for doc_id, text in rows],
    )


def test_detects_runs_in_very_long_text_and_preserves_other_columns(spark):
    pattern = " ".join(f"w{n}" for n in range(70_001))
    docs_df = documents(
        spark, [(1, f"begin {f'{pattern} ' * 4}{'end ' * 9}")], "runs", "period"
    )
    (row,) = collapse_periodic_runs(docs_df).collect()
    assert [tuple(run) for run in row.runs] == [(1, 280_004, 70_001), (280_005, 9, 1)]
    assert (row.collapsed_text, row.period) == (f"begin {pattern} end", {"extra": 1})


def test_stricter_thresholds_preserve_shorter_runs(spark):
    token_lists = [[str(x) for x in nested_loops(seed)] for seed in range(10)]
    docs_df = documents(spark, enumerate(map(" ".join, token_lists)))
    collapsed_df = collapse_periodic_runs(docs_df, min_repeats=6, min_words=20)
    expected = [
        collapse_runs(tokens, brute_force_runs(tokens, 6, 20)) for tokens in token_lists
    ]
    assert collect_sorted_rows(collapsed_df, "doc_id", "collapsed_text") == list(
        enumerate(expected)
    )
    with pytest.raises(ValueError, match="at least 4 repeats"):
        collapse_periodic_runs(docs_df, min_repeats=3)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_has_no_runs(spark, rows):
    actual = collect_sorted_rows(queries.periodic_run_report(documents(spark, rows)))
    assert actual == [build_expected_report_row(doc_id, []) for doc_id, _ in rows]
