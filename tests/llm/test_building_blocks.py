"""The algorithms that run inside tasks, each against a slow and obvious version."""

from __future__ import annotations

from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brandledger.llm.arrays import RaggedArray
from brandledger.llm.batches import runs
from brandledger.llm.chain import forward_backward
from brandledger.llm.fitting import SparseRows, fit_logistic, sigmoid
from brandledger.llm.hilbert import compute_hilbert_keys
from brandledger.llm.label_model import estimate_accuracies
from brandledger.llm.min_cut import label_by_min_cut
from brandledger.llm.perfect_hash import PerfectHash
from brandledger.llm.text import TextBatch
from tests.llm.support import words

texts = st.lists(st.text("ab é\t\n\x00🙂", max_size=30), min_size=1, max_size=6)
no_deadline = settings(deadline=None)


@no_deadline
@given(texts)
def test_words_and_lines_are_found_and_hashed_by_content(sample):
    parsed = TextBatch(pa.array(["sliced away", *sample])[1:])
    found = [word for text in sample for word in words(text)]
    assert parsed.words.lengths.tolist() == [len(words(text)) for text in sample]
    assert parsed.lines.lengths.tolist() == [text.count("\n") + 1 for text in sample]
    assert parsed.spaced_words().values.tobytes().decode() == "".join(
        f"{w} " for w in found
    )
    hashes = parsed.words.values.tolist()
    assert len(set(zip(found, hashes))) == len(set(found)) == len(set(hashes))


def test_runs_are_small_and_lose_no_row():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (0, 5000, 70000, 1, 1, 9000, 0)]}
    )
    parts = list(runs([batch, batch.slice(0, 0)], size=8192))
    assert pa.Table.from_batches(parts) == pa.table(batch)
    assert all(sum(map(len, part["text"].to_pylist()[1:])) < 8192 for part in parts)


@pytest.mark.parametrize("count", [1, 2, 65, 50_000])
def test_a_perfect_hash_fills_every_slot_once(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    keys[:2, 0] = 7
    function = PerfectHash.build(keys)
    assert sorted(function.slots(keys)) == list(range(count))
    assert 8 * function.words.nbytes < 3.5 * count + 400


def test_a_perfect_hash_refuses_repeated_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_the_hilbert_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@no_deadline
@given(st.lists(st.integers(-9, 9), min_size=2, max_size=7), st.randoms())
def test_the_minimum_cut_is_the_best_labelling(gains, draw):
    ties = [
        (*pair, draw.choice([0, 0, 1, 3, 8]))
        for pair in combinations(range(len(gains)), 2)
    ]

    def worth(chosen):
        cut = sum(weight for a, b, weight in ties if chosen[a] != chosen[b])
        return sum(gain for gain, is_in in zip(gains, chosen) if is_in) - cut

    best = max(map(worth, product([False, True], repeat=len(gains))))
    assert worth(label_by_min_cut(gains, ties)) == best


def test_forward_backward_equals_summing_over_all_labellings():
    draw = np.random.default_rng(1)
    lengths = [1, 7, 2, 5]
    scores = RaggedArray.of_lengths(draw.normal(0, 2, 15), lengths)
    transitions = draw.normal(size=(2, 2))
    marginals = []
    log_partition = 0.0
    moves = np.zeros((2, 2))
    for start, stop in pairwise(scores.offsets):
        states = np.array(list(product([0, 1], repeat=stop - start)))
        pairs = states[:, :-1], states[:, 1:]
        weights = np.exp(
            states @ scores.values[start:stop] + transitions[pairs].sum(axis=1)
        )
        marginals += list(weights @ states / weights.sum())
        log_partition += np.log(weights.sum())
        np.add.at(moves, pairs, (weights / weights.sum())[:, None])
    posterior = forward_backward(scores, transitions)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.log_partition == pytest.approx(log_partition)
    assert posterior.transitions == pytest.approx(moves)


def test_forward_backward_survives_long_chains_of_extreme_scores():
    scores = RaggedArray.of_lengths(np.tile([5000.0, -5000.0], 50_000), [100_000])
    assert forward_backward(scores, 4 * np.eye(2)).marginals.tolist() == [1, 0] * 50_000


def test_logistic_regression_recovers_the_observed_rates():
    examples = SparseRows.of_indicators([[0]] * 10 + [[0, 1]] * 10)
    targets = np.array([1] * 2 + [0] * 8 + [1] * 9 + [0])
    weights = fit_logistic(examples, targets, np.zeros(2), penalty=1e-9)
    assert sigmoid(np.cumsum(weights)) == pytest.approx([0.2, 0.9], abs=0.01)


def test_votes_alone_reveal_which_labelers_are_reliable():
    draw = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.9, 0.75, 0.55])
    truth = draw.choice([-1, 1], (20_000, 1))
    is_right = draw.random((20_000, 4)) < accuracies
    is_cast = draw.random((20_000, 4)) < 0.8
    cast = np.where(is_right, truth, -truth) * is_cast
    votes, counts = np.unique(cast, axis=0, return_counts=True)
    estimates = estimate_accuracies(votes, counts, np.full(4, 0.8))
    assert (np.diff(estimates) < 0).all()
    assert estimates == pytest.approx(accuracies, abs=0.1)
