"""Compare the vectorised quality scorers with pure-Python reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise, product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from brandledger.llm import line_quality, quality_rules, queries
from brandledger.llm.hashing import GOLDEN_RATIO_64, MIX_MULTIPLIERS
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, words
from tests.support import collect_sorted_rows, get_sample_data_dir

TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(prose, range(5)),
    "a a a b\nA a a b?\na a a b\n\n$5 (x)",
]


def mix(value):
    value = (value + int(GOLDEN_RATIO_64)) % 2**64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        value = (value ^ value >> shift) * int(multiplier) % 2**64
    return value ^ value >> 31


def hash_word(word):
    suffixes = (word.encode()[start:] for start in range(0, len(word.encode()), 8))
    return (
        sum(
            mix(int.from_bytes(x[:8], "little") + len(x) * int(GOLDEN_RATIO_64))
            for x in suffixes
        )
        % 2**64
    )


def ngram_probability(text, model):
    tokens, bucket_groups = words(text), []
    hashes = [
        0 if word == previous else hash_word(word)
        for previous, word in pairwise([None, *tokens])
    ]
    for width in quality_rules.WORD_NGRAMS:
        ngram_hashes = hashes
        for step in range(1, width):
            ngram_hashes = [
                (mix(prefix) + last) % 2**64
                for prefix, last in zip(ngram_hashes, hashes[step:])
            ]
        bucket_groups.append(
            [
                ngram_hash >> 64 - quality_rules.BUCKET_BITS
                for ngram_hash in ngram_hashes
            ]
        )
    terminated_text = f"{text}\n"
    for width in quality_rules.CHARACTER_NGRAMS:
        bucket_groups.append([])
        for end in range(1, len(terminated_text) + 1):
            state = 0
            for character in terminated_text[max(end - width, 0) : end]:
                state = ((state ^ state >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            bucket_groups[-1].append(state >> 32 - quality_rules.BUCKET_BITS)
    margin = model.weights[-1] + sum(
        fmean(model.weights[buckets]) for buckets in bucket_groups if buckets
    )
    return 1 / (1 + math.exp(-model.slope * margin - model.shift))


def extract_line_features(text):
    tokens = words(text)
    lines = text.split("\n")
    offset = 0
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    word_features = [
        (
            min(size, 20) / 10,
            size <= 3,
            word == previous,
            n in repeated,
            "A" <= word[0] <= "Z",
        )
        for n, (previous, word) in enumerate(pairwise([None, *tokens]))
        for size in [len(word.encode())]
    ]
    for line_index, line in enumerate(lines):
        line_bytes, n_words = f"{line}\n".encode(), len(words(line))
        line_word_features = word_features[offset : offset + n_words] or [(0,) * 5]
        offset = offset + n_words
        yield [
            *(
                fmean(byte in byte_class for byte in line_bytes)
                for byte_class in line_quality.BYTE_CLASSES
            ),
            *map(fmean, zip(*line_word_features)),
            math.log1p(n_words) / 5,
            n_words == 0,
            n_words > 0 and line in lines[:line_index],
            "A" <= line[:1] <= "Z",
            line.endswith((".", "?", '"')),
        ]


def line_score(text, model):
    """Return the length-weighted probability of a good line by enumerating all label sequences."""
    lines = text.split("\n")
    shape_features = list(extract_line_features(text))
    emissions = []
    for n, line in enumerate(lines):
        context = [
            *shape_features[max(n - 1, 0)],
            *shape_features[n],
            *shape_features[min(n + 1, len(lines) - 1)],
            1,
        ]
        buckets = [
            hash_word(word) >> 64 - line_quality.WORD_BITS for word in words(line)
        ]
        word_score = fmean(model.word_weights[buckets]) if buckets else 0
        emissions.append(math.sumprod(context, model.shape_weights) + word_score)
    good_fractions, weights = [], []
    for labels in product((0, 1), repeat=len(lines)):
        transition_score = sum(model.transitions[pair] for pair in pairwise(labels))
        weights.append(math.exp(math.sumprod(labels, emissions) + transition_score))
        good_fractions.append(fmean(labels, [len(line.encode()) + 1 for line in lines]))
    return fmean(good_fractions, weights)


def test_ngram_probability_matches_reference(spark):
    weights = np.random.default_rng(0).normal(size=quality_rules.N_BUCKETS + 1)
    model = quality_rules.QualityModel(weights, slope=1.3, shift=-0.2)
    scored_df = quality_rules.evaluate_quality(
        documents(spark, enumerate(TEXTS)), model
    )
    expected = [ngram_probability(text or "", model) for text in TEXTS]
    assert [
        x for _, x in collect_sorted_rows(scored_df, "doc_id", "probability")
    ] == pytest.approx(expected)


def test_line_score_matches_reference(spark):
    n_params = 4 + 3 * line_quality.N_SHAPE_FEATURES + 1 + 2**line_quality.WORD_BITS
    model = line_quality.LineModel.of_vector(
        np.random.default_rng(0).normal(0, 0.5, n_params)
    )
    scored_df = line_quality.score_line_quality(
        documents(spark, enumerate(TEXTS)), model
    )
    expected = [line_score(text or "", model) for text in TEXTS]
    assert [
        x for _, x in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("score", "predicted"), [(0.3, 1), (math.nextafter(0.3, 0), 0)]
)
def test_quality_threshold_is_inclusive(spark, monkeypatch, score, predicted):
    def add_constant_score(docs, model):
        return docs.withColumn("score", lit(score))

    monkeypatch.setattr(queries, "train_line_model", lambda docs, labels: None)
    monkeypatch.setattr(queries, "score_line_quality", add_constant_score)
    report = queries.line_quality_scores(spark, get_sample_data_dir("sf0.001"))
    assert set(collect_sorted_rows(report, "predicted")) == {(predicted,)}
