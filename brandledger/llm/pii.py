"""Detect and mask PII using weak supervision, without hand-labelled spans.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Spark
counts the vote patterns across the corpus, and expectation-maximisation uses those counts to
estimate each labeler's accuracy per PII kind. The resulting soft labels train a classifier that
also uses span shape and context features, so it can score spans on which all labelers abstain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, xxhash64

from brandledger.functions.expressions import named
from brandledger.llm.batches import (
    with_computed_columns,
    map_sub_batches,
    sanitize_text,
)
from brandledger.llm.fitting import SparseRows, fit_logistic, sigmoid
from brandledger.llm.label_model import estimate_accuracies, compute_posterior
from brandledger.llm.pii_labelers import LABELERS, PRIOR_ACCURACIES, Candidate
from brandledger.llm.pii_patterns import BASE_RULES, CANDIDATE_RULES, KINDS
from brandledger.sources.workspace import materialize_to_files

N_BUCKETS = 2**16
# Weight layout: one vote weight per (kind, labeler) pair, followed by the hashed feature weights.
N_VOTE_WEIGHTS = len(KINDS) * len(LABELERS)
VOTE_PENALTY, TRAIT_PENALTY = 1.0, 2.0
SPAN_SCHEMA = (
    "struct<kind string, start bigint, end bigint, is_base boolean, probability double>"
)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler `accuracies` per PII kind, and the final classifier's `weights`."""

    accuracies: Mapping[str, np.ndarray]
    weights: np.ndarray

    def probabilities(self, spans: Sequence[Candidate]) -> np.ndarray:
        """Return the probability that each span is PII."""
        return sigmoid(
            _build_feature_matrix(**_featurize_spans(spans)).times(self.weights)
        )


def train_span_model(docs: DataFrame, *, max_examples: int = 20_000) -> SpanModel:
    """Train a span model from the labeler votes on every candidate in `docs`.

    Accuracies are estimated from all candidates. The classifier is fitted on at most `max_examples`
    distinct candidates, stratified evenly by vote pattern. Kinds with no candidates in the corpus
    fall back to the labelers' prior accuracies.
    """

    def featurize_batch(text: pa.Array) -> dict:
        return _featurize_spans(
            [span for _, _, spans in _iter_candidates(text) for span in spans]
        )

    schema = "kind string, votes array<tinyint>, traits array<int>"
    features = map_sub_batches(docs.select(sanitize_text()), featurize_batch, schema)
    examples = materialize_to_files(features.groupBy("kind", "votes", "traits").count())
    # There are at most 3 ** len(LABELERS) vote patterns per kind.
    aggregations = named(count="sum(count)", variants="count(*)")
    pattern_counts = examples.groupBy("kind", "votes").agg(*aggregations)
    patterns = sorted(pattern_counts.collect())
    accuracies = {}
    for kind in KINDS:
        kind_patterns = [row for row in patterns if row.kind == kind]
        votes = np.reshape([row.votes for row in kind_patterns], (-1, len(LABELERS)))
        counts = np.array([row["count"] for row in kind_patterns])
        accuracies[kind] = estimate_accuracies(
            votes, counts, np.array(PRIOR_ACCURACIES)
        )

    quota = max(max_examples // max(len(patterns), 1), 1)
    sample = (
        examples.join(broadcast(pattern_counts.drop("count")), ["kind", "votes"])
        .where(
            f"exists(votes, v -> v <> 0) AND pmod(xxhash64(traits), variants) < {quota}"
        )
        .select("kind", "votes", "traits")
        .orderBy(xxhash64("traits", "votes"))
        .limit(max_examples)
    )
    return SpanModel(
        accuracies, _fit_classifier(accuracies, **sample.toArrow().to_pydict())
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, *, min_probability: float = 0.6
) -> DataFrame:
    """Add each document's PII `spans`, and `masked_text` with those spans masked.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, `is_base` and the
    model's `probability`. Spans are sorted by start and kind. Base rule matches are always
    included. Other spans must reach `min_probability` and not be contained in a selected span.
    Each is replaced by its kind, e.g. `[EMAIL]`, and overlapping spans share one mask. Empty text
    has no spans. By default, `model` is trained on `docs`. No text is shuffled.
    """
    model = model or train_span_model(docs)

    def detect_and_mask(text: pa.Array) -> dict:
        spans = [[] for _ in range(len(text))]
        masked = [None] * len(text)
        for row, content, candidates in _iter_candidates(text):
            probs = dict(zip(candidates, model.probabilities(list(candidates))))
            selected = _select_spans(
                candidates,
                {span for span in candidates if probs[span] >= min_probability},
            )
            spans[row] = [
                (s.kind, s.start, s.end, candidates[s], probs[s]) for s in selected
            ]
            masked[row] = _mask_spans(content, selected)
        return {"spans": spans, "masked_text": masked}

    # Most texts have nothing to mask, so avoid serialising them back from Python.
    annotated = with_computed_columns(
        docs, detect_and_mask, f"spans array<{SPAN_SCHEMA}>, masked_text string"
    )
    return annotated.withColumn("masked_text", coalesce("masked_text", sanitize_text()))


def _iter_candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, str, dict[Candidate, bool]]]:
    """Yield `(row index, text, {candidate: is_base})` for each text that has candidates."""
    rules = (*BASE_RULES, *CANDIDATE_RULES)
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(r.screen for r in rules))
    )
    prefiltered = texts.take(rows)
    rule_masks = np.array(
        [pc.match_substring_regex(prefiltered, rule.screen) for rule in rules], bool
    )
    for row, text, rule_mask in zip(rows, prefiltered.to_pylist(), rule_masks.T):
        candidates: dict[Candidate, bool] = {}
        for rule_index in np.flatnonzero(rule_mask).tolist():
            for start, end in rules[rule_index].spans(text):
                span = Candidate.at(text, rules[rule_index].kind, start, end)
                candidates.setdefault(span, rule_index < len(BASE_RULES))
        if candidates:
            yield row, text, candidates


def _featurize_spans(spans: Sequence[Candidate]) -> dict[str, list]:
    return {
        "kind": [span.kind for span in spans],
        "votes": [[labeler(span) for labeler in LABELERS] for span in spans],
        "traits": [_hash_span_features(span) for span in spans],
    }


def _hash_span_features(span: Candidate) -> list[int]:
    """Hash a span's shape and its neighbouring words and characters into feature buckets."""
    shape = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d]+", "a", span.value))
    features = [
        f"shape {shape}",
        f"between {span.before.rstrip()[-1:]} and {span.after.lstrip()[:1]}",
        *(f"after {word}" for word in span.words_before[-2:]),
        *(f"before {word}" for word in span.after.lower().split()[:1]),
    ]
    return [
        zlib.crc32(f"{span.kind} {feature}".encode()) % N_BUCKETS
        for feature in features
    ]


def _build_feature_matrix(
    kind: list[str], votes: list[list[int]], traits: list[list[int]]
) -> SparseRows:
    columns, values = [], []
    for span_kind, span_votes, span_buckets in zip(kind, votes, traits):
        offset = KINDS.index(span_kind) * len(LABELERS)
        hashed_columns = (N_VOTE_WEIGHTS + bucket for bucket in span_buckets)
        columns.append([*range(offset, offset + len(LABELERS)), *hashed_columns])
        values += [*span_votes, *[1] * len(span_buckets)]
    return SparseRows(
        SparseRows.of_indicators(columns).columns, np.array(values, float)
    )


def _fit_classifier(
    accuracies: Mapping[str, np.ndarray], kind: list, votes: list, traits: list
) -> np.ndarray:
    """Fit on each example both with and without its votes, using the label model as the prior."""
    log_odds = np.concatenate(
        [np.log(accuracies[k] / (1 - accuracies[k])) for k in KINDS]
    )
    targets = [
        compute_posterior(np.array(v), accuracies[k]) for k, v in zip(kind, votes)
    ]
    abstentions = [[0] * len(LABELERS)] * len(votes)
    return fit_logistic(
        _build_feature_matrix(2 * kind, votes + abstentions, 2 * traits),
        np.array(2 * targets),
        prior=np.concatenate([log_odds, np.zeros(N_BUCKETS)]),
        penalty=np.repeat([VOTE_PENALTY, TRAIT_PENALTY], [N_VOTE_WEIGHTS, N_BUCKETS]),
    )


def _select_spans(
    candidates: Mapping[Candidate, bool], predicted: set[Candidate]
) -> list[Candidate]:
    selected, max_end = [], 0
    for span in sorted(
        candidates, key=lambda span: (span.start, -span.end, not candidates[span])
    ):
        if candidates[span] or (span in predicted and span.end > max_end):
            selected.append(span)
            max_end = max(max_end, span.end)
    return sorted(
        selected, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _mask_spans(text: str, spans: Sequence[Candidate]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
