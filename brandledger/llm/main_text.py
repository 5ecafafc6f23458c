"""Extract a web page's main content by labelling its text blocks with a minimum cut.

A classifier gives each block its log-odds of being content, which become edge capacities to the
source or sink. Smoothness edges connect each block to its previous sibling and to the next block,
with a higher weight the closer the two are in the element tree. The minimum cut is the optimal
labelling of the whole page, so a short line inside the article is kept and a long one inside the
navigation is dropped.

The classifier is linear in a block's shape features and the hints in its surrounding markup. Weights
for shape features and class-name words are learned from pages with explicit article markup, then
also applied to pages without it. Words such as "search" have a low weight, so body text and
neighbouring blocks can override them.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brandledger.llm.batches import (
    with_computed_columns,
    map_sub_batches,
    to_python_strings,
    sanitize_text,
)
from brandledger.llm.fitting import SparseRows, sample_rows, fit_logistic
from brandledger.llm.html_blocks import HEADING_TAGS, Block, Page
from brandledger.llm.min_cut import label_by_min_cut
from brandledger.llm.page_layout import (
    WEAK_BOILERPLATE_WORDS,
    AMBIGUOUS_BOILERPLATE_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    Layout,
)

# Prior weights of the block features, before training on the corpus.
STRUCTURE_WEIGHTS = {
    "in article": 6.0,
    "in main": 2.0,
    "outside": -4.0,
    **dict.fromkeys(["teaser", "thread", "trailer"], -8.0),
    **{f"in {tag}": -8.0 for tag in sorted(BOILERPLATE_TAGS)},
}
WORD_WEIGHTS = {
    f"{match_type} {word}": -2.0 if word in weak_words else -7.0
    for match_type, weak_words in (
        ("named", WEAK_BOILERPLATE_WORDS),
        ("partly named", AMBIGUOUS_BOILERPLATE_WORDS),
    )
    for word in sorted(BOILERPLATE_WORDS)
}
SHAPE_WEIGHTS = {
    "paragraph": 0.7,
    "headline": 3.0,
    "heading": 0.3,
    "list item": -0.2,
    "other element": -0.3,
    "tiny": -1.0,
    "short": -0.5,
    "medium": 0.3,
    "long": 1.5,
    "no links": 0.3,
    "some links": 0.0,
    "mostly links": -4.0,
    "sentence": 0.5,
    "fragment": -0.3,
    "in core": 1.5,
    "off core": -2.0,
    "small print": -3.0,
}
PRIOR_WEIGHTS = STRUCTURE_WEIGHTS | WORD_WEIGHTS | SHAPE_WEIGHTS
L2_PENALTY = 20.0
# Smoothness edge weights: the cost of assigning different labels to two connected blocks.
SIBLING_TIE = 2.0
COUSIN_TIE = 0.6
STRANGER_TIE = 0.1
# Capacities are scaled to integers so that flows sum exactly.
CAPACITY_UNITS = 100

_TAG_FEATURES = {
    "p": "paragraph",
    "li": "list item",
    **dict.fromkeys(HEADING_TAGS, "heading"),
}
_TAG_FEATURES |= {"blockquote": "paragraph", "pre": "paragraph"}
_LENGTHS = ("tiny", "short", "medium", "long")
_LENGTH_BOUNDS = (25, 80, 200)
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|^advertisement$"
    r"|^sponsored\b|subscribe to our|sign up for our"
)


def train_block_classifier(
    pages: DataFrame, *, max_pages: int = 2000, max_examples: int = 50_000
) -> dict[str, float]:
    """Fit feature weights on at most `max_examples` distinct blocks from `max_pages` pages.

    Pages with article markup are pseudo-labelled by a minimum cut using the prior weights. Shape and
    word weights are then fitted to those labels with the structural features excluded. Each distinct
    example is weighted by its log frequency, so that one large site's template can't dominate.
    If no page has article markup, the prior weights are returned.
    """
    feature_index = {name: i for i, name in enumerate(PRIOR_WEIGHTS)}

    def build_examples(text: pa.Array) -> dict:
        labels, feature_rows = [], []
        for page in map(Page, to_python_strings(text)):
            if (layout := Layout(page)).marks_article:
                labels += _label_blocks(page, layout, PRIOR_WEIGHTS)
                for features in (
                    _extract_block_features(page, layout, block)
                    for block in page.blocks
                ):
                    trainable = sorted(features.keys() - STRUCTURE_WEIGHTS.keys())
                    feature_rows.append(
                        [(feature_index[name], features[name]) for name in trainable]
                    )
        return {"is_content": labels, "traits": feature_rows}

    sample = sample_rows(pages.select("html"), "html", max_pages).select(
        sanitize_text("html")
    )
    schema = "is_content boolean, traits array<struct<column int, amount double>>"
    counts_df = (
        map_sub_batches(sample, build_examples, schema)
        .groupBy("is_content", "traits")
        .count()
    )
    rows = counts_df.orderBy("count", "is_content", "traits", ascending=False).take(
        max_examples
    )
    indicators = SparseRows.of_indicators(
        [[feature.column for feature in row.traits] for row in rows]
    )
    weights = fit_logistic(
        SparseRows(
            indicators.columns,
            np.array([feature.amount for row in rows for feature in row.traits]),
        ),
        np.array([row.is_content for row in rows], float),
        np.array(list(PRIOR_WEIGHTS.values())),
        L2_PENALTY,
        np.log1p([row["count"] for row in rows]),
    )
    return dict(zip(feature_index, weights.tolist()))


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Add the article `text` extracted from each row's `html`, and its length `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null or empty HTML and boilerplate-only pages yield an empty string.
    If there are several minimum cuts, only blocks labelled as content by all of them are kept.
    `weights` defaults to a classifier trained on `pages`.
    """
    weights = dict(weights or train_block_classifier(pages))

    def extract_batch(text: pa.Array) -> dict:
        articles = [
            extract_article(source, weights) for source in to_python_strings(text)
        ]
        return {"text": articles, "n_chars": [len(article) for article in articles]}

    return with_computed_columns(
        pages, extract_batch, "text string, n_chars bigint", text=sanitize_text("html")
    )


def extract_article(source: str, weights: Mapping[str, float]) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(source)
    labels = _label_blocks(page, Layout(page), weights)
    return "\n\n".join(
        block.text for block, is_content in zip(page.blocks, labels) if is_content
    )


def _label_blocks(
    page: Page, layout: Layout, weights: Mapping[str, float]
) -> list[bool]:
    """Return whether each block is content, capping edge weights where markup hints differ."""
    block_features = (
        _extract_block_features(page, layout, block).items() for block in page.blocks
    )
    log_odds = (
        sum(weights[name] * value for name, value in features)
        for features in block_features
    )
    hints = [layout.setting(block).hints for block in page.blocks]
    edges = (
        (
            a,
            b,
            round(
                CAPACITY_UNITS
                * (weight if hints[a] == hints[b] else min(weight, COUSIN_TIE))
            ),
        )
        for a, b, weight in _iter_block_edges(page)
    )
    return label_by_min_cut(
        [round(CAPACITY_UNITS * score) for score in log_odds], edges
    )


def _extract_block_features(
    page: Page, layout: Layout, block: Block
) -> dict[str, float]:
    tag_feature = _TAG_FEATURES.get(page.elements[block.element].tag, "other element")
    shape_features = [
        "headline" if block.element in layout.headlines else tag_feature,
        _LENGTHS[bisect(_LENGTH_BOUNDS, len(block.text))],
        _link_density_feature(block),
        "sentence" if block.text[-1] in '.!?…。"”»' else "fragment",
        "in core" if layout.in_core[block.element] else "off core",
    ]
    if len(block.text) < 300 and _BOILERPLATE_PATTERN.search(block.text.lower()):
        shape_features.append("small print")
    features = layout.evidence(block) | dict.fromkeys(shape_features, 1.0)
    # Articles also contain link lists and ad labels, so down-weight the region features for those.
    is_ad_label = {"small print", "fragment"} <= features.keys()
    if (is_ad_label or "mostly links" in features) and "headline" not in features:
        region_features = features.keys() & {"in article", "in main"}
        features |= {
            name: 0.0 if is_ad_label else features[name] / 6 for name in region_features
        }
    return features


def _link_density_feature(block: Block) -> str:
    if not block.linked:
        return "no links"
    return "mostly links" if block.linked > 0.6 * len(block.text) else "some links"


def _iter_block_edges(page: Page) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges connecting each block to the next block and to its previous sibling."""
    ancestor_paths = []
    for block in page.blocks:
        parent = page.elements[block.element].parent
        ancestor_paths.append((block.element, parent, page.elements[parent].parent))
    for i, (path, next_path) in enumerate(pairwise(ancestor_paths)):
        if path[1] in next_path[:2] or next_path[1] == path[0]:
            yield i, i + 1, SIBLING_TIE
        else:
            are_cousins = path[2] in next_path or next_path[2] in path
            yield i, i + 1, COUSIN_TIE if are_cousins else STRANGER_TIE
    last_block_by_parent: dict[int, int] = {}
    for i, (_, parent, _) in enumerate(ancestor_paths):
        if last_block_by_parent.get(parent, i) < i - 1:
            yield last_block_by_parent[parent], i, COUSIN_TIE
        last_block_by_parent[parent] = i
