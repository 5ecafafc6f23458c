"""Extract layout features from a page's markup to help a classifier locate the article.

This module only produces features. An element's tag and each of its names vote for boilerplate or
content. The boilerplate share of the votes is the weight of each hint that a block inherits, and
the block's content score (`credit`) is reduced by the same share.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import replace
from enum import IntEnum
from itertools import compress, islice
from typing import NamedTuple

from brandledger.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Tags that contain site boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in a class, id or role that indicate boilerplate, the article, or its enclosing main column.
# Weak words can also name article sections or topics, and ambiguous ones do so in compound names.
WEAK_BOILERPLATE_WORDS = frozenset(
    "alert copyright dialog discussion login recommended reply respond search social".split()
)
AMBIGUOUS_BOILERPLATE_WORDS = WEAK_BOILERPLATE_WORDS | frozenset(
    "banner cookie cookies foot menu modal overlay related share sharing widget".split()
)
BOILERPLATE_WORDS = AMBIGUOUS_BOILERPLATE_WORDS | frozenset(
    "ad ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo disclaimer disqus footer gdpr header "
    "masthead nav navbar navigation newsletter notice pager pagination popup promo replies sidebar "
    "signup sponsor sponsored subscribe teaser toolbar topbar "
    "anzeige fusszeile kommentar kommentare kopfzeile seitenleiste werbung "
    "commentaire commentaires entete publicite "
    "anuncio anuncios cabecera comentario comentarios publicidad".split()
)
ARTICLE_WORDS = frozenset(
    "article entry hentry post story artikel beitrag articulo".split()
)
MAIN_WORDS = frozenset("content main inhalt contenu contenido".split())
HEADER_HINTS = ("in header", "named header", "partly named header")
# Hints that can appear on an article's wrapper element and would drop the whole article.
WRAPPER_HINTS = {
    "in form",
    *(
        f"partly named {word}"
        for word in BOILERPLATE_WORDS - AMBIGUOUS_BOILERPLATE_WORDS
    ),
}
PAGE_TAGS = ("html", "body")
HEADING_LIKE_TAGS = HEADING_TAGS | {"th"}
NO_HEADING = 7
# Headings of sections that follow an article, in English, German, French and Spanish.
TRAILER_TITLES = (
    r"(?:\d+ |readers?'? )?comments?|\d+ (?:responses?|replies)|leave a (?:comment|reply)",
    r"related (?:articles|posts|stories)|you (?:may|might) also like|most (?:popular|read)",
    r"(?:\d+ |leser)?kommentare|ähnliche artikel|mehr zum thema",
    r"(?:\d+ )?commentaires|articles similaires|à lire aussi",
    r"(?:\d+ )?comentarios|artículos relacionados|te puede interesar",
)
# A comment thread needs MIN_POSTS similar siblings starting with short bylines, plus other text.
POST_TAGS = frozenset("div li section".split())
MIN_POSTS = 3
MAX_BYLINE_LENGTH = 60
MIN_OTHER_TEXT = 200
# Body text is longer than a label or byline, and a headline is within a few blocks of its article.
MIN_PARAGRAPH, LEAD_IN_BLOCKS = 120, 3
_TRAILER_TITLE_PATTERN = re.compile(
    rf"(?:{'|'.join(TRAILER_TITLES)})[\d\W]*", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" and "ads-enabled" don't identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:(?<![^\s_-])(?:has|no|with|without)|(?<!\S)(?:tag|category))[_-]\S*"
    r"|(?<!\S)\S+[_-](?:enabled|disabled|open|closed)(?!\S)"
)
_DATE_PATTERN = re.compile(r"\d+[./-]\d+[./-]\d+|\d:\d\d|\d,? \w* ?\d{4}|\d \w+ ago")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Region(IntEnum):
    """How explicitly a part of a page is marked as content."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


TAG_REGIONS = {"main": Region.MAIN, "article": Region.ARTICLE}


class LayoutContext(NamedTuple):
    """A text's enclosing `region`, content score (`credit`) and weighted boilerplate `hints`."""

    region: Region = Region.UNMARKED
    credit: float = 1.0
    hints: tuple[tuple[str, float], ...] = ()

    @property
    def is_at_most_header(self) -> bool:
        """Whether there are no boilerplate hints other than header hints."""
        return all(hint in HEADER_HINTS for hint, _ in self.hints)

    def within(self, outer: LayoutContext) -> LayoutContext:
        """Merge this context with its enclosing context, keeping each hint's highest weight."""
        if not self.hints and self.region <= outer.region:
            return outer
        hints = tuple(dict(sorted(outer.hints + self.hints)).items())
        return LayoutContext(
            max(self.region, outer.region), self.credit * outer.credit, hints
        )


def _build_boilerplate_context(
    hints: Iterable[str], share: float = 1, region: Region = Region.UNMARKED
) -> LayoutContext:
    return LayoutContext(
        region, 1 - share, tuple((hint, share) for hint in sorted(hints))
    )


class Layout:
    """A page's per-element contexts (`settings`), `in_core` flags and indices of its `headlines`.

    The core is the element containing the densest body text plus the siblings that continue it,
    regardless of where the markup places the article.
    """

    def __init__(self, page: Page) -> None:
        self._elements = page.elements
        self._blocks = page.blocks
        self._own_text = [0] * len(page.elements)
        self._own_links = [0] * len(page.elements)
        self._openings: dict[int, Block] = {}
        for block in page.blocks:
            self._own_links[block.element] += block.linked
            self._own_text[idx := block.element] += len(block.text) - block.linked
            while idx not in self._openings:
                self._openings[idx], idx = block, self._elements[idx].parent
        self._text = self._summed_upwards(self._own_text)
        self._mains = self._summed_upwards([e.tag == "main" for e in page.elements])
        self._articles = self._summed_upwards(
            [e.tag == "article" for e in page.elements]
        )
        self._paragraphs = self._summed_upwards(
            [n >= MIN_PARAGRAPH for n in self._own_text]
        )
        self._ranks = self._best_heading_ranks()
        self._claims = [self._claim(idx) for idx in range(len(page.elements))]
        self.settings = self._find_settings()
        context_lengths = zip(self.settings, self._own_text)
        self._best = max(
            (c.region for c, n in context_lengths if n and c.credit > 0.5), default=0
        )
        self._title = self._find_outer_title()
        if self._best < Region.ARTICLE:
            self._mark_threads()
        self.headlines = self._find_headlines()
        self.in_core = self._find_core()
        if title := self._title_before(self.in_core):
            self.headlines.add(title)
            self.in_core[title] = True

    @property
    def marks_article(self) -> bool:
        """Whether any text is explicitly marked as the article."""
        return self._best == Region.ARTICLE

    def setting(self, block: Block) -> LayoutContext:
        """Return a block's layout context, including its inline elements."""
        context = self.settings[block.element]
        return (
            _infer_element_context(Element("span", 0, block.names)).within(context)
            if block.names
            else context
        )

    def evidence(self, block: Block) -> dict[str, float]:
        """Return a block's hint and region feature values."""
        context = self.setting(block)
        features = dict(context.hints)
        if self._is_outside(block.element):
            features["outside"] = 1.0
        elif context.credit and (region := self.settings[block.element].region):
            features[f"in {region.name.lower()}"] = context.credit
        return features

    def _summed_upwards(self, values: list[int]) -> list[int]:
        totals = list(values)
        for idx in range(len(totals) - 1, 0, -1):
            totals[self._elements[idx].parent] += totals[idx]
        return totals

    def _best_heading_ranks(self) -> list[int]:
        ranks = [
            int(e.tag[1]) if e.tag in HEADING_TAGS else NO_HEADING
            for e in self._elements
        ]
        for idx in range(len(ranks) - 1, 0, -1):
            parent = self._elements[idx].parent
            ranks[parent] = min(ranks[parent], ranks[idx])
        return ranks

    def _claim(self, idx: int) -> LayoutContext:
        """Infer an element's own context, ignoring markup that its content contradicts.

        An id that repeats its section's heading is an anchor and only indicates the topic. A name
        such as "post-title" on a small element marks part of the article, not its container.
        """
        element = self._elements[idx]
        first_block = self._openings.get(idx)
        is_titled = (
            element.id and first_block and self._tag(first_block) in HEADING_TAGS
        )
        is_section = is_titled and element.tag in ("section", self._tag(first_block))
        is_anchor = is_section and _split_name(element.id) <= _split_name(
            first_block.text
        )
        context = _infer_element_context(
            replace(element, id="") if is_anchor else element
        )
        if context.region and self._text[idx] < min(MIN_OTHER_TEXT, self._text[0] / 4):
            return context._replace(
                region=TAG_REGIONS.get(element.tag, Region.UNMARKED)
            )
        return context

    def _find_settings(self) -> list[LayoutContext]:
        overrides = dict.fromkeys(self._find_teasers(), "teaser")
        overrides |= dict.fromkeys(self._find_trailers(), "trailer")
        contexts = [LayoutContext()]
        heading_contexts = [LayoutContext()]
        content_length = self._plain_story()
        lengths = zip(self._elements, self._own_text)
        prose_parents = {
            element.parent for element, length in lengths if length >= MIN_OTHER_TEXT
        }
        for idx, element in enumerate(self._elements[1:], 1):
            inner = (
                _build_boilerplate_context([overrides[idx]])
                if idx in overrides
                else self._claims[idx]
            )
            in_article = contexts[element.parent].region == Region.ARTICLE
            is_article_header = (
                in_article and inner.is_at_most_header and self._paragraphs[idx] < 2
            )
            if (
                inner.hints
                and not is_article_header
                and self._wraps_story(idx, content_length)
            ):
                inner = LayoutContext(inner.region)
            context = inner.within(contexts[element.parent])
            # Headings and lead paragraphs in the content's own header don't inherit its hints.
            outer = heading_contexts[element.parent]
            parent_tag = self._elements[element.parent].tag
            is_content = outer.region or (
                element.parent in prose_parents and parent_tag not in PAGE_TAGS
            )
            is_table_header = (
                idx in self._openings and self._tag(self._openings[idx]) == "th"
            )
            is_own_header = (is_content or is_table_header) and inner.is_at_most_header
            heading_contexts.append(
                (LayoutContext(inner.region) if is_own_header else inner).within(outer)
            )
            is_lead = (
                outer.region == Region.ARTICLE and self._own_text[idx] >= MIN_PARAGRAPH
            )
            contexts.append(
                heading_contexts[-1]
                if element.tag in HEADING_LIKE_TAGS or is_lead
                else context
            )
            if self._own_text[idx] and not context.hints:
                content_length += (
                    MIN_OTHER_TEXT if context.region else self._own_text[idx]
                )
        return contexts

    def _find_teasers(self) -> set[int]:
        """Find repeated short articles that start with a link, and those with lower-rank titles."""
        articles = {
            i for i, element in enumerate(self._elements) if element.tag == "article"
        }
        groups = defaultdict(set)
        for idx in articles & self._openings.keys():
            if self._openings[idx].linked and self._paragraphs[idx] < 2:
                parent = self._elements[(article := self._elements[idx]).parent]
                groups[parent.tag, parent.names, article.names, self._ranks[idx]].add(
                    idx
                )
        teasers = set().union(*(group for group in groups.values() if len(group) > 1))
        top_rank = min((self._ranks[idx] for idx in articles - teasers), default=0)
        return teasers | {idx for idx in articles if self._ranks[idx] > top_rank}

    def _plain_story(self) -> int:
        """Return the length of the text outside non-header boilerplate, or 0 if it has no heading.

        A `main` or `article` element there is sufficient by itself and yields `MIN_OTHER_TEXT`.
        """
        is_content = [True]
        for element, context in zip(self._elements[1:], self._claims[1:]):
            is_content.append(is_content[element.parent] and context.is_at_most_header)
        tags = {element.tag for element in compress(self._elements, is_content)}
        if not tags.isdisjoint(TAG_REGIONS):
            return MIN_OTHER_TEXT
        return sum(compress(self._own_text, is_content)) if tags & HEADING_TAGS else 0

    def _wraps_story(self, idx: int, other_length: int) -> bool:
        """Detect article wrappers that look like boilerplate, e.g. a form or a "sidebar" class."""
        rank = self._ranks[idx]
        has_most_text = 2 * self._text[idx] > self._text[0]
        if self._mains[idx] or (rank == 1 and has_most_text):
            return True
        is_candidate = has_most_text or self._articles[idx] == self._articles[0] > 0
        may_be_untitled = any(
            hint in WRAPPER_HINTS for hint, _ in self._claims[idx].hints
        )
        is_prose = may_be_untitled and self._paragraphs[idx] > 1
        return (
            is_candidate
            and (rank < NO_HEADING or is_prose)
            and other_length < MIN_OTHER_TEXT
        )

    def _find_trailers(self) -> set[int]:
        """Find headings like "3 comments" and their later siblings, unless the article resumes.

        These headings only count after the headline and the start of any marked content.
        """
        titles = {
            block.element
            for block in self._blocks
            if self._tag(block) in HEADING_TAGS - {"h1"}
            and _TRAILER_TITLE_PATTERN.fullmatch(block.text)
        }
        if not titles:
            return set()
        indexed = list(enumerate(self._elements))
        headings = [
            i
            for i, element in indexed
            if element.tag in HEADING_TAGS and i not in titles
        ]
        headline = min(headings, key=self._ranks.__getitem__, default=0)
        content = max(range(len(indexed)), key=lambda idx: self._claims[idx].region)
        starts: dict[int, int] = {}
        for idx, element in indexed[max(headline, content) or len(indexed) :]:
            if idx in titles:
                starts.setdefault(element.parent, idx)
            elif element.parent in starts:
                trailer_tag = self._elements[starts[element.parent]].tag
                is_next_section = (
                    element.tag in HEADING_TAGS and element.tag <= trailer_tag
                )
                if is_next_section or self._ranks[idx] == 1 or self._mains[idx]:
                    del starts[element.parent]
        return {
            i for i, element in indexed if starts.get(element.parent, len(indexed)) <= i
        }

    def _mark_threads(self) -> None:
        """Flag comment threads by structure alone, unless the page has too little other text."""
        posts, in_thread = self._find_posts(), [False]
        for idx, element in enumerate(self._elements[1:], 1):
            in_thread.append(idx in posts or in_thread[element.parent])
        others = (
            i
            for i, flagged in enumerate(in_thread)
            if not (flagged or self._is_outside(i))
        )
        other_lengths = (
            self._own_text[idx] * self.settings[idx].credit for idx in others
        )
        if posts and sum(other_lengths) >= MIN_OTHER_TEXT:
            thread = _build_boilerplate_context(["thread"])
            self.settings = [
                thread.within(c) if t else c for c, t in zip(self.settings, in_thread)
            ]

    def _find_posts(self) -> set[int]:
        groups = defaultdict(list)
        for idx, first_block in self._openings.items():
            element = self._elements[idx]
            has_body = self._text[idx] > len(first_block.text)
            is_post = (
                element.tag in POST_TAGS and has_body and self._is_byline(first_block)
            )
            if is_post and self._ranks[idx] > 1:
                groups[element.parent, element.tag, element.names].append(idx)
        return {
            idx for posts in groups.values() if len(posts) >= MIN_POSTS for idx in posts
        }

    def _is_byline(self, block: Block) -> bool:
        is_fragment = (
            len(block.text) <= MAX_BYLINE_LENGTH and block.text[-1] not in ".!?"
        )
        is_attribution = is_fragment and bool(
            block.linked or _DATE_PATTERN.search(block.text)
        )
        return is_attribution and self._tag(block) not in HEADING_TAGS

    def _tag(self, block: Block) -> str:
        return self._elements[block.element].tag

    def _is_outside(self, idx: int) -> bool:
        """Whether an element is outside the most explicitly marked region and is not its title."""
        return self.settings[idx].region < self._best and idx != self._title

    def _find_outer_title(self) -> int | None:
        """Find the marked content's title, which may be anywhere on the page.

        Use the page's only `h1`, unless it is the site heading and the content has its own title.
        Otherwise, fall back to the title just before the content.
        """
        is_marked = [c.region == self._best and c.credit > 0.5 for c in self.settings]
        preceding, is_titled = self._lead_in(is_marked)
        h1_indices = [
            idx for idx, element in enumerate(self._elements) if element.tag == "h1"
        ]
        if len(h1_indices) == 1:
            is_in_header = self.settings[self._elements[h1_indices[0]].parent].hints
            is_site_heading = (
                is_in_header and is_titled and h1_indices[0] not in preceding
            )
            if self.settings[h1_indices[0]].credit and not is_site_heading:
                return h1_indices[0]
        return self._title_before(is_marked)

    def _lead_in(self, in_section: list[bool]) -> tuple[list[int], bool]:
        """Return the elements of the blocks just before a section, and whether it has a title."""
        block_elements = [block.element for block in self._blocks]
        start = next(
            (pos for pos, idx in enumerate(block_elements) if in_section[idx]), 0
        )
        is_titled = (
            bool(block_elements) and self._tag(self._blocks[start]) in HEADING_TAGS
        )
        return block_elements[max(start - LEAD_IN_BLOCKS, 0) : start], is_titled

    def _title_before(self, in_section: list[bool]) -> int | None:
        """Find the highest-ranked non-boilerplate heading just before an untitled section."""
        preceding, is_titled = self._lead_in(in_section)
        candidates = (
            i for i in reversed(preceding) if not (is_titled or self.settings[i].hints)
        )
        headings = (
            idx for idx in candidates if self._elements[idx].tag in HEADING_TAGS
        )
        return min(headings, key=self._ranks.__getitem__, default=None)

    def _find_headlines(self) -> set[int]:
        """Find every `h1` and the first heading of the marked content."""
        headings = [
            i for i, element in enumerate(self._elements) if element.tag in HEADING_TAGS
        ]
        in_content = (
            i for i in headings if self.settings[i].credit and not self._is_outside(i)
        )
        return {
            *islice(in_content, bool(self._best)),
            *(i for i in headings if self._ranks[i] == 1),
        }

    def _find_core(self) -> list[bool]:
        density = [0.0] * len(self._elements)
        containers = self._find_holders()
        for idx, length in enumerate(self._own_text):
            if length:
                score = length * self.settings[idx].credit
                score /= 20 if self._is_outside(idx) else 1
                parent = containers[idx]
                density[parent] += score
                density[self._elements[parent].parent] += score / 2 * bool(parent)
        for idx in islice(
            (i for i in sorted(self.headlines) if self.settings[i].credit), 1
        ):
            density[self._elements[idx].parent] *= 3
        core, in_core = density.index(max(density)), []
        while self.settings[self._elements[core].parent].region == Region.ARTICLE:
            core = self._elements[core].parent
        core_roots = {core, *self._continuations(core)}
        for idx, element in enumerate(self._elements):
            in_core.append(idx in core_roots or (idx > 0 and in_core[element.parent]))
        return in_core

    def _continuations(self, core: int) -> Iterator[int]:
        """Yield similar siblings of the core that continue its text and aren't mostly links.

        A section must contain body text unless it is inside marked content. Other elements must
        start with body text, and unnamed ones must also directly follow boilerplate.
        """
        core_element = self._elements[core]
        follows_boilerplate = False
        link_lengths = self._summed_upwards(self._own_links)
        for idx in sorted(
            i for i in self._openings if self._elements[i].parent == core_element.parent
        ):
            element = self._elements[idx]
            first_block = self._openings[idx]
            same_markup = (element.tag, element.names) == (
                core_element.tag,
                core_element.names,
            )
            same_context = self.settings[idx] == self.settings[core]
            resumes_text = len(first_block.text) >= MIN_PARAGRAPH and (
                core_element.names or follows_boilerplate
            )
            has_body = self._paragraphs[idx] or self.settings[idx].region
            is_section = (
                core_element.tag == "section"
                and has_body
                and not self._is_byline(first_block)
            )
            is_continuation = (resumes_text or is_section) and self._text[
                idx
            ] > link_lengths[idx]
            if same_markup and same_context and is_continuation:
                yield idx
            follows_boilerplate = idx > core and not same_context

    def _find_holders(self) -> list[int]:
        """Return each element's parent, or the shared container of separately wrapped paragraphs."""
        outermost = [0]
        for idx, element in enumerate(self._elements[1:], 1):
            is_wrapped = (
                element.parent and self._text[element.parent] == self._text[idx]
            )
            is_wrapped = is_wrapped and self._openings.get(
                element.parent
            ) is self._openings.get(idx)
            outermost.append(outermost[element.parent] if is_wrapped else idx)
        containers = [self._elements[wrapper].parent for wrapper in outermost]
        counts = Counter(
            i
            for i, length in zip(containers, self._own_text)
            if length >= MIN_PARAGRAPH
        )
        shared = {
            i
            for i in counts
            if i and counts[i] > 1 and self._elements[i].tag not in PAGE_TAGS
        }
        return [
            i if i in shared else element.parent
            for i, element in zip(containers, self._elements)
        ]


def _infer_element_context(element: Element) -> LayoutContext:
    """Infer an element's layout context from its tag, names and id."""
    region = TAG_REGIONS.get(element.tag, Region.UNMARKED)
    is_boilerplate = element.tag in BOILERPLATE_TAGS
    if element.tag in PAGE_TAGS or not (element.names or element.id or is_boilerplate):
        return LayoutContext(region)
    hints = {f"in {element.tag}"} if is_boilerplate else set()
    boilerplate_votes = 0
    content_votes = int(bool(region) or element.tag in HEADING_TAGS)
    for words in map(
        _split_name,
        _MODIFIER_CLASS_PATTERN.sub("", f"{element.names} {element.id}").split(),
    ):
        if matches := words & BOILERPLATE_WORDS:
            is_full_match = words <= matches | ARTICLE_WORDS | MAIN_WORDS
            hints |= {
                f"named {word}" if is_full_match else f"partly named {word}"
                for word in matches
            }
            boilerplate_votes += 1
        elif words & ARTICLE_WORDS:
            region = Region.ARTICLE
            content_votes = content_votes + 1
        elif words & MAIN_WORDS:
            region = max(region, Region.MAIN)
    if not hints:
        return LayoutContext(region)
    share = (
        1.0
        if is_boilerplate
        else boilerplate_votes / (boilerplate_votes + content_votes)
    )
    return _build_boilerplate_context(
        hints, share, region if share < 1 else Region.UNMARKED
    )


def _split_name(name: str) -> set[str]:
    return {word.lower() for word in _WORD_PATTERN.findall(name)}
