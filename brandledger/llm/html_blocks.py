"""Parse HTML into blocks of visible text, each mapped to its node in the element tree.

Malformed markup never raises: unmatched end tags are ignored, and unclosed elements are closed at
the end of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content isn't body text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps the last word of a custom element name, such as `app-footer`, to the equivalent standard tag.
CUSTOM_ELEMENTS = {
    **{tag: tag for tag in "article dialog footer form header menu nav".split()},
    **dict.fromkeys("breadcrumbs navbar navigation".split(), "nav"),
    **dict.fromkeys("ad ads banner comment comments consent sidebar".split(), "aside"),
}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
          |(script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
          |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
          |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """A block-level element.

    `parent` is the index of an earlier element. `names` holds the class, role and itemprop values.
    """

    tag: str
    parent: int
    names: str
    id: str = ""


@dataclass(slots=True)
class Block:
    """A text block with the index of its `element` and its count of `linked` characters.

    `names` holds the classes of an inline element that wraps the entire text, if any.
    """

    text: str
    element: int
    linked: int
    names: str


class Page:
    """A parsed page, with `blocks` in reading order and `elements` starting at the root."""

    def __init__(self, source: str) -> None:
        self.elements = [Element("html", 0, "")]
        self.blocks = []
        # Stack of open tags. Each entry is (tag, index of the block element enclosing its content,
        # whether the content is hidden, classes of the outermost inline element that has any).
        self._open = [("", 0, False, "")]
        self._inline_names: set[str] = set()
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        parts = _MARKUP_PATTERN.split(source.removeprefix("\ufeff"))
        self._text(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6))
        ):
            if is_end_tag:
                self._end(_normalize_tag(tag))
            elif tag:
                self._start(_normalize_tag(tag), attributes)
            if text:
                self._text(text)
        self._finish_block()

    def _text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(text := _unescape(text))
            self._linked += len(text.strip()) if self._in_link else 0
            if not text.isspace():
                self._after_break = False
                self._inline_names.add(self._open[-1][3])

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            # Treat a single <br> as whitespace and two consecutive ones as a paragraph break.
            if self._after_break:
                self._finish_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self._finish_block()
            tags_to_close = ("p", *HEADING_TAGS, *IMPLIED_END_TAGS.get(tag, ()))
            while (
                enclosing_tag := self.elements[self._open[-1][1]].tag
            ) in tags_to_close:
                self._end(enclosing_tag)
        if (
            tag in VOID_TAGS
            or tag == "head"
            or (raw_attrs.endswith("/") and tag in NON_TEXT_TAGS)
        ):
            return
        attrs = {
            name.lower(): v.strip("\"'")
            for name, v in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        _, element_idx, is_hidden, inline_classes = self._open[-1]
        is_hidden = (
            is_hidden
            or tag in NON_TEXT_TAGS
            or (bool(attrs) and _is_hidden(tag, attrs))
        )
        if tag in BLOCK_TAGS:
            names = " ".join(
                attrs[key] for key in ("class", "role", "itemprop") if key in attrs
            )
            self.elements.append(Element(tag, element_idx, names, attrs.get("id", "")))
            element_idx = len(self.elements) - 1
            inline_classes = ""
        else:
            inline_classes = inline_classes or attrs.get("class", "")
            self._in_link = "href" in attrs if tag == "a" else self._in_link
        self._open.append((tag, element_idx, is_hidden, inline_classes))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
        target_count = self._open_counts[tag] - 1
        while 0 <= target_count < self._open_counts[tag]:
            innermost_tag = self._open[-1][0]
            if (
                innermost_tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and tag not in NON_TEXT_TAGS
            ):
                break
            self._open_counts[self._open.pop()[0]] -= 1
            self._in_link = self._in_link and innermost_tag != "a"
        self._in_link = self._in_link and tag != "a"

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                names = self._inline_names.pop() if len(self._inline_names) == 1 else ""
                n_link_chars = min(self._linked, len(text))
                self.blocks.append(Block(text, self._open[-1][1], n_link_chars, names))
            self._inline_names.clear()
            self._pieces, self._linked, self._after_break = [], 0, False


def _normalize_tag(tag: str) -> str:
    tag = tag.lower()
    return CUSTOM_ELEMENTS.get(tag.rpartition("-")[2], tag) if "-" in tag else tag


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    # Treat a hidden <html> or <body> as visible, since a script is expected to reveal it.
    has_hidden_style = _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    return tag not in ("html", "body") and bool("hidden" in attrs or has_hidden_style)


def _unescape(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric character references, since Python rejects integers with thousands of digits.
    # Eight digits already exceed the Unicode range.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
