"""Tests for article extraction, using synthetic web pages."""

from __future__ import annotations

import html
import re

import pytest

from brandledger.llm import queries
from brandledger.llm.html_blocks import Page
from brandledger.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    extract_article,
    train_block_classifier,
)
from tests.llm.support import prose, load_sample_table, table, with_extra_columns
from tests.support import collect_sorted_rows, get_sample_data_dir

FIRST, SECOND, CHATTER = (" ".join(prose(seed, 60).split()) for seed in range(3))
BODY = f"<p>{FIRST}</p><p>Yes</p><ul><li>one<li>two</ul><p>{SECOND}</p>"
ARTICLE = "\n\n".join(["Title", FIRST, "Yes", "one", "two", SECOND])
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5)) + "</ul>"
)
COMMENT_WITH_AUTHOR = (
    f"<div class=x7><div><a href=/u>Reader</a></div><p>{CHATTER}</div>"
)
COMMENT_WITH_DATE = f"<li><p>Reader, 3 May 2024<p>{CHATTER}</li>"
TEASER = f"<article><h2><a href=/>Other</a></h2><p>{CHATTER}</article>"
OPENING = f"<h1>Title</h1><p>{FIRST}<p>Yes<ul><li>one<li>two</ul>"
REST = f"<p>{SECOND}"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><p>Closed today.</p>
        <article><header><h1>Title</h1><p>By someone</p></header>{BODY}<footer>Filed</footer>
        </article><section id=comments><article><p>{CHATTER * 5}</article></section></main>
        <aside><p>{CHATTER}</aside><form><p>{CHATTER}<button>Go</button></form>""",
    "class names": f"""<body class=has-sidebar><div class=cookieNotice><p>{CHATTER}</div>
        <div class=content-sidebar-wrap><h1>Title</h1><div class="entry-content tag-ads">{BODY}
        <div class=ad-slot><p>Buy this now.</div></div><div id=sidebar>{LINKS}</div></div>""",
    "one form": f"<form><div id=menu>{LINKS}</div><div id=main><h1>Title</h1>{BODY}</div></form>",
    "no hints": f"""<div>{LINKS}</div><div><div>Buy this now.</div></div><div><div><h1>Title</h1>
        {BODY}</div></div><div><div><div><a href=/u>Reader</a></div><p>I liked it a lot.</div></div>
        <div>&copy; Site</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}
        <tr><td colspan=2>All rights reserved.</table>""",
    "teasers": f"<article><h1 class=header>Title</h1>{BODY}</article><article>{CHATTER}</article>",
    "links inside": f"<article><h1><a href=/>Title</a></h1>{BODY}<div>{LINKS}</div></article>",
    "German names": f"""<div class=werbung><p>{CHATTER}</div><div class=beitrag><h1>Title</h1>{BODY}
        <div id=kommentare><p>{CHATTER}</div></div>""",
    "trailing comments": f"<article><h1>Title</h1>{BODY}<h3>Comments (2)</h3>{COMMENT_WITH_AUTHOR * 2}",
    "trailing teasers": f"""<div><h1>Title</h1>{BODY}<h2>À lire aussi</h2><h3>Other</h3>
        <p>{CHATTER}</div>""",
    "teasers first": f"""<header><h1>Site</h1></header><h3>Most read</h3>{LINKS}
        <article><h2>Title</h2>{BODY}</article>""",
    "custom elements": f"""<app-root><app-header>Site</app-header><h1>Title</h1>{BODY}
        <amp-ad>Buy this now.</amp-ad><app-comments><p>{CHATTER}</app-comments></app-root>""",
    "long signed thread": f"<div><h1>Title</h1>{BODY}</div><div>{COMMENT_WITH_AUTHOR * 40}</div>",
    "long dated thread": f"<main><div><h1>Title</h1>{BODY}</div><ol>{COMMENT_WITH_DATE * 40}</ol></main>",
    "harmless class": f"""<nav>{LINKS}</nav><article class="post comments-open"><h2>Title</h2>{BODY}
        </article><div class=sidebar><h3>About</h3><p>{CHATTER * 5}</div>""",
    "only a misleading class": f"{LINKS}<div class=ad-free-page><h2>Title</h2>{BODY}</div>",
    "form without h1": f"""<header><h1>Site</h1></header><div class=cookies><p>{CHATTER}</div><form>
        <div id=menu>{LINKS}</div><div><h2>Title</h2>{BODY}</div><footer>Imprint</footer></form>""",
    "own header": f"""<article><header class=entry-header><h2><a href=/>Title</a></h2>
        <p>By someone</header>{BODY}</article><article><h4>Reader</h4><p>{CHATTER}</article>""",
    "inline advert": f"""<article><h3>Title</h3><p>{FIRST}</p><span class=ad><b>{CHATTER}</b></span>
        <p>Yes</p><ul><li>one<li>two</ul><p><ins class="x ads">Buy now.</ins><p>{SECOND}""",
    "named comments inside": f"""<article><h2>Title</h2>{BODY}<section id=comments><h3>Your say</h3>
        <p>{CHATTER * 9}<p>{CHATTER}</section><div class=social>Pass it on</div></article>""",
    "name of a part": f"{LINKS}<div><h1 class=post-title>Title</h1><div>{BODY}</div></div>",
    "form and long aside": f"<form><article><h3>Title</h3>{BODY}</form><aside><p>{CHATTER * 4}",
    "long sidebar first": f"""<div class=sidebar><h3>About</h3><p>{CHATTER * 4}</div>
        <div><header><h2>Title</h2></header>{BODY}</div>""",
    "compound furniture": f"""<div class=cookie-bar><p>{CHATTER}</div><article><h2>Title</h2>{BODY}
        <div class=share-buttons>Share: <a href=/>Mail</a></div>
        <div class=related-posts><h3>Keep reading</h3>{LINKS}</div></article>""",
    "comments without h1": f"<div><h2>Title</h2>{BODY}<h3>2 comments</h3><p>{CHATTER}</div>",
    "class of a state": f"<article><h2>Title</h2><div class=ads-enabled>{BODY}</div></article>",
    "title above a plain body": f"<nav>{LINKS}</nav><div><h2>Title</h2><div>{BODY}</div></div>",
    "title above a marked body": f"""<header><h1>Site</h1></header><main><h2>Title</h2>
        <div class=entry-content>{BODY}</div></main>""",
    "two first-rank headings": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav>
        <div><h1>Title</h1><div class=entry-content>{BODY}</div></div>""",
    "site name in the main column": f"""<div id=main><div id=header><h1>Site</h1></div>
        <nav>{LINKS}</nav><article><h2>Title</h2>{BODY}</article></div>""",
    "wrapped paragraphs": f"""{LINKS}<div><h1>Title</h1><div><div><p>{FIRST}</div></div>
        <div><div><p>Yes</div></div><div><ul><li>one<li>two</ul></div><div><div><p>{SECOND}""",
    "lead in the header": f"""<article><header><h1>Title</h1><p>{FIRST}<p>By someone</header>
        <p>Yes<ul><li>one<li>two</ul><p>{SECOND}</article>""",
    "form without a heading": f"""<form><div id=menu>{LINKS}</div><div><p><b>Title</b>{BODY}</div>
        <footer>Imprint</footer></form>""",
    "cut by an advert": f"""<div>{LINKS}</div><div>{OPENING}</div><div class=ad>Buy now</div>
        <div>{REST}</div><div><p>{CHATTER[:150]}</div>""",
    "unmarked sections": f"""<section>{LINKS}</section><section>{OPENING}</section>
        <section>{REST}</section><section><h2>More</h2>{LINKS}</section>""",
    "sections of furniture": f"""<section>Site</section><section><h1>Title</h1>{BODY}</section>
        <section><h2>Stay in touch</h2><form><p>Your mail</form></section>""",
    "rows of a grid": f"""<div class=row>{LINKS}</div><div class=row>{OPENING}</div>
        <div class=row>{REST}</div><div class=row>Imprint</div>""",
    "wrapper without a heading": f"""<div class=layout-sidebar-left><div class=sidebar>{LINKS}</div>
        <div><p><b>Title</b>{BODY}</div></div>""",
    "teasers of equal rank": f"<article><h2>Title</h2>{BODY}</article><div>{TEASER * 2}</div>",
    "only teasers are articles": f"<div id=content><h1>Title</h1>{BODY}</div>{TEASER * 3}",
    "label of an advert": f"""<article>{OPENING}<div><p>Advertisement</p><iframe></iframe></div>
        {REST}</article>""",
}
# Article fragments whose class or id looks like boilerplate, mapped to their expected blocks.
NON_BOILERPLATE_CASES = {
    f"<section id=binary-search><h2>Halving</h2><p>{CHATTER}</section>": [
        "Halving",
        CHATTER,
    ],
    f"<section id=discussion><p>{CHATTER}<p>So it is.</section>": [
        CHATTER,
        "So it is.",
    ],
    "<section id=cookies><h2>Cookies</h2><p>Bake them.</section>": [
        "Cookies",
        "Bake them.",
    ],
    f"<h2 id=related-work>Related work</h2><p>{CHATTER}</p>": ["Related work", CHATTER],
    f"<div class=social-history><p>{CHATTER}</div>": [CHATTER],
    f"<div class=cookie-recipe><h3>Dough</h3><p>{CHATTER}</div>": ["Dough", CHATTER],
    f"<p class=share-price>{CHATTER}</p>": [CHATTER],
    "<pre>x = 1 <span class=comment># one</span></pre>": ["x = 1 # one"],
    f"<table><tr class=header><th>Day<tr><td>Monday</table>{REST}": [
        "Day",
        "Monday",
        SECOND,
    ],
}
BLOCKS = {
    "<p>a &amp;lt; b&nbsp;&#233;&#x41; <b>c</b>d\n\te": ["a &lt; b éA cd e"],
    "a<br>b<br> <br>c<hr>d": ["a b", "c", "d"],
    "<script>x = '</p><p>'</script><style>p {}</style><!-- <p>no -->a<title>t</title>": [
        "a"
    ],
    "<a title='1 > 0' href=\"it's\">a</a> < b <3": ["a < b <3"],
    "<P hidden>a<p style='display: none'>b<p>c<svg><text>d</text></svg><svg/>e": ["ce"],
    "</div></b><b><p>a</b>b<p>c<a href='": ["ab", "c"],
    "a <relative-time>b</relative-time> c<site-nav>d</site-nav>e": ["a b c", "d", "e"],
    "<noframes><p>no</noframes><ruby>漢<rp>(</rp><rt>kan</rt><rp>)</rp></ruby>字": [
        "漢(kan)字"
    ],
    "a<script>never closed<p>b": ["a"],
    "&#" + "9" * 5000 + ";": ["�"],
}


@pytest.fixture(scope="module")
def learnt_weights(spark):
    return train_block_classifier(
        queries.read_table(spark, get_sample_data_dir("sf0.01"), "pages")
    )


@pytest.mark.parametrize("source", BLOCKS, ids=lambda source: source[:20])
def test_parses_html_into_visible_text_blocks(source):
    assert [block.text for block in Page(source).blocks] == BLOCKS[source]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(learnt_weights, layout):
    assert learnt_weights != PRIOR_WEIGHTS
    assert extract_article(LAYOUTS[layout], learnt_weights) == ARTICLE
    assert extract_article(LAYOUTS[layout], PRIOR_WEIGHTS) == ARTICLE


@pytest.mark.parametrize("around", ["article", "main", "div"])
@pytest.mark.parametrize("part", NON_BOILERPLATE_CASES, ids=lambda part: part[:24])
def test_keeps_content_with_boilerplate_like_class_or_id(learnt_weights, part, around):
    for weights in (learnt_weights, PRIOR_WEIGHTS):
        page = f"<nav>{LINKS}</nav><{around}><h2>Title</h2>{BODY}{part}</{around}>"
        assert extract_article(page, weights) == "\n\n".join(
            [ARTICLE, *NON_BOILERPLATE_CASES[part]]
        )


def test_training_learns_class_name_weights_from_corpus(spark):
    texts = [f"<p>{prose(n, 9 + n)}." for n in range(40)]
    pages = [
        (
            f"<article>{BODY}<div class=search>{text}</div></article><div class=alert>{text}</div>",
        )
        for text in texts
    ]
    weights = train_block_classifier(table(spark, pages, "html string"))
    assert weights["named alert"] < PRIOR_WEIGHTS["named alert"]
    assert weights["named search"] > PRIOR_WEIGHTS["named search"]


def test_tie_keeps_only_blocks_selected_by_every_min_cut():
    zero_weights = dict.fromkeys(PRIOR_WEIGHTS, 0.0)
    assert extract_article(f"<p>{FIRST}<p>Yes", zero_weights) == ""
    assert (
        extract_article(f"<p>{FIRST}<p>Yes", zero_weights | {"long": 5, "tiny": -2})
        == FIRST
    )


def test_ambiguous_block_gets_label_of_adjacent_blocks():
    link = "<p><a href=/>The full report</a></p>"
    page = f"<div><p>{FIRST}</p>{link}<p>{SECOND}</p><div><div>{link}</div></div></div>"
    assert (
        extract_article(page, PRIOR_WEIGHTS)
        == f"{FIRST}\n\nThe full report\n\n{SECOND}"
    )


def test_keeps_mid_article_section_titled_comments():
    page = (
        f"<article><h1>Title</h1><h2>Comments</h2><p>{FIRST}<h2>Strings</h2><p>{SECOND}"
    )
    blocks = extract_article(page, PRIOR_WEIGHTS).split("\n\n")
    assert blocks == ["Title", "Comments", FIRST, "Strings", SECOND]


def test_numbered_steps_and_forum_posts_are_not_classified_as_comments():
    steps = "".join(f"<div><p>Step {n}<p>{SECOND}</div>" for n in range(4))
    assert (
        extract_article(f"<main><h1>Title</h1><p>{FIRST}{steps}", PRIOR_WEIGHTS).count(
            SECOND
        )
        == 4
    )
    assert (
        extract_article(
            f"<div><h1>Title</h1>{COMMENT_WITH_AUTHOR * 4}</div>", PRIOR_WEIGHTS
        ).count(CHATTER)
        == 4
    )


def test_short_post_with_linked_title_is_not_classified_as_teaser():
    page = f"<main>{TEASER.replace(CHATTER, FIRST)}</main><aside>{TEASER}</aside>"
    assert extract_article(page, PRIOR_WEIGHTS) == f"Other\n\n{FIRST}"


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><article></article><footer>{CHATTER}</footer>", ""),
        (f"<nav>{LINKS}</nav><form><p>{CHATTER}<input></form>", ""),
        (FIRST, FIRST),
        (FIRST, FIRST),
        ("<article>🙂", "🙂"),
        (f"<aside><h3>About</h3><p>{CHATTER}</aside><article>Short</article>", "Short"),
        ("<div>" * 20_000 + FIRST + "</span>" * 20_000, FIRST),
        ("<article>" + f"<p>{FIRST}" * 5000, "\n\n".join([FIRST] * 5000)),
    ]
    pages_df = with_extra_columns(
        table(spark, cases, "html string, expected string"), "text", "n_chars"
    )
    actual = collect_sorted_rows(
        extract_main_text(pages_df), "expected", "text", "n_chars"
    )
    assert actual == sorted((text, text, len(text)) for _, text in cases)
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []


def test_report_returns_article_for_each_sample_page(spark):
    expected = []
    for page_id, url, source in collect_sorted_rows(load_sample_table("pages")):
        article_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted_rows(queries.page_articles(spark, get_sample_data_dir("sf0.01")))
        == expected
    )
