"""Tests for HTML main content extraction. All pages defined here are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkwake.llm import queries
from linkwake.llm.html_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from linkwake.llm.html_tree import parse_page
from tests.llm.corpora import read_table_rows

FIRST_PARAGRAPH = " ".join(
    ["The river rose through the night and the ferry stayed on the far bank."] * 5
)
SECOND_PARAGRAPH = " ".join(
    ["By noon the water had fallen and the first carts were crossing again."] * 4
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Short.<h2>Later</h2><p>{SECOND_PARAGRAPH}</p>"
STORY_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nShort.\n\nLater\n\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
COMMENTS_HTML = (
    f"<div><b>reader</b><p>{SECOND_PARAGRAPH} I saw it myself.</p></div>" * 6
)
HTML_FRAGMENTS = "<p> </p> <a> </a> <li> <td> <div> </div> <![ <!-- <svg> </h2> < & x <article>".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Bye</footer>",
    "bare divs": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>Imprint <a>terms</a></div>",
    "bare and without links": f"<div>Buy two and save</div><div><div>{ARTICLE_HTML}</div></div><div>All rights kept</div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<td>Offer of the day</table>",
    "straight in the body": f"<ul>{NAV_LINKS_HTML}</ul>{ARTICLE_HTML}",
    "longer comments": f'<div class="post">{ARTICLE_HTML}</div><section id="userComments">{COMMENTS_HTML}</section>',
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>",
    "meaningless names": f'<div class="a"><p>{SECOND_PARAGRAPH}</div><div class="b">{ARTICLE_HTML}</div><div class="c">{COMMENTS_HTML}</div>',
    "in two parts": f'<div class="b">{ARTICLE_HTML.replace("<h2>", "</div><div>Buy</div><div class=b><h2>")}</div>',
    "lead and body": f'<div><div>{ARTICLE_HTML.replace("<h2>", "</div><div class=b><h2>")}</div></div><div>Imprint</div>',
    "form around the page": f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div><aside>{SECOND_PARAGRAPH}</aside></div></form>',
    "classes for topics": f'<article class="category-social tag-cookies has-comments">{ARTICLE_HTML}</article>{COMMENTS_HTML}',
    "heading with an anchor": f"<article>{ARTICLE_HTML.replace('<h2>', '<h2 id=related-work>')}</article>",
    "comments as articles": f"<article>{ARTICLE_HTML}<section>{f'<article><p>{SECOND_PARAGRAPH}</article>' * 3}</section></article>",
    "article in an article": f"<article><article>{ARTICLE_HTML}<div aria-hidden=true>* * *</div></article></article>",
    "headline in a box": f"<div><div class=entry-header>{ARTICLE_HTML.replace('</h1>', '</h1></div><div>')}</div></div>",
    "site name in a box": f"<div><div><h1>Site</h1></div><ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML}</div></div>",
    "furniture inside": f'<main>{ARTICLE_HTML}<div class="ad">Buy</div><form>Mail <input></form><div><ul>{NAV_LINKS_HTML}</ul></div>',
    "unseen parts": f'<title>T</title><script>"</p>"</script><div>{ARTICLE_HTML}<p hidden>x<p style="display: none">y</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == STORY_TEXT
    )


@pytest.mark.parametrize("wrapper", ["form", 'div class="layout with-sidebar"'])
def test_extracts_wrapped_article_without_headline(wrapper):
    assert (
        extract_page_text(
            f"<{wrapper}><ul>{NAV_LINKS_HTML}</ul><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
        )
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_preserves_comments_in_highlighted_code():
    page = f'<article>{ARTICLE_HTML}<pre><code>x = 1 <span class="comment"># one</span></code></pre></article>'
    assert extract_page_text(page) == f"{STORY_TEXT}\n\nx = 1 # one"


@pytest.mark.parametrize(
    "anchor, title, stays",
    [
        ("social-impact", "Social impact", True),
        ("related_work", "2. Related Work", True),
        ("reader-comments", "Reader comments", False),
        ("comments", "12 comments", False),
        ("promo-box", "Offer of the day", False),
    ],
)
def test_distinguishes_heading_anchors_from_boilerplate_ids(anchor, title, stays):
    page = f'<article>{ARTICLE_HTML}<section id="{anchor}"><h2>{title}</h2><p>{FIRST_PARAGRAPH}</section></article>'
    assert extract_page_text(page) == (
        f"{STORY_TEXT}\n\n{title}\n\n{FIRST_PARAGRAPH}" if stays else STORY_TEXT
    )


@pytest.mark.parametrize(
    "paragraph, text",
    [
        (
            'See the <a class="related">earlier report</a> on it.',
            "See the earlier report on it.",
        ),
        ('It fell. <span class="ad">Buy now</span> It rose.', "It fell. It rose."),
        ('It fell <a class="share">Share</a>', "It fell"),
        (
            "It <i aria-hidden=true>icon</i> fell <button>More</button> again.",
            "It fell again.",
        ),
    ],
)
def test_keeps_inline_text_with_boilerplate_class_only_mid_sentence(paragraph, text):
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML}<p>{paragraph}</article>")
        == f"{STORY_TEXT}\n\n{text}"
    )


def test_handles_block_elements_entities_and_whitespace():
    page = "<article><h1>A &amp;\n B</h1><p><b>un<i>bro</i>ken<br>line"
    page += "<p>&#233;&lt;p&gt; <a>link</a><ul><li>x<li>y</ul>z<br> <br>end"
    assert (
        extract_page_text(page)
        == "A & B\n\nunbroken line\n\né<p> link\n\nx\n\ny\n\nz\n\nend"
    )


def test_composite_density_matches_formula():
    body, div = parse_page("<div><p>123456</p><a>78</a></div><a>90</a>").elements[:2]
    base = math.log(8 / 6 * 2 + 4 / 10 * 8 + math.e)
    assert composite_density(div, body) == pytest.approx(
        8 / 2 * math.log(8 / 2 * 2 / 1, base)
    )


def test_handles_deeply_nested_and_long_pages():
    assert extract_page_text("<div>" * 20_000 + "deep") == "deep"
    assert (
        extract_page_text(
            "<li><ul>" + "<span>" * 30_000 + "<li></li>" * 30_000 + "deep"
        )
        == "deep"
    )
    assert extract_page_text(f"<p>{FIRST_PARAGRAPH}" * 5_000) == "\n\n".join(
        [FIRST_PARAGRAPH] * 5_000
    )
    assert extract_page_text("a&#" + "9" * 5_000 + ";b&#000000000065;") == "a�bA"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, database=None, max_examples=500)
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id BIGINT, text STRING, html STRING"
    rows = [
        (None, "old", None),
        (1, "old", ""),
        (2, None, "plain"),
        (2, None, "plain"),
        (3, "", "<nav>menu</nav>"),
    ]
    texts = [
        row.text
        for row in extract_main_text(spark.createDataFrame(rows, schema)).collect()
    ]
    assert texts == ["", "", "plain", "plain", ""]
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []


def test_page_texts_match_reference(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table_rows(medium_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(queries.page_texts(spark, medium_dir).collect()) == sorted(expected)
