"""Extract the main text of web pages using composite text density (Sun, Song and Liao 2011)."""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame

from linkwake.llm.batches import iter_strings, with_computed_columns
from linkwake.llm.html_tree import (
    BLOCKS,
    HEADINGS,
    PARAGRAPHS,
    PROSE,
    Element,
    parse_page,
)

_MENU_LINK_RATIO = 0.75
_SNIPPET_RATIO = 0.15


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main content of each full `html` page, without boilerplate, scripts, markup or reader comments.

    Character references are decoded, whitespace within a block is collapsed, and trimmed blocks are joined with a
    blank line in document order. Null, empty or boilerplate-only html yields an empty string. Malformed markup is
    parsed leniently, with no length or depth limit. Density ties are resolved in favour of the outer or earlier element.
    Rows are processed independently, without a shuffle. Other columns pass through, but an existing `text` is replaced.
    """

    def extract(chunks: Iterator[pa.Array]) -> Iterator[list[list[str]]]:
        return (
            [[extract_page_text(html) for html in iter_strings(chunk)]]
            for chunk in chunks
        )

    return with_computed_columns(pages, "html", "text STRING", extract)


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    elements = _remove_boilerplate(page.elements)
    content = _collect_subtrees(_find_content_roots(elements), elements)
    blocks = (
        "".join(text for element, text in block if element in content).split()
        for block in page.blocks
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


def composite_density(element: Element, body: Element) -> float:
    """Return characters per tag, weighted to favour elements where links are a small share of the text and tags."""
    if not element.chars:
        return 0.0
    chars, tags = element.chars, max(element.tags, 1)
    inverse_link_ratio = (
        chars / max(element.link_chars, 1) * tags / max(element.link_tags, 1)
    )
    weighted_link_chars = (
        chars / max(chars - element.link_chars, 1) * element.link_chars
    )
    expected_link_chars = max(body.link_chars, 1) / body.chars * chars
    return (
        chars
        / tags
        * math.log(
            inverse_link_ratio,
            math.log(weighted_link_chars + max(expected_link_chars, 1) + math.e),
        )
    )


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Drop link lists and elements flagged as boilerplate. Both still count towards their ancestors' density.

    A flagged element is kept as a wrapper if it holds the headline and most of the text, or is a form around the page.
    """
    body = elements[0]
    retained = {body: None}
    for element in elements[1:]:
        wraps_article = (
            element.has_headline
            and 2 * element.chars > body.chars
            and element.tag != "header"
        )
        wraps_article |= (
            element.tag == "form" and element.has_blocks and element.chars == body.chars
        )
        is_menu = (
            element.link_tags > 1
            and element.link_chars >= _MENU_LINK_RATIO * element.chars
        )
        is_menu = is_menu and element.tag in BLOCKS and element.tag not in PARAGRAPHS
        if (
            element.parent in retained
            and not is_menu
            and (wraps_article or not element.furniture)
        ):
            retained[element] = None
    return list(retained)


def _find_content_roots(elements: list[Element]) -> set[Element]:
    """Return the roots of the subtrees that make up the article.

    An element's density sum is the total density of its children, and the element with the highest sum is the main
    container. The threshold is the minimum density on the path from that container to the body. Traversing down from
    the body through elements that meet the threshold, each one contributes its subtree with the highest density sum.
    """
    body = elements[0]
    density = {element: composite_density(element, body) for element in elements}
    density_sums = dict.fromkeys(elements, 0.0)
    for element in elements[1:]:
        if element.parent.has_blocks:
            density_sums[element.parent] += density[element]
    densest = {element: element for element in elements}
    for element in reversed(elements[1:]):
        candidate = densest[element]
        best = densest[element.parent]
        if (
            density_sums[candidate] > density_sums[best]
            or density_sums[candidate] == density_sums[best]
            and best is not element.parent
        ):
            densest[element.parent] = candidate

    path = [densest[body]]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(density[element] for element in path)
    visited = {body}
    for element in elements[1:]:
        if element.parent in visited and density[element] >= threshold:
            visited.add(element)
    dense_roots = {densest[element] for element in visited}
    main = densest[body]
    return _expand_to_articles(dense_roots, main, elements) or _select_related_content(
        dense_roots, main, elements
    )


def _expand_to_articles(
    dense_roots: set[Element], main: Element, elements: list[Element]
) -> set[Element]:
    """Expand dense subtrees to their enclosing `article` elements, if any, preferring those with a headline."""
    enclosing_article = {None: None}
    for element in elements:
        enclosing_article[element] = (
            element if element.tag == "article" else enclosing_article[element.parent]
        )
    articles = {enclosing_article[element] for element in dense_roots} - {None}
    return {article for article in articles if article.has_headline} or (
        articles if enclosing_article[main] else set()
    )


def _select_related_content(
    dense_roots: set[Element], main: Element, elements: list[Element]
) -> set[Element]:
    """Select the dense subtrees related to the main container, plus their sibling headings and short paragraphs.

    A dense container is related if it is longer than a snippet and falls under the same headline, or if it is prose
    that shares the main container's tag and classes or follows it as a sibling.
    """
    body, prose_chars = elements[0], Counter()
    for element in elements:
        if element.tag == "p" or element.tag in HEADINGS:
            prose_chars[element.parent] += element.chars
    prose_nodes = [
        element for element in elements if 2 * prose_chars[element] > element.chars
    ]

    # A group of containers, such as a comment thread, can outscore a short article, so prefer prose under a headline.
    headline_nodes = [
        node
        for node in prose_nodes
        if node.has_headline
        and node.tags > 1
        and node.chars >= _SNIPPET_RATIO * main.chars
    ]
    if headline_nodes and main not in prose_nodes:
        main = max(headline_nodes, key=prose_chars.get)

    article_root = main
    while article_root.parent and not article_root.has_headline:
        article_root = article_root.parent
    related = _collect_subtrees(
        {main if article_root is body else article_root}, elements
    )
    related |= {
        node
        for node in prose_nodes
        if (node.tag, node.classes) == (main.tag, main.classes)
    }
    following_nodes = dropwhile(lambda node: node is not main, prose_nodes)
    related |= {
        node
        for node in following_nodes
        if node.parent is main.parent and 2 * node.chars >= main.chars
    }

    roots = {main} | {
        node
        for node in dense_roots & related
        if node.tag in PROSE or node.chars >= _SNIPPET_RATIO * main.chars
    }
    parents = {
        root.parent for root in roots if root.parent is not body or root.tag in PROSE
    }
    siblings = {
        element
        for element in elements
        if element.parent in parents and element.tag in PROSE
    }
    return roots | siblings | _find_adjacent_headlines(main, elements)


def _find_adjacent_headlines(main: Element, elements: list[Element]) -> set[Element]:
    """Find headlines in siblings of the main container. Those at body level or among links are skipped as site names."""
    container = main.parent
    if container in (None, elements[0]) or container.link_tags > main.link_tags:
        return set()
    return {
        element
        for element in elements
        if element.tag == "h1" and element.parent.parent is container
    }


def _collect_subtrees(roots: set[Element], elements: list[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements
