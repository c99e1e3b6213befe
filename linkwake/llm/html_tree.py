"""Parse HTML into a flat list of elements in document order, with the counts needed to compute text density."""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise, takewhile

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags: PARAGRAPHS hold text, PROSE adds structures such as lists and tables, BLOCKS adds containers.
PARAGRAPHS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
PROSE = PARAGRAPHS | frozenset("blockquote dl figure ol table ul".split())
BLOCKS = PROSE | frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup hr main menu nav section "
    "tbody td tfoot th thead tr".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
_INLINE_TAGS = frozenset("a abbr b cite em i mark q span strong u".split())
_SENTENCE_ENDS = (".", "!", "?")
_LINE_BREAK = "\N{LINE SEPARATOR}"

# An element is flagged as boilerplate by its tag, its ARIA role, or a word in its class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select textarea".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe".split()
)
# Words after these qualifiers describe an element's contents or topic, not its type: has-sidebar, tag-cookies.
_QUALIFIERS = frozenset("category has no tag with without".split())
# Vocabulary of common boilerplate headings: "Reader comments", "Share this story", "Leave a reply".
_BOILERPLATE_TITLE_WORDS = _BOILERPLATE_WORDS | frozenset(
    "a add all and article articles content latest leave links media more news our page policy post posts reader "
    "readers recent section settings sign signup stories story the this to top up user users your".split()
)
# A header with one of these words in its class or id belongs to the article.
_ARTICLE_WORDS = frozenset("article entry post story".split())

# For each tag with an optional end tag: the open elements its start tag closes, and the scope boundaries that stop it.
_TABLE_CELLS = frozenset({"td", "th"})
_AUTO_CLOSE_RULES = {
    "a": ({"a"}, _TABLE_CELLS),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "td": (_TABLE_CELLS, {"table"}),
    "th": (_TABLE_CELLS, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; valid code points have at most seven.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with counts over its whole subtree. `tags` and `link_tags` exclude the element itself."""

    tag: str
    parent: "Element | None"
    classes: str = ""
    furniture: bool = False
    by_role: bool = False
    # Words of the id, set when an article section is flagged as boilerplate by its id alone.
    anchor: tuple[str, ...] = ()
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_blocks: bool = False
    has_headline: bool = False


@dataclass(frozen=True)
class Page:
    """A parsed page: its elements, body first, and its text blocks as lists of (containing element, text) pairs."""

    elements: list[Element]
    blocks: list[list[tuple[Element, str]]]


def parse_page(html: str) -> Page:
    """Parse HTML leniently, like a browser: missing end tags are implied, and unmatched ones are ignored."""
    builder = _PageBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    builder.close()
    for element in reversed(builder.page.elements[1:]):
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + 1
        parent.link_tags += element.link_tags + (element.tag == "a")
        parent.has_blocks |= element.has_blocks or element.tag in BLOCKS
        parent.has_headline |= element.has_headline
    for block in builder.page.blocks:
        _unmark_inline_phrases(block)
        _unmark_heading_anchor(block)
    return builder.page


def _unmark_inline_phrases(block: list[tuple[Element, str]]) -> None:
    """Clear class- or id-based boilerplate flags on inline elements that appear mid-sentence in a paragraph."""
    if not any(element.furniture for element, _ in block):
        return
    plain_text_indices = [
        i
        for i, (element, text) in enumerate(block)
        if element.tag in PARAGRAPHS and text.strip()
    ]
    for prev_index, next_index in pairwise(plain_text_indices):
        if not block[prev_index][1].rstrip().endswith(_SENTENCE_ENDS):
            for element, _ in block[prev_index + 1 : next_index]:
                element.furniture &= element.tag not in _INLINE_TAGS or element.by_role


def _unmark_heading_anchor(block: list[tuple[Element, str]]) -> None:
    """An id that spells out the heading of its section, as social-impact does, is an anchor and names no furniture."""
    if block and (heading := block[0][0]).tag in HEADINGS and heading.parent.anchor:
        if heading.parent.anchor == _split_identifier(
            "".join(text for _, text in block)
        ):
            heading.parent.furniture = False


def _split_identifier(name: str) -> tuple[str, ...]:
    return tuple(map(str.lower, _NAME_WORD.findall(name)))


class _PageBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [Element("body", None)]
        self._open_depths = defaultdict(list)
        self._unshown_depth = None
        self._article_has_begun = False
        self.page = Page([self._open[0]], [[]])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag in _AUTO_CLOSE_RULES:
            self._end(*_AUTO_CLOSE_RULES[tag])
        if tag in BLOCKS:
            self._end(("p",), _NON_RENDERED_TAGS)
            self._new_block()
        if tag in _VOID_TAGS:
            if tag == "br" and self._unshown_depth is None:
                self._break_line()
            return

        attributes = {name: value or "" for name, value in attrs}
        element = Element(tag, self._open[-1], attributes.get("class", ""))
        element.by_role = (
            attributes.get("role") in _BOILERPLATE_ROLES
            or attributes.get("aria-hidden") == "true"
        )
        element.furniture = element.by_role or self._is_named_furniture(tag, attributes)
        if element.furniture and not element.by_role:
            element.anchor = self._possible_anchor(tag, attributes)
        element.has_headline = tag in ("h1", "main")
        if self._unshown_depth is None:
            if (
                tag in _NON_RENDERED_TAGS
                or "hidden" in attributes
                or _HIDDEN_STYLE.search(attributes.get("style", ""))
            ):
                self._unshown_depth = len(self._open)
            else:
                self.page.elements.append(element)
        if tag in ("article", "p") and not self._open_depths["article"]:
            self._article_has_begun = False
        elif tag == "p" and not self._open_depths["header"]:
            self._article_has_begun = True
        self._open_depths[tag].append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end(HEADINGS if tag in HEADINGS else (tag,))

    def handle_data(self, data: str) -> None:
        if self._unshown_depth is None:
            element, chars = self._open[-1], len(data.strip())
            element.chars += chars
            if self._open_depths["a"]:
                element.link_chars += chars
            self.page.blocks[-1].append((element, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. Some Python versions would otherwise raise an error."""
        return self.parse_bogus_comment(start, report)

    def _is_named_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        in_article = self._open_depths["article"]
        if tag == "article" and in_article and self._article_has_begun:
            # Nested articles are the standard HTML markup for reader comments.
            return True
        words = self._name_words(tag, attributes) if attributes else set()
        boilerplate_markers = {tag} & _BOILERPLATE_TAGS | words & _BOILERPLATE_WORDS
        if boilerplate_markers and (in_article or words & _ARTICLE_WORDS):
            # Keep the article's own header, which contains its headline.
            boilerplate_markers.discard("header")
        return bool(boilerplate_markers)

    def _possible_anchor(self, tag: str, attributes: dict[str, str]) -> tuple[str, ...]:
        if not self._open_depths["article"] or self._is_named_furniture(
            tag, attributes | {"id": ""}
        ):
            return ()
        words = _split_identifier(attributes["id"])
        return () if _BOILERPLATE_TITLE_WORDS.issuperset(words) else words

    def _name_words(self, tag: str, attributes: dict[str, str]) -> set[str]:
        """Return the words in an element's class and id that identify its purpose.

        Ignores heading ids, which are generated from the heading text, and syntax highlighting classes inside code.
        """
        if self._open_depths["pre"] or self._open_depths["code"]:
            return set()
        words = set()
        for (
            name
        ) in f"{attributes.get('class', '')} {'' if tag in HEADINGS else attributes.get('id', '')}".split():
            words.update(
                takewhile(lambda word: word not in _QUALIFIERS, _split_identifier(name))
            )
        return words

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self._open_depths.get, tags) if depths],
            default=0,
        )

    def _end(self, tags: Collection[str], boundary_tags: Collection[str] = ()) -> None:
        """Close the innermost open element matching `tags` and its descendants, unless a scope boundary intervenes."""
        depth = self._innermost(tags)
        if not depth or boundary_tags and depth < self._innermost(boundary_tags):
            return
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._open_depths[tag].pop()
            if tag in BLOCKS:
                self._new_block()
            if self._unshown_depth == len(self._open):
                self._unshown_depth = None

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive ones as a paragraph break."""
        for _, text in reversed(self.page.blocks[-1]):
            if text == _LINE_BREAK:
                self._new_block()
                return
            if text.strip():
                break
        self.handle_data(_LINE_BREAK)

    def _new_block(self) -> None:
        if self.page.blocks[-1] and self._unshown_depth is None:
            self.page.blocks.append([])
