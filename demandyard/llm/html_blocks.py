"""Parse HTML into a flat list of text blocks and extract shallow features for boilerplate detection."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML elements grouped by their effect on text flow. All other elements start and end a block.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s
    samp small span strike strong sub sup time tt u var""".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that structure content within an article and are never article containers themselves.
_CONTENT_BLOCK_TAGS = set(
    "blockquote dd dl dt figure li ol p pre table tbody thead tr ul".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Tags, roles and class name tokens that identify article content and boilerplate.
_ARTICLE_KEYWORDS = set("article articlebody content entry main post story".split())
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion foot footer form gdpr header legal masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo promotion recommended related replies reply respond search share
    sharing sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that describe a page's layout or topic, such as ``has-sidebar`` or ``tag-cookies``.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|advertisement|sponsored|newsletter"
)
_MAX_NOTICE_LENGTH = 60
_MARKUP_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")
# A numeric character reference that can exceed Python's digit limit for integer conversion.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{600,};?")


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None
    first_block: int
    end_block: int = 0
    article: bool = False
    furniture: bool = False
    unread: bool = False

    def holds(self, block_index: int) -> bool:
        return self.first_block <= block_index < self.end_block


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


class BlockFeatures(NamedTuple):
    """Features of a text block. The core is the main content element; a flat page has no markup to distinguish it."""

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    is_heading: bool
    is_headline: bool
    before_headline: bool
    in_article: bool
    in_furniture: bool
    in_core: bool
    page_is_flat: bool
    reads_as_notice: bool


def page_blocks(html: str) -> tuple[list[str], list[BlockFeatures]]:
    """Return the text and features of each block in document order. Malformed HTML is parsed leniently."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    blocks, elements = parser.blocks, parser.elements
    _propagate_roles(blocks, elements)
    headline_index = _find_headline(blocks)
    main_content = _find_main_content(blocks, elements, headline_index)
    has_roles = main_content.article or any(block.element.furniture for block in blocks)
    is_flat = (
        main_content.end_block - main_content.first_block == len(blocks)
        and not has_roles
    )

    sentinel = _Block("", 0, 0.0, main_content)
    features = [
        BlockFeatures(
            block.words,
            block.link_density,
            prev_block.words,
            prev_block.link_density,
            next_block.words,
            next_block.link_density,
            block.element.tag in _HEADING_TAGS,
            i == headline_index,
            i < headline_index,
            block.element.article,
            block.element.furniture and i != headline_index,
            main_content.holds(i),
            is_flat,
            block.words <= _MAX_NOTICE_LENGTH
            and bool(_NOTICE_PATTERN.search(block.text.lower())),
        )
        for i, (prev_block, block, next_block) in enumerate(
            zip([sentinel, *blocks], blocks, [*blocks[1:], sentinel])
        )
    ]
    return [block.text for block in blocks], features


class _BlockParser(HTMLParser):
    """Collects a page's text blocks and block-level elements, tracking the block range that each element spans."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.elements = [_Element("", None, 0)]
        # Stack of (open element, nearest block-level ancestor or self) pairs.
        self._open = [(self.elements[0], self.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_words = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._handle_void(tag)
            return
        attributes = {name: value or "" for name, value in attrs}
        inline = tag in _INLINE_TAGS or tag in _SKIPPED_TAGS
        if tag == "a":
            self.handle_endtag("a")
        elif not inline and not self._in_unread_tag():
            self.handle_endtag("p")
            if tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][1].tag, ()):
                self.handle_endtag(self._open[-1][1].tag)
            self._end_block()

        parent, container = self._open[-1]
        hidden = "hidden" in attributes or (
            "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        element = _Element(
            tag,
            container,
            len(self.blocks),
            unread=parent.unread or tag in _SKIPPED_TAGS or bool(hidden),
        )
        if not inline:
            tokens = _extract_name_tokens(tag, attributes)
            element.article, element.furniture = bool(tokens & _ARTICLE_KEYWORDS), bool(
                tokens & _BOILERPLATE_KEYWORDS
            )
            self.elements.append(element)
        if tag != "a" or "href" in attributes:
            self._open.append((element, container if inline else element))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._open[-1][0].unread:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open_tags["a"]:
                self._linked_words += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. Some versions of the base class raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if _MARKUP_START_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._open:
            self._close_innermost()

    def _in_unread_tag(self) -> bool:
        return self._open[-1][0].unread and any(
            self._open_tags[tag] for tag in _SKIPPED_TAGS
        )

    def _handle_void(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace. End the block on ``<hr>`` or a second consecutive ``<br>``."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _close_innermost(self) -> str:
        element, container = self._open[-1]
        if element is container and not element.unread:
            self._end_block()
        element.end_block = len(self.blocks)
        self._open.pop()
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._pieces:
            if words := "".join(self._pieces).split():
                density = min(1.0, self._linked_words / len(words))
                self.blocks.append(
                    _Block(" ".join(words), len(words), density, self._open[-1][1])
                )
            self._pieces, self._linked_words = [], 0


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> set[str]:
    if not attributes or tag in ("html", "body") or tag in _HEADING_TAGS:
        return {tag}
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return {
        tag,
        *map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(
                _DESCRIPTIVE_CLASS_PATTERN.sub("", attribute_text)
            ),
        ),
    }


def _propagate_roles(blocks: list[_Block], elements: list[_Element]) -> None:
    """Propagate the article and boilerplate flags to descendants.

    An element containing an ``h1`` and most of the text is a page wrapper, so its own boilerplate flag is ignored.
    """
    cum_words = list(accumulate((block.plain_words for block in blocks), initial=0))
    cum_h1s = list(
        accumulate((block.element.tag == "h1" for block in blocks), initial=0)
    )
    for element in elements[1:]:
        start = element.first_block
        end = element.end_block
        is_wrapper = (
            cum_h1s[end] > cum_h1s[start]
            and cum_words[end] - cum_words[start] > cum_words[-1] / 2
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not is_wrapper
        )
        element.article = element.parent.article or element.article


def _find_headline(blocks: list[_Block]) -> int:
    """Return the index of the ``h1`` block most likely to be the article's headline, or -1 if there is none."""
    candidates = [
        (not block.element.article, block.element.furniture, block.link_density, i)
        for i, block in enumerate(blocks)
        if block.element.tag == "h1"
        and (block.element.article or not block.element.furniture)
    ]
    return min(candidates)[-1] if candidates else -1


def _find_main_content(
    blocks: list[_Block], elements: list[_Element], headline_index: int
) -> _Element:
    """Find the container with the most direct body text and expand it to its ``article``, headline or ``main``."""
    root = elements[0]
    containers = {root: root}
    for element in elements[1:]:
        is_group = (
            element.end_block - element.first_block > 1
            and element.tag not in _CONTENT_BLOCK_TAGS
        )
        containers[element] = (
            element
            if is_group or element.tag in ("article", "main")
            else containers[element.parent]
        )
    word_counts = Counter({root: 0.0})
    for block in blocks:
        if not block.element.furniture:
            word_counts[containers[block.element]] += block.plain_words

    def is_whole_page(element: _Element) -> bool:
        return element.end_block - element.first_block == len(blocks)

    def score_element(element: _Element) -> float:
        has_headline = (
            element.first_block - 2 <= headline_index < element.end_block
            and headline_index >= 0
        )
        return (
            word_counts[element]
            * (4 if element.article else 1)
            * (4 if has_headline and not is_whole_page(element) else 1)
        )

    main_content = ancestor = max(word_counts, key=score_element)
    while ancestor is not None:
        if ancestor.tag == "article":
            return ancestor
        is_candidate = ancestor.holds(headline_index) or ancestor.tag == "main"
        if (
            is_candidate
            and not main_content.holds(headline_index)
            and (ancestor.article or not is_whole_page(ancestor))
        ):
            main_content = ancestor
        ancestor = ancestor.parent
    return main_content
