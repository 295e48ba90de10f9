"""Split an HTML page into text blocks and classify each block by its markup.

Real-world HTML is often malformed, so parsing never fails: unmatched end tags are ignored, and
unclosed elements are closed with their parent.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple


class Zone(IntEnum):
    """A block's page region according to the markup: boilerplate (``FURNITURE``), unmarked, main or article."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A block's text, the tags since the previous block, the DOM path of its parent element, and its zone."""

    text: str
    tags: str
    path: str
    zone: Zone


# HTML elements grouped by parsing and layout behavior.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS.union(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments discussion replies reply respond responses".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies copyright
    foot footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Class names that describe an element's content or state, such as "tag-cookies" or "has-comments".
_DESCRIPTIVE_CLASS = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S+|\S+[-_](?:closed|open)\b"
)

_MAX_PATH_LENGTH = 500

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _TagHints(NamedTuple):
    """A tag's declared ``zone`` and other hints. A ``suspect`` tag is boilerplate unless it wraps the page content."""

    zone: Zone = Zone.UNMARKED
    suspect: bool = False
    is_header: bool = False
    hidden: bool = False
    name: str = ""


@dataclass(slots=True)
class _Element:
    tag: str
    marks: _TagHints
    parent: _Element | None
    holder: _Element | None = None
    hidden: bool = False
    in_link: bool = False
    path: str = ""
    characters: int = 0
    has_content_mark: bool = False
    zone: Zone = Zone.UNMARKED
    heading_zone: Zone = Zone.FURNITURE


def extract_blocks(page: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    Only the most specific content zone that has text counts as content: if a page marks up an article,
    everything else is labeled boilerplate. So is any block outside an article with high link density.
    """
    parser = _PageParser(page)
    _assign_zones(parser.elements)
    blocks = [
        block
        for runs, tags in zip(parser.blocks, parser.tags_before)
        if (block := _build_block(runs, tags)).text
    ]
    content_zone = max((block.zone for block in blocks), default=Zone.UNMARKED)
    return [
        block if block.zone == content_zone else block._replace(zone=Zone.FURNITURE)
        for block in blocks
    ]


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> _TagHints:
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    role = attr_values.get("role", "").lower()
    class_and_id = _DESCRIPTIVE_CLASS.sub(
        "", f"{attr_values.get('class', '')} {attr_values.get('id', '')}"
    )
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", class_and_id)}
    if tag in ("html", "body"):
        return _TagHints()
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attr_values
        or _HIDDEN_STYLE.search(attr_values.get("style", ""))
    ):
        return _TagHints(hidden=True)
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (tag in _BLOCK_TAGS and words & _COMMENT_WORDS)
    ):
        zone = Zone.FURNITURE
    elif "article" in (tag, role) or attr_values.get("itemprop") == "articleBody":
        zone = Zone.ARTICLE
    else:
        zone = Zone.MAIN if "main" in (tag, role) else Zone.UNMARKED
    likely_boilerplate = tag == "form" or bool(words & _BOILERPLATE_WORDS)
    is_header = tag == "header" or "header" in words
    return _TagHints(
        zone,
        likely_boilerplate,
        is_header,
        name=attr_values.get("class", "").partition(" ")[0],
    )


class _PageParser:
    """Parse a page into elements in document order and blocks of ``(enclosing element, text)`` runs."""

    def __init__(self, page: str):
        self._current = root = _Element("", _TagHints(), None)
        root.holder = root
        self.elements = [root]
        self.blocks: list[list[tuple[_Element, str]]] = [[]]
        self.tags_before: list[str] = []
        self._recent_tags: list[str] = []
        self._open_tags = Counter()
        self._after_break = False
        position = 0
        while match := _MARKUP.search(page, position):
            self._add_text(page[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups()
            if tag:
                self._recent_tags.append(f"<{closing_slash}{tag.lower()}>")
            if closing_slash:
                self._close(tag.lower())
            elif tag and (raw_text_end := _RAW_TEXT_ENDS.get(tag.lower())):
                position = (
                    position
                    if attributes.endswith("/")
                    else raw_text_end.search(page, position).end()
                )
            elif tag:
                self._open(tag.lower(), attributes)
        self._add_text(page[position:])

    def _add_text(self, text: str) -> None:
        if not text or self._current.hidden:
            return
        if not text.isspace():
            self._current.characters += len(text)
            self._after_break = False
            if not self.blocks[-1]:
                self.tags_before.append(" ".join(self._recent_tags))
            self._recent_tags.clear()
        elif not self.blocks[-1]:
            return
        self.blocks[-1].append((self._current, text))

    def _end_block(self) -> None:
        if self.blocks[-1] and not self._current.hidden:
            self.blocks.append([])

    def _open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._add_text(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            while (
                enclosing_tag := self._current.holder.tag
            ) == "p" or enclosing_tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self._close(enclosing_tag)
            self._end_block()
        elif tag == "a":
            self._close(tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._current
        hints = _classify_tag(tag, attributes)
        hidden = parent.hidden or hints.hidden
        in_link = parent.in_link or tag == "a"
        element = _Element(
            tag, hints, parent, parent.holder, hidden, in_link, parent.path
        )
        if tag in _BLOCK_TAGS:
            element.holder, element.path = (
                element,
                f"{parent.path}{tag}.{hints.name}/"[:_MAX_PATH_LENGTH],
            )
        self._current = element
        self.elements.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break


def _assign_zones(elements: list[_Element]) -> None:
    root = elements[0]
    for element in reversed(elements[1:]):
        element.has_content_mark |= (
            element.tag == "h1" or element.marks.zone > Zone.UNMARKED
        )
        element.parent.has_content_mark |= element.has_content_mark
        element.parent.characters += element.characters
    for element in elements[1:]:
        hints, parent = element.marks, element.parent
        wraps_content = (
            element.has_content_mark and 2 * element.characters > root.characters
        )
        is_boilerplate = Zone.FURNITURE in (hints.zone, parent.zone) or (
            hints.suspect and not wraps_content
        )
        element.zone = (
            Zone.FURNITURE if is_boilerplate else max(hints.zone, parent.zone)
        )
        # A heading inside a header still counts as content if that header is within a content zone.
        element.heading_zone = (
            parent.zone
            if hints.is_header and parent.zone > Zone.UNMARKED
            else parent.heading_zone
        )
        if element.tag in _HEADING_TAGS:
            element.zone = max(element.zone, element.heading_zone)


def _build_block(runs: list[tuple[_Element, str]], tags: str) -> Block:
    block_element = runs[0][0].holder
    zone = max(element.zone for element, _ in runs)
    parts = [
        (element, _decode_entities(text))
        for element, text in runs
        if element.zone == zone
    ]
    text = " ".join("".join(text for _, text in parts).split())
    if zone != Zone.ARTICLE and block_element.tag not in _HEADING_TAGS:
        link_chars = sum(
            len(text.strip()) for element, text in parts if element.in_link
        )
        zone = Zone.FURNITURE if 2 * link_chars > len(text) else zone
    return Block(text, tags, (block_element.parent or block_element).path, zone)


def _decode_entities(text: str) -> str:
    # Truncate numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
    return (
        html.unescape(_LONG_NUMBER_REFERENCE.sub(r"&#\1", text))
        if "&" in text
        else text
    )
