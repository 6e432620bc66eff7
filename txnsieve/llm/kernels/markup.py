"""Parse an HTML page into text blocks and element subtree hashes, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML element categories: void elements, section headings, prose containers and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_PROSE_TAGS = SUBHEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption h1 li p pre td th tr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr html
    main menu nav ol section summary table tbody tfoot thead ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role attribute, that identify an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Class names such as "has-sidebar" or "tag-social" describe the page, not the element they are set on.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]")

_TAG_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Zone(IntEnum):
    """The page region of an element, inferred from markup. Higher values are more likely to be main content."""

    FURNITURE = 0
    BODY = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    text: str
    zone: Zone
    tag: str
    is_mostly_links: bool


class Subtree(NamedTuple):
    """An element spanning blocks [`first`, `end`). `may_be_content` is inferred from its tag, zone or an `<h1>`."""

    hash: int
    first: int
    end: int
    may_be_content: bool


class _Element(NamedTuple):
    name: str
    zone: Zone
    enclosing_block: int
    first: int
    parts: list[str]


@lru_cache(maxsize=1024)
def _classify_zone(tag: str, attribute_text: str, parent_zone: Zone) -> Zone:
    if tag in ("html", "body"):
        return parent_zone
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)

    # Ignore the id of a heading or paragraph, since it is an anchor generated from the element's own text.
    keys = ("class", "role") if tag in _PROSE_TAGS else ("class", "role", "id")
    labels = [
        label
        for key in keys
        for label in attributes.get(key, "").split()
        if not _MODIFIER_PATTERN.search(label)
    ]
    words = {
        word.lower() for word in re.findall("[A-Z]?[a-z0-9]+|[A-Z]+", " ".join(labels))
    }
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_site_header = (tag == "header" or "header" in words) and parent_zone == Zone.BODY
    is_reply = tag == "article" and parent_zone == Zone.ARTICLE
    if (
        not parent_zone
        or tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_KEYWORDS
        or is_hidden
        or is_site_header
        or is_reply
    ):
        return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if tag == "article" or attributes.get("role") == "article"
        else parent_zone
    )


class Page:
    """An HTML page parsed into `blocks` and `subtrees`, excluding scripts and styles.

    A subtree's hash covers its tags and text. Attributes are excluded because the same menu can have
    different link targets and a different active item on each page.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", Zone.BODY, 0, 0, [])]
        self._open_counts: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_length = 0
        self._headline = -1

        tokens = _TAG_PATTERN.split(html)
        self._add_text(tokens[0])
        for is_end_tag, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._close_from(1)

    def _add_text(self, text: str) -> None:
        # Skip inline boilerplate, such as a button, inside a content block.
        if self._open[-1].zone or not self._open[self._open[-1].enclosing_block].zone:
            self._text.append(
                unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if self._open_counts["a"]:
                self._link_length += len(self._text[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        block_depth = self._open[-1].enclosing_block
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[block_depth].name
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(block_depth)
                block_depth = self._open[-1].enclosing_block
            block_depth = len(self._open)
        zone = _classify_zone(tag, attributes, self._open[-1].zone)
        if tag == "h1" and zone:
            self._headline = len(self.blocks)
        self._open.append(_Element(tag, zone, block_depth, len(self.blocks), []))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_counts[tag]:
            depth = next(
                depth
                for depth in reversed(range(len(self._open)))
                if self._open[depth].name == tag
            )
            if depth < self._open[-1].enclosing_block:
                self._end_block()
            self._close_from(depth)

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                container = self._open[self._open[-1].enclosing_block]
                self.blocks.append(
                    Block(
                        text,
                        container.zone,
                        container.name,
                        2 * self._link_length > len(text),
                    )
                )
                container.parts.append(text)
            self._text, self._link_length = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, zone, _, first_block, parts = self._open.pop()
            self._open_counts[tag] -= 1
            if parts:
                may_be_content = bool(zone) and (
                    tag in _PROSE_TAGS
                    or zone == Zone.ARTICLE
                    or self._headline >= first_block
                )
                digest = (
                    xxh3_64_intdigest(
                        "\n".join([tag, *parts]).encode(), seed=may_be_content
                    )
                    >> 1
                )
                self.subtrees.append(
                    Subtree(digest, first_block, len(self.blocks), may_be_content)
                )
                self._open[self._open[-1].enclosing_block].parts.append(f"\t{digest}")
