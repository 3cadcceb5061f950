"""Parse possibly malformed HTML into a tree of block elements and visible text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
# On a labelled page, this attribute is "1" on main text elements and "0" on excluded elements nested within them.
LABEL_ATTRIBUTE = "data-main-text"

# HTML elements grouped by layout behaviour.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small
    span strike strong sub sup time tt u var""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Site generators derive the ids of these elements from their headings, so an id can be any phrase. It counts as a
# name for a page region only if it is a boilerplate term that would not be used as an article heading.
_ANCHOR_TARGET_TAGS = frozenset(["section", "p", *HEADING_TAGS])
_ADVERT_PATTERN = "ads?|adv|advert|advertisement|adsby[a-z]+|ad-?(?:slot|box)|sponsored"
_BOILERPLATE_NAME_PATTERN = re.compile(
    rf"(?i)(?:(?:site|page|main|user)[-_]?)?(?:{_ADVERT_PATTERN}|comments?|respond|disqus|sidebar|footer|header|nav|menu)"
    r"(?:[-_]?(?:area|section|list|thread|[0-9]+))?"
)
# An inline element with a matching name is classified separately from the surrounding text.
_INLINE_AD_PATTERN = re.compile(rf"(?i)(?<![a-z])(?:{_ADVERT_PATTERN})(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Overlong numeric character references can exceed Python's integer conversion limit and are not valid code points.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Node:
    """A block element or, if the tag is ``TEXT_TAG``, a run of text and inline elements between two block tags.

    ``names`` holds the class, id, role and itemprop values. An id that may just repeat a heading is stored in
    ``anchor`` instead.
    """

    tag: str
    parent: int
    depth: int
    is_main: bool
    names: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0
    anchor: str = ""


@dataclass
class Page:
    """A parsed page, with its nodes in document order starting at the root."""

    nodes: list[Node] = field(default_factory=lambda: [Node("body", -1, 0, False)])
    title: str = ""


class _OpenElement(NamedTuple):
    tag: str
    block: int
    unseen: bool


def _get_names_and_anchor(tag: str, attributes: dict[str, str]) -> tuple[str, str]:
    """Return the ``names`` and ``anchor`` values for an element's node."""
    element_id = attributes.get("id", "")
    is_anchor = (
        tag in _ANCHOR_TARGET_TAGS or attributes.get("class") == "section"
    ) and not _BOILERPLATE_NAME_PATTERN.fullmatch(element_id)
    name_attributes = [
        name
        for name in ("class", "id", "role", "itemprop")
        if not (is_anchor and name == "id")
    ]
    return (
        " ".join([attributes[name] for name in name_attributes if name in attributes]),
        element_id * is_anchor,
    )


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._stack = [_OpenElement("body", 0, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        nodes = self.page.nodes
        if tag in _FORM_CONTROL_TAGS:
            nodes[self._stack[-1].block].controls += 1
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_block = tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS
        if is_block:
            self._end_implied(("p", *_IMPLIED_END_TAGS.get(tag, ())))
        _, block_index, is_parent_hidden = self._stack[-1]
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
        names, anchor = (
            _get_names_and_anchor(tag, attributes) if attributes else ("", "")
        )
        if is_block or (
            tag in _INLINE_TAGS and names and _INLINE_AD_PATTERN.search(names)
        ):
            self.end_text()
            is_main = (
                attributes[LABEL_ATTRIBUTE] == "1"
                if LABEL_ATTRIBUTE in attributes
                else nodes[block_index].is_main
            )
            nodes.append(
                Node(
                    tag,
                    block_index,
                    nodes[block_index].depth + 1,
                    is_main,
                    names,
                    anchor=anchor,
                )
            )
            block_index = len(nodes) - 1
        self._in_link |= tag == "a" and "href" in attributes
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                block_index,
                is_parent_hidden or is_hidden or tag in _NON_CONTENT_TAGS,
            )
        )

    def _end_implied(self, tags: tuple[str, ...]) -> None:
        """Implicitly close open ``tags``, unless directly inside a non-content element such as a button or template."""
        while (
            self._stack[-1].tag not in _NON_CONTENT_TAGS
            and (tag := self.page.nodes[self._stack[-1].block].tag) in tags
        ):
            self._close_from(self._places[tag][-1])

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if stack_indices := self._places.get(tag):
            # An inline end tag does not close a block that was opened inside the element.
            if (
                tag not in _INLINE_TAGS
                or self._stack[stack_indices[-1]].block == self._stack[-1].block
            ):
                self._close_from(stack_indices[-1])
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def _close_from(self, stack_index: int) -> None:
        if self._stack[stack_index - 1].block != self._stack[-1].block:
            self.end_text()
        while len(self._stack) > stack_index:
            tag = self._stack.pop().tag
            self._places[tag].pop()
            self._in_link &= tag != "a"

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link
        elif self._stack[-1].tag == "title" and not self.page.title:
            self.page.title = " ".join(data.split())

    def end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block_index = self._stack[-1].block
            parent = self.page.nodes[block_index]
            link_chars = min(self._link_chars, len(text))
            self.page.nodes.append(
                Node(
                    TEXT_TAG,
                    block_index,
                    parent.depth + 1,
                    parent.is_main,
                    "",
                    text,
                    link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``, decoding character references and collapsing whitespace within each block."""
    parser = _PageParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.close()
    parser.end_text()
    return parser.page
