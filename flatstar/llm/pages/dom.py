"""Parse web pages into flattened trees of block elements, with text blocks as leaves."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Block-level tags grouped by role. Any other tag is inline, unless it is a custom element.
TAG_GROUPS = {
    "text": "",
    "paragraph": "p pre blockquote",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li dt dd",
    "list": "ul ol dl",
    "cell": "td th caption",
    "table": "table thead tbody tfoot tr",
    "figure": "figure figcaption",
    "box": "div section center details summary hgroup form",
    "article": "article",
    "main": "main",
    "header": "header",
    "frame": "nav menu aside footer address dialog fieldset legend search",
}
GROUP = {name: index for index, name in enumerate(TAG_GROUPS)}
GROUP_OF_TAG = {
    tag: GROUP[name] for name, tags in TAG_GROUPS.items() for tag in tags.split()
}

# Tag names and attribute tokens (class, id, role, etc.) that hint at an element's purpose.
HINTS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip tabs toolbar topnav",
    "header": "banner brand header logo masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "advert": "ad ads adsense adslot advert advertisement advertising promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "form": "form login newsletter search signin signup subscribe subscription",
    "comments": "comment comments discussion disqus feedback replies reply respond responses review reviews thread",
    "extras": "author byline meta share sharing social tags tools",
}
HINT_OF_TOKEN = {
    token: 1 << bit
    for bit, tokens in enumerate(HINTS.values())
    for token in tokens.split()
}
HINTING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
ATTRIBUTE_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Tokens that also match as substrings of compound names such as `commentlist`.
JOINED_TOKEN = re.compile(
    "advert|breadcrumb|comment(?!ary)|content(?!info)|cookie|footer|menu|related|sidebar|social"
)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "iframe")
WRAPPER_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Forest:
    """Nodes of a batch of pages in document order, so subtrees are contiguous. Each root is its own parent."""

    parents: np.ndarray
    ends: np.ndarray  # exclusive end index of the subtree
    depths: np.ndarray
    groups: np.ndarray
    hints: np.ndarray  # bitmask with one bit per HINTS entry
    shapes: np.ndarray  # hash shared by elements with the same tag and first class
    link_chars: np.ndarray
    texts: list[str]  # empty for element nodes

    @property
    def pages(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.depths == 0) - 1


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse HTML pages into a `Forest`, tolerating malformed markup. Requires at least one page."""
    builder = _ForestBuilder()
    for page in pages:
        builder.read(page)
    return Forest(*np.array(builder.nodes, np.int64).T.copy(), builder.texts)


class _OpenElement(NamedTuple):
    tag: str
    block: int  # index of the block node that contains this element's text
    is_block: bool
    linked: bool
    unseen: bool


class _ForestBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = RAW_TEXT_TAGS

    def __init__(self) -> None:
        super().__init__()
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._stack: list[_OpenElement] = []
        self._open_tags: Counter[str] = Counter()
        self._block_tags: list[str] = []
        self._pending: list[str] = []
        self._pending_link_chars = 0

    def read(self, page: str) -> None:
        self.reset()
        root = len(self.nodes)
        self.nodes.append([root, 0, 0, GROUP["box"], 0, 0, 0])
        self.texts.append("")
        self._push(_OpenElement("", root, True, False, False))
        self.feed(_strip_unclosed_markup(LONG_REFERENCE.sub(r"&#\1", page)))
        self.close()
        self._close("")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in WRAPPER_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_text()
            return
        group = GROUP_OF_TAG.get(tag, GROUP["box"] if "-" in tag else None)
        if tag in GROUP_OF_TAG:
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, "").split())
            while self._block_tags[-1] in tags_to_close:
                self._close(self._block_tags[-1])
        parent = self._stack[-1]
        hidden = (
            parent.unseen
            or tag in NON_CONTENT_TAGS
            or tag in RAW_TEXT_TAGS
            or bool(attrs)
            and _is_hidden(dict(attrs))
        )
        block = parent.block
        if group is not None:
            self._end_text()
            block = self._add(group, *_hints_and_shape(tag, attrs))
        self._push(
            _OpenElement(
                tag, block, group is not None, parent.linked or tag == "a", hidden
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pending.append(data)
            if self._stack[-1].linked:
                self._pending_link_chars += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The standard parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is slow and not needed here."""
        return j

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1
        if element.is_block:
            self._block_tags.append(element.tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, is_block, _, _ = self._stack[-1]
            if is_block:
                self._end_text()
                self.nodes[block][1] = len(self.nodes)
                self._block_tags.pop()
            self._open_tags[self._stack.pop().tag] -= 1

    def _end_text(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._add(
                    GROUP["text"], 0, 0, text, min(self._pending_link_chars, len(text))
                )
            self._pending, self._pending_link_chars = [], 0

    def _add(
        self, group: int, hints: int, shape: int, text: str = "", link_chars: int = 0
    ) -> int:
        parent = self._stack[-1].block
        node = len(self.nodes)
        self.nodes.append(
            [parent, node + 1, len(self._block_tags), group, hints, shape, link_chars]
        )
        self.texts.append(text)
        return node


def _hints_and_shape(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, int]:
    hint_text = " ".join(
        [tag, *(value for name, value in attrs if value and name in HINTING_ATTRIBUTES)]
    )
    tokens = [tag]
    if not hint_text.isalnum():
        tokens = [
            *map(str.lower, ATTRIBUTE_TOKEN.findall(hint_text)),
            *JOINED_TOKEN.findall(hint_text.lower()),
        ]
    return sum({HINT_OF_TOKEN.get(token, 0) for token in tokens}), zlib.crc32(
        " ".join(tokens[:2]).encode()
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style_match = HIDING_STYLE.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style_match)
    )


def _strip_unclosed_markup(page: str) -> str:
    """Drop a trailing unterminated comment or tag, as browsers do. The standard parser would treat it as text."""
    comment_start = page.find(
        "<!--", max(page.rfind("-->"), page.rfind("</script"), page.rfind("</style"), 0)
    )
    page = page if comment_start < 0 else page[:comment_start]
    tag_match = re.compile(r"<[A-Za-z/!?]").search(page, page.rfind(">") + 1)
    return page[: tag_match.start()] if tag_match else page
