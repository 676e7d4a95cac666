"""Parse HTML, including malformed markup, into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

TEXT = "#text"

# Element roles inferred from markup. A SUSPECT element is named like boilerplate but may wrap the whole page.
PLAIN, ARTICLE, HEADER, SUSPECT, FURNITURE = range(5)

# HTML tags grouped by display type and closing rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | set(
    "address blockquote caption dd details dl dt figcaption figure li ol p pre summary ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    "article aside center dialog div fieldset footer form header hgroup legend main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS} | dict.fromkeys(
    HEADINGS, HEADINGS | {"p"}
)

# Tags, ARIA roles and class name keywords that identify page sections.
_BOILERPLATE_TAGS_AND_ROLES = "alert alertdialog aside banner complementary contentinfo dialog footer menu nav navigation search".split()
_SEMANTIC_ROLES = {
    "article": ARTICLE,
    "main": ARTICLE,
    "header": HEADER,
    "form": SUSPECT,
} | dict.fromkeys(_BOILERPLATE_TAGS_AND_ROLES, FURNITURE)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Unterminated markup matches to the end of the page, so no input can force a rescan.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!(?=--).*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|textarea|title)(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/).*?(?:</(?P=raw)\b[^>]*+>?|\Z)"
    rf"|<(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?"
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 80


class Node(NamedTuple):
    """An element with its first class as `name`, or a block of `text` with `link_chars` characters inside links."""

    tag: str
    name: str
    role: int
    children: list
    text: str = ""
    link_chars: int = 0


def parse_html(html: str) -> Node:
    """Parse a page into a tree of visible blocks, decoding entities and collapsing whitespace within each block."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        builder.add_text(html[position : match.start()])
        position = match.end()
        if match["closes"]:
            builder.close(match["tag"].lower())
        elif match["tag"]:
            builder.open(match["tag"].lower(), match["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.root


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating overlong numeric references first.

    Python refuses to parse integers with thousands of digits, and no code point has more than seven.
    """
    return (
        unescape(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


class _OpenElement(NamedTuple):
    """An entry on the open element stack, with the block that receives its text and that block's stack index."""

    tag: str
    block: Node
    block_entry: int
    depth: int
    is_unread: bool = False
    is_link: bool = False


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body", "", PLAIN, [])
        self._open = [_OpenElement("body", self.root, 0, 0)]
        self._entries: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars, self._after_break = 0, False

    def open(self, tag: str, attributes: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(
            self._open[self._open[-1].block_entry].tag, ()
        ):
            self._close_from(self._open[-1].block_entry)
        self._push(
            tag,
            {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            },
        )
        if tag in _IGNORED_TAGS and attributes.endswith("/"):
            self.close(tag)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        in_code = self._entries["pre"] or self._entries["code"]
        role = PLAIN if in_code else _classify_role(tag, attributes)
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        is_ignored = parent.is_unread or tag in _IGNORED_TAGS or bool(is_hidden)
        block = parent.block
        block_index = parent.block_entry
        depth = parent.depth
        if tag in _BLOCK_TAGS:
            block_index = len(self._open)
            self.end_block()
        if tag in _BLOCK_TAGS and depth < _MAX_DEPTH:
            names = (attributes.get("class") or attributes.get("id") or "").split()
            block = Node(tag, re.sub(r"\d+", "", names[0]) if names else "", role, [])
            depth = depth + 1
            parent.block.children.append(block)
        elif role >= SUSPECT:
            is_ignored = True
        self._entries[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                block,
                block_index,
                depth,
                is_ignored,
                parent.is_link or "href" in attributes,
            )
        )

    def close(self, tag: str) -> None:
        if stack_indices := self._entries.get(tag):
            element = self._open[stack_indices[-1]]
            # Closing an inline formatting tag opened outside the current block doesn't end the block.
            if (
                stack_indices[-1] >= self._open[-1].block_entry
                or tag in _BLOCK_TAGS
                or element.is_unread
                or element.is_link
            ):
                self._close_from(stack_indices[-1])

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed = self._open.pop()
            self._entries[closed.tag].pop()
            if closed.block is not self._open[-1].block and not closed.block.children:
                self._open[-1].block.children.pop()

    def add_text(self, data: str) -> None:
        if data and not self._open[-1].is_unread:
            self._pieces.append(_decode_entities(data))
            self._link_chars += len(data.strip()) if self._open[-1].is_link else 0
            self._after_break = self._after_break and data.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._open[-1].block.children.append(
                Node(TEXT, "", PLAIN, [], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _classify_role(tag: str, attributes: dict[str, str]) -> int:
    semantic_role = _SEMANTIC_ROLES.get(
        attributes.get("role", ""), _SEMANTIC_ROLES.get(tag, PLAIN)
    )
    if not attributes or semantic_role == FURNITURE:
        return semantic_role
    # Skip heading ids (derived from the heading text) and tag/category classes (which describe topics, not layout).
    names = attributes.get("class", "").split() + [attributes.get("id", "")] * (
        tag not in HEADINGS
    )
    layout_names = " ".join(
        name for name in names if not name.startswith(("tag-", "category-"))
    )
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(layout_names)}
    if tokens & _BOILERPLATE_KEYWORDS:
        return SUSPECT
    if tokens & _ARTICLE_KEYWORDS or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    return HEADER if "header" in tokens and tag not in HEADINGS else semantic_role
