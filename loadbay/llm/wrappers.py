"""Wrapper induction: learn a layout tree from a site's pages to separate template boilerplate from main content.

Each page is aligned with the wrapper by simple tree matching (Yang, "Identifying Syntactic Differences Between Two
Programs", 1991), and its unmatched nodes are inserted, so the wrapper grows to cover all layouts that it has seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import count, groupby
from typing import NamedTuple

from loadbay.llm.html_tree import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADINGS,
    PROSE_TAGS,
    SUSPECT,
    TEXT,
    Node,
)

# A text is constant if it appears at the same tag path on this fraction of pages, or on every page of a small site.
CONSTANT_SHARE, FEW_PAGES = 0.6, 5

# A child with this fraction of the varying text contains the main content. Article and headline markup adds weight.
DOMINANT_SHARE, MARKED_WEIGHT = 0.6, 4

# Above this many sibling runs, children are treated as a list and merged by kind to bound the cost of tree matching.
_MAX_RUNS = 48

# Headings of non-article sections, such as comments, related links and ads.
_ASIDE_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|responses|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|leave a (comment|reply)|related (articles|posts|stories)|advertisement|sponsored",
    re.IGNORECASE,
)


class Block(NamedTuple):
    page: int
    position: int
    text: str
    link_chars: int
    is_furniture: bool
    in_article: bool


@dataclass(eq=False)
class LayoutNode:
    """A layout tree node. Repeated siblings, such as paragraphs, share one node, and only leaves hold `blocks`."""

    tag: str
    name: str
    children: list[LayoutNode] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def leaves(self, in_headline: bool = False) -> Iterator[tuple[LayoutNode, bool]]:
        if self.tag == TEXT:
            yield self, in_headline
        for child in self.children:
            yield from child.leaves(in_headline or self.tag == "h1")


class Extraction(NamedTuple):
    text: str
    n_blocks: int
    n_template_blocks: int


class Template(NamedTuple):
    """A site's distinct page count, the keys of its constant texts, and whether its pages are near-duplicates."""

    pages: int
    constants: Sequence[int]
    are_reprints: bool


class TextOccurrence(NamedTuple):
    """A text on one page. The `key` and `place` hashes depend only on that page, so they can be aggregated by site."""

    key: int
    place: int
    chars: int
    is_title: bool


def extract_site_pages(
    pages: Sequence[Node], template: Template | None = None
) -> list[Extraction]:
    """Extract the main text from pages of one site. If `template` is omitted, it is inferred from `pages`."""
    outlines = [
        _OutlineBuilder(page_index, page).outline(page)
        for page_index, page in enumerate(pages)
    ]
    template = template or _infer_template(outlines)
    wrapper = LayoutNode("body", "")
    for outline in outlines:
        _merge_into_wrapper(wrapper, outline, match_trees(wrapper, outline))
    page_texts: list[list[str]] = [[] for _ in pages]
    for block in sorted(_extract_main_content(wrapper, template)):
        page_texts[block.page].append(block.text)
    totals = Counter(
        block.page for leaf, _ in wrapper.leaves() for block in leaf.blocks
    )
    return [
        Extraction("\n\n".join(texts), len(texts), totals[i] - len(texts))
        for i, texts in enumerate(page_texts)
    ]


def find_text_occurrences(page: Node) -> list[TextOccurrence]:
    """Return the text occurrences on a page that are candidates for the site template."""
    return list(_outline_occurrences(_OutlineBuilder(0, page).outline(page)))


def _outline_occurrences(outline: LayoutNode) -> Iterator[TextOccurrence]:
    occurrence_counters = defaultdict(count)
    for leaf, path, indexed_path in _walk_leaves(outline):
        texts = Counter(block.text for block in leaf.blocks if not block.is_furniture)
        readable_counts = (
            Counter(block.text for block in _readable_blocks(leaf.blocks))
            if texts
            else {}
        )
        is_title = "/h1/" in path and all(block.in_article for block in leaf.blocks)
        for text in texts:
            key = _digest(path, next(occurrence_counters[path, text]), text)
            yield TextOccurrence(
                key, _digest(indexed_path), readable_counts[text] * len(text), is_title
            )


def _walk_leaves(
    node: LayoutNode, path: str = "", indexed_path: str = ""
) -> Iterator[tuple[LayoutNode, str, str]]:
    """Yield each leaf with its tag path, which is stable under alignment, and its path with sibling indexes."""
    if node.tag == TEXT:
        yield node, path, indexed_path
    sibling_counters = defaultdict(count)
    for child in node.children:
        kind = f"{child.tag}.{child.name}"
        yield from _walk_leaves(
            child,
            f"{path}/{child.tag}",
            f"{indexed_path}/{kind}[{next(sibling_counters[kind])}]",
        )


def _digest(*parts: object) -> int:
    return int.from_bytes(
        blake2b("\0".join(map(str, parts)).encode(), digest_size=8).digest(),
        signed=True,
    )


def _infer_template(outlines: Sequence[LayoutNode]) -> Template:
    """Infer a site's template from the outlines of all its pages."""
    num_pages = len(outlines)
    by_key = defaultdict(list)
    for outline in outlines:
        for occurrence in _outline_occurrences(outline):
            by_key[occurrence.key].append(occurrence)
    min_pages = max(2, min(num_pages, FEW_PAGES), math.ceil(CONSTANT_SHARE * num_pages))
    constants = {key for key, group in by_key.items() if len(group) >= min_pages}

    by_place = defaultdict(list)
    for group in by_key.values():
        for occurrence in group:
            by_place[occurrence.place].append(occurrence)
    sizes = [(0, 0)]
    for group in by_place.values():
        chars = sum(occ.chars for occ in group)
        varying = sum(occ.chars for occ in group if occ.key not in constants)
        is_coincidental = (
            num_pages < FEW_PAGES and varying > 0 or all(occ.is_title for occ in group)
        )
        sizes.append((chars if is_coincidental else varying, chars))
    (total_varying, chars), (body_varying, body_chars) = map(
        sum, zip(*sizes, strict=True)
    ), max(sizes)
    return Template(
        num_pages,
        sorted(constants),
        10 * total_varying < chars or 2 * body_varying < body_chars,
    )


class _OutlineBuilder:
    """Builds a page's layout tree, flagging boilerplate and article blocks based on the enclosing markup."""

    def __init__(self, page: int, root: Node):
        self._page = page
        self._positions = count()
        self._prose = _prose_chars(root)

    def outline(
        self, node: Node, is_boilerplate: bool = False, in_article: bool = False
    ) -> LayoutNode:
        if node.tag == TEXT:
            block = Block(
                self._page,
                next(self._positions),
                node.text,
                node.link_chars,
                is_boilerplate,
                in_article,
            )
            return LayoutNode(TEXT, "", blocks=[block])
        is_boilerplate = is_boilerplate or self._is_furniture(node, in_article)
        in_article = in_article or node.role == ARTICLE
        children = [
            self.outline(child, is_boilerplate, in_article) for child in node.children
        ]
        if len(children) > 1:
            runs = [
                _merge_siblings(list(run)) for _, run in groupby(children, _run_key)
            ]
            children = runs if len(runs) <= _MAX_RUNS else _merge_by_kind(runs)
        return LayoutNode(node.tag, node.name, children)

    def _is_furniture(self, node: Node, in_article: bool) -> bool:
        if node.role == SUSPECT:
            return not (
                _contains_tag(node, "main")
                or _contains_tag(node, "h1")
                and 2 * _prose_chars(node) >= self._prose
            )
        if node.role in (FURNITURE, HEADER):
            return node.role == FURNITURE or not in_article
        first = node.children[0] if node.children else node
        has_subheading = (
            first.tag in HEADINGS and first.tag != "h1" and node.tag != "body"
        )
        return has_subheading and bool(
            first.children and _ASIDE_HEADING.fullmatch(first.children[0].text)
        )


def _prose_chars(node: Node) -> int:
    return len(node.text) - node.link_chars + sum(map(_prose_chars, node.children))


def _contains_tag(node: Node, tag: str) -> bool:
    return node.tag == tag or any(_contains_tag(child, tag) for child in node.children)


def _is_list_item(node: LayoutNode) -> bool:
    """Return whether matching siblings are repeated items. Unnamed containers count as distinct layout regions."""
    return (
        bool(node.name)
        or node.tag in PROSE_TAGS
        or node.tag in (TEXT, "section", "article")
    )


def _run_key(node: LayoutNode) -> object:
    return (node.tag, node.name) if _is_list_item(node) else node


def _merge_siblings(siblings: list[LayoutNode]) -> LayoutNode:
    if len(siblings) == 1:
        return siblings[0]
    children = _merge_by_kind([child for node in siblings for child in node.children])
    return LayoutNode(
        siblings[0].tag,
        siblings[0].name,
        children,
        [block for node in siblings for block in node.blocks],
    )


def _merge_by_kind(nodes: list[LayoutNode]) -> list[LayoutNode]:
    group_by_name = len({(node.tag, node.name) for node in nodes}) <= _MAX_RUNS
    by_kind = defaultdict(list)
    for node in nodes:
        by_kind[node.tag, group_by_name and node.name].append(node)
    return [_merge_siblings(siblings) for siblings in by_kind.values()]


class Match(NamedTuple):
    """An alignment of two trees: their similarity score and the matched child index pairs, each with its own match."""

    score: int
    pairs: tuple[tuple[int, int, Match], ...] = ()


def match_trees(left: LayoutNode, right: LayoutNode) -> Match:
    """Find the best order-preserving alignment of same-tag children at each level, using simple tree matching.

    Pairs with equal names score double. Nodes with different names match only if neither has a same-name counterpart.
    """
    root_score = 1 + (left.name == right.name)
    if not left.children or not right.children:
        return Match(root_score)
    shared_kinds = {(child.tag, child.name) for child in left.children} & {
        (c.tag, c.name) for c in right.children
    }
    row = [Match(root_score)] * (len(right.children) + 1)
    for i, a in enumerate(left.children):
        prev_row = row.copy()
        for j, b in enumerate(right.children):
            best = prev_row[j + 1] if prev_row[j + 1].score >= row[j].score else row[j]
            if a.tag == b.tag and (
                a.name == b.name
                or shared_kinds.isdisjoint([(a.tag, a.name), (b.tag, b.name)])
            ):
                child_match = match_trees(a, b)
                if prev_row[j].score + child_match.score > best.score:
                    best = Match(
                        prev_row[j].score + child_match.score,
                        (*prev_row[j].pairs, (i, j, child_match)),
                    )
            row[j + 1] = best
    return row[-1]


def _merge_into_wrapper(wrapper: LayoutNode, outline: LayoutNode, match: Match) -> None:
    wrapper.blocks += outline.blocks
    merged, wrapper_offset, outline_offset = [], 0, 0
    for i, j, child_match in match.pairs:
        _merge_into_wrapper(wrapper.children[i], outline.children[j], child_match)
        merged += (
            outline.children[outline_offset:j]
            + wrapper.children[wrapper_offset : i + 1]
        )
        wrapper_offset, outline_offset = i + 1, j + 1
    wrapper.children = (
        merged + wrapper.children[wrapper_offset:] + outline.children[outline_offset:]
    )


class _SubtreeStats(NamedTuple):
    """Statistics on a subtree's varying text: its pages, non-link character count, and article and headline flags."""

    pages: frozenset[int]
    chars: int
    has_article: bool
    has_headline: bool

    @property
    def weight(self) -> float:
        return (
            self.chars
            / max(len(self.pages), 1)
            * (MARKED_WEIGHT if self.has_headline else 1)
        )


def _extract_main_content(wrapper: LayoutNode, template: Template) -> Iterator[Block]:
    """Yield the varying blocks in each page's main content region, plus the preceding headline if it has none."""
    varying = _varying_blocks(wrapper, template)
    stats: dict[LayoutNode, _SubtreeStats] = {}
    _compute_subtree_stats(wrapper, varying, stats)
    pages_by_region = defaultdict(set)
    for page in stats[wrapper].pages:
        pages_by_region[_find_content_region(wrapper, page, stats)].add(page)

    headlines = sorted(
        block
        for leaf, in_headline in wrapper.leaves()
        if in_headline
        for block in varying[leaf]
    )
    for region, pages in pages_by_region.items():
        region_blocks = sorted(
            block
            for leaf, _ in region.leaves()
            for block in varying[leaf]
            if block.page in pages
        )
        yield from region_blocks
        if not stats[region].has_headline:
            starts = {block.page: block.position for block in reversed(region_blocks)}
            yield from {
                block.page: block
                for block in headlines
                if block.position < starts.get(block.page, 0)
            }.values()


def _varying_blocks(
    wrapper: LayoutNode, template: Template
) -> dict[LayoutNode, list[Block]]:
    """Map each leaf to its blocks, excluding constant text, navigation links and blocks marked as boilerplate."""
    readable = {leaf: _readable_blocks(leaf.blocks) for leaf, _ in wrapper.leaves()}
    if template.are_reprints:
        return readable
    constant_texts = set(_constant_texts(wrapper, set(template.constants)))
    varying = {}
    for leaf, in_headline in wrapper.leaves():
        non_constant = [
            block
            for block in readable[leaf]
            if (leaf, block.page, block.text) not in constant_texts
        ]
        # A few articles may share a paragraph or their headline by chance.
        is_title = in_headline and all(block.in_article for block in leaf.blocks)
        varying[leaf] = (
            readable[leaf]
            if template.pages < FEW_PAGES and non_constant or is_title
            else non_constant
        )
    return varying


def _constant_texts(
    wrapper: LayoutNode, constants: set[int]
) -> Iterator[tuple[LayoutNode, int, str]]:
    """Yield `(leaf, page, text)` for each occurrence of template text.

    If a page repeats a text more often than the template does, pick the leaves where it appears on the most pages.
    """
    leaves_by_text = defaultdict(list)
    page_counts = Counter()
    for leaf, path, _ in _walk_leaves(wrapper):
        for page, text in {
            (block.page, block.text) for block in leaf.blocks if not block.is_furniture
        }:
            leaves_by_text[page, path, text].append(leaf)
            page_counts[leaf, text] += 1
    for (page, path, text), leaves in leaves_by_text.items():
        for occurrence_index, leaf in enumerate(
            sorted(leaves, key=lambda leaf: -page_counts[leaf, text])
        ):
            if _digest(path, occurrence_index, text) in constants:
                yield leaf, page, text


def _readable_blocks(blocks: list[Block]) -> list[Block]:
    blocks = [block for block in blocks if not block.is_furniture]
    is_link_dense = sum(block.link_chars for block in blocks) > 0.7 * sum(
        len(block.text) for block in blocks
    )
    is_list = len(blocks) >= 2 * len({block.page for block in blocks})
    return (
        [block for block in blocks if block.in_article and not is_list]
        if is_link_dense
        else blocks
    )


def _compute_subtree_stats(
    node: LayoutNode,
    varying: dict[LayoutNode, list[Block]],
    stats: dict[LayoutNode, _SubtreeStats],
) -> _SubtreeStats:
    blocks = varying.get(node, [])
    subtrees = [
        _compute_subtree_stats(child, varying, stats) for child in node.children
    ]
    pages = frozenset(block.page for block in blocks).union(
        *(subtree.pages for subtree in subtrees)
    )
    stats[node] = _SubtreeStats(
        pages,
        sum(len(block.text) - block.link_chars for block in blocks)
        + sum(subtree.chars for subtree in subtrees),
        any(block.in_article for block in blocks)
        or any(subtree.has_article for subtree in subtrees),
        node.tag == "h1"
        and bool(pages)
        or any(subtree.has_headline for subtree in subtrees),
    )
    return stats[node]


def _find_content_region(
    node: LayoutNode, page: int, stats: dict[LayoutNode, _SubtreeStats]
) -> LayoutNode:
    """Descend while one child holds most of the varying text across all pages, stopping above paragraph level."""
    while node.tag != "article":
        candidates = [child for child in node.children if page in stats[child].pages]
        articles = [child for child in candidates if stats[child].has_article]
        if len(articles) == 1 and stats[articles[0]].has_headline:
            candidates = articles
        weights = {
            child: stats[child].weight * (MARKED_WEIGHT if child in articles else 1)
            for child in candidates
        }
        best = max(candidates, key=weights.__getitem__)
        siblings = [child for child in candidates if child is not best]
        is_content_fragment = (
            best.tag in PROSE_TAGS | {TEXT}
            or all(in_headline for _, in_headline in best.leaves())
            or _is_list_item(best)
            and any(
                (sibling.tag, sibling.name) == (best.tag, best.name)
                for sibling in siblings
            )
            or not stats[best].has_headline
            and any(sibling.tag == "p" for sibling in siblings)
        )
        if is_content_fragment or weights[best] < DOMINANT_SHARE * sum(
            weights.values()
        ):
            break
        node = best
    return node
