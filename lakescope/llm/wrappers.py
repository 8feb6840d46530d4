"""Wrapper induction: treat text shared across a site's pages as template and extract the slot that varies as content.

Pages are aligned to a reference page with simple tree matching (Yang, 1991), which assigns corresponding nodes the same
slot. Menus, adverts and comments can vary too, so elements marked up as boilerplate are removed before alignment.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import xxhash

from lakescope.llm.dom import (
    FLOW_TAGS,
    BOILERPLATE_TAGS,
    BOILERPLATE_NAMES,
    Block,
    Node,
)

# Minimum tree similarity for a page to be assigned to a reference page's layout.
SAME_LAYOUT_THRESHOLD = 0.5
# Minimum fraction and number of a layout's distinct pages that must share a block in one slot for it to be template.
CONSTANT_SHARE, CONSTANT_PAGES = 0.6, 2
# Stricter thresholds inside the main content, where different articles may quote the same line.
CONTENT_CONSTANT_SHARE = 0.9
CONTENT_CONSTANT_PAGES = 5
# Minimum fraction of a node's varying text that a child must contain to be selected as the content.
DOMINANT_SHARE = 0.6
# Lower threshold for a child that has a content tag, or whose longest text run includes the title.
DECLARED_SHARE = 0.25
LINK_LIST_SHARE = 0.8

_HEADINGS = ("h1", "h2")
_CONTENT_TAGS = ("article", "main")
_ARTICLE_NAMES = frozenset(("article", "entry", "post", "story"))

Slot = tuple


@dataclass(frozen=True)
class Shape:
    """Subtree structure without text. Identical adjacent siblings are collapsed, so list length does not matter."""

    label: tuple
    children: tuple[int, ...]
    size: int


class ShapeRegistry:
    """Interns subtree shapes as integer IDs and memoizes the tree matchings between them."""

    def __init__(self):
        self._shapes: list[Shape] = []
        self._numbers: dict[Shape, int] = {}
        self._of_node: dict[Node, int] = {}
        self._matchings: dict[tuple[int, int], tuple[int, dict[int, int]]] = {}

    def number(self, node: Node) -> int:
        if node not in self._of_node:
            children = tuple(
                shape_id for shape_id, _ in groupby(map(self.number, node.children))
            )
            self._of_node[node] = self._numbered(_match_key(node), children)
        return self._of_node[node]

    def outline(self, shape_id: int) -> list:
        """Serialize a shape as nested lists that do not depend on this registry's IDs."""
        return [
            self._shapes[shape_id].label,
            *map(self.outline, self._shapes[shape_id].children),
        ]

    def number_outline(self, outline: Sequence) -> int:
        return self._numbered(
            tuple(outline[0]), tuple(map(self.number_outline, outline[1:]))
        )

    def _numbered(self, label: tuple, children: tuple[int, ...]) -> int:
        shape = Shape(
            label,
            children,
            1 + sum(self._shapes[child_id].size for child_id in children),
        )
        if shape not in self._numbers:
            self._numbers[shape] = len(self._shapes)
            self._shapes.append(shape)
        return self._numbers[shape]

    def similarity(self, left_id: int, right_id: int) -> float:
        return (
            2
            * self.match(left_id, right_id)[0]
            / (self._shapes[left_id].size + self._shapes[right_id].size)
        )

    def match(self, left_id: int, right_id: int) -> tuple[int, dict[int, int]]:
        """Return the size of the maximum top-down, order-preserving tree matching and its child index mapping."""
        a = self._shapes[left_id]
        b = self._shapes[right_id]
        if a.label != b.label:
            return 0, {}
        if (left_id, right_id) not in self._matchings:
            self._matchings[left_id, right_id] = self._match_children(
                a.children, b.children
            )
        return self._matchings[left_id, right_id]

    def _match_children(
        self, a: Sequence[int], b: Sequence[int]
    ) -> tuple[int, dict[int, int]]:
        # Matching the common prefix directly is optimal and skips most of the DP table for long articles.
        prefix_len = next(
            (index for index, (x, y) in enumerate(zip(a, b)) if x != y),
            min(len(a), len(b)),
        )
        matched_count = 1 + sum(
            self._shapes[shape_id].size for shape_id in a[:prefix_len]
        )
        a, b = a[prefix_len:], b[prefix_len:]
        dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in reversed(range(len(a))):
            for j in reversed(range(len(b))):
                dp[i][j] = max(
                    dp[i + 1][j],
                    dp[i][j + 1],
                    dp[i + 1][j + 1] + self.match(a[i], b[j])[0],
                )
        pairs = {index: index for index in range(prefix_len)}
        i = 0
        j = 0
        while dp[i][j]:
            if (score := self.match(a[i], b[j])[0]) and dp[i][j] == dp[i + 1][
                j + 1
            ] + score:
                pairs[prefix_len + i] = prefix_len + j
                i, j = i + 1, j + 1
            elif dp[i][j] == dp[i + 1][j]:
                i += 1
            else:
                j += 1
        return matched_count + dp[0][0], pairs

    def slots(
        self, shape_id: int, reference_id: int | None, slot: Slot = ()
    ) -> Iterator[Slot]:
        """Yield each shape node's slot: the path of its match in the reference, or a label path if unmatched."""
        yield slot
        pairs = {} if reference_id is None else self.match(shape_id, reference_id)[1]
        for index, child_id in enumerate(self._shapes[shape_id].children):
            matched_id = (
                self._shapes[reference_id].children[pairs[index]]
                if index in pairs
                else None
            )
            yield from self.slots(
                child_id,
                matched_id,
                (*slot, pairs.get(index, self._shapes[child_id].label)),
            )

    def parts(self, node: Node, slot_index: int = 0) -> Iterator[tuple[Node, int]]:
        """Yield each DOM node with its preorder index in the shape, matching the order of `slots`."""
        yield node, slot_index
        slot_index += 1
        for shape_id, siblings in groupby(node.children, self.number):
            for child in siblings:
                yield from self.parts(child, slot_index)
            slot_index += self._shapes[shape_id].size


def digest(text: str) -> int:
    """Return a signed 64-bit hash of `text`."""
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def strip_boilerplate(page: Node) -> None:
    """Remove elements marked up as boilerplate, in place."""
    _strip_boilerplate(page, _non_link_text_length(page), False)


def extract_main_blocks(pages: Sequence[Node]) -> list[list[str]]:
    """Extract each page's main text blocks, using wrappers induced in memory from the given pages of one site."""
    registry, layouts, slots = ShapeRegistry(), {}, {}
    for page in pages:
        strip_boilerplate(page)
        shape_id = registry.number(page)
        reference_id = next(
            (
                ref
                for ref in layouts
                if registry.similarity(shape_id, ref) >= SAME_LAYOUT_THRESHOLD
            ),
            shape_id,
        )
        layouts.setdefault(reference_id, []).append(page)
        page_slots = list(registry.slots(shape_id, reference_id))
        slots.update(
            {node: page_slots[slot_index] for node, slot_index in registry.parts(page)}
        )
    blocks_by_page = {}
    for layout_pages in layouts.values():
        wrapper = Wrapper.induced(layout_pages, slots)
        blocks_by_page.update({page: wrapper.extract(page) for page in layout_pages})
    return [blocks_by_page[page] for page in pages]


@dataclass(frozen=True)
class LayoutCounts:
    """Aggregate counts for one layout. `holders` is the number of distinct pages per (slot, block text hash)."""

    pages: int
    different_pages: int
    holders: Counter = field(default_factory=Counter)
    fillings: Counter = field(default_factory=Counter)
    varying_in_slot: Counter = field(default_factory=Counter)


class Wrapper:
    """Content extractor for one layout, based on block frequencies and the amount of varying text per slot."""

    def __init__(self, counts: LayoutCounts, slots: Mapping[Node, Hashable]):
        self._slots = slots
        self._pages = counts.pages
        self._different_pages = counts.different_pages
        self._holders = counts.holders
        self._fillings = counts.fillings
        self._varying_in_slot = counts.varying_in_slot
        self._varying: dict[Node, int] = {}

    @classmethod
    def induced(cls, pages: Sequence[Node], slots: Mapping[Node, Slot]) -> Wrapper:
        """Induce a wrapper from the complete set of pages for one layout."""
        blocks_by_page = {}
        for page in pages:
            block_keys = (
                (slots[node], digest(block.text))
                for node in page.walk()
                for block in node.blocks
            )
            blocks_by_page.setdefault(identity(page), set()).update(block_keys)
        counts = LayoutCounts(
            len(pages),
            len(blocks_by_page),
            Counter(key for keys in blocks_by_page.values() for key in keys),
        )
        wrapper = cls(counts, slots)
        for page in pages:
            wrapper._weigh(page)
        for node, varying_length in wrapper._varying.items():
            counts.fillings[slots[node]] += 1
            counts.varying_in_slot[slots[node]] += varying_length
        return wrapper

    def extract(self, page: Node) -> list[str]:
        """Return the title and the content slot's text blocks, excluding template blocks."""
        self._weigh(page)
        root, title = page, []
        while (child := self._dominant_child(root)) is not None:
            preceding = root.children[: root.children.index(child)]
            title += [
                block.text
                for node in preceding
                for block in self._varying_blocks(node)
                if block.tag in _HEADINGS
            ]
            root = child
        longest_run = self._fullest_run(root)
        blocks = [
            (
                block.text,
                self._is_constant(
                    node,
                    block,
                    in_content=root.tag in _CONTENT_TAGS or node is longest_run,
                ),
            )
            for node in root.walk()
            for block in node.blocks
        ]
        # More constant than varying text in the content means the pages are near-duplicates of one article.
        constant_length = sum(len(text) for text, is_constant in blocks if is_constant)
        is_near_duplicate = (
            constant_length * self._pages > self._varying_in_slot[self._slots[root]]
        )
        return title + [
            text for text, is_constant in blocks if is_near_duplicate or not is_constant
        ]

    def _is_constant(self, node: Node, block: Block, in_content: bool = False) -> bool:
        min_share = CONTENT_CONSTANT_SHARE if in_content else CONSTANT_SHARE
        min_pages = CONTENT_CONSTANT_PAGES if in_content else CONSTANT_PAGES
        return self._holders[self._slots[node], digest(block.text)] >= max(
            min_pages, min_share * self._different_pages
        )

    def _varying_blocks(self, root: Node) -> list[Block]:
        return [
            block
            for node in root.walk()
            for block in node.blocks
            if not self._is_constant(node, block)
        ]

    def _weigh(self, node: Node) -> int:
        own_length = sum(
            len(block.text) - block.linked
            for block in node.blocks
            if not self._is_constant(node, block)
        )
        self._varying[node] = own_length + sum(map(self._weigh, node.children))
        return self._varying[node]

    def _dominant_child(self, node: Node) -> Node | None:
        """Return the child containing the main content, or None if the whole node is the content."""
        if node.tag == "article":
            return None
        weights = {
            self._slots[child]: self._varying_in_slot[self._slots[child]]
            for child in node.children
        }

        def get_weight(child: Node) -> tuple[int, int]:
            return weights[self._slots[child]], self._varying[child]

        # Prefer children with semantic content tags, unless they only contain a teaser.
        tagged = [
            child
            for child in node.children
            if any(descendant.tag in _CONTENT_TAGS for descendant in child.walk())
            if _has_title(child)
            or get_weight(child)[0] >= DECLARED_SHARE * sum(weights.values())
        ]
        if tagged := [child for child in tagged if _has_title(child)] or tagged:
            best = max(tagged, key=get_weight)
            return (
                best
                if self._varying[best]
                >= DOMINANT_SHARE * sum(map(self._varying.get, tagged))
                else None
            )

        candidates = [child for child in node.children if self._varying[child]]
        if not candidates:
            return None
        # If the longest text run includes the title, prefer it over many short runs such as comments.
        longest_run = self._fullest_run(node)
        has_title = _has_title(longest_run) and len(longest_run.blocks) > 1
        best = max(
            candidates,
            key=lambda child: (
                has_title and longest_run in child.walk(),
                get_weight(child),
            ),
        )

        def is_continuation(sibling: Node) -> bool:
            has_same_key = _match_key(sibling) == _match_key(best)
            has_paragraphs = any(
                block.tag == "p"
                for block in (sibling.all_blocks() if has_same_key else sibling.blocks)
            )
            return has_paragraphs or self._slots[sibling] == self._slots[best]

        is_dominant = get_weight(best)[0] >= (
            DECLARED_SHARE if has_title else DOMINANT_SHARE
        ) * sum(weights.values())
        is_self_contained = not any(
            is_continuation(sibling) for sibling in candidates if sibling is not best
        )
        return (
            best
            if best.tag
            and best.tag not in FLOW_TAGS
            and is_dominant
            and is_self_contained
            else None
        )

    def _fullest_run(self, root: Node) -> Node:
        """Return the text run whose slot has the most varying text per occurrence."""

        def get_mean_weight(run: Node) -> tuple[float, int]:
            return (
                self._varying_in_slot[self._slots[run]]
                / self._fillings[self._slots[run]],
                self._varying[run],
            )

        return max(
            (node for node in root.walk() if node.blocks),
            key=get_mean_weight,
            default=root,
        )


def identity(page: Node) -> tuple[Block, ...]:
    """Return a page's deduplication key: the blocks of a dominant text run with the title, or else all blocks.

    Deduplication prevents copies of a page from making its content look like template.
    """
    half_length = _non_link_text_length(page) / 2
    titled_runs = (node for node in page.walk() if node.blocks and _has_title(node))
    return tuple(
        next(
            (node for node in titled_runs if _non_link_text_length(node) > half_length),
            page,
        ).all_blocks()
    )


def _match_key(node: Node) -> tuple:
    """Return the key two nodes must share to match. Text runs are keyed by whether they contain the title."""
    return (node.tag, *node.names[:1]) if node.tag else ("", _has_title(node))


def _has_title(node: Node) -> bool:
    return any(block.tag == "h1" for block in node.all_blocks())


def _non_link_text_length(node: Node) -> int:
    return sum(len(block.text) - block.linked for block in node.all_blocks())


def _strip_boilerplate(node: Node, page_length: int, in_article: bool) -> None:
    in_article = (
        in_article
        or node.tag in _CONTENT_TAGS
        or not _ARTICLE_NAMES.isdisjoint(node.names)
    )
    node.children = [
        child
        for child in node.children
        if not _is_boilerplate(child, page_length, in_article)
    ]
    for child in node.children:
        _strip_boilerplate(child, page_length, in_article)


def _is_boilerplate(node: Node, page_length: int, in_article: bool) -> bool:
    if not node.tag or node.tag == "main":
        return False
    blocks = node.all_blocks()
    markers = BOILERPLATE_NAMES.intersection(
        node.names
    ) | BOILERPLATE_TAGS.intersection([node.tag])
    has_title = _has_title(node)
    if not markers:
        is_link_list = sum(block.linked for block in blocks) > LINK_LIST_SHARE * sum(
            len(b.text) for b in blocks
        )
        return (
            is_link_list
            and not has_title
            and node.tag != "article"
            and (node.tag == "div" or not in_article)
        )
    if markers == {"header"} and (
        in_article or not _ARTICLE_NAMES.isdisjoint(node.names)
    ):
        return False
    # A form or a class like "has-sidebar" may wrap the whole page.
    wraps_content = (
        any(inner.tag == "main" for inner in node.walk())
        or has_title
        and 2 * _non_link_text_length(node) > page_length
    )
    return not wraps_content
