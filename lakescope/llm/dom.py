"""Parse HTML into a tree of layout containers whose leaves are sequences of text blocks.

Inline markup is flattened into its block, and adjacent paragraphs and headings share one leaf, so a page's
tree reflects its layout rather than the length of its article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Containers nested deeper than this are flattened into their parent, keeping their text.
MAX_DEPTH = 80

# HTML elements grouped by layout role. All others are treated as inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
TEXT_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
FLOW_TAGS = frozenset("blockquote details dl figure hgroup ol ul".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
LAYOUT_TAGS = frozenset(
    "article center div fieldset main section table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = TEXT_TAGS | FLOW_TAGS | BOILERPLATE_TAGS | LAYOUT_TAGS
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

# Tokens in a class, id or ARIA role that mark boilerplate around the main content.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related share sidebar social sponsor sponsored subscribe widget""".split()
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(frozen=True, slots=True)
class Block:
    """A text block with its enclosing tag and the number of characters inside links."""

    text: str
    tag: str
    linked: int


@dataclass(eq=False, slots=True)
class Node:
    """A container with `children`, or a leaf of consecutive `blocks` if `tag` is empty."""

    tag: str
    names: tuple[str, ...] = ()
    children: list[Node] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def all_blocks(self) -> list[Block]:
        return [block for node in self.walk() for block in node.blocks]


def parse(html: str) -> Node:
    """Parse a page into a tree, tolerating malformed markup. Skips scripts, styles, controls and hidden elements."""
    builder = _TreeBuilder()
    # Unknown marked sections would abort the parser, so rewrite them as declarations, which it skips.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    return builder.root


@dataclass(frozen=True, slots=True)
class _OpenElement:
    """An open element, with the container, block tag and state that apply to its content."""

    tag: str
    container: Node
    depth: int
    block_tag: str
    is_unseen: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body")
        self._open = [_OpenElement("", self.root, 0, "body", False, False)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag in BLOCK_TAGS or tag == "a":
            self._close("a" if tag == "a" else "p")
            self._close_implied(tag)
        attributes, parent = dict(attrs), self._open[-1]
        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attrs
            else ""
        )
        names = tuple(name.lower() for name in _NAME_PARTS.findall(names))
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
        )
        is_ignored = parent.is_unseen or is_hidden or tag in IGNORED_TAGS
        container = parent.container
        depth = parent.depth
        block_tag = parent.block_tag
        if tag in BLOCK_TAGS and not is_ignored:
            self.end_block()
            block_tag = tag
            if depth < MAX_DEPTH and (
                tag not in TEXT_TAGS or BOILERPLATE_NAMES.intersection(names)
            ):
                container, depth = Node(tag, names), depth + 1
                parent.container.children.append(container)
        is_link = parent.is_link or tag == "a" and "href" in attributes
        self._open.append(
            _OpenElement(tag, container, depth, block_tag, is_ignored, is_link)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._close(tag) and tag == "p" and not self._open[-1].is_unseen:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._text.append(data)
            if self._open[-1].is_link:
                self._linked += len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            siblings = self._open[-1].container.children
            if not siblings or siblings[-1].tag:
                siblings.append(Node(""))
            siblings[-1].blocks.append(
                Block(text, self._open[-1].block_tag, min(self._linked, len(text)))
            )
        self._text, self._linked = [], 0

    def _close(self, tag: str) -> bool:
        """Close the innermost open `tag` and its descendants. Return False if no such element is open."""
        if not self._open_tags[tag]:
            return False
        while True:
            elem = self._open[-1]
            if elem.tag in BLOCK_TAGS and not elem.is_unseen:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if elem.tag == tag:
                return True

    def _close_implied(self, tag: str) -> None:
        end_tags, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in end_tags):
            nearest = next(
                elem.tag
                for elem in reversed(self._open)
                if elem.tag in end_tags or elem.tag in scope_tags
            )
            if nearest in end_tags:
                self._close(nearest)
