"""Parse HTML pages into trees of block elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import cached_property, lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from keelsync.llm.common import ragged

TEXT, PAGE = "#text", "#page"
HEADINGS = "h1 h2 h3 h4 h5 h6".split()
PARAGRAPHS = "p li dt dd pre blockquote figcaption caption address summary".split()
CONTROLS = "input button select textarea label".split()
CONTAINERS = """
    div section article main header footer nav aside form fieldset dialog menu center details
    figure hgroup ul ol dl table tr td th
""".split()
NODE_TAGS = [TEXT, PAGE, *HEADINGS, *PARAGRAPHS, *CONTROLS, *CONTAINERS]

# Keywords in class, id and role attributes that hint at an element's purpose, in priority order.
HINTS = {
    "comments": "comment comments reply replies respond responses discussion feedback",
    "advert": "ad ads adv advert advertisement adsbygoogle sponsor sponsored promo banner",
    "notice": "cookie cookies consent gdpr notice alert alertdialog dialog modal popup disclaimer",
    "form": "newsletter subscribe signup login search",
    "related": "related recommended popular trending share sharing social tags",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar",
    "sidebar": "sidebar side aside widget rail complementary",
    "footer": "footer foot bottom copyright legal contentinfo",
    "header": "header masthead topbar top logo",
    "article": "article content main post entry story body text prose",
}
HINT_NAMES = ["none", *HINTS]

_NODE_NUMBERS = {tag: number for number, tag in enumerate(NODE_TAGS)}
_HINT_BY_WORD = {
    word: HINT_NAMES.index(name) for name in HINTS for word in HINTS[name].split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "script style title template noscript svg iframe object select textarea".split()
)
_IGNORED_TAGS = {"html", "head", "body"}
# Open elements that a start tag implicitly closes, following HTML's rules for omitted end tags.
_CLOSED_BY_ANY_BLOCK = {"p", *HEADINGS}
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    parent: int
    depth: int
    tag: int
    hint: int = 0
    style: int = 0
    chars: int = 0
    link_chars: int = 0


class Forest:
    """The nodes of a batch of pages in document order, stored as one array per `Node` field.

    Each root is its own parent. Within a page, elements with the same tag and class share a
    `style` ID.
    """

    def __init__(self, pages: Iterable[str]):
        trees = [_TreeBuilder(html) for html in pages]
        self.offsets = ragged.lengths_to_offsets([len(tree.nodes) for tree in trees])
        self.page = ragged.owners(self.offsets)
        node_array = np.array([node for tree in trees for node in tree.nodes], np.intp)
        self.nodes = Node(*node_array.reshape(-1, len(Node._fields)).T.copy())
        self.nodes.parent[:] += self.offsets[self.page]
        self.leaves = np.flatnonzero(self.has_tag(TEXT))
        self.texts = [text for tree in trees for text in tree.texts]

    def __len__(self) -> int:
        return len(self.page)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Indices of the non-root nodes, grouped by depth."""
        order = np.argsort(self.nodes.depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.nodes.depth)))[1:-1]

    def has_tag(self, *tags: str) -> np.ndarray:
        return np.isin(NODE_TAGS, tags)[self.nodes.tag]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        totals = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(totals, self.nodes.parent[level], totals[level])
        return totals

    def inherited_max(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value over each node and its ancestors."""
        maxima = values.copy()
        for level in self.levels:
            maxima[level] = np.maximum(maxima[level], maxima[self.nodes.parent[level]])
        return maxima

    def blocks_by_page(self, node_mask: np.ndarray) -> list[list[str]]:
        """Return the text of the leaves selected by `node_mask`, grouped by page."""
        blocks: list[list[str]] = [[] for _ in self.offsets[1:]]
        indices = np.flatnonzero(node_mask[self.leaves])
        for index, page in zip(
            indices.tolist(), self.page[self.leaves[indices]], strict=True
        ):
            blocks[page].append(self.texts[index])
        return blocks


class _OpenElement(NamedTuple):
    """An element that is not yet closed. `block` is the stack index of the nearest block."""

    tag: str
    node: int
    block: int
    unseen: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    """Build a tree of block elements and visible text. Inline elements only mark link text."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [Node(0, 0, _NODE_NUMBERS[PAGE])]
        self.texts: list[str] = []
        self._stack = [_OpenElement(PAGE, 0, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._styles: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self.feed(html.removeprefix("\ufeff"))
        # Unparsed input starting with "<" is a truncated tag or comment, so don't flush it as text.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse "<![" as a comment, as browsers do. The base class raises on most such sections."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            return
        attr_map = dict(attrs)
        if tag in ("br", "hr"):
            self._end_block()
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag in _NODE_NUMBERS:
            self._end_omitted(tag)
        _, node, block_index, invisible, in_link = self._stack[-1]
        if tag in _NODE_NUMBERS:
            block_index = len(self._stack)
            node = node if invisible else self._add_element(tag, attr_map)
        if tag not in _VOID_TAGS:
            hidden = "hidden" in attr_map or bool(
                _HIDDEN_STYLE.search(attr_map.get("style") or "")
            )
            invisible = invisible or hidden or tag in _INVISIBLE_TAGS
            in_link = in_link or "href" in attr_map
            self._stack.append(_OpenElement(tag, node, block_index, invisible, in_link))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag. Inline end tags cannot close a block."""
        is_inline = tag not in _NODE_NUMBERS and tag not in _INVISIBLE_TAGS
        while self._open_tags[tag]:
            if is_inline and self._stack[-1].tag in _NODE_NUMBERS:
                return
            if self._pop() == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._stack[-1].linked

    def _end_omitted(self, tag: str) -> None:
        while True:
            block_tag = self._stack[self._stack[-1].block].tag
            closed_by_block = block_tag in _CLOSED_BY_ANY_BLOCK and tag not in CONTROLS
            if not closed_by_block and block_tag not in _CLOSED_BY.get(tag, ()):
                return
            self.handle_endtag(block_tag)

    def _pop(self) -> str:
        if self._stack[-1].node != self._stack[-2].node:
            self._end_block()
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _add_element(self, tag: str, attr_map: dict[str, str | None]) -> int:
        self._end_block()
        style_id = self._styles.setdefault(
            (tag, attr_map.get("class")), len(self._styles) + 1
        )
        return self._add(
            tag, _hint(*map(attr_map.get, ["class", "id", "role"])), style_id
        )

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._add(TEXT, 0, 0, len(text), min(self._link_chars, len(text)))
            self.texts.append(text)
        self._pieces, self._link_chars = [], 0

    def _add(self, tag: str, *other_fields: int) -> int:
        parent = self._stack[-1].node
        depth = self.nodes[parent].depth + 1
        self.nodes.append(Node(parent, depth, _NODE_NUMBERS[tag], *other_fields))
        return len(self.nodes) - 1


@lru_cache(maxsize=4_096)
def _hint(*attr_values: str | None) -> int:
    words = map(str.lower, _NAME_WORD.findall(" ".join(filter(None, attr_values))))
    return min(filter(None, map(_HINT_BY_WORD.get, words)), default=0)
