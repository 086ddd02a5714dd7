"""Node features for the tree model: markup, text length, link density and position."""

import re

import numpy as np

from keelsync.llm.html_text.dom import (
    CONTROLS,
    HEADINGS,
    HINT_NAMES,
    NODE_TAGS,
    PARAGRAPHS,
    TEXT,
    Forest,
)

# Zones classify a node and its subtree based on markup.
UNMARKED, MARKED_ARTICLE, MARKED_BOILERPLATE = ZONES = range(3)
# Number of node kinds: text, paragraph, main heading, other heading and container.
KINDS = 5

_LENGTH_BINS = (0, 15, 40, 100, 300, 1000)
_LINK_DENSITY_BINS = (0.0, 0.25, 0.5, 0.8)
_TEXT_FRACTION_BINS = (0.02, 0.1, 0.3, 0.6, 0.9)
_BLOCK_COUNT_BINS = (1, 2, 4)
_POSITION_COUNT = 8
# Phrases typical of the short boilerplate blocks around an article.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(cookies?|rights reserved|privacy|subscribe|newsletter|sign (in|up)|log in|"
    r"advertisement|sponsored|read more|share|related|comments?|reply|wrote|says)\b",
    re.IGNORECASE,
)
_MAX_BOILERPLATE_CHARS = 200

_CARDINALITIES = {
    "tag": len(NODE_TAGS),
    "kind": KINDS,
    "hint": len(HINT_NAMES),
    "zone": len(ZONES),
    "page_has_article": 2,
    "length": len(_LENGTH_BINS) + 1,
    "link_share": len(_LINK_DENSITY_BINS) + 1,
    "text_share": len(_TEXT_FRACTION_BINS) + 1,
    "blocks": len(_BLOCK_COUNT_BINS) + 1,
    "has_twin": 2,
    "has_control": 2,
    "has_phrase": 2,
    "by_body": _POSITION_COUNT,
    "by_title": _POSITION_COUNT,
}
# Each template is a feature cross, with one feature per combination of property values.
_TEMPLATES = (
    ("tag",),
    ("tag", "zone"),
    ("hint", "zone"),
    ("zone", "page_has_article"),
    ("length", "kind"),
    ("link_share",),
    ("link_share", "kind", "zone"),
    ("text_share", "kind"),
    ("has_twin", "blocks", "kind"),
    ("has_control", "text_share"),
    ("has_phrase", "blocks", "zone"),
    ("by_body", "kind"),
    ("by_title", "kind", "zone"),
    ("by_body", "zone"),
    ("by_body", "by_title", "zone"),
)
_SHAPES = [tuple(_CARDINALITIES[name] for name in template) for template in _TEMPLATES]
_FEATURE_OFFSETS = np.cumsum([0, *map(np.prod, _SHAPES)])
FEATURE_COUNT = int(_FEATURE_OFFSETS[-1])


def feature_columns(forest: Forest) -> np.ndarray:
    """Return feature indices, with one row per template and one column per node."""
    properties = _properties(forest)
    indices = [
        np.ravel_multi_index(
            [properties[name].astype(np.intp) for name in template], shape
        )
        for template, shape in zip(_TEMPLATES, _SHAPES, strict=True)
    ]
    return np.stack(indices) + _FEATURE_OFFSETS[:-1, None]


def kinds(forest: Forest) -> np.ndarray:
    groups = ([TEXT], PARAGRAPHS, HEADINGS[:1], HEADINGS[1:])
    return np.select(
        [forest.has_tag(*tags) for tags in groups], range(len(groups)), KINDS - 1
    )


def zones(forest: Forest) -> np.ndarray:
    """Assign zones from tags and hints, ignoring boilerplate markup that wraps a whole article."""
    hint = forest.nodes.hint
    is_title = forest.has_tag("h1")
    is_article = forest.has_tag("article", "main") | (
        hint == HINT_NAMES.index("article")
    )
    in_article = forest.inherited_max(is_article)
    contains_title = forest.subtree_sums(is_title) > 0
    is_header = forest.has_tag("header") | (hint == HINT_NAMES.index("header"))
    is_wrapper = contains_title & (forest.subtree_sums(is_article) > 0)
    is_wrapper |= contains_title & ~is_header & (_text_fractions(forest) > 0.5)
    is_boilerplate = forest.has_tag(
        "nav", "aside", "header", "footer", "form", "dialog", "menu"
    )
    is_boilerplate |= (hint > 0) & (hint != HINT_NAMES.index("article"))
    is_article_header = (
        is_header & in_article & (forest.subtree_sums(forest.has_tag("h1", "h2")) > 0)
    )
    is_boilerplate &= ~is_wrapper & ~is_article_header
    in_boilerplate = forest.inherited_max(
        is_boilerplate | forest.has_tag("nav", *CONTROLS)
    )
    return np.select(
        [in_boilerplate, in_article], [MARKED_BOILERPLATE, MARKED_ARTICLE], UNMARKED
    )


def _properties(forest: Forest) -> dict[str, np.ndarray]:
    nodes = forest.nodes
    kind = kinds(forest)
    zone = zones(forest)
    char_counts = forest.subtree_sums(nodes.chars)
    link_density = forest.subtree_sums(nodes.link_chars) / np.maximum(char_counts, 1)
    has_boilerplate_phrase = np.zeros(len(forest), bool)
    has_boilerplate_phrase[forest.leaves] = list(map(_is_boilerplate, forest.texts))
    _, sibling_group_ids, group_sizes = np.unique(
        nodes.parent << 32 | nodes.style, return_inverse=True, return_counts=True
    )
    body = _argmax_per_page(forest, _child_prose_lengths(forest, kind, zone))
    relative_to_body = _relative_positions(forest, body)
    # The title is the highest-ranked heading outside the boilerplate. Ties go to the first one.
    rank = np.select([forest.has_tag(tag) for tag in HEADINGS[:3]], [3, 2, 1])
    title = _argmax_per_page(
        forest, rank * (zone != MARKED_BOILERPLATE) * (link_density < 1)
    )
    return {
        "tag": nodes.tag,
        "kind": kind,
        "hint": nodes.hint,
        "zone": zone,
        "page_has_article": _page_root_values(
            forest, forest.subtree_sums(zone == MARKED_ARTICLE)
        )
        > 0,
        "length": np.searchsorted(_LENGTH_BINS, char_counts),
        "link_share": np.searchsorted(_LINK_DENSITY_BINS, link_density),
        "text_share": np.searchsorted(_TEXT_FRACTION_BINS, _text_fractions(forest)),
        "blocks": np.searchsorted(
            _BLOCK_COUNT_BINS, forest.subtree_sums(nodes.chars > 0)
        ),
        "has_twin": group_sizes[sibling_group_ids] > 1,
        "has_control": forest.subtree_sums(forest.has_tag(*CONTROLS)) > 0,
        "has_phrase": forest.subtree_sums(has_boilerplate_phrase) > 0,
        "by_body": relative_to_body,
        "by_title": _relative_positions(forest, title),
    }


def _is_boilerplate(text: str) -> bool:
    return len(text) <= _MAX_BOILERPLATE_CHARS and bool(
        _BOILERPLATE_PATTERN.search(text)
    )


def _text_fractions(forest: Forest) -> np.ndarray:
    """Return the fraction of the page's non-link text contained in each node's subtree."""
    non_link_chars = forest.subtree_sums(forest.nodes.chars - forest.nodes.link_chars)
    return non_link_chars / np.maximum(_page_root_values(forest, non_link_chars), 1)


def _child_prose_lengths(
    forest: Forest, kind: np.ndarray, zone: np.ndarray
) -> np.ndarray:
    """Sum the non-link, non-boilerplate text length of each container's single-block children.

    The node with the largest total is treated as the article body.
    """
    nodes = forest.nodes
    lengths = forest.subtree_sums(
        (nodes.chars - nodes.link_chars) * (zone != MARKED_BOILERPLATE)
    )
    is_single_block = forest.subtree_sums(nodes.chars > 0) == 1
    is_eligible = (
        is_single_block & (nodes.depth > 0) & (kind[nodes.parent] == KINDS - 1)
    )
    return np.bincount(nodes.parent, lengths * is_eligible, len(forest))


def _argmax_per_page(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Return the index of each page's highest-scoring node, taking the first on ties."""
    return np.lexsort((-scores, forest.page))[forest.offsets[:-1]]


def _relative_positions(forest: Forest, reference_nodes: np.ndarray) -> np.ndarray:
    """Encode each node's position relative to its page's reference node."""
    parent = forest.nodes.parent
    indices = np.arange(len(forest))
    reference = reference_nodes[forest.page]
    is_reference = indices == reference
    is_after = indices > reference
    in_parent_subtree = forest.inherited_max(indices == parent[reference])
    conditions = [
        parent[reference] == reference,
        is_reference,
        forest.subtree_sums(is_reference) > 0,
        forest.inherited_max(is_reference),
        in_parent_subtree & is_after,
        in_parent_subtree,
        is_after,
    ]
    return np.select(conditions, range(len(conditions)), _POSITION_COUNT - 1)


def _page_root_values(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Return the value at the page root for each node."""
    return values[forest.offsets[forest.page]]
