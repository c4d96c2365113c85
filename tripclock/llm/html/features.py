"""Classifier features derived from a node's markup, subtree, siblings and position in the page.

No feature depends on the vocabulary of the text, so the model is language-independent.
"""

from collections.abc import Iterable
from operator import attrgetter

import numpy as np

from tripclock.llm.html.dom import HINT_KEYWORDS, TAGS_BY_KIND, parse_blocks
from tripclock.llm.ragged import lengths_to_offsets, offsets_to_row_ids

_LANDMARK_KINDS = ("article", "main", "nav", "header", "footer", "aside", "form")
_BOILERPLATE_KINDS = ("nav", "footer", "aside", "form")
_PROSE_KINDS = ("text", "paragraph", "title", "heading", "quote")
# Weight of a non-boilerplate character relative to a boilerplate character.
_SMOOTHING_WEIGHT = 50


class Forest:
    """The block trees of a batch of pages, flattened into per-node arrays in document order."""

    def __init__(self, pages: Iterable[str]):
        trees = [parse_blocks(html) for html in pages]
        nodes = [node for tree in trees for node in tree]

        def collect_field(name: str) -> np.ndarray:
            return np.fromiter(map(attrgetter(name), nodes), np.int64, len(nodes))

        self.offsets = lengths_to_offsets(
            np.array([len(tree) for tree in trees], np.int64)
        )
        self.page = offsets_to_row_ids(self.offsets)
        self.root = self.offsets[self.page]
        self.index = np.arange(len(nodes))
        self.parent = collect_field("parent") + self.root
        self.end = self.index + collect_field("descendants") + 1
        self.texts = [node.text for node in nodes]
        self.chars = np.fromiter(map(len, self.texts), np.int64, len(nodes))
        self.kind = collect_field("kind")
        self.hints = collect_field("hints")
        self.link_chars = collect_field("link_chars")
        self.tags = collect_field("tags")
        self.controls = collect_field("controls")
        self.line = collect_field("line")

    def is_a(self, *kinds: str) -> np.ndarray:
        """Return a mask of nodes matching any of ``kinds`` (keys of ``TAGS_BY_KIND``)."""
        return np.array([kind in kinds for kind in TAGS_BY_KIND])[self.kind]

    def hinted(self, *hints: str) -> np.ndarray:
        """Return a mask of nodes with any of ``hints`` (keys of ``HINT_KEYWORDS``)."""
        return (
            self.hints
            & sum(1 << bit for bit, hint in enumerate(HINT_KEYWORDS) if hint in hints)
            > 0
        )

    def is_furniture(self) -> np.ndarray:
        """Return a mask of nodes marked as boilerplate by their tag or attributes.

        Headers don't count because they may belong to the article. Hints on headings and on
        articles with a title are ignored, since they tend to reflect the topic.
        """
        is_titled_article = self.is_a("article") & (self.below(self.is_a("title")) > 0)
        has_boilerplate_hint = self.hinted(
            *HINT_KEYWORDS.keys() - {"content", "header"}
        )
        return self.is_a(*_BOILERPLATE_KINDS) | (
            has_boilerplate_hint & ~is_titled_article & ~self.is_a("title", "heading")
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[self.index]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors in ``mask``, including the node itself."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, defaulting to the page root."""
        ancestors = np.where(mask, self.index, self.parent)
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors

    def over_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(self.parent, values * (self.index != self.root), len(values))

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return the per-page maximum of ``values`` for each node."""
        return np.maximum.reduceat(values, self.offsets[:-1])[self.page]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page, in document order."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.index] - prefix_sums[self.root]


def _share_of_page(forest: Forest, values: np.ndarray) -> np.ndarray:
    totals = forest.below(values)
    return totals / np.maximum(totals[forest.root], 1)


def _markup_features(
    forest: Forest, depth: np.ndarray, text_share: np.ndarray
) -> list[np.ndarray]:
    """Compute features from the tags and attribute hints of each node and its ancestors."""
    is_content = forest.is_a("article", "main") | forest.hinted("content")
    is_boilerplate = forest.is_furniture()
    is_header = forest.is_a("header") | forest.hinted("header")
    content_ancestor = forest.nearest(is_content & ~is_boilerplate)
    boilerplate_ancestor = forest.nearest(is_boilerplate)
    is_untitled = forest.below(forest.is_a("title")) == 0
    return [
        *(forest.is_a(kind) for kind in TAGS_BY_KIND),
        *(forest.hinted(hint) for hint in HINT_KEYWORDS),
        *(
            forest.above(forest.is_a(kind))
            for kind in (*_LANDMARK_KINDS, "list", "cell", "fold")
        ),
        *(forest.above(forest.hinted(hint)) > 0 for hint in HINT_KEYWORDS),
        forest.above((is_boilerplate | is_header) & is_untitled) > 0,
        depth[boilerplate_ancestor] - depth[content_ancestor],
        text_share[boilerplate_ancestor],
        text_share[content_ancestor],
        depth - depth[content_ancestor],
        forest.below(is_content & ~is_boilerplate) > 0,
        forest.below(forest.is_a("article")) > 0,
        forest.below(forest.is_a("article"))[forest.root],
        forest.below(is_boilerplate),
        forest.below(forest.is_a("quote", "figure", "cell")) > 0,
    ]


def _anchor_features(
    forest: Forest, is_anchor: np.ndarray, depth: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position relative to its page's anchor node.

    Returns the distance from each to their lowest common ancestor, and whether the node follows
    the anchor.
    """
    common_ancestor = forest.nearest(forest.below(is_anchor) > 0)
    anchor_depth = forest.page_maximum(depth * is_anchor)
    return [
        depth - depth[common_ancestor],
        anchor_depth - depth[common_ancestor],
        forest.before(is_anchor) > 0,
    ]


def _sibling_features(forest: Forest, metrics: list[np.ndarray]) -> list[np.ndarray]:
    """Return the metrics of adjacent siblings (-1 if absent) and sibling similarity features."""
    has_next = forest.end < forest.end[forest.parent]
    next_sibling = np.where(has_next, forest.end, -1)
    prev_sibling = np.full(len(forest.end), -1)
    prev_sibling[forest.end[has_next]] = forest.index[has_next]
    size = forest.end - forest.index
    signature = np.append(size * len(TAGS_BY_KIND) + forest.kind, -1)
    is_repeated = (size > 1) & (
        (signature[next_sibling] == signature[:-1])
        | (signature[prev_sibling] == signature[:-1])
    )
    return [
        *(
            np.append(values, -1)[sibling]
            for values in metrics
            for sibling in (prev_sibling, next_sibling)
        ),
        forest.over_children(np.ones(len(size)))[forest.parent],
        forest.above(is_repeated) > 0,
        forest.below(is_repeated * size) / size,
    ]


def node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with shape ``(num_features, num_nodes)``."""
    parent, root = forest.parent, forest.root
    depth = forest.above(np.ones(len(parent), bool))
    char_counts = forest.below(forest.chars)
    block_counts = forest.below(forest.chars > 0)
    non_link_chars = forest.chars - forest.link_chars
    # Down-weight boilerplate text so that it doesn't dominate a short article.
    is_boilerplate = forest.is_furniture() & (forest.below(forest.is_a("title")) == 0)
    weighted_chars = np.where(
        forest.above(is_boilerplate) > 0,
        non_link_chars,
        _SMOOTHING_WEIGHT * non_link_chars,
    )
    text_share = _share_of_page(forest, weighted_chars)
    link_density = forest.below(forest.link_chars) / np.maximum(char_counts, 1)
    chars_per_block = char_counts / np.maximum(block_counts, 1)

    # Identify the article container by the prose in its direct children, not deeper descendants.
    prose_weight = (1 / _SMOOTHING_WEIGHT) ** forest.above(forest.is_furniture()).clip(
        max=4
    )
    prose_score = forest.over_children(
        non_link_chars * forest.is_a(*_PROSE_KINDS) * prose_weight
    )
    prose_score /= np.maximum(forest.page_maximum(prose_score), 1e-9)
    is_container = (prose_score == 1) & (forest.before(prose_score == 1) == 0)
    title_proximity = (
        forest.is_a("title") * depth[forest.nearest(forest.below(is_container) > 0)]
    )
    is_main_title = (title_proximity > 0) & (
        title_proximity == forest.page_maximum(title_proximity)
    )

    subtree_features = [
        char_counts,
        block_counts,
        text_share,
        link_density,
        chars_per_block,
        prose_score,
        forest.below(forest.controls),
    ]
    features = [
        *_markup_features(forest, depth, _share_of_page(forest, non_link_chars)),
        *subtree_features,
        *(values[parent] for values in subtree_features),
        link_density[parent[parent]],
        text_share[parent[parent]],
        char_counts / (forest.below(forest.tags) + 1),
        depth,
        forest.before(weighted_chars)
        / np.maximum(forest.below(weighted_chars)[root], 1),
        forest.end[root] - forest.end,
        *_anchor_features(forest, is_container, depth),
        *_anchor_features(forest, is_main_title, depth),
        *_sibling_features(
            forest,
            [
                char_counts,
                link_density,
                forest.is_a(*_PROSE_KINDS).astype(int),
                prose_score,
            ],
        ),
    ]
    return np.array(features, np.float32)
