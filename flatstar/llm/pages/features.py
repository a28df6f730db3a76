"""Model features for each DOM node, derived from its subtree, attribute tokens, ancestors, siblings and page."""

from __future__ import annotations

import numpy as np

from flatstar.llm.common.arrays import offsets_of, positions_within_runs
from flatstar.llm.pages.dom import GROUP, HINTS, Forest

CONTENT_HINT = 1
HEADER_HINT = 1 << list(HINTS).index("header")
# Minimum number of non-link characters for a text block to count as prose.
PROSE_CHARS = 80


def node_features(forest: Forest) -> np.ndarray:
    """Build a feature matrix with one row per node."""
    metrics = _NodeMetrics(forest)
    columns = [
        *metrics.own(),
        *metrics.ancestry(),
        *metrics.siblings(),
        *metrics.placement(),
    ]
    return np.array(columns, np.float32).T


def subtree_sums(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Sum integer `values` over each node and its descendants."""
    prefix_sums = offsets_of(values)
    return prefix_sums[forest.ends] - prefix_sums[:-1]


class _NodeMetrics:
    def __init__(self, forest: Forest):
        self.forest = forest
        self.nodes = np.arange(len(forest.parents))
        self.roots = np.flatnonzero(forest.depths == 0)[forest.pages]
        self.own_chars = np.fromiter(map(len, forest.texts), np.int64, len(self.nodes))
        self.chars = subtree_sums(forest, self.own_chars)
        self.plain = self.chars - subtree_sums(forest, forest.link_chars)
        self.link_density = 1 - self.plain / self.chars.clip(min=1)
        self.page_share = self.plain / self.plain[self.roots].clip(min=1)
        self.blocks = subtree_sums(forest, self.own_chars > 0)
        self.headlines = subtree_sums(forest, forest.groups == GROUP["headline"])
        # Layout container: the nearest element that isn't a paragraph, heading or list.
        self.container = self._nearest(forest.groups >= GROUP["cell"])

    def own(self) -> list[np.ndarray]:
        forest = self.forest
        ends_sentence = np.fromiter(
            (text.endswith((".", "!", "?", "。")) for text in forest.texts),
            bool,
            len(self.nodes),
        )
        return [
            forest.groups,
            forest.depths,
            self.chars,
            self.blocks,
            self.chars / (forest.ends - self.nodes),
            self.link_density,
            self.page_share,
            subtree_sums(forest, ends_sentence) / self.blocks.clip(min=1),
            subtree_sums(forest, self.own_chars - forest.link_chars >= PROSE_CHARS),
            self.headlines,
            subtree_sums(forest, forest.groups == GROUP["article"]),
            subtree_sums(forest, forest.hints == CONTENT_HINT),
            forest.hints & CONTENT_HINT,
            forest.hints > CONTENT_HINT,
        ]

    def ancestry(self) -> list[np.ndarray]:
        """Return features derived from each node's ancestors.

        Non-content hints on a wrapper holding the headline and other text describe the layout, so they are ignored.
        """
        forest = self.forest
        is_wrapper = (
            (self.headlines > 0) & (self.blocks > 1) & (forest.groups < GROUP["header"])
        )
        hints = np.where(is_wrapper, forest.hints & CONTENT_HINT, forest.hints)
        masks = [
            *(hints >> bit & 1 > 0 for bit in range(len(HINTS))),
            hints & ~(CONTENT_HINT | HEADER_HINT) > 0,
            *(
                forest.groups == GROUP[name]
                for name in ("article", "main", "frame", "headline")
            ),
        ]
        nearest_boilerplate = self._nearest(hints > CONTENT_HINT)
        return [
            *(self._steps_up(mask) for mask in masks),
            np.where(
                nearest_boilerplate == self.roots,
                -1,
                self.page_share[nearest_boilerplate],
            ),
            forest.groups[forest.parents],
            self.link_density[forest.parents],
            self.page_share[forest.parents],
            forest.groups[self.container],
            self.link_density[self.container],
            self.page_share[self.container],
            self.blocks[self.container],
            self.headlines[self.container],
        ]

    def siblings(self) -> list[np.ndarray]:
        parents = self.forest.parents
        parent_key = np.where(
            self.nodes == self.roots, len(parents) + self.nodes, parents
        )
        order = np.argsort(parent_key, kind="stable")
        rank = np.empty_like(order)
        rank[order] = positions_within_runs(parent_key[order])
        count = np.bincount(parent_key)[parent_key]
        max_chars = np.zeros(parent_key.max() + 1, np.int64)
        np.maximum.at(max_chars, parent_key, self.plain)
        _, idx, shape_freq = np.unique(
            parent_key << 32 | self.forest.shapes,
            return_inverse=True,
            return_counts=True,
        )
        size_ratio = self.plain / max_chars[parent_key].clip(min=1)
        shape_freq = shape_freq[idx]
        return [
            count,
            rank,
            count - rank,
            size_ratio,
            shape_freq,
            size_ratio[self.container],
            shape_freq[self.container],
        ]

    def placement(self) -> list[np.ndarray]:
        """Return features for page position and distance to the headline and to the container with the most text."""
        forest = self.forest
        chars_before = offsets_of(self.own_chars)
        headlines_before = offsets_of(forest.groups == GROUP["headline"])
        container_chars = np.bincount(
            self.container, self.own_chars - forest.link_chars, len(self.nodes)
        )
        max_chars = np.maximum.reduceat(
            container_chars, np.flatnonzero(forest.depths == 0)
        )[forest.pages]
        is_largest = (container_chars == max_chars) & (max_chars > 0)
        contains_headline = self.headlines > 0
        contains_largest = subtree_sums(forest, is_largest) > 0
        return [
            (chars_before[:-1] - chars_before[self.roots])
            / self.chars[self.roots].clip(min=1),
            headlines_before[forest.ends] - headlines_before[self.roots],
            self.headlines[self.roots],
            subtree_sums(forest, forest.groups == GROUP["article"])[self.roots],
            subtree_sums(forest, forest.hints & CONTENT_HINT)[self.roots],
            container_chars[self.container] / max_chars.clip(min=1),
            self._steps_up(is_largest),
            self._steps_up(contains_headline)[self.container],
            self._steps_up(contains_largest)[self.container],
            self.page_share[self._nearest(contains_headline)],
        ]

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Find each node's nearest ancestor-or-self in `mask` by pointer jumping, falling back to its root."""
        nearest = np.where(mask, self.nodes, self.forest.parents)
        while not np.array_equal(jumped := nearest[nearest], nearest):
            nearest = jumped
        return nearest

    def _steps_up(self, mask: np.ndarray) -> np.ndarray:
        nearest = self._nearest(mask)
        return np.where(
            mask[nearest], self.forest.depths - self.forest.depths[nearest], -1
        )
