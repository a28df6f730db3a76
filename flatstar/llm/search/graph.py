"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, TPAMI 2020) over one shard, by inner product.

Nodes must be in random order, so that the first n / links form a uniform sample for the next layer up. Node 0 is
the entry point. Each layer is a matrix of neighbour ids, with -1 for an empty slot. Searches and insertions are
batched so that they can be vectorized with NumPy.
"""

from __future__ import annotations

import numpy as np

from flatstar.llm.common.arrays import offsets_of, positions_within_runs, run_starts

# Maximum searches or insertions per batch, and the number of nodes each one expands per step.
INSERT_BATCH_SIZE = 256
EXPANSIONS = 4
COMPONENTS_PER_BATCH = 1 << 21


class Graph:
    """HNSW graph. `neighbours` concatenates all layers: 2 * `links` slots per node in layer 0, `links` in the rest."""

    def __init__(
        self, vectors: np.ndarray, links: int, neighbours: np.ndarray | None = None
    ):
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self._links = links
        shapes = [(len(vectors), 2 * links)]
        while shapes[-1][0] > 2 * links:
            shapes.append((shapes[-1][0] // links, links))
        offsets = offsets_of(np.prod(shapes, axis=1))
        self.neighbours = (
            np.full(offsets[-1], -1, np.int32) if neighbours is None else neighbours
        )
        self._layers = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.neighbours, offsets[1:-1]), shapes)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> Graph:
        """Insert all vectors. Batches stay small relative to the graph, as nodes in one can't link to each other."""
        graph, inserted = cls(vectors, links), 1
        while inserted < len(vectors):
            stop = min(
                inserted + min(inserted // 32 + 1, graph.wave(beam)), len(vectors)
            )
            graph._insert(np.arange(inserted, stop), beam)
            inserted = stop
        return graph

    def wave(self, beam: int) -> int:
        """Return the search batch size that fits the memory budget at this beam width."""
        components_per_search = (
            max(beam, 2 * self._links * EXPANSIONS) * self._vectors.shape[1]
        )
        return int(
            np.clip(COMPONENTS_PER_BATCH // components_per_search, 1, INSERT_BATCH_SIZE)
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top `beam` nodes found for each query, unordered and padded with -1 if the graph has fewer."""
        queries = (
            queries / np.abs(queries).max(axis=1, keepdims=True).clip(min=1e-300)
        ).astype(np.float32)
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self._layers))):
            nearest = self._search_layer(
                level, queries, nearest, self._links if level else beam
            )
        return nearest

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        nearest = np.zeros((len(nodes), 1), np.int32)
        for level, layer in reversed(list(enumerate(self._layers))):
            in_layer = nodes < len(layer)
            nearest = self._search_layer(
                level,
                self._vectors[nodes],
                nearest,
                beam if in_layer.any() else self._links,
            )
            if in_layer.any():
                layer[nodes[in_layer]] = self._choose(
                    nodes[in_layer], nearest[in_layer], layer.shape[1]
                )
                self._link_back(layer, nodes[in_layer], self.wave(beam))

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run best-first search until every node in each query's beam has been expanded."""
        layer = self._layers[level]
        nodes = np.full(
            (
                len(queries),
                max(beam, entry_points.shape[1], layer.shape[1], EXPANSIONS),
            ),
            -1,
            np.int32,
        )
        nodes[:, : entry_points.shape[1]] = entry_points
        scores = self._scores(queries, nodes)
        frontier = scores.copy()
        visited = np.zeros((len(queries), len(layer) + 1), dtype=bool)
        visited[np.arange(len(queries))[:, None], nodes] = True
        while len(active := np.flatnonzero(frontier.max(axis=1) > -np.inf)):
            rows = active[:, None]
            to_expand = np.argpartition(frontier[active], -EXPANSIONS, axis=1)[
                :, -EXPANSIONS:
            ]
            neighbours = np.where(
                (frontier[rows, to_expand] > -np.inf)[..., None],
                layer[nodes[rows, to_expand]],
                -1,
            )
            frontier[rows, to_expand] = -np.inf
            neighbours = np.sort(neighbours.reshape(len(active), -1), axis=1)
            is_duplicate = visited[rows, neighbours]
            is_duplicate[:, 1:] |= neighbours[:, 1:] == neighbours[:, :-1]
            visited[rows, neighbours] = True
            neighbours[is_duplicate] = -1
            new_scores = self._scores(queries[active], neighbours)
            order = np.argpartition(
                np.hstack([scores[active], new_scores]), -nodes.shape[1], axis=1
            )
            for state, new in (
                (nodes, neighbours),
                (scores, new_scores),
                (frontier, new_scores),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), order[:, -nodes.shape[1] :], axis=1
                )
        return nodes

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = (self._vectors.take(nodes, axis=0) @ queries[..., None])[..., 0]
        return np.where(nodes >= 0, products, np.float32(-np.inf))

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select the nearest candidates, preferring those closer to the node than to any already selected neighbour."""
        scores = self._scores(self._vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates, scores = (
            np.take_along_axis(array, order, axis=1) for array in (candidates, scores)
        )
        vectors = self._vectors.take(candidates, axis=0)
        dominates = (
            vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
            > scores[:, None, :]
        )
        pruned = candidates < 0
        for i in range(int((candidates >= 0).sum(axis=1).max())):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates,
            np.argsort(pruned, axis=1, kind="stable")[:, :max_degree],
            axis=1,
        )

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray, batch_size: int) -> None:
        """Add reverse edges from each new node's first `links` neighbours, then prune their neighbour lists."""
        sources = np.repeat(nodes, self._links)
        targets = layer[nodes, : self._links].ravel()
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
        sources, targets = sources[order], targets[order]
        is_run_start = run_starts(targets)
        positions = positions_within_runs(targets)
        incoming = np.full((is_run_start.sum(), positions.max() + 1), -1, np.int32)
        incoming[is_run_start.cumsum() - 1, positions] = sources
        targets = targets[is_run_start]
        for start in range(0, len(targets), batch_size):
            target_batch = targets[start : start + batch_size]
            candidates = np.hstack(
                [layer[target_batch], incoming[start : start + batch_size]]
            )
            layer[target_batch] = self._choose(target_batch, candidates, layer.shape[1])
