"""Gradient-boosted trees for binary classification, stored as arrays.

They are fitted on a bounded sample. Unlike an MLlib model, they can be applied inside the task that computes the
features, so page nodes and text spans never have to be exploded into rows and regrouped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flatstar.llm.common.logistic import sigmoid

BINS = 32
RIDGE = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. Node 1 is the root, and node n has children 2n and 2n + 1."""

    columns: np.ndarray  # split feature index of each internal node
    thresholds: np.ndarray  # values above the threshold go to the right child
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of `features`."""
        flat_features = np.ascontiguousarray(features, np.float32).ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        num_leaves = self.leaves.shape[1]
        logits = np.zeros(len(features))
        for columns, thresholds, leaves in zip(
            self.columns, self.thresholds, self.leaves
        ):
            node_ids = np.ones(len(features), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                node_ids = 2 * node_ids + (
                    flat_features[row_offsets + columns[node_ids]]
                    > thresholds[node_ids]
                )
            logits += leaves[node_ids - num_leaves]
        return logits


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    rate: float = 0.3,
    column_share: float = 0.6,
) -> BoostedTrees:
    """Fit trees on binned features by Newton boosting of the logistic loss, with seeded column sampling per tree."""
    features = np.asarray(features, np.float32)
    edges = np.stack([_bin_edges(column) for column in features.T])
    binned = np.stack(
        [np.searchsorted(edge, column) for edge, column in zip(edges, features.T)]
    ).astype(np.uint8)
    shape = (trees, 1 << depth)
    model = BoostedTrees(
        np.zeros(shape, np.intp), np.zeros(shape, np.float32), np.zeros(shape)
    )
    rng = np.random.default_rng(0)
    row_idx = np.arange(len(labels))
    log_odds = np.zeros(len(labels))
    for tree_idx in range(trees):
        probs = sigmoid(log_odds)
        gradient = labels - probs
        hessian = probs * (1 - probs)
        sampled_columns = rng.permutation(len(binned))[
            : max(1, round(column_share * len(binned)))
        ]
        node_idx = np.zeros(len(labels), np.intp)
        for num_nodes in (1 << level for level in range(depth)):
            best_idx, split_bins = _best_splits(
                binned[sampled_columns], node_idx, num_nodes, gradient, hessian
            )
            split_columns = sampled_columns[best_idx]
            model.columns[tree_idx, num_nodes : 2 * num_nodes] = split_columns
            model.thresholds[tree_idx, num_nodes : 2 * num_nodes] = edges[
                split_columns, split_bins
            ]
            node_idx = 2 * node_idx + (
                binned[split_columns[node_idx], row_idx] > split_bins[node_idx]
            )
        step = np.bincount(node_idx, gradient, shape[1]) / (
            np.bincount(node_idx, hessian, shape[1]) + RIDGE
        )
        model.leaves[tree_idx] = rate * step
        log_odds += model.leaves[tree_idx, node_idx]
    return model


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles if there are many. The last edge is infinite."""
    values = np.unique(column)
    edges = (values[:-1] + values[1:]) / 2
    if len(edges) >= BINS:
        quantiles = np.quantile(
            column[column > values[0]],
            np.arange(1, BINS - 1) / (BINS - 1),
            method="lower",
        )
        edges = edges[np.unique([0, *(np.searchsorted(values, quantiles) - 1)])]
    return np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)


def _best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split column and the left child's highest bin for each node at one tree level."""
    bin_idx = node_idx * BINS + binned
    left_gradient, left_hessian = (
        np.stack(
            [
                np.bincount(idx, weights, num_nodes * BINS).reshape(num_nodes, BINS)
                for idx in bin_idx
            ],
            1,
        ).cumsum(2)
        for weights in (gradient, hessian)
    )
    right_gradient, right_hessian = (
        left[..., -1:] - left for left in (left_gradient, left_hessian)
    )
    gain = left_gradient**2 / (left_hessian + RIDGE) + right_gradient**2 / (
        right_hessian + RIDGE
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(1), BINS)
