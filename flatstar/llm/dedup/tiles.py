"""Exact similarity verification within a tile, a bounded-size group of documents processed by one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatstar.llm.common.arrays import offsets_of
from flatstar.llm.dedup.shingles import WeightedSets, weighted_shingles

# Allows a similarity exactly at the threshold to pass despite floating-point rounding.
TOLERANCE = 1e-9


def find_edges_in_tiles(
    tiles_df: DataFrame, texts_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return edges (`node`, `other`) between classes of similar documents: a spanning forest per tile, not all pairs.

    Each row of `tiles_df` assigns a `doc_id` and its `class_id` to a `tile`. Documents flagged as `probe` are
    compared with all others in that tile.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        class_ids = tile["class_id"].to_numpy()
        sets = weighted_shingles(tile["text"].combine_chunks(), shingle_words)
        merged_ids = merge_similar(sets, class_ids, tile["probe"].to_numpy(), threshold)
        nodes, first_idx = np.unique(
            class_ids[merged_ids != class_ids], return_index=True
        )
        return pa.table(
            {"node": nodes, "other": merged_ids[merged_ids != class_ids][first_idx]}
        )

    return (
        tiles_df.join(texts_df, "doc_id")
        .groupBy("tile")
        .applyInArrow(find_edges, "node long, other long")
    )


def merge_similar(
    sets: WeightedSets, class_ids: np.ndarray, is_probe: np.ndarray, threshold: float
) -> np.ndarray:
    """Return each set's class id after merging similar sets' classes to the lowest id. Skips pairs without a probe."""
    totals = sets.totals()
    threshold = threshold - TOLERANCE
    _, first_idx, elements = np.unique(
        sets.elements, return_index=True, return_inverse=True
    )
    # Only elements shared between classes can link them, so prune sets with too little weight in those elements.
    element_classes = class_ids[sets.owners]
    is_cross_class = (
        np.bincount(elements, element_classes != element_classes[first_idx][elements])[
            elements
        ]
        > 0
    )
    is_pending = (
        np.bincount(sets.owners, sets.weights * is_cross_class) >= threshold * totals
    )
    keep_mask = is_cross_class & is_pending[sets.owners]
    set_ids = sets.owners[keep_mask]
    elements = elements[keep_mask]
    weights = sets.weights[keep_mask]
    offsets = offsets_of(np.bincount(set_ids, minlength=len(totals)))

    class_ids = class_ids.copy()
    probe_weights = np.zeros(len(first_idx))
    for probe in np.flatnonzero(is_probe & is_pending):
        is_pending[probe] = False
        if np.any(class_ids[is_pending] != class_ids[probe]):
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            probe_weights[elements[probe_slice]] = weights[probe_slice]
            overlap = np.bincount(
                set_ids, np.minimum(probe_weights[elements], weights), len(totals)
            )
            probe_weights[elements[probe_slice]] = 0
            matched = np.append(
                class_ids[overlap >= threshold * (totals + totals[probe] - overlap)],
                class_ids[probe],
            )
            class_ids[np.isin(class_ids, matched)] = matched.min()
    return class_ids
