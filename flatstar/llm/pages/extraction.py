"""Extract a page's main text by classifying its DOM nodes with boosted trees.

The model scores every element and text node with the log-odds that it contains main text. Thresholding each score
independently could keep a paragraph inside a dropped sidebar, so decoding selects the most likely set of nodes
in which every selected node's parent is also selected. Pages are processed within their partition, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.arrays import positions_within_runs
from flatstar.llm.common.boosting import BoostedTrees, fit_trees
from flatstar.llm.common.frames import bounded_sample
from flatstar.llm.common.words import map_batches, map_texts, text_slices
from flatstar.llm.pages.dom import parse_pages
from flatstar.llm.pages.features import node_features, subtree_sums
from flatstar.sources.scratch import cached

BLOCK_SEPARATOR = "\n\n"
SLICE_BYTES = 1 << 20
EXAMPLE_SCHEMA = "page_id long, node long, features array<float>, main boolean"


def fit_page_model(
    labelled_pages: DataFrame, sample_rows: int = 50_000
) -> BoostedTrees:
    """Train on pages (`page_id`, `html`) labelled with their main `text` in the `extract_main_text` output format.

    Samples at most `sample_rows` nodes. Rows containing nulls are dropped; raises `ValueError` if none remain.
    """
    pages = labelled_pages.select(
        F.col("page_id").cast("bigint"), "html", "text"
    ).dropna()
    with cached(
        map_batches(pages, _build_training_examples, EXAMPLE_SCHEMA)
    ) as examples:
        table = bounded_sample(
            examples, F.struct("page_id", "node"), sample_rows
        ).toArrow()
    if not len(table):
        raise ValueError("there are no labelled pages to learn from")
    table = table.sort_by([("page_id", "ascending"), ("node", "ascending")])
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return fit_trees(
        features,
        table["main"].to_numpy().astype(float),
        trees=80,
        depth=6,
        rate=0.25,
        column_share=0.4,
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Replace `html` with the main `text` extracted from the full page, keeping all rows, including duplicates.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    The text is empty if the page is null, empty or has no main text. Ties (even odds) drop the node.
    Other columns are preserved, but an existing `text` column is overwritten. Empty input gives an empty result.
    """

    def extract_batch(markup: pa.Array) -> pa.Array:
        return pa.array(predict_main_texts(markup.to_pylist(), model), pa.string())

    return pages.withColumn(
        "text", map_texts("html", extract_batch, "string", SLICE_BYTES)
    ).drop("html")


def predict_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    forest = parse_pages(pages)
    keep_mask = decode(
        forest.parents.tolist(), model.log_odds(node_features(forest)).tolist()
    )
    blocks_by_page: list[list[str]] = [[] for _ in pages]
    for page, text, keep in zip(forest.pages.tolist(), forest.texts, keep_mask):
        if keep and text:
            blocks_by_page[page].append(text)
    return [BLOCK_SEPARATOR.join(texts) for texts in blocks_by_page]


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximizes total log-odds, keeping a node only if its parent is kept.

    Parents must precede their children in the input.
    """
    gains = list(log_odds)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[node] and keep_mask[parent]
    return keep_mask


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, markup in text_slices(batch["html"], SLICE_BYTES):
            forest = parse_pages(markup.to_pylist())
            main_blocks = [
                set(text.split(BLOCK_SEPARATOR)) - {""}
                for text in batch["text"][row_slice].to_pylist()
            ]
            is_main = np.array(
                [
                    text in main_blocks[page]
                    for page, text in zip(forest.pages, forest.texts)
                ]
            )
            rows = node_features(forest)
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"][row_slice].take(forest.pages),
                    "node": positions_within_runs(forest.pages),
                    "features": pa.ListArray.from_arrays(
                        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
                    ),
                    "main": subtree_sums(forest, is_main) > 0,
                }
            )
