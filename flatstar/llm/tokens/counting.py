"""Incremental token counting for edited documents.

Each document is encoded once into a segment tree over its pre-tokens, which is stored alongside the text. An edit
looks up the affected leaves from the root, re-encodes only those and their boundary context, and updates their
ancestors. The count always matches a full re-encoding of the edited text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.frames import broadcast_if_small, share
from flatstar.llm.common.words import map_batches, text_slices
from flatstar.llm.tokens.encoding import PieceEncoder
from flatstar.llm.tokens.segment_tree import LEAF_PIECES, Edit, SegmentTree

METRIC_COLUMNS = (
    "tokens_before",
    "n_tokens",
    "edits_applied",
    "edits_refused",
    "chars_reencoded",
)
COUNTS_SCHEMA = ", ".join(
    [
        "doc_id long",
        *(f"{name} long" for name in METRIC_COLUMNS),
        "text string",
        "tree binary",
    ]
)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, edits: DataFrame | None = None
) -> DataFrame:
    """Count each document's tokens by building its segment tree, then apply `edits` as in `update_counts`.

    Returns one row per input row, including duplicates: `doc_id`, the post-edit `text`, `tree` and `n_tokens`,
    and the metrics `tokens_before`, `edits_applied`, `edits_refused` and `chars_reencoded`. Null text is treated
    as empty (zero tokens), and long text is not truncated. Other columns are ignored. Empty input returns no rows.
    """
    return _compute_counts(
        documents.select(F.col("doc_id").cast("bigint"), "text"), tokenizer_path, edits
    )


def update_counts(
    counts: DataFrame, tokenizer_path: str, edits: DataFrame
) -> DataFrame:
    """Apply `edits` to a previous result of this function or `count_tokens`, built with the same tokenizer.

    Each edit has `doc_id`, `start`, `end` (code point offsets into the stored text, end exclusive) and
    `replacement`, where null deletes the range. Edits are deduplicated, and those for unknown documents are
    ignored. They are applied sorted by these columns, and rejected if they are out of bounds or overlap a
    previously accepted edit.
    """
    return _compute_counts(
        counts.select("doc_id", "text", "tree"), tokenizer_path, edits
    )


def _compute_counts(
    df: DataFrame, tokenizer_path: str, edits: DataFrame | None
) -> DataFrame:
    encoder = share(df.sparkSession, PieceEncoder.load(tokenizer_path))
    if edits is not None:
        edit = F.struct(
            "start", "end", F.coalesce("replacement", F.lit("")).alias("replacement")
        )
        edits_by_doc = edits.groupBy("doc_id").agg(F.collect_set(edit).alias("edits"))
        df = df.join(broadcast_if_small(edits_by_doc), "doc_id", "left")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in text_slices(batch["text"]):
                yield _count_slice(batch[row_slice], texts, encoder.value)

    return map_batches(df, count_partition, COUNTS_SCHEMA)


def _count_slice(
    batch: pa.RecordBatch, texts: pa.Array, encoder: PieceEncoder
) -> pa.RecordBatch:
    if "tree" in batch.column_names:
        trees = [
            SegmentTree(np.frombuffer(tree, "<i4").reshape(2, -1).copy())
            for tree in batch["tree"].to_pylist()
        ]
    else:
        trees = _build_trees(texts, encoder)
    edits = (
        batch["edits"].to_pylist()
        if "edits" in batch.column_names
        else [None] * len(batch)
    )
    metrics, new_texts = [], []
    for text, tree, requested in zip(texts.to_pylist(), trees, edits):
        tokens_before = tree.tokens
        valid = _filter_valid_edits(requested or [], len(text))
        text, chars_reencoded = tree.apply(text, valid, encoder)
        metrics.append(
            (
                tokens_before,
                tree.tokens,
                len(valid),
                len(requested or []) - len(valid),
                chars_reencoded,
            )
        )
        new_texts.append(text)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            **dict(zip(METRIC_COLUMNS, np.array(metrics).T)),
            "text": new_texts,
            "tree": [tree.sums.astype("<i4", copy=False).tobytes() for tree in trees],
        }
    )


def _build_trees(texts: pa.Array, encoder: PieceEncoder) -> list[SegmentTree]:
    encoded = encoder.encode(texts)
    offsets = np.stack([encoded.characters_before(), encoded.tokens_before()])
    bounds = (
        [*range(start, stop, LEAF_PIECES), stop]
        for start, stop in pairwise(encoded.text_starts.tolist())
    )
    return [
        SegmentTree.over(np.diff(offsets[:, leaf_bounds])) for leaf_bounds in bounds
    ]


def _filter_valid_edits(edits: list[dict], text_length: int) -> list[Edit]:
    valid, prev_end = [], 0
    for edit in sorted(
        Edit(**fields) for fields in edits if None not in fields.values()
    ):
        if prev_end <= edit.start <= edit.end <= text_length:
            valid.append(edit)
            prev_end = edit.end
    return valid
