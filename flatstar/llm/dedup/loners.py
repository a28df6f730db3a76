"""Prune documents that cannot have a near duplicate, without pairwise comparison.

Boilerplate puts many dissimilar documents into the same bucket. However, a document cannot match any other if its
unique shingles account for more than 1 - threshold of its weight. This filter is exact and runs in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.words import map_batches, text_slices
from flatstar.llm.dedup.shingles import weighted_shingles
from flatstar.llm.dedup.tiles import TOLERANCE


def find_singletons(
    texts_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the `doc_id` of each document with too much unique text to match any other in `texts_df`."""

    def compute_fractions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each distinct shingle per slice with its fraction of the document's weight, or 0 if it is shared."""
        for batch in batches:
            for row_slice, texts in text_slices(batch["text"]):
                sets = weighted_shingles(texts, shingle_words)
                shingles, first_idx, doc_freq = np.unique(
                    sets.elements, return_index=True, return_counts=True
                )
                set_ids = sets.owners[first_idx]
                fractions = np.where(
                    doc_freq == 1, sets.weights[first_idx] / sets.totals()[set_ids], 0
                )
                doc_ids = batch["doc_id"][row_slice].take(set_ids)
                yield pa.record_batch(
                    {
                        "shingle": shingles.view(np.int64),
                        "doc_id": doc_ids,
                        "share": fractions,
                    }
                )

    grouped = map_batches(
        texts_df, compute_fractions, "shingle long, doc_id long, share double"
    ).groupBy("shingle")
    unique_df = grouped.agg(
        F.min("doc_id").alias("doc_id"),
        F.when(F.count("*") == 1, -F.min("share")).alias("share"),
    )
    # Start each text at 1 and subtract the weight fractions of its unique shingles.
    fractions_df = (
        unique_df.drop("shingle").dropna().union(texts_df.select("doc_id", F.lit(1.0)))
    )
    overlap_df = fractions_df.groupBy("doc_id").agg(F.sum("share").alias("share"))
    return overlap_df.where(F.col("share") < threshold - 2 * TOLERANCE).select("doc_id")
