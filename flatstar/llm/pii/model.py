"""Boosted-tree classifier for candidate spans, with calibrated probabilities and a threshold per PII kind."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.boosting import BoostedTrees, fit_trees
from flatstar.llm.common.frames import bounded_sample
from flatstar.llm.common.logistic import SparseMatrix, fit_logistic, sigmoid
from flatstar.llm.pii.candidates import FEATURE_COUNT, features, generate_candidates
from flatstar.llm.pii.formats import KINDS, Span
from flatstar.sources.scratch import cached

EXAMPLES_SCHEMA = "doc_id long, features array<float>, personal boolean"
# Texts are split into this many folds; one is held out of tree training for calibration.
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    calibration: np.ndarray  # Platt scaling slope and intercept
    thresholds: np.ndarray  # minimum probability to accept a span, per kind

    def judge(self, feature_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's PII probability and whether it meets the threshold for its kind."""
        probabilities = sigmoid(
            _with_intercept(self.trees.log_odds(feature_rows)) @ self.calibration
        )
        return (
            probabilities,
            probabilities >= self.thresholds[feature_rows[:, 0].astype(int)],
        )


def fit_span_model(
    annotated: DataFrame, precision: float = 0.98, sample_rows: int = 60_000
) -> SpanModel:
    """Train on texts (`doc_id`, `text`) whose `spans` (`kind`, `start`, `end`) label all of their PII.

    Uses at most `sample_rows` candidates. Each kind's threshold is the lowest value >= 0.5 that reaches the target
    `precision` on the calibration set. Raises ValueError if the training or calibration set has no candidates.
    """
    with cached(
        annotated.select("doc_id", "text", "spans")
        .dropna()
        .mapInPandas(_build_examples, EXAMPLES_SCHEMA)
    ) as examples:
        held_out = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0
        sample = bounded_sample(examples, F.struct("doc_id", "features"), sample_rows)
        table = sample.withColumn("held_out", held_out).toArrow().sort_by("doc_id")
    feature_rows = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    labels, held_out = (
        table["personal"].to_numpy().astype(float),
        table["held_out"].to_numpy(),
    )
    if held_out.all() or not held_out.any():
        raise ValueError("the annotated texts hold too few candidates to learn from")

    trees = fit_trees(feature_rows[~held_out], labels[~held_out], trees=100, depth=6)
    feature_rows, labels = feature_rows[held_out], labels[held_out]
    margins = _with_intercept(trees.log_odds(feature_rows))
    calibration = fit_logistic(SparseMatrix.of(margins), labels, ridge=0.1)
    probabilities = sigmoid(margins @ calibration)
    kind_masks = (feature_rows[:, 0] == kind for kind in range(len(KINDS)))
    return SpanModel(
        trees,
        calibration,
        np.array(
            [
                threshold(probabilities[mask], labels[mask], precision)
                for mask in kind_masks
            ]
        ),
    )


def threshold(probabilities: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest cutoff >= 0.5 that reaches `precision`, or one just above all probabilities if none does."""
    order = np.argsort(probabilities)[np.count_nonzero(probabilities < 0.5) :]
    cutoffs = np.append(0.5, np.nextafter(probabilities[order], 2))
    num_below = np.searchsorted(probabilities[order], cutoffs)
    true_positives = (
        labels[order].sum() - np.append(0, labels[order].cumsum())[num_below]
    )
    return float(
        cutoffs[np.argmax(true_positives >= precision * (len(order) - num_below))]
    )


def _build_examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in batch.itertuples(index=False):
            pii_spans = {Span(**span) for span in spans}
            rows += [
                (doc_id, np.float32(features(text, span)), span in pii_spans)
                for span in generate_candidates(text)
            ]
        yield pd.DataFrame(rows, columns=["doc_id", "features", "personal"])


def _with_intercept(log_odds: np.ndarray) -> np.ndarray:
    return np.column_stack([log_odds, np.ones(len(log_odds))])
