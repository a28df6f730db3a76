"""Toxicity scoring with a linear classifier trained on a label model's probabilistic labels.

1. A lexicon is mined from all labelled documents and added to the hand-written voters (labelling functions).
2. The ensemble votes on every document, labelled or not, and the vote patterns are counted.
3. The label model learns the voters' accuracies and correlations from those counts.
4. A logistic regression is fitted to its posterior labels on a bounded sample. The features are a hashed bag of
   words plus lexicon hit counts and densities, so it can generalise beyond the voters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.arrays import distinct_pairs, offsets_of
from flatstar.llm.common.frames import bounded_sample, broadcast_if_small
from flatstar.llm.common.logistic import SparseMatrix, fit_logistic, sigmoid
from flatstar.llm.common.words import NON_LETTER, Words, map_texts, split_words
from flatstar.llm.toxicity.label_model import LabelModel, fit_label_model
from flatstar.llm.toxicity.lexicon import mine_lexicon
from flatstar.llm.toxicity.voters import VOTERS, VoterEnsemble, Voter

WORD_BUCKETS = 1 << 18
# Sliding window size in words. The maximum hit count per window captures localised abuse in long texts.
PASSAGE_WORDS = 200
RIDGE = 0.5
MAX_VOTE_PATTERNS = 1 << 18
TEXT_FEATURES_SCHEMA = "hits array<long>, peak long, words long, buckets array<int>"


@dataclass(frozen=True)
class ToxicityModel:
    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full `text` is toxic. Null is scored as empty text, which is non-toxic."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _feature_matrix(_describe(texts, self.panel)).times(self.weights)
                )
            )

        return map_texts(text, score_batch, "double")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    max_terms: int = 4096,
    sample_rows: int = 8000,
) -> ToxicityModel:
    """Fit a toxicity model on the `text` of all `documents` and optional `labels` (`doc_id`, `toxic` 0 or 1).

    Raises ValueError if the mined lexicon exceeds `max_terms`. `sample_rows` bounds the classifier's training
    sample. All counts cover every row, and lexicon counts treat each group of exact or near duplicates as one
    document. Labels that are null, conflict for the same id or match no document are ignored, as are all other
    columns. With no documents, the model classifies everything as non-toxic.
    """
    texts = documents.select("doc_id", "text")
    known_labels = _known_labels(documents, labels)
    ensemble = VoterEnsemble(
        voters, mine_lexicon(texts.join(known_labels, "doc_id"), max_terms)
    )
    label_model = _fit_on_vote_counts(texts, known_labels, ensemble)
    weights = _fit_classifier(
        bounded_sample(texts, "doc_id", sample_rows),
        known_labels,
        ensemble,
        label_model,
    )
    pa.default_memory_pool().release_unused()
    return ToxicityModel(ensemble, label_model, weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return only `doc_id` and `score` for every row, including duplicates. Empty input returns no rows."""
    return documents.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all their columns. Null and empty texts are kept."""
    return documents.where(model.score("text") < threshold)


def _known_labels(documents: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return documents.select(
            "doc_id", F.lit(None).cast("boolean").alias("toxic")
        ).limit(0)
    toxic = F.col("toxic").cast("boolean")
    resolved_labels = labels.groupBy("doc_id").agg(
        F.when(F.min(toxic) == F.max(toxic), F.max(toxic)).alias("toxic")
    )
    return broadcast_if_small(resolved_labels.dropna())


def _fit_on_vote_counts(
    texts: DataFrame, labels: DataFrame, ensemble: VoterEnsemble
) -> LabelModel:
    bit_positions = np.arange(len(ensemble.voters))

    def encode_votes(batch: pa.Array) -> pa.Array:
        hits, _ = ensemble.hits(batch, split_words(batch, NON_LETTER))
        return pa.array(np.sign(hits) @ (1 << bit_positions))

    votes = texts.select(
        "doc_id", map_texts("text", encode_votes, "long").alias("ballot")
    ).join(labels, "doc_id", "left")
    patterns = votes.groupBy("ballot", "toxic").count()
    counts = patterns.orderBy("ballot", "toxic").limit(MAX_VOTE_PATTERNS + 1).toArrow()
    if len(counts) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"the voters give more than {MAX_VOTE_PATTERNS} patterns of votes; merge some of them"
        )
    return fit_label_model(
        counts["ballot"].to_numpy()[:, None] >> bit_positions & 1,
        counts["count"].to_numpy(),
        counts["toxic"].cast(pa.float64()).to_numpy(),
        np.array([voter.trust for voter in ensemble.voters]),
    )


def _fit_classifier(
    sample: DataFrame,
    labels: DataFrame,
    ensemble: VoterEnsemble,
    label_model: LabelModel,
) -> np.ndarray:
    features = sample.withColumn(
        "text",
        map_texts(
            "text", lambda batch: _describe(batch, ensemble), TEXT_FEATURES_SCHEMA
        ),
    )
    rows = features.join(labels, "doc_id", "left").toArrow().sort_by("doc_id")
    # Always include the empty text as a non-toxic training example.
    empty_example = _describe(pa.array([""]), ensemble)
    examples = pa.concat_arrays(
        [empty_example, *rows["text"].cast(empty_example.type).chunks]
    )
    known_labels = np.append(0.0, rows["toxic"].cast(pa.float64()).to_numpy())
    posterior = label_model.posterior(np.sign(_hit_matrix(examples)))
    return fit_logistic(
        _feature_matrix(examples),
        np.where(np.isnan(known_labels), posterior, known_labels),
        RIDGE,
    )


def _describe(texts: pa.Array, ensemble: VoterEnsemble) -> pa.StructArray:
    """Extract each text's classifier features as a struct matching `TEXT_FEATURES_SCHEMA`."""
    words = split_words(texts, NON_LETTER)
    hits, hit_positions = ensemble.hits(texts, words)
    word_buckets = (words.vocabulary_hashes() % WORD_BUCKETS).astype(np.int64)
    doc_indices, buckets = distinct_pairs(words.owners, word_buckets[words.codes])
    bucket_offsets = offsets_of(np.bincount(doc_indices, minlength=len(texts)))
    fields = {
        "hits": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * hits.shape[1], hits.ravel()
        ),
        "peak": pa.array(_max_hits_per_passage(words, hit_positions)),
        "words": pa.array(words.counts),
        "buckets": pa.ListArray.from_arrays(bucket_offsets, buckets.astype(np.int32)),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _max_hits_per_passage(words: Words, hit_positions: np.ndarray) -> np.ndarray:
    """Return each text's maximum hit count in any window of `PASSAGE_WORDS` words."""
    doc_indices = words.owners[hit_positions]
    shifted = hit_positions + doc_indices * PASSAGE_WORDS
    max_hits = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        max_hits,
        doc_indices,
        np.searchsorted(shifted, shifted + PASSAGE_WORDS) - np.arange(len(shifted)),
    )
    return max_hits


def _hit_matrix(features: pa.StructArray) -> np.ndarray:
    return features.field("hits").flatten().to_numpy().reshape(len(features), -1)


def _feature_matrix(features: pa.StructArray) -> SparseMatrix:
    hits = _hit_matrix(features)
    buckets = features.field("buckets")
    max_hits, word_counts = (
        features.field(name).to_numpy() for name in ("peak", "words")
    )
    hit_density = 100 * hits.sum(axis=1) / (word_counts + 10)
    hit_features = np.log1p(
        np.column_stack([hits, np.count_nonzero(hits, axis=1), max_hits, hit_density])
    )
    dense = SparseMatrix.of(np.column_stack([np.full(len(hits), 3.0), hit_features]))
    n_buckets = pc.list_value_length(buckets).to_numpy()
    return SparseMatrix(
        np.concatenate(
            [dense.rows, np.arange(len(hits), dtype=np.int32).repeat(n_buckets)],
            dtype=np.int32,
        ),
        np.concatenate(
            [dense.columns, dense.shape[1] + buckets.flatten().to_numpy()],
            dtype=np.int32,
        ),
        np.concatenate(
            [dense.values, np.float32(n_buckets.clip(min=1) ** -0.5).repeat(n_buckets)],
            dtype=np.float32,
        ),
        (len(hits), dense.shape[1] + WORD_BUCKETS),
    )
