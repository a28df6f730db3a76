"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input columns, including
extra ones. Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.common.frames import read_table
from flatstar.llm.dedup.classes import drop_near_duplicates
from flatstar.llm.mixing import ADDED_COLUMNS, mix_sources
from flatstar.llm.pii.detection import redact_personal_data
from flatstar.llm.pii.examples import generate_synthetic_texts
from flatstar.llm.pii.model import fit_span_model
from flatstar.llm.settings import (
    PACKING,
    PACKING_TOKENIZER,
    SINGLE_EPOCH_MIX,
    mix_levels,
)
from flatstar.llm.tokens.encoding import tokenizer_file
from flatstar.llm.tokens.packing import pack_sequences
from flatstar.llm.toxicity.classifier import drop_toxic, fit_toxicity
from flatstar.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on `docs` and the `labels` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Nulls in other columns have no effect.
    """
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Duplicate rows are reduced to one, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`.

    All rows are kept, including duplicates. A null text stays null and keeps its `n_chars`.
    """
    redacted = redact_personal_data(
        docs, fit_span_model(generate_synthetic_texts(spark))
    )
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the domains, languages and sources that exceed their target weight. No document is upsampled.

    The token budget is the number of tokens within their targets, and at least 75% of the total. A balanced corpus
    is therefore kept in full, while a skewed one loses up to a quarter of its tokens.

    Null and empty texts are dropped. A null language or source forms its own group, and duplicate rows are kept
    or dropped together. Extra columns whose names are in `ADDED_COLUMNS` are dropped.
    """
    return mix_sources(docs, list(mix_levels().values()), SINGLE_EPOCH_MIX).drop(
        *ADDED_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into training sequence segments, each with a checksum.

    A null or empty text yields only the end token. Duplicate rows are all packed, and rows with a null id come first.
    """
    segments = pack_sequences(docs, tokenizer_file(PACKING_TOKENIZER), PACKING)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
