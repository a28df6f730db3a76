"""Corpus jobs. Each applies one operator with production settings to full tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.common.frames import read_table
from flatstar.llm.dedup.classes import near_duplicate_classes
from flatstar.llm.language.identification import fit_languages, identify_languages
from flatstar.llm.mixing import mix_sources
from flatstar.llm.pages.examples import generate_synthetic_pages
from flatstar.llm.pages.extraction import extract_main_text, fit_page_model
from flatstar.llm.pii.detection import find_personal_data, redaction_edits
from flatstar.llm.pii.examples import generate_synthetic_texts
from flatstar.llm.pii.formats import BASE_KINDS
from flatstar.llm.pii.model import fit_span_model
from flatstar.llm.search.approximate import build_index, search_index
from flatstar.llm.search.exact import exact_top_k, quantize
from flatstar.llm.settings import (
    COUNTING_TOKENIZER,
    PACKING,
    PACKING_TOKENIZER,
    TRAINING_MIX,
    mix_levels,
)
from flatstar.llm.tokens.counting import count_tokens
from flatstar.llm.tokens.encoding import tokenizer_file
from flatstar.llm.tokens.packing import pack_sequences
from flatstar.llm.toxicity.classifier import fit_toxicity, score_toxicity


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the documents for each training epoch to match the target mix weights."""
    levels = mix_levels()
    documents = read_table(spark, data_dir, "documents").withColumns(levels)
    mixed = mix_sources(documents, list(levels), TRAINING_MIX)
    return mixed.select("doc_id", "epoch", *levels, "n_tokens", "leaf_quota")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding 20% out of all training for evaluation."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scores = score_toxicity(
        documents, fit_toxicity(documents.where(~held_out), labels.where(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the HNSW index for the top 20 neighbours by inner product of every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and a checksum of its token ids."""
    tokenizer = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    chunks = pack_sequences(
        read_table(spark, data_dir, "documents"), tokenizer, PACKING
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and language spans, holding 25% out of training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, fit_languages(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product of every 50th embedding, after quantizing to steps of 1/256."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def redacted_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after PII redaction, and report how much was re-encoded."""
    documents = read_table(spark, data_dir, "documents")
    edits = redaction_edits(
        find_personal_data(documents, fit_span_model(generate_synthetic_texts(spark)))
    )
    return count_tokens(
        documents, tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir), edits
    ).drop("text", "tree")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing menus, ads, comments and other boilerplate."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages"),
        fit_page_model(generate_synthetic_pages(spark)),
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base span counts by kind, a digest of its base spans, and the offsets of all PII."""
    detections = find_personal_data(
        read_table(spark, data_dir, "documents"),
        fit_span_model(generate_synthetic_texts(spark)),
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        serialize_spans("spans").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 5-word shingles and a minimum similarity of 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
