"""Cluster near-duplicate documents into classes, the connected components of their similarity graph.

Two documents share an edge if the weighted Jaccard similarity of their shingles meets the threshold.

1. Exact duplicates are collapsed to their lowest id.
2. Each band of a DartMinHash signature is hashed to an LSH bucket. Similar documents share one with high probability.
3. A bucket's members are compared with its pivot, the lowest id. This merges large duplicate groups in linear time.
4. In buckets that still contain several classes, documents with too much unique text are pruned. The remaining
   documents outside the bucket's largest class are compared with all of the bucket's members.

No candidate pair is missed, regardless of bucket size, and every edge is verified against the texts.
Comparisons run in tiles of one or two bounded-size blocks; candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.frames import SkewSafeLookup, broadcast_if_small
from flatstar.llm.common.words import map_texts
from flatstar.llm.dedup.darts import band_keys, compute_signatures
from flatstar.llm.dedup.loners import find_singletons
from flatstar.llm.dedup.shingles import weighted_shingles
from flatstar.llm.dedup.tiles import find_edges_in_tiles
from flatstar.operators.components import connected_components
from flatstar.sources.scratch import materialize, materialize_with_metric


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity, LSH and blocking parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands.
    With the defaults, this false negative rate is 6e-5 at the threshold and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_documents: int = 512
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(vars(self).values()) <= 0:
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )


def near_duplicate_classes(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id`, with the lowest id in its class as `class_id` and a `keep` flag marking that id.

    Texts are lower-cased and split on whitespace, and are never truncated. A text shorter than one shingle only
    matches texts with the same words, so null, empty and blank texts form one class. Duplicate rows count once.
    An id with several texts gets the lowest of their class ids. Rows with a null id and any other columns are
    ignored. Empty input returns no rows.
    """
    classes_df = _assign_classes(docs_df, config)
    return classes_df.select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("keep")
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per class, keeping the lowest `doc_id` and all columns. Rows with a null id are kept."""
    needs_dedup = (F.col("doc_id") != F.col("class_id")) | (F.col("rows") > 1)
    duplicates_df = broadcast_if_small(
        _assign_classes(docs_df, config).where(needs_dedup)
    )
    unique_df = docs_df.join(
        duplicates_df, docs_df["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )
    repeated_ids_df = duplicates_df.where(F.col("doc_id") == F.col("class_id"))
    if repeated_ids_df.isEmpty():
        return unique_df
    df = docs_df.select("doc_id", F.struct("*").alias("row")).join(
        repeated_ids_df, "doc_id", "left_semi"
    )
    return unique_df.union(
        df.groupBy("doc_id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _assign_classes(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each `doc_id` with its `class_id` and its input row count as `rows`."""
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    ).dropna()
    sketch_df = materialize(_compute_sketches(texts_df, config))
    sketch_df = SkewSafeLookup(
        _lowest_ids(sketch_df, "digest", "original"), "digest"
    ).onto(sketch_df, "doc_id", "left")
    sketch_df = sketch_df.withColumn("original", F.coalesce("original", "doc_id"))

    canonical_df = sketch_df.where(F.col("doc_id") == F.col("original"))
    members_df = canonical_df.select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    members_df = SkewSafeLookup(
        _lowest_ids(members_df, "bucket", "pivot"), "bucket"
    ).onto(members_df, "doc_id")
    candidates_df = materialize(members_df.where(F.col("doc_id") != F.col("pivot")))
    candidate_ids_df = candidates_df.select(
        F.explode(F.array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    texts_df = materialize(
        texts_df.join(
            broadcast_if_small(candidate_ids_df), "doc_id", "left_semi"
        ).distinct()
    )

    classes_df = sketch_df.select("doc_id", F.col("original").alias("class_id"))
    classes_df = reduce(
        _apply_merges, _find_merges(candidates_df, texts_df, config), classes_df
    )
    return classes_df.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.count("*").alias("rows")
    )


def _find_merges(
    candidates_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> list[SkewSafeLookup]:
    """Return lookups from merged `class_id` to `component`: first for pivot matches, then for remaining candidates."""

    def build_lookup(tiles_df: DataFrame) -> SkewSafeLookup:
        edges_df = find_edges_in_tiles(
            tiles_df, texts_df, config.shingle_words, config.threshold
        )
        return SkewSafeLookup(
            connected_components(edges_df).withColumnRenamed("node", "class_id"),
            "class_id",
        )

    pivot_merges = build_lookup(_assign_pivot_tiles(candidates_df, config))
    candidates_df = _apply_merges(
        candidates_df.withColumn("class_id", F.col("doc_id")), pivot_merges
    )
    unresolved_df, unresolved_count = materialize_with_metric(
        _find_unresolved_candidates(candidates_df), F.count("*")
    )
    if not unresolved_count:
        return [pivot_merges]
    recheck_df = texts_df.join(
        broadcast_if_small(unresolved_df.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    singletons_df = broadcast_if_small(
        find_singletons(recheck_df, config.shingle_words, config.threshold)
    )
    return [
        pivot_merges,
        build_lookup(
            _assign_cross_class_tiles(
                unresolved_df.join(singletons_df, "doc_id", "left_anti"), config
            )
        ),
    ]


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_buckets(texts: pa.Array) -> pa.Array:
        sets = weighted_shingles(texts, config.shingle_words)
        keys = band_keys(
            compute_signatures(sets, config.bands * config.band_rows), config.bands
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * config.bands, keys.ravel()
        )

    return texts_df.select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.greatest(
            F.octet_length("text"), F.lit(config.block_bytes / config.block_documents)
        ).alias("size"),
        map_texts("text", compute_buckets, "array<long>").alias("buckets"),
    )


def _lowest_ids(rows: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Return the lowest `doc_id` for each key that has more than one distinct id."""
    id_range_df = rows.groupBy(key_col).agg(
        F.min("doc_id").alias(output_col), F.max("doc_id").alias("highest")
    )
    return id_range_df.where(F.col(output_col) < F.col("highest")).drop("highest")


def _apply_merges(rows: DataFrame, merges: SkewSafeLookup) -> DataFrame:
    joined_df = merges.onto(rows, "doc_id", "left")
    return joined_df.withColumn("class_id", F.coalesce("component", "class_id")).drop(
        "component"
    )


def _assign_blocks(
    rows: DataFrame, group_col: str, config: SimilarityConfig
) -> DataFrame:
    """Add a `block` column that hash-partitions each group's documents into blocks of about `block_bytes`."""
    block_counts_df = rows.groupBy(group_col).agg(
        F.ceil(F.sum("size") / config.block_bytes).alias("parts")
    )
    joined_df = SkewSafeLookup(
        block_counts_df.where(F.col("parts") > 1), group_col
    ).onto(rows, "doc_id", "left")
    block_idx = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    return joined_df.withColumn("block", F.xxhash64(group_col, block_idx)).drop("parts")


def _assign_pivot_tiles(
    candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each block of a pivot's candidates to a tile, with the pivot as the probe."""
    df = _assign_blocks(
        candidates_df.select("doc_id", "size", "pivot").distinct(), "pivot", config
    )
    tiles_df = df.select(
        F.col("block").alias("tile"),
        "pivot",
        F.explode(F.array("doc_id", "pivot")).alias("doc_id"),
    )
    is_probe = F.col("doc_id") == F.col("pivot")
    return tiles_df.select(
        "tile", "doc_id", F.col("doc_id").alias("class_id"), is_probe.alias("probe")
    ).distinct()


def _find_unresolved_candidates(candidates_df: DataFrame) -> DataFrame:
    """Return the candidates in buckets with multiple classes, flagging those outside `main_class` as `probe`."""
    counts_df = candidates_df.groupBy("bucket", "class_id").agg(
        F.count("*").alias("members")
    )
    main_class = F.max_by(
        "class_id", F.struct("members", F.bitwise_not("class_id"))
    ).alias("main_class")
    df = counts_df.groupBy("bucket").agg(
        main_class, F.sum("members").alias("members"), F.count("*").alias("classes")
    )
    unresolved_df = SkewSafeLookup(df.where(F.col("classes") > 1), "bucket").onto(
        candidates_df, "doc_id"
    )
    return unresolved_df.withColumn("probe", F.col("class_id") != F.col("main_class"))


def _assign_cross_class_tiles(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign unresolved candidates to tiles so that every probe is compared with the others in its buckets.

    Documents are blocked by main class and probe flag. A tile is a pair of blocks, so two documents are compared
    once, regardless of how many buckets they share.
    """
    block_key = F.max_by(
        F.xxhash64("main_class", "probe"), F.struct("probe", "members", "bucket")
    ).alias("crowd")
    blocks_df = _assign_blocks(
        df.groupBy("doc_id").agg(block_key, F.max("size").alias("size")),
        "crowd",
        config,
    )
    assigned_df = materialize(
        df.join(broadcast_if_small(blocks_df.select("doc_id", "block")), "doc_id")
    )

    bucket_blocks_df = assigned_df.groupBy("bucket", F.col("block").alias("other")).agg(
        F.max("probe").alias("probing")
    )
    probes_df = assigned_df.where("probe").join(bucket_blocks_df, "bucket")
    targets_df = assigned_df.where(~F.col("probe")).join(
        bucket_blocks_df.where("probing"), "bucket"
    )
    tile_id = F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias(
        "tile"
    )
    return (
        probes_df.union(targets_df)
        .groupBy(tile_id, "doc_id", "class_id")
        .agg(F.max("probe").alias("probe"))
    )
