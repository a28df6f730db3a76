"""Anomaly scoring of offers based on how rare their values are among comparable offers.

Implements the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012), with each histogram conditioned on a
context. An aspect's surprise score is the log ratio of the context's modal frequency to the value's frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.housing import price_per_m2
from flatstar.models.trees import log_level
from flatstar.operators.salting import join_salted
from flatstar.sources.scratch import materialize
from flatstar.star.offers import transform_staged_offers

# Maps each aspect to its context and value columns from `_with_features`. Nulls are unknown, not anomalous.
ASPECTS = {
    "price": (["town_size"], "rate_level"),
    "stated_rate": ([], "stated_level"),
    "area": (["rooms_category"], "area_level"),
    "rooms": (["area_code"], "rooms"),
    "floor": (["property_type"], "floor"),
    "place": (["city"], "whereabouts"),
}
# These aspects have free-text contexts, so their histograms have unbounded cardinality. The others have binned
# contexts, with at most 121 * 121 cells.
UNBOUNDED_ASPECTS = ("floor", "place")


def rank_by_anomaly_score(staged_df: DataFrame) -> DataFrame:
    """Return each offer's `score` (the sum of its surprise scores), descending `rank` and main `reason`."""
    offers_df = materialize(_with_features(staged_df))
    surprise_df = materialize(_surprise_scores(offers_df))
    surprise_cols = {aspect: f"{aspect}_surprise" for aspect in ASPECTS}
    offers_df = offers_df.select(
        "row_id", *(_cell_hash(aspect).alias(aspect) for aspect in ASPECTS)
    )
    for aspect, col_name in surprise_cols.items():
        histogram_df = (
            surprise_df.where(F.col("aspect") == aspect)
            .select("cell", "surprise")
            .toDF(aspect, col_name)
        )
        if aspect in UNBOUNDED_ASPECTS:
            offers_df = materialize(
                join_salted(offers_df, histogram_df, [aspect], "row_id", "left")
            )
        else:
            offers_df = offers_df.join(F.broadcast(histogram_df), aspect, "left")
    score = F.rint(100 * sum(map(F.col, surprise_cols.values()))) / 100
    scored_df = (
        offers_df.select("row_id", *surprise_cols.values())
        .fillna(0.0)
        .withColumn("score", score)
    )

    # Scores are small log values rounded to two decimals, so this unpartitioned window has fewer than 30,000 rows.
    running_count = F.sum("count").over(Window.orderBy(F.desc("score")))
    ranks_df = (
        scored_df.groupBy("score")
        .count()
        .select("score", (running_count - F.col("count") + 1).alias("rank"))
    )
    max_surprise = F.when(F.col("score") > 0, F.greatest(*surprise_cols.values()))
    reason = F.coalesce(
        *(
            F.when(F.col(col_name) == F.col("worst"), aspect)
            for aspect, col_name in surprise_cols.items()
        )
    )
    ranked_df = scored_df.withColumn("worst", max_surprise).join(
        F.broadcast(ranks_df), "score"
    )
    return ranked_df.select(
        "row_id", "rank", "score", reason.alias("reason"), *surprise_cols.values()
    )


def _with_features(staged_df: DataFrame) -> DataFrame:
    area, rate = F.col("area"), F.col("rate")
    grid_coords = [
        F.rint(10 * F.col(coord_col)) for coord_col in ("longitude", "latitude")
    ]
    return (
        transform_staged_offers(staged_df)
        .withColumns(
            {"rate": price_per_m2(), "town_size": log_level(F.col("population"), 2)}
        )
        .withColumns(
            {
                "rate_level": F.when(
                    (F.col("price") <= 0) | (area > 0), log_level(rate, 8)
                ),
                "stated_level": F.when(
                    rate > 0, log_level(F.try_divide("price_per_meter", rate), 8)
                ),
                "area_level": F.when(area.isNotNull(), log_level(area, 8)),
                "whereabouts": F.xxhash64("region", *grid_coords),
            }
        )
        .select(
            "row_id",
            *(
                name
                for context_cols, value_col in ASPECTS.values()
                for name in (*context_cols, value_col)
            ),
        )
    )


def _context_hash(aspect: str) -> Column:
    return F.xxhash64(F.lit(aspect), *ASPECTS[aspect][0])


def _cell_hash(aspect: str) -> Column:
    """Hash an aspect's context and value into one key, so all histograms can be computed in a single pass."""
    value = F.col(ASPECTS[aspect][1])
    return F.when(value.isNotNull(), F.xxhash64(_context_hash(aspect), value))


def _surprise_scores(offers_df: DataFrame) -> DataFrame:
    cell_structs = [
        F.struct(
            F.lit(aspect).alias("aspect"),
            _context_hash(aspect).alias("context"),
            _cell_hash(aspect).alias("cell"),
        )
        for aspect in ASPECTS
    ]
    counts_df = (
        offers_df.select(F.inline(F.array(*cell_structs)))
        .dropna()
        .groupBy("aspect", "context", "cell")
        .count()
    )
    max_count = F.max("count").over(Window.partitionBy("context"))
    return counts_df.select(
        "aspect",
        "cell",
        F.log((max_count + 1) / (F.col("count") + 1)).alias("surprise"),
    )
