"""Manual review of suspect area values: sampling offers to review and applying the decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.housing import AREA_REPAIR_LIMIT, area_quality, repaired_area
from flatstar.operators.relational import top_per_group

KEEP, CORRECT, DROP = "keep", "correct", "drop"


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each offer: `row_id`, `review_id`, `verdict` and `checked_area`."""
    latest = top_per_group(
        reviews, ["row_id"], [F.desc("reviewed_at"), F.desc("review_id")], 1
    )
    return latest.select("row_id", "review_id", "verdict", "checked_area")


def with_review_decisions(staged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `reviewed_area`, its `source` and the applied `review_id` to each staged offer.

    The latest review with a valid decision is applied, and the source is `kept`, `corrected` or `dropped`. Offers
    without one fall back to the repair rule, and the source is `repaired` or `typed`.
    """
    verdict, area = F.col("verdict"), F.col("area")
    is_valid_decision = verdict.isin(KEEP, DROP) | (
        (verdict == CORRECT) & (F.col("checked_area") > 0)
    )
    reviewed_area = F.when(verdict == KEEP, area).when(
        verdict == CORRECT, F.col("checked_area")
    )
    source = (
        F.when(verdict == KEEP, "kept")
        .when(verdict == CORRECT, "corrected")
        .when(verdict == DROP, "dropped")
    )
    return staged.join(
        latest_reviews(reviews.where(is_valid_decision)), "row_id", "left"
    ).select(
        *staged.columns,
        reviewed_area.otherwise(repaired_area(area)).alias("reviewed_area"),
        source.when(area > AREA_REPAIR_LIMIT, "repaired")
        .otherwise("typed")
        .alias("source"),
        "review_id",
    )


def with_reviewed_areas(staged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply `with_review_decisions`, filter out dropped offers and replace `area` with the reviewed value."""
    reviewed = with_review_decisions(staged, reviews).where(
        F.col("source") != "dropped"
    )
    return reviewed.withColumn("area", F.col("reviewed_area")).drop("reviewed_area")


def reviews_of_unknown_offers(staged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the reviews that have no matching offer in staging."""
    return reviews.join(staged, "row_id", "left_anti").select(*reviews.columns)


def sample_for_review(
    staged: DataFrame, reviews: DataFrame, per_stratum: int, seed: int
) -> DataFrame:
    """Return a random sample of unreviewed repaired areas, stratified by region and area quality band.

    The offers with the lowest id hashes are selected, so the sample depends only on the input rows and the
    seed. `weight` is the number of `candidates` that each sampled offer represents.
    """
    stratum_columns = ["voivodeship", "band"]
    candidates = (
        staged.where(F.col("area") > AREA_REPAIR_LIMIT)
        .join(reviews.select("row_id").distinct(), "row_id", "left_anti")
        .select(
            "voivodeship", area_quality(F.col("area")).alias("band"), "row_id", "area"
        )
    )
    stratum_sizes = candidates.groupBy(*stratum_columns).agg(
        F.count("*").alias("candidates")
    )
    sampled = top_per_group(
        candidates,
        stratum_columns,
        [F.xxhash64("row_id", F.lit(seed)), "row_id"],
        per_stratum,
    )
    return (
        sampled.withColumn(
            "draw",
            F.row_number().over(Window.partitionBy(*stratum_columns).orderBy("row_id")),
        )
        .join(stratum_sizes, stratum_columns)
        .withColumn(
            "weight", F.col("candidates") / F.least("candidates", F.lit(per_stratum))
        )
        .select(*stratum_columns, "draw", "row_id", "area", "candidates", "weight")
    )
