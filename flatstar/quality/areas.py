"""Data quality checks for raw area values and the area repair heuristic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.cleansing.reviews import with_reviewed_areas
from flatstar.functions.housing import (
    AREA_DIVISORS,
    AREA_REPAIR_LIMIT,
    area_quality,
    is_priced,
    repaired_area,
)

# Relative tolerance for comparing an area with an implied or manually reviewed value.
AREA_TOLERANCE = 0.02


def suspect_areas_by_region(staged: DataFrame) -> DataFrame:
    """Return the offer count, share of the region's offers and raw area range per region and quality band."""
    return (
        staged.groupBy("voivodeship", area_quality(F.col("area")).alias("band"))
        .agg(
            F.count("*").alias("offers"),
            F.min("area").alias("min_area"),
            F.max("area").alias("max_area"),
        )
        .withColumn(
            "share",
            F.col("offers") / F.sum("offers").over(Window.partitionBy("voivodeship")),
        )
        .select("voivodeship", "band", "offers", "share", "min_area", "max_area")
    )


def find_suspect_area_offers(staged: DataFrame) -> DataFrame:
    """Return offers whose area exceeds the repair threshold, with their quality `band` and `guessed_area`."""
    area = F.col("area")
    repair_cols = {"band": area_quality(area), "guessed_area": repaired_area(area)}
    return staged.where(area > AREA_REPAIR_LIMIT).withColumns(repair_cols)


def find_inconsistent_areas(staged: DataFrame) -> DataFrame:
    """Return offers whose repaired area differs from price / price per metre, with a divisor that fits, if any."""
    implied = F.try_divide("price", "price_per_meter")
    repaired = repaired_area(F.col("area"))

    def is_consistent(area: Column) -> Column:
        return F.abs(area - implied) <= AREA_TOLERANCE * implied

    better_divisor = F.coalesce(
        *(
            F.when(is_consistent(F.col("area") / divisor), divisor)
            for divisor in AREA_DIVISORS
        )
    )
    return staged.where(
        is_priced() & (F.col("price_per_meter") > 0) & ~is_consistent(repaired)
    ).select(
        "row_id",
        repaired.alias("clean_area"),
        implied.alias("implied_area"),
        better_divisor.alias("better_divisor"),
    )


def repair_hit_rates(staged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the number of manually reviewed areas and how often the repair matches them, per quality band.

    The rate is representative of a band only if its reviews were sampled at random, as in `sample_for_review`.
    """
    raw_area = F.col("typed_area")
    reviewed_area = F.col("area")
    has_reviewed_area = F.col("review_id").isNotNull() & reviewed_area.isNotNull()
    repair_matches = F.abs(
        repaired_area(raw_area) - reviewed_area
    ) <= AREA_TOLERANCE * F.abs(reviewed_area)
    return (
        with_reviewed_areas(staged.withColumn("typed_area", F.col("area")), reviews)
        .groupBy(area_quality(raw_area).alias("band"))
        .agg(
            F.count("*").alias("offers"),
            F.count_if(has_reviewed_area).alias("settled"),
            F.count_if(has_reviewed_area & repair_matches).alias("rule_agrees"),
        )
        .withColumn("hit_rate", F.try_divide("rule_agrees", "settled"))
    )
