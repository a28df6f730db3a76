"""Model-based repairs of staged offers: imputing building types and correcting misplaced decimal points.

Each model is trained on one year, and its predictions are returned with its scores on the following year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.cleansing.reviews import CORRECT, KEEP, latest_reviews
from flatstar.errors import DataQualityError
from flatstar.functions.housing import AREA_DIVISORS, AREA_REPAIR_LIMIT, price_per_m2
from flatstar.functions.logic import is_among
from flatstar.models.evaluation import accuracy
from flatstar.models.trees import level, log_level, train_tree
from flatstar.star.facts import NULL_SENTINELS
from flatstar.star.offers import transform_staged_offers

# Raw areas up to this threshold are considered plausible and need no repair.
MAX_TYPICAL_AREA = 300
# Relative tolerance for treating a manual correction as a decimal point shift.
DIVISOR_TOLERANCE = 0.01


def predict_building_types(
    staged_df: DataFrame, train_year: int
) -> tuple[DataFrame, DataFrame]:
    """Predict the building type for offers missing one and for all offers in the year after `train_year`."""
    building_type = F.col("property_type")
    year = F.col("year")
    missing_values = [None, NULL_SENTINELS["property_type"]]
    offers_df = transform_staged_offers(staged_df).withColumn(
        "is_missing", is_among("property_type", missing_values)
    )
    features = {
        "is_new": level(F.lower("market_label") == "primary"),
        "is_by_developer": level(F.lower("offer_type") == "developer"),
        "floor_level": log_level(F.col("floor") + 1, 8),
        "area_level": log_level(F.col("area"), 10),
        "town_level": log_level(F.col("population"), 3),
        "rate_level": log_level(price_per_m2() / 1000, 20),
    }
    train_df = offers_df.where((year == train_year) & ~F.col("is_missing"))
    tree = train_tree(
        train_df, features, "property_type", depth=7, min_leaf_share=0.005
    )
    if tree is None:
        raise DataQualityError(
            f"no offer of {train_year} has a building type to learn from"
        )

    predictions_df = tree.predict(
        offers_df.where(F.col("is_missing") | (year == train_year + 1)),
        "predicted_type",
    )
    majority_class = (
        train_df.groupBy(building_type)
        .count()
        .agg(F.max_by(building_type, F.struct("count", building_type)))
        .scalar()
    )
    holdout_df = predictions_df.where(~F.col("is_missing")).withColumn(
        "commonest", majority_class
    )
    scores_df = accuracy(
        holdout_df, building_type, F.col("predicted_type"), F.col("commonest")
    )
    return predictions_df.select("row_id", "is_missing", "predicted_type"), scores_df


def predict_area_divisors(
    staged_df: DataFrame, reviews_df: DataFrame, train_year: int
) -> tuple[DataFrame, DataFrame]:
    """Predict each unusually large area's divisor from manual reviews, or use the repair rule if there are none."""
    area, year = F.col("area"), F.col("year")
    large_areas_df = staged_df.where(area > MAX_TYPICAL_AREA)
    reviewed_df = large_areas_df.join(latest_reviews(reviews_df), "row_id").withColumn(
        "label", _reviewed_divisor()
    )
    labelled_df = reviewed_df.where(F.col("label").isNotNull())
    features = {
        "area_level": log_level(area, 5),
        "room_size_level": log_level(F.try_divide(area, "rooms"), 5),
        "rate_level": log_level(price_per_m2(), 5),
        "stated_rate_level": log_level(
            F.try_divide("price_per_meter", price_per_m2()), 1
        ),
    }
    tree = train_tree(
        labelled_df.where(year == train_year),
        features,
        "label",
        depth=4,
        min_leaf_share=0.02,
    )
    baseline_divisor = F.when(area > AREA_REPAIR_LIMIT, 100).otherwise(1)

    def with_divisor(offers_df: DataFrame) -> DataFrame:
        predictions_df = (
            tree.predict(offers_df, "divisor")
            if tree
            else offers_df.withColumn("divisor", baseline_divisor)
        )
        return predictions_df.withColumn("divisor", F.col("divisor").cast("int"))

    divisor = F.col("divisor")
    scores_df = accuracy(
        with_divisor(labelled_df.where(year == train_year + 1)),
        F.col("label"),
        divisor,
        baseline_divisor,
    )
    return (
        with_divisor(large_areas_df).select(
            "row_id", "divisor", (area / divisor).alias("predicted_area")
        ),
        scores_df,
    )


def _reviewed_divisor() -> Column:
    ratio = F.when(F.col("verdict") == CORRECT, F.try_divide("area", "checked_area"))
    divisor = F.when(F.col("verdict") == KEEP, 1)
    for candidate in AREA_DIVISORS[1:]:
        divisor = divisor.when(
            F.abs(ratio - candidate) <= DIVISOR_TOLERANCE * candidate, candidate
        )
    return divisor
