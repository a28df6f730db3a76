"""Models trained on the tables in `data_dir`. Scores and saved models are written to the warehouse at `target`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.models import anomalies, regressions, repairs, segments
from flatstar.models.evaluation import report_scores
from flatstar.models.prices import PriceModel
from flatstar.schemas import AREA_REVIEWS
from flatstar.sources.warehouse import Warehouse, read_staged, read_table
from flatstar.star.model import Star


def hedonic_price_regression(
    spark: SparkSession, data_dir: str, min_offers: int = 30, first_year: int = 2020
) -> DataFrame:
    """Estimate the effects of area, town size, new-build status and time on prices in each region."""
    return regressions.hedonic_fits(Star.open(spark, data_dir), min_offers, first_year)


def town_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for changes in the mix of towns."""
    return regressions.fixed_effects_index(Star.open(spark, data_dir))


def town_market_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 6, min_offers: int = 5
) -> DataFrame:
    """Cluster towns by supply, price level and flat size, numbering the segments by ascending price."""
    return segments.segment_towns(
        segments.town_profiles(Star.open(spark, data_dir), min_offers), num_segments
    )


def asking_price_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    train_year: int = 2022,
) -> DataFrame:
    """Train and save an asking price model on `train_year`, then predict the following year's prices."""
    warehouse = Warehouse(spark, target)
    staged_df = read_staged(spark, data_dir)
    model = PriceModel.train(staged_df, train_year, warehouse)
    predictions_df = model.predict(staged_df.where(F.col("year") == train_year + 1))
    report_scores(warehouse, "asking_price", model.score(predictions_df))
    return predictions_df.select("row_id", "predicted_price")


def building_type_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    train_year: int = 2022,
) -> DataFrame:
    """Impute missing building types from other offer fields, and evaluate on the year after `train_year`."""
    predictions_df, scores_df = repairs.predict_building_types(
        read_staged(spark, data_dir), train_year
    )
    report_scores(Warehouse(spark, target), "building_type", scores_df)
    return predictions_df


def area_scale_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    train_year: int = 2022,
) -> DataFrame:
    """Rescale large raw areas with a model trained on manual reviews, as the fixed rule is often wrong."""
    reviews_df = read_table(spark, data_dir, AREA_REVIEWS)
    predictions_df, scores_df = repairs.predict_area_divisors(
        read_staged(spark, data_dir), reviews_df, train_year
    )
    report_scores(Warehouse(spark, target), "area_scale", scores_df)
    return predictions_df


def suspicious_offer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all offers for manual review by how anomalous their price, area, rooms, floor and location are."""
    return anomalies.rank_by_anomaly_score(read_staged(spark, data_dir))
