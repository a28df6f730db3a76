"""Cleansing jobs for the tables in `data_dir`. Jobs that persist results write to the warehouse directory `target`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatstar.cleansing.reviews import (
    sample_for_review,
    reviews_of_unknown_offers,
    with_reviewed_areas,
)
from flatstar.cleansing.spellings import spelling_variants
from flatstar.cleansing.towns import match_towns
from flatstar.schemas import AREA_REVIEWS, DIM_LOCATION, STAGED_OFFERS, Table
from flatstar.sources.warehouse import Warehouse, read_staged, read_table

REVIEWED_OFFERS = Table(
    "reviewed_offers",
    {**STAGED_OFFERS.columns, "source": "string", "review_id": "bigint"},
)
UNKNOWN_OFFER_REVIEWS = Table("reviews_of_unknown_offers", AREA_REVIEWS.columns)


def conform_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case variants of labels that would create duplicate dimension members, with their canonical spellings."""
    return spelling_variants(read_staged(spark, data_dir))


def apply_area_reviews(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write staged offers with manually reviewed areas overriding inferred ones, and return each area's source."""
    staged = read_staged(spark, data_dir)
    reviews = read_table(spark, data_dir, AREA_REVIEWS)
    warehouse = Warehouse(spark, target)
    warehouse.replace_all(
        {
            REVIEWED_OFFERS: with_reviewed_areas(staged, reviews),
            UNKNOWN_OFFER_REVIEWS: reviews_of_unknown_offers(staged, reviews),
        }
    )
    return warehouse.read(REVIEWED_OFFERS).select(
        "row_id", "area", "source", "review_id"
    )


def area_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Sample repaired areas for manual review, stratified so the repair error rate can be estimated per region."""
    staged = read_staged(spark, data_dir)
    reviews = read_table(spark, data_dir, AREA_REVIEWS)
    return sample_for_review(staged, reviews, per_stratum, seed)


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staged location to a single town in the dimension, handling misspelled and ambiguous names."""
    return match_towns(
        read_staged(spark, data_dir), read_table(spark, data_dir, DIM_LOCATION)
    )
