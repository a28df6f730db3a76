"""Track listings across monthly snapshots.

The source has no listing id, so listings are identified by the composite key `LISTING_KEY`. Rows are first
aggregated to one per listing and month, which bounds each window partition by the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flatstar.cube.totals import drill_down
from flatstar.functions.months import (
    index_month,
    index_year,
    index_year_month,
    month_index,
    month_number,
)
from flatstar.operators.relational import SORT_KEY, with_sort_key
from flatstar.schemas import Table

LISTING_KEY = (
    "city_name",
    "voivodeship",
    "offer_type",
    "market",
    "offer_type_of_building",
    "floor",
    "rooms",
    "area",
)

# A HyperLogLog sketch of 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
LISTING_SKETCHES = Table(
    "listing_sketches",
    {
        "voivodeship": "string",
        "year": "int",
        "month": "int",
        "offers": "bigint",
        "listings": "binary",
    },
)


def sightings(staged: DataFrame) -> DataFrame:
    """Add the `month_index` as a `period` column and drop rows whose month cannot be parsed."""
    period = month_index(F.col("year"), month_number("month"))
    return staged.withColumn("period", period).where(F.col("period").isNotNull())


def compute_listing_spells(staged: DataFrame) -> DataFrame:
    """Return one row per run of consecutive months in which a listing was active, with its prices and price cuts."""
    spell_start = F.max(F.when(F.col("price_before").isNull(), F.col("period"))).over(
        _listing_window()
    )
    return (
        _monthly_prices(staged)
        .withColumn("start", spell_start)
        .groupBy(SORT_KEY, *LISTING_KEY, "start")
        .agg(
            F.min("row_id").alias("first_row_id"),
            index_year_month(F.col("start")).alias("first_month"),
            F.count("*").cast("int").alias("months"),
            F.min_by("price", "period").alias("first_price"),
            F.max_by("price", "period").alias("last_price"),
            F.count_if(F.col("price") < F.col("price_before"))
            .cast("int")
            .alias("price_cuts"),
        )
        .drop(SORT_KEY, *LISTING_KEY, "start")
    )


def monthly_flow(staged: DataFrame) -> DataFrame:
    """Count new listings, ending listings, price cuts and price increases per region and month."""
    period = F.col("period")
    price = F.col("price")
    price_before = F.col("price_before")
    return (
        _monthly_prices(staged)
        .groupBy(
            "voivodeship",
            index_year(period).alias("year"),
            index_month(period).alias("month"),
        )
        .agg(
            F.count("*").alias("listings"),
            F.count_if(price_before.isNull()).alias("appeared"),
            F.count_if(F.col("price_after").isNull()).alias("leaving"),
            F.count_if(price < price_before).alias("cheaper"),
            F.count_if(price > price_before).alias("dearer"),
        )
    )


def monthly_sketches(staged: DataFrame) -> DataFrame:
    """Compute the offer count and a mergeable HLL sketch of distinct listings per region and month."""
    # xxhash64 skips nulls, so include a null indicator for each key column.
    fingerprint = F.xxhash64(*LISTING_KEY, *map(F.isnull, LISTING_KEY))
    period = F.col("period")
    return (
        sightings(staged)
        .groupBy(
            "voivodeship",
            index_year(period).alias("year"),
            index_month(period).alias("month"),
        )
        .agg(
            F.count("*").alias("offers"),
            F.hll_sketch_agg(fingerprint, SKETCH_BITS).alias("listings"),
        )
    )


def estimated_listings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listing counts overall and per region, year and month by merging `monthly_sketches`."""
    listings = F.hll_sketch_estimate(F.hll_union_agg("listings")).alias("listings")
    return drill_down(
        sketches,
        {"level": ("voivodeship", "year", "month")},
        F.sum("offers").alias("offers"),
        listings,
    )


def _monthly_prices(staged: DataFrame) -> DataFrame:
    """Return the minimum `price` and `row_id` per listing and month, with the previous and next month's price."""

    def price_at_offset(month_offset: int) -> Column:
        is_adjacent = (
            F.lead("period", month_offset).over(_listing_window())
            == F.col("period") + month_offset
        )
        return F.when(
            is_adjacent, F.lead("price", month_offset).over(_listing_window())
        )

    return (
        sightings(staged)
        .groupBy(*LISTING_KEY, "period")
        .agg(F.min("price").alias("price"), F.min("row_id").alias("row_id"))
        .transform(with_sort_key, LISTING_KEY)
        .withColumns(
            {"price_before": price_at_offset(-1), "price_after": price_at_offset(1)}
        )
    )


def _listing_window() -> WindowSpec:
    return Window.partitionBy(SORT_KEY, *LISTING_KEY).orderBy("period")
