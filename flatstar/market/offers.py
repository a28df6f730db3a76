"""Near-duplicate and price outlier detection for staged offers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.housing import is_priced, price_per_m2
from flatstar.operators.quantiles import exact_median
from flatstar.operators.relational import SORT_KEY, with_sort_key
from flatstar.operators.salting import join_salted
from flatstar.sources.scratch import materialize
from flatstar.star.offers import transform_staged_offers

# Columns that must match for two offers to be considered the same flat.
DUPLICATE_KEY = ("city", "region", "year", "month_label", "floor", "rooms", "area")
LOCAL_MARKET_KEY = ["city", "region", "market_label"]


def near_duplicates(staged: DataFrame, percent: float) -> DataFrame:
    """Group offers that share a `DUPLICATE_KEY` and are transitively linked by prices at most `percent` apart.

    Prices are bucketed into bands narrower than `percent`, so all offers in a band belong to the same group and
    group boundaries fall only between bands. Only bands are sorted and compared, never offers or offer pairs.
    """
    if percent <= 0:
        raise ValueError("percent must be above zero")
    band = F.floor(F.log("price") / (0.9 * math.log1p(percent / 100)))
    offers = (
        transform_staged_offers(staged)
        .where(is_priced())
        .select("row_id", "price", *DUPLICATE_KEY, band.alias("band"))
    )
    band_window = Window.partitionBy(SORT_KEY, *DUPLICATE_KEY).orderBy("band")
    is_linked = 100 * F.col("low") <= (100 + percent) * F.lag("high").over(band_window)
    group_window = Window.partitionBy(SORT_KEY, *DUPLICATE_KEY, "lowest_price")
    bands = (
        offers.groupBy(*DUPLICATE_KEY, "band")
        .agg(
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.min("row_id").alias("group_id"),
            F.count("*").alias("group_size"),
        )
        .transform(with_sort_key, DUPLICATE_KEY)
        .withColumn("starts_group", ~is_linked.eqNullSafe(True))
        .withColumn(
            "lowest_price",
            F.max(F.when(F.col("starts_group"), F.col("low"))).over(band_window),
        )
        .withColumns(
            {
                "group_id": F.min("group_id").over(group_window),
                "group_size": F.sum("group_size").over(group_window),
            }
        )
        .where(F.col("group_size") > 1)
    )
    duplicates = join_salted(offers, bands, [*DUPLICATE_KEY, "band"], "row_id")
    return duplicates.select("row_id", "group_id", "group_size", "lowest_price")


def rate_outliers(staged: DataFrame, max_score: float, min_offers: int) -> DataFrame:
    """Return offers whose rate is more than `max_score` median absolute deviations from the local market median."""
    offers = (
        transform_staged_offers(staged)
        .where(is_priced())
        .select("row_id", *LOCAL_MARKET_KEY, price_per_m2().alias("price_m2"))
    )
    medians = exact_median(offers, LOCAL_MARKET_KEY, "price_m2", "median_m2").where(
        F.col("offers") >= min_offers
    )
    deviation = F.col("price_m2") - F.col("median_m2")
    offers_with_median = offers.join(materialize(medians), LOCAL_MARKET_KEY)
    mad_by_market = exact_median(
        offers_with_median, [*LOCAL_MARKET_KEY, "median_m2"], F.abs(deviation), "spread"
    )
    return (
        offers.join(materialize(mad_by_market), LOCAL_MARKET_KEY)
        .select(
            "row_id",
            "price_m2",
            "median_m2",
            F.try_divide(deviation, "spread").alias("score"),
        )
        .where(F.abs("score") > max_score)
    )
