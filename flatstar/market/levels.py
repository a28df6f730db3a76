"""Price levels: distributions and regional comparisons of the price per square metre.

All functions use only fact rows with a positive price and area. `rate` is the price per square metre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstar.cube.totals import drill_down
from flatstar.operators.clipping import clipped_summary
from flatstar.operators.quantiles import exact_median, exact_quantiles
from flatstar.operators.relational import top_per_group
from flatstar.star.model import Star

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# KLL sketch size that keeps the rank error below about 0.1%.
SKETCH_SIZE = 4096

# Like-for-like comparisons, as name -> (attribute, value whose premium is measured, baseline value).
COMPARISONS = {
    "market": ("market_label", "primary", "aftermarket"),
    "seller": ("offer_type", "agency", "private"),
}


def city_percentiles(star: Star) -> DataFrame:
    """Compute the exact `PERCENTILES` of the rate per city and year."""
    group_cols = ["region", "city", "year"]
    return exact_quantiles(
        star.rates_with(*group_cols), group_cols, "rate", PERCENTILES
    )


def estimated_quantiles(star: Star) -> DataFrame:
    """Estimate p10, p50 and p90 of the rate overall, per region, and per region and year.

    Each fact row is added to one sketch; higher rollup levels merge sketches instead of rescanning the facts.
    """
    levels = ["region", "year"]
    yearly = (
        star.rates_with(*levels)
        .groupBy(*levels)
        .agg(F.kll_sketch_agg_double("rate", SKETCH_SIZE).alias("rates"))
    )
    merged = drill_down(
        yearly,
        {"level": levels},
        F.kll_merge_agg_double("rates", SKETCH_SIZE).alias("rates"),
    )
    names = ("p10", "p50", "p90")
    estimates = [
        F.kll_sketch_get_quantile_double("rates", F.lit(PERCENTILES[name])).alias(name)
        for name in names
    ]
    return merged.select(
        "level", *levels, F.kll_sketch_get_n_double("rates").alias("offers"), *estimates
    )


def rate_histogram(star: Star, width: int, last_bin: int) -> DataFrame:
    """Count offers per market in every bin from 0 to the open-ended `last_bin`, with their cumulative share."""
    bin_from = (
        (F.floor(F.least("rate", F.lit(last_bin)) / width) * width)
        .cast("int")
        .alias("bin_from")
    )
    bin_counts = (
        star.rates_with("market_label").groupBy("market_label", bin_from).count()
    )
    market_window = Window.partitionBy("market_label")
    cumulative_share = F.sum("offers").over(market_window.orderBy("bin_from")) / F.sum(
        "offers"
    ).over(market_window)
    return (
        bin_counts.groupBy("market_label")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_from", "count"))).alias(
                "counts"
            )
        )
        .withColumn(
            "bin_from", F.explode(F.sequence(F.lit(0), F.lit(last_bin), F.lit(width)))
        )
        .withColumn(
            "offers", F.coalesce(F.try_element_at("counts", "bin_from"), F.lit(0))
        )
        .select(
            "market_label",
            "bin_from",
            "offers",
            cumulative_share.alias("cumulative_share"),
        )
    )


def most_expensive_cities(star: Star, top_n: int, min_offers: int) -> DataFrame:
    """Return the `top_n` cities per region and year by lower median rate, among those with at least `min_offers`."""
    group_cols = ["region", "year", "city"]
    cities = exact_median(
        star.rates_with(*group_cols), group_cols, "rate", "median_m2", interpolate=False
    )
    order_by = [F.desc("median_m2"), F.desc("offers"), "city"]
    top_cities = top_per_group(
        cities.where(F.col("offers") >= min_offers), ["region", "year"], order_by, top_n
    )
    return top_cities.select("region", "year", "place", "city", "median_m2", "offers")


def clipped_rates(star: Star, num_stddevs: float) -> DataFrame:
    """Compute the mean and range of the rate per region after sigma clipping."""
    summary = clipped_summary(
        star.rates_with("region"), ["region"], "rate", num_stddevs
    )
    return summary.toDF(
        "region", "offers", "kept", "rounds", "avg_price_m2", "min_m2", "max_m2"
    )


def premiums(star: Star) -> DataFrame:
    """Compute the price ratio of the first side to the second for each of `COMPARISONS`, per region and year.

    Median rates are compared within each stratum of city, year and area band. The ratios are combined with a
    geometric mean, each weighted by the smaller of its two offer counts.
    """
    stratum_cols = ["comparison", "region", "year", "city", "area_code"]
    side_tags = [
        F.struct(
            F.lit(name).alias("comparison"),
            F.when(
                F.col(attribute).isin(first, second), F.col(attribute) == first
            ).alias("is_first"),
        )
        for name, (attribute, first, second) in COMPARISONS.items()
    ]
    rates = star.rates_with(
        *stratum_cols[1:], *(attribute for attribute, _, _ in COMPARISONS.values())
    )
    tagged_rates = rates.select("*", F.inline(F.array(*side_tags))).where(
        F.col("is_first").isNotNull()
    )
    log_ratio = F.sum(F.when(F.col("is_first"), 1).otherwise(-1) * F.log("median_m2"))
    return (
        exact_median(tagged_rates, [*stratum_cols, "is_first"], "rate", "median_m2")
        .groupBy(*stratum_cols)
        .agg(
            F.count("*").alias("sides"),
            F.min("offers").alias("weight"),
            log_ratio.alias("log_ratio"),
        )
        .where(F.col("sides") == 2)
        .groupBy("comparison", "region", "year")
        .agg(
            F.count("*").alias("cells"),
            F.sum("weight").alias("weight"),
            F.exp(F.sum(F.col("weight") * F.col("log_ratio")) / F.sum("weight")).alias(
                "premium"
            ),
        )
    )
