"""Market analysis queries over the tables in `data_dir`. Queries that write use the warehouse directory `target`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatstar.market import levels, listings, offers, places, trends, valuation
from flatstar.sources.warehouse import Warehouse, read_staged
from flatstar.star.model import Star


def price_m2_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the price per square metre by city and year, which are robust to outliers."""
    return levels.city_percentiles(Star.open(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price-per-square-metre quantiles for dashboards in a single scan."""
    return levels.estimated_quantiles(Star.open(spark, data_dir))


def price_m2_histogram(
    spark: SparkSession, data_dir: str, width: int = 500, last_bin: int = 30000
) -> DataFrame:
    """Build a price-per-square-metre histogram for each market, including empty bins for charting."""
    return levels.rate_histogram(Star.open(spark, data_dir), width, last_bin)


def top_cities_per_region(
    spark: SparkSession, data_dir: str, count: int = 5, min_offers: int = 5
) -> DataFrame:
    """Return the most expensive cities per region and year, among those with at least `min_offers` offers."""
    return levels.most_expensive_cities(Star.open(spark, data_dir), count, min_offers)


def clipped_region_prices(
    spark: SparkSession, data_dir: str, deviations: float = 3
) -> DataFrame:
    """Compute regional mean prices per square metre, sigma-clipped to exclude placeholders and data entry errors."""
    return levels.clipped_rates(Star.open(spark, data_dir), deviations)


def like_for_like_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium of new builds over resales, and of agency over private offers, for comparable flats."""
    return levels.premiums(Star.open(spark, data_dir))


def price_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month, year-over-year and moving-average trends in regional median price per square metre."""
    return trends.regional_trends(Star.open(spark, data_dir))


def mix_adjusted_price_index(
    spark: SparkSession, data_dir: str, base_year: int = 2020
) -> DataFrame:
    """Compute a monthly price index that controls for changes in the mix of regions, markets and flat sizes."""
    return trends.fixed_mix_index(Star.open(spark, data_dir), base_year)


def regional_price_forecast(
    spark: SparkSession, data_dir: str, months_ahead: int = 3, min_months: int = 6
) -> DataFrame:
    """Forecast each region's monthly median price per square metre by extrapolating its trend."""
    return trends.trend_forecast(Star.open(spark, data_dir), months_ahead, min_months)


def offers_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each town's yearly supply relative to its population, reporting zero for towns without offers."""
    return places.supply_per_capita(Star.open(spark, data_dir))


def price_by_distance_to_capital(
    spark: SparkSession, data_dir: str, ring_km: int = 10, last_ring_km: int = 100
) -> DataFrame:
    """Compute the median price per square metre by distance from the nearest capital."""
    return places.rates_around_capitals(
        Star.open(spark, data_dir), ring_km, last_ring_km
    )


def town_agglomerations(
    spark: SparkSession, data_dir: str, within_km: float = 10
) -> DataFrame:
    """Cluster neighbouring towns into housing-market areas, with each area's supply and price level."""
    return places.agglomerations(Star.open(spark, data_dir), within_km)


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's time on the market and number of price cuts."""
    return listings.compute_listing_spells(read_staged(spark, data_dir))


def monthly_listing_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly listing turnover per region: new listings, delistings and price changes."""
    return listings.monthly_flow(read_staged(spark, data_dir))


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches to the warehouse and use them to estimate distinct listings per region and period."""
    sketches = listings.monthly_sketches(read_staged(spark, data_dir))
    return listings.estimated_listings(
        Warehouse(spark, target).store(listings.LISTING_SKETCHES, sketches)
    )


def near_duplicate_offers(
    spark: SparkSession, data_dir: str, percent: float = 3
) -> DataFrame:
    """Group offers that are probably the same flat posted by several sellers at slightly different prices."""
    return offers.near_duplicates(read_staged(spark, data_dir), percent)


def price_outliers(
    spark: SparkSession, data_dir: str, max_score: float = 6, min_offers: int = 10
) -> DataFrame:
    """Find offers whose price per square metre is an outlier for their town and market."""
    return offers.rate_outliers(read_staged(spark, data_dir), max_score, min_offers)


def comparable_offer_valuation(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Estimate each offer's price from the previous month's most similar offers in the same town."""
    return valuation.estimate_valuations(read_staged(spark, data_dir), count)
