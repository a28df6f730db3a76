"""Supply and price analyses by town location and population."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.geo import distance_km
from flatstar.functions.housing import is_priced, price_per_m2
from flatstar.operators.quantiles import exact_median
from flatstar.operators.relational import sum_or_zero
from flatstar.operators.spatial import cluster_by_distance, with_nearest_site_unbounded
from flatstar.schemas import DIM_DATE, DIM_LOCATION
from flatstar.sources.scratch import materialize
from flatstar.star.model import Star, mean_rate
from flatstar.star.statuses import CAPITAL_CODES

# Initial search radius, not a cutoff. Nearly every town has a capital within this distance.
CAPITAL_SEARCH_RADIUS_KM = 250


def supply_per_capita(star: Star) -> DataFrame:
    """Compute offers per thousand residents and share of regional offers for every town and year in the dimensions."""
    town_key = ["region", "city"]
    years = star.table(DIM_DATE).agg(F.collect_set("year")).scalar()
    supply = (
        star.cells_with(*town_key, "year")
        .groupBy(*town_key, "year")
        .agg(F.sum("offers").alias("offers"))
    )
    offers = F.col("offers")
    population = F.col("population")
    return (
        star.table(DIM_LOCATION)
        .groupBy(*town_key)
        .agg(F.max(population).alias("population"))
        .withColumn("year", years)
        .withColumn("year", F.explode("year"))
        .join(supply, [*town_key, "year"], "left")
        .fillna(0, ["offers"])
        .withColumns(
            {
                "per_thousand": F.when(population > 0, 1000 * offers / population),
                "region_share": F.try_divide(
                    offers, F.sum(offers).over(Window.partitionBy("region", "year"))
                ),
            }
        )
    )


def rates_around_capitals(star: Star, ring_km: int, last_ring_km: int) -> DataFrame:
    """Compute the median rate per capital and distance ring, assigning each location to its nearest capital."""
    locations = star.table(DIM_LOCATION)
    capitals = locations.where(F.col("status_code").isin(*CAPITAL_CODES)).select(
        F.col("location_key").alias("capital_key"),
        F.col("city").alias("capital"),
        "longitude",
        "latitude",
    )
    coordinates = locations.select("location_key", "longitude", "latitude")
    km = distance_km(
        *map(F.col, ("longitude", "latitude", "capital_longitude", "capital_latitude"))
    )
    from_km = F.least(F.floor(km / ring_km) * ring_km, F.lit(last_ring_km)).cast("int")
    rings = materialize(
        with_nearest_site_unbounded(
            coordinates, capitals, "capital_key", CAPITAL_SEARCH_RADIUS_KM
        )
        .join(
            capitals.toDF(
                "capital_key", "capital", "capital_longitude", "capital_latitude"
            ),
            "capital_key",
        )
        .select("location_key", "capital", from_km.alias("from_km"))
    )
    ring_key = ["capital", "from_km"]
    priced_facts = star.fact.where(is_priced())
    locations_with_offers = rings.join(
        priced_facts.select("location_key").distinct(), "location_key"
    )
    medians = exact_median(
        priced_facts.join(rings, "location_key"), ring_key, price_per_m2(), "median_m2"
    )
    return (
        locations_with_offers.groupBy(*ring_key)
        .agg(F.count("*").alias("locations"))
        .join(medians, ring_key)
    )


def agglomerations(star: Star, within_km: float) -> DataFrame:
    """Assign each location to an agglomeration (a connected component of nearby locations) and add its totals."""
    rate = F.when(is_priced(), price_per_m2())
    supply = star.fact.groupBy("location_key").agg(
        F.count("*").alias("offers"),
        F.sum(rate).alias("rate_sum"),
        F.count(rate).alias("rated"),
    )
    clusters = cluster_by_distance(star.table(DIM_LOCATION), "location_key", within_km)
    members = materialize(clusters.toDF("location_key", "agglomeration"))
    totals = (
        members.join(supply, "location_key", "left")
        .groupBy("agglomeration")
        .agg(
            F.count("*").alias("locations"),
            sum_or_zero("offers").alias("offers"),
            mean_rate(),
        )
    )
    return members.join(totals, "agglomeration").select("location_key", *totals.columns)
