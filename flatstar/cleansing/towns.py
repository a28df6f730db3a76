"""Matching staged locations to towns in the location dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.functions.text import fold_case_and_accents
from flatstar.operators.spatial import with_nearest_site

# Maximum distance between a town and the staged coordinates, with and without a normalized name match.
SAME_NAME_RADIUS_KM = 25
ANY_NAME_RADIUS_KM = 2

PLACE_COLUMNS = ["city_name", "voivodeship", "longitude", "latitude"]


def match_towns(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each distinct staged location with its `offers` count, matched `location_key` and match `method`.

    Prefer the nearest town within `SAME_NAME_RADIUS_KM` that has the same name, ignoring case and accents (`name`).
    Fall back to the nearest town within `ANY_NAME_RADIUS_KM` (`position`), or leave the location unmatched (`none`).
    """
    places = (
        staged.groupBy(*PLACE_COLUMNS)
        .agg(F.count("*").alias("offers"))
        .withColumn("name", fold_case_and_accents(F.col("city_name")))
    )
    towns = locations.withColumns(
        {
            "name": fold_case_and_accents(F.col("city")),
            "by_name": F.col("location_key"),
            "by_position": F.col("location_key"),
        }
    )
    places = with_nearest_site(
        places, towns, "by_name", SAME_NAME_RADIUS_KM, on=["name"]
    )
    places = with_nearest_site(places, towns, "by_position", ANY_NAME_RADIUS_KM)
    match_method = F.when(F.col("by_name").isNotNull(), "name").when(
        F.col("by_position").isNotNull(), "position"
    )
    return places.select(
        *PLACE_COLUMNS,
        "offers",
        F.coalesce("by_name", "by_position").alias("location_key"),
        match_method.otherwise("none").alias("method"),
    )
