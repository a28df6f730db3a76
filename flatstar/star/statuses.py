"""Classify cities as national capital, regional capital or small town."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.functions.text import POLISH_COLLATION, town_name_keys
from flatstar.schemas import CITY_STATUSES
from flatstar.sources.warehouse import Warehouse

# Status codes with their labels.
NATIONAL_CAPITAL = (1, "National Capital")
REGIONAL_CAPITAL = (2, "Regional capital")
SMALL_TOWN = (3, "Small town")
CAPITAL_CODES = (NATIONAL_CAPITAL[0], REGIONAL_CAPITAL[0])

# Poland's national and voivodeship capitals, used by default when a load has no status lookup table.
POLISH_CAPITAL = "Warszawa"
POLISH_REGIONAL_CAPITALS = (
    "Białystok",
    "Bydgoszcz",
    "Gdańsk",
    "Gorzów Wielkopolski",
    "Katowice",
    "Kielce",
    "Kraków",
    "Lublin",
    "Łódź",
    "Olsztyn",
    "Opole",
    "Poznań",
    "Rzeszów",
    "Szczecin",
    "Toruń",
    "Wrocław",
    "Zielona Góra",
)


def build_default_statuses(spark: SparkSession) -> DataFrame:
    """Build the default city status lookup table."""
    regional_rows = [(city, *REGIONAL_CAPITAL) for city in POLISH_REGIONAL_CAPITALS]
    return spark.createDataFrame(
        [(POLISH_CAPITAL, *NATIONAL_CAPITAL), *regional_rows], CITY_STATUSES.ddl
    )


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `city_statuses` from `data_dir`, falling back to the defaults if the table does not exist."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.read(CITY_STATUSES)
        if warehouse.exists(CITY_STATUSES)
        else build_default_statuses(spark)
    )


def derive_statuses(locations: DataFrame) -> DataFrame:
    """Derive the status lookup table from an existing location dimension, for use in later loads."""
    capitals = locations.where(F.col("status_code").isin(*CAPITAL_CODES))
    return capitals.select(
        F.col("city").alias("city_name"), "status_code", "status_label"
    )


def with_status(
    cities: DataFrame, statuses: DataFrame, collation: str = POLISH_COLLATION
) -> DataFrame:
    """Add `status_code` and `status_label`, looked up by `city`.

    Lookup rows whose names are equal under the collation are deduplicated first, keeping the highest-ranking
    status (lowest code), so the join cannot fan out.
    """
    join_keys = town_name_keys(F.col("city_name"), collation)
    status_lookup = (
        statuses.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(F.min(F.struct("status_code", "status_label")).alias("status"))
    )
    default_code, default_label = SMALL_TOWN
    return (
        cities.withColumns(town_name_keys(F.col("city"), collation))
        .join(status_lookup, list(join_keys), "left")
        .select(
            *cities.columns,
            F.coalesce("status.status_code", F.lit(default_code)).alias("status_code"),
            F.coalesce("status.status_label", F.lit(default_label)).alias(
                "status_label"
            ),
        )
    )
