"""Incremental dimension maintenance. Surrogate keys never change once assigned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.logic import any_of
from flatstar.functions.months import year_month
from flatstar.operators.relational import join_null_safe
from flatstar.schemas import DIM_LOCATION, DIM_PROPERTY, CITY_KEY_COLUMNS, Dimension
from flatstar.sources.scratch import materialize
from flatstar.sources.warehouse import Warehouse
from flatstar.star.dimensions import Geography, build_dimension_rows
from flatstar.star.offers import transform_staged_offers, get_dated_offers
from flatstar.star.statuses import derive_statuses

CITY_ATTRIBUTES = ("longitude", "latitude", "population")


def append_members(
    warehouse: Warehouse,
    dimension: Dimension,
    members: DataFrame,
    join_keys: Sequence[str],
    geography: Geography = Geography(),
    min_key_offset: int = 0,
) -> int:
    """Append the distinct `members` that match no existing row on `join_keys`, and return the number appended.

    New surrogate keys are greater than all existing keys and `min_key_offset`. The call is idempotent:
    a retry, even after a partial write, appends only the members that are still missing.
    """
    existing = warehouse.read(dimension)
    new_members = join_null_safe(
        members, existing.select(*join_keys), join_keys, "left_anti"
    )
    key_offset = _get_max_key(existing, dimension, min_key_offset)
    return warehouse.append(
        dimension, build_dimension_rows(new_members, dimension, geography, key_offset)
    )


def append_properties(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Append new members from `staged` to the property dimension.

    Returns the updated dimension, with each row's `stored_key` (null if new) and staged offer count in `offers`.
    """
    natural_key = DIM_PROPERTY.identity
    offer_counts = materialize(
        transform_staged_offers(staged)
        .groupBy(*natural_key)
        .agg(F.count("*").alias("offers"))
    )
    max_existing_key = (
        warehouse.read(DIM_PROPERTY).agg(F.max("property_key")).first()[0]
    )
    append_members(
        warehouse, DIM_PROPERTY, offer_counts.select(*natural_key), natural_key
    )
    key = F.col("property_key")
    return (
        join_null_safe(warehouse.read(DIM_PROPERTY), offer_counts, natural_key, "left")
        .select(F.when(key <= F.lit(max_existing_key), key).alias("stored_key"), "*")
        .fillna(0, ["offers"])
    )


def upsert_locations(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Update each city's coordinates and population from its latest staged row, and insert new cities.

    Returns the updated dimension, with each row's `stored_key` (null if new) and `action`.
    """
    warehouse.create(DIM_LOCATION)
    existing = warehouse.read(DIM_LOCATION)
    latest_attributes = F.max_by(
        F.struct(*CITY_ATTRIBUTES), F.struct("loaded_at", "row_id")
    ).alias("latest")
    latest = materialize(
        transform_staged_offers(staged)
        .groupBy(*CITY_KEY_COLUMNS)
        .agg(latest_attributes)
    )

    has_changed = any_of(
        F.col(f"latest.{name}") != F.col(name) for name in CITY_ATTRIBUTES
    )
    updated = existing.join(latest, CITY_KEY_COLUMNS, "left").withColumns(
        {
            "stored_key": F.col("location_key"),
            "action": F.when(has_changed, "updated").otherwise("unchanged"),
            **{name: F.coalesce(f"latest.{name}", name) for name in CITY_ATTRIBUTES},
        }
    )
    new_cities = latest.join(existing, CITY_KEY_COLUMNS, "left_anti").select(
        *CITY_KEY_COLUMNS, "latest.*"
    )
    inserted = build_dimension_rows(
        new_cities,
        DIM_LOCATION,
        Geography(derive_statuses(existing)),
        _get_max_key(existing, DIM_LOCATION),
    ).withColumn("action", F.lit("inserted"))

    merged = materialize(
        updated.drop("latest").unionByName(inserted, allowMissingColumns=True)
    )
    warehouse.rewrite(DIM_LOCATION, merged)
    return merged


def build_population_history(staged: DataFrame) -> DataFrame:
    """Build SCD Type 2 population history per city, with inclusive `valid_from` and exclusive `valid_to`.

    A month's population is the most frequent value among its offers. Window functions run over one row per
    city and month, never over individual offers.
    """
    period = year_month(F.col("year"), F.col("month")).alias("period")
    monthly = (
        get_dated_offers(staged)
        .groupBy(*CITY_KEY_COLUMNS, period, "population")
        .count()
        .repartition(*CITY_KEY_COLUMNS)
        .groupBy(*CITY_KEY_COLUMNS, "period")
        .agg(
            F.max(F.struct("count", "population"))["population"].alias("population"),
            F.sum("count").alias("offers"),
        )
    )
    city_window = Window.partitionBy(*CITY_KEY_COLUMNS).orderBy("period")
    return (
        monthly.withColumn(
            "is_revised",
            ~F.col("population").eqNullSafe(F.lag("population").over(city_window)),
        )
        .withColumn("version", F.count_if("is_revised").over(city_window).cast("int"))
        .groupBy(*CITY_KEY_COLUMNS, "version", "population")
        .agg(F.min("period").alias("valid_from"), F.sum("offers").alias("offers"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy(*CITY_KEY_COLUMNS).orderBy("version")
            ),
        )
        .select(
            *CITY_KEY_COLUMNS,
            "version",
            "population",
            "valid_from",
            "valid_to",
            "offers",
        )
    )


def _get_max_key(
    members: DataFrame, dimension: Dimension, lower_bound: int = 0
) -> Column:
    return members.agg(F.greatest(F.max(dimension.key), F.lit(lower_bound))).scalar()
