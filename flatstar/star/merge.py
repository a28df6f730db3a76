"""Incremental loads of new snapshots into an existing star schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.months import month_name, year_month
from flatstar.operators.relational import join_null_safe
from flatstar.schemas import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PROPERTY,
    DIMENSIONS,
    FACT,
    FACT_MAX_KEYS,
    FACT_KEYS,
    MONTHLY_FACT,
    STAR_TABLES,
    Dimension,
)
from flatstar.session import run_concurrently
from flatstar.sources.scratch import materialize, scratch_table
from flatstar.sources.warehouse import Warehouse
from flatstar.star.dimensions import (
    GRAIN,
    Geography,
    get_dimension_counts,
    count_offers_by_member,
)
from flatstar.star.load import store_max_keys
from flatstar.star.model import Star
from flatstar.star.offers import get_dated_offers
from flatstar.star.statuses import derive_statuses
from flatstar.star.upkeep import append_members

# The attributes of each dimension that identify an offer. The area band is omitted because it derives from the area.
MERGE_KEYS = {dimension: dimension.identity for dimension in DIMENSIONS} | {
    DIM_PROPERTY: ("property_type", "floor", "rooms_category")
}


def merge_new_offers(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Insert any missing dimension members, then append the staged offers not yet in the fact table.

    Offers are matched on natural keys rather than surrogate keys, so duplicate members and alternative month
    spellings still match. Only missing facts are written, so a rerun creates no duplicates.
    Returns monthly counts of distinct offers: `offered`, `already_loaded` and `inserted`.
    """
    offers = get_dated_offers(staged)
    months = _prepare_incremental_load(warehouse, offers)
    star = Star(warehouse.read)
    existing_df = (
        warehouse.read(MONTHLY_FACT)
        .where(F.col("year_month").isin(months))
        .withColumn("is_stored", F.lit(True))
    )
    for dimension in DIMENSIONS:
        existing_df = existing_df.join(
            star.table(dimension).select(dimension.key, _canonical_key(dimension)),
            dimension.key,
        )
    combined_df = existing_df.union(
        with_dimension_keys(offers, star)
        .withColumn("is_stored", F.lit(False))
        .select(existing_df.columns)
    )

    # One aggregation both deduplicates and flags existing facts; duplicates are combined before the shuffle.
    deduplicated_df = materialize(
        combined_df.groupBy(
            "year_month", *(f"same_{key}" for key in FACT_KEYS), "area", "price"
        )
        .agg(
            F.min(F.when(~F.col("is_stored"), F.col("property_key"))).alias(
                "property_key"
            ),
            F.max("is_stored").alias("is_stored"),
        )
        .where(F.col("property_key").isNotNull())
        .drop("same_property_key")
        .withColumnsRenamed({f"same_{key}": key for key in FACT_KEYS})
    )
    is_new = ~F.col("is_stored")
    warehouse.append(MONTHLY_FACT, deduplicated_df.where(is_new))
    return (
        star.describe(deduplicated_df, "year", "month")
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("offered"),
            F.count_if("is_stored").alias("already_loaded"),
            F.count_if(is_new).alias("inserted"),
            F.sum(F.when(is_new, F.col("price"))).alias("inserted_price"),
        )
    )


def replace_months(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Overwrite each month partition present in `staged` with its distinct offers. Other months are untouched.

    After a failure, either no month has changed or the next call first completes the pending overwrite.
    Returns `action`, `facts`, `price_sum` and the `removed` row count for each month of the resulting fact table.
    """
    offers = get_dated_offers(staged)
    months = _prepare_incremental_load(warehouse, offers)
    is_incoming_month = F.col("year_month").isin(months)
    existing_df = warehouse.read(MONTHLY_FACT).where(is_incoming_month)
    removed_counts = materialize(
        existing_df.groupBy("year_month").agg(F.count("*").alias("removed"))
    )
    warehouse.replace_partitions(
        MONTHLY_FACT,
        MONTHLY_FACT.conform(
            with_dimension_keys(offers, Star(warehouse.read))
        ).distinct(),
    )

    action = (
        F.when(F.col("removed") > 0, "replaced")
        .when(is_incoming_month, "added")
        .otherwise("kept")
    )
    return (
        warehouse.read(MONTHLY_FACT)
        .groupBy("year_month")
        .agg(F.count("*").alias("facts"), F.sum("price").alias("price_sum"))
        .join(removed_counts, "year_month", "left")
        .select(
            F.floor(F.col("year_month") / 100).cast("int").alias("year"),
            F.pmod("year_month", F.lit(100)).alias("month"),
            action.alias("action"),
            "facts",
            "price_sum",
            F.coalesce("removed", F.lit(0)).alias("removed"),
        )
    )


def extend_dimensions(
    warehouse: Warehouse,
    offers: DataFrame,
    geography: Geography,
    above: Mapping[str, int] | None = None,
) -> None:
    """Append one member per new natural key in `offers`, with surrogate keys greater than those in `above`."""

    def extend_dimension(counts: DataFrame, dimension: Dimension) -> None:
        members = _deduplicate_members(
            get_dimension_counts(counts, dimension), dimension
        )
        max_reserved_key = (above or {}).get(dimension.key) or 0
        append_members(
            warehouse,
            dimension,
            members,
            dimension.identity,
            geography,
            max_reserved_key,
        )

    with scratch_table(count_offers_by_member(offers)) as counts:
        run_concurrently(
            warehouse.spark,
            [partial(extend_dimension, counts, dimension) for dimension in DIMENSIONS],
        )


def with_dimension_keys(offers: DataFrame, star: Star) -> DataFrame:
    """Add `year_month` and each dimension's surrogate key, using the lowest key for duplicate members.

    Also adds a canonical `same_<key>` per dimension, shared by all members with equal `MERGE_KEYS` values.
    """
    for dimension in DIMENSIONS:
        keys = (
            star.table(dimension)
            .groupBy(*dimension.identity)
            .agg(F.min(dimension.key).alias(dimension.key))
        )
        offers = join_null_safe(
            offers, keys.select("*", _canonical_key(dimension)), dimension.identity
        )
    return offers.withColumn("year_month", year_month(F.col("year"), F.col("month")))


def delivered_months(offers: DataFrame) -> list[int]:
    """Return the distinct `year_month` values of dated offers, for partition pruning on the fact table."""
    months = offers.select(year_month(F.col("year"), F.col("month"))).distinct()
    return [row[0] for row in months.collect()]


def _prepare_incremental_load(warehouse: Warehouse, offers: DataFrame) -> list[int]:
    """Validate the table layouts, append missing dimension members, and return the months in `offers`.

    New surrogate keys also exceed every key in the fact table, so that an orphaned fact can't match a new member.
    The fact table is scanned for its maximum keys only once; later loads read only the incoming months.
    """
    for table in STAR_TABLES:
        warehouse.require_declared_layout(table)
    warehouse.create(*STAR_TABLES)
    if not warehouse.exists(FACT_MAX_KEYS):
        store_max_keys(warehouse, warehouse.read(FACT))
    max_keys = warehouse.read(FACT_MAX_KEYS).first().asDict()
    geography = Geography(derive_statuses(warehouse.read(DIM_LOCATION)))
    append_new_members = partial(
        extend_dimensions, warehouse, offers, geography, max_keys
    )
    return run_concurrently(
        warehouse.spark, [partial(delivered_months, offers), append_new_members]
    )[0]


def _deduplicate_members(variants: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep one row per natural key, with full month names and each town's most frequent coordinates and population."""
    if dimension is DIM_LOCATION:
        most_frequent = F.max(
            F.struct("offers", "population", "longitude", "latitude")
        ).alias("town")
        towns = variants.groupBy(*dimension.identity).agg(most_frequent)
        return towns.select(*dimension.identity, "town.*").drop("offers")
    members = variants.select(*dimension.identity)
    if dimension is DIM_DATE:
        return members.distinct().withColumn("month_label", month_name(F.col("month")))
    return members


def _canonical_key(dimension: Dimension) -> Column:
    return (
        F.min(dimension.key)
        .over(Window.partitionBy(*MERGE_KEYS[dimension]))
        .alias(f"same_{dimension.key}")
    )
