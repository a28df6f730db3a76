"""Checks for dropped rows and join fan-out when staged offers are loaded with the loose lookup rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.housing import MANY_ROOMS
from flatstar.functions.logic import any_of
from flatstar.functions.text import town_name_keys
from flatstar.operators.relational import sum_or_zero
from flatstar.schemas import DIM_LOCATION, DIM_PROPERTY, DIMENSIONS, Dimension
from flatstar.sources.scratch import materialize
from flatstar.star.dimensions import GRAIN, get_distinct_members
from flatstar.star.facts import (
    LOOSE_RULES,
    NULL_SENTINELS,
    LookupRules,
    join_lookup,
    build_lookup_table,
)
from flatstar.star.model import Star
from flatstar.star.offers import transform_staged_offers


def unmatched_offers(
    staged: DataFrame, star: Star, rules: LookupRules = LOOSE_RULES
) -> DataFrame:
    """Return the `row_id` of each offer that fails a dimension lookup, with a flag per dimension."""
    offers = transform_staged_offers(staged)
    flags = {}
    for dimension in DIMENSIONS:
        name = dimension.name.removeprefix("dim_")
        match_counts = _match_counts(
            star.table(dimension), dimension, rules, f"{name}_matches"
        )
        offers = join_lookup(offers, match_counts, dimension, rules, "left")
        flags[f"no_{name}"] = F.col(f"{name}_matches").isNull()
    return (
        offers.where(any_of(flags.values())).withColumns(flags).select("row_id", *flags)
    )


def city_fanout(staged: DataFrame) -> DataFrame:
    """Return city names matching multiple locations, with distinct attribute counts and the rows added by fan-out."""
    return (
        transform_staged_offers(staged)
        .groupBy(*GRAIN[DIM_LOCATION])
        .count()
        .groupBy(F.col("city").alias("city_name"))
        .agg(
            F.count("*").alias("locations"),
            F.count_distinct("region").alias("regions"),
            F.count_distinct("longitude", "latitude").alias("positions"),
            F.count_distinct("population").alias("populations"),
            F.sum("count").alias("offers"),
        )
        .where(F.col("locations") > 1)
        .withColumn("extra_rows", F.col("offers") * (F.col("locations") - 1))
    )


def check_status_list(statuses: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the colliding entries, staged offers and distinct spellings that match each listed capital's name."""
    join_keys = town_name_keys(F.col("city_name"))
    match_counts = (
        staged.groupBy("city_name")
        .count()
        .withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("offers"), F.count("*").alias("spellings"))
    )
    return (
        statuses.withColumns(join_keys)
        .withColumn(
            "colliding_entries", F.count("*").over(Window.partitionBy(*join_keys)) - 1
        )
        .join(match_counts, list(join_keys), "left")
        .select("city_name", "colliding_entries", "offers", "spellings")
        .fillna(0)
    )


def reconcile_load(staged: DataFrame) -> DataFrame:
    """Reconcile the `staged` and `facts` row counts of an initial load, per year and month label.

    Facts are counted without being built. Each distinct offer yields one fact per combination of matching
    location and matching property, so its fact count is the product of the two match counts.
    """
    offers = transform_staged_offers(staged)
    period_cols = ["year", "month_label", "month"]
    dedup_cols = [
        "offer_type",
        "market_label",
        "city",
        *NULL_SENTINELS,
        "rooms",
        "area",
        "price",
    ]
    distinct_offers = (
        offers.fillna(NULL_SENTINELS)
        .groupBy(*period_cols, *dedup_cols)
        .agg(F.count("*").alias("copies"))
    )
    for dimension, count_col in (
        (DIM_LOCATION, "locations"),
        (DIM_PROPERTY, "properties"),
    ):
        match_counts = _match_counts(
            get_distinct_members(offers, dimension), dimension, LOOSE_RULES, count_col
        )
        distinct_offers = join_lookup(
            distinct_offers, materialize(match_counts), dimension, LOOSE_RULES, "left"
        )

    has_month = F.col("month").isNotNull()
    too_many_rooms = F.col("rooms") > MANY_ROOMS
    is_loaded = has_month & ~too_many_rooms
    n_rows = F.col("copies")
    n_facts = F.col("locations") * F.col("properties")
    return distinct_offers.groupBy("year", F.col("month_label").alias("month")).agg(
        F.sum(n_rows).alias("staged"),
        sum_or_zero(F.when(~has_month, n_rows)).alias("lost_month"),
        sum_or_zero(F.when(has_month & too_many_rooms, n_rows)).alias("lost_rooms"),
        sum_or_zero(F.when(is_loaded, n_rows - 1)).alias("collapsed"),
        sum_or_zero(F.when(is_loaded, n_facts - 1)).alias("multiplied"),
        sum_or_zero(F.when(is_loaded, n_facts)).alias("facts"),
    )


def _match_counts(
    members: DataFrame, dimension: Dimension, rules: LookupRules, count_col: str
) -> DataFrame:
    """Build a lookup table with one row per join key and the number of matching members in `count_col`."""
    lookup = build_lookup_table(members, dimension, rules)
    return lookup.groupBy(*lookup.columns).agg(F.count("*").alias(count_col))
