"""Integrity checks for star schema keys and hierarchies, which Parquet tables can't enforce."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstar.operators.relational import sum_or_zero, union_all
from flatstar.schemas import DIM_DATE, DIM_LOCATION, DIM_PROPERTY, DIMENSIONS, Dimension
from flatstar.star.model import Star


class FunctionalDependency(NamedTuple):
    """A pair of dimension attributes where `child` should uniquely determine `parent`."""

    dimension: Dimension
    child: str
    parent: str


FUNCTIONAL_DEPENDENCIES = {
    "city_region": FunctionalDependency(DIM_LOCATION, "city", "region"),
    "region_country": FunctionalDependency(DIM_LOCATION, "region", "country"),
    "status_label": FunctionalDependency(DIM_LOCATION, "status_code", "status_label"),
    "month_quarter": FunctionalDependency(DIM_DATE, "year_month", "quarter"),
    "month_label": FunctionalDependency(DIM_DATE, "year_month", "month_label"),
    "area_label": FunctionalDependency(DIM_PROPERTY, "area_code", "area_category"),
}


def check_foreign_keys(star: Star) -> DataFrame:
    """Count orphan facts, distinct orphan keys and unreferenced members per dimension."""
    is_orphan = F.col("identity").isNull()
    metrics = (
        _union_dimension_members(star)
        .join(key_usage(star.fact), ["dimension", "key"], "full")
        .groupBy("dimension")
        .agg(
            F.sum(F.when(is_orphan, F.col("facts"))).alias("orphan_facts"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.count_if(F.col("facts").isNull()).alias("unused_members"),
        )
    )
    return _fill_missing_dimensions(metrics)


def check_dimension_keys(star: Star) -> DataFrame:
    """Count null and duplicate surrogate keys per dimension, plus members sharing a natural key and their facts."""
    is_duplicate = F.count("*").over(Window.partitionBy("dimension", "identity")) > 1
    metrics = (
        _union_dimension_members(star)
        .withColumn("is_twin", is_duplicate)
        .groupBy("dimension", "key")
        .agg(F.count("*").alias("members"), F.count_if("is_twin").alias("twins"))
        .join(key_usage(star.fact), ["dimension", "key"], "left")
        .groupBy("dimension")
        .agg(
            F.sum("members").alias("members"),
            F.sum(F.when(F.col("key").isNull(), F.col("members"))).alias("null_keys"),
            F.count_if(F.col("key").isNotNull() & (F.col("members") > 1)).alias(
                "repeated_keys"
            ),
            F.sum("twins").alias("twin_members"),
            F.sum(F.when(F.col("twins") > 0, F.col("facts"))).alias("twin_facts"),
        )
    )
    return _fill_missing_dimensions(metrics)


def check_hierarchies(star: Star) -> DataFrame:
    """Return child values that violate `FUNCTIONAL_DEPENDENCIES`, with counts of their `parents` and `facts`."""
    return (
        _links(star)
        .join(key_usage(star.fact), ["dimension", "key"], "left")
        .groupBy("relation", "child", "parent")
        .agg(F.sum("facts").alias("facts"))
        .groupBy("relation", "child")
        .agg(F.count("*").alias("parents"), sum_or_zero("facts").alias("facts"))
        .where(F.col("parents") > 1)
    )


def find_dimension_violations(star: Star) -> DataFrame:
    """Find null keys, duplicate keys and members with multiple parents, without reading the fact table."""
    key_violation = F.when(F.col("key").isNull(), "null_key").when(
        F.col("count") > 1, "repeated_key"
    )
    invalid_keys = (
        _union_dimension_members(star)
        .groupBy("dimension", "key")
        .count()
        .where(key_violation.isNotNull())
    )
    edges = _links(star).drop("key").distinct()
    ambiguous_children = (
        edges.groupBy("dimension", "relation", "child")
        .count()
        .where(F.col("count") > 1)
    )
    return (
        ambiguous_children.select(
            "dimension", F.lit("several_parents"), "child", "relation"
        )
        .union(
            invalid_keys.select(
                "dimension", key_violation, F.col("key").cast("string"), F.lit(None)
            )
        )
        .toDF("dimension", "fault", "member", "relation")
    )


def key_usage(facts: DataFrame) -> DataFrame:
    """Count `facts` per `dimension` and `key`, covering all five dimensions in a single scan."""
    keys = [F.col(dimension.key).alias(dimension.name) for dimension in DIMENSIONS]
    return (
        facts.unpivot([], keys, "dimension", "key")
        .groupBy("dimension", "key")
        .agg(F.count("*").alias("facts"))
    )


def _union_dimension_members(star: Star) -> DataFrame:
    """Union all dimensions into a common schema: `dimension`, `key` and `identity` (the natural key as JSON)."""
    return union_all(
        star.table(dimension).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).alias("key"),
            F.to_json(F.struct(*dimension.identity)).alias("identity"),
        )
        for dimension in DIMENSIONS
    )


def _links(star: Star) -> DataFrame:
    """Return each member's `key` and its `child` and `parent` as strings, per dependency, skipping null children."""
    edges = union_all(
        star.table(dimension).select(
            F.lit(dimension.name).alias("dimension"),
            F.lit(name).alias("relation"),
            F.col(dimension.key).alias("key"),
            F.col(child).cast("string").alias("child"),
            F.col(parent).cast("string").alias("parent"),
        )
        for name, (dimension, child, parent) in FUNCTIONAL_DEPENDENCIES.items()
    )
    return edges.where(F.col("child").isNotNull())


def _fill_missing_dimensions(metrics: DataFrame) -> DataFrame:
    names = F.explode(F.lit([dimension.name for dimension in DIMENSIONS])).alias(
        "dimension"
    )
    return (
        metrics.sparkSession.range(1, numPartitions=1)
        .select(names)
        .join(metrics, "dimension", "left")
        .fillna(0)
    )
