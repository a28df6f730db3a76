"""Cube attribute members: their keys, captions and hierarchy parents."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.cube.totals import HIERARCHIES
from flatstar.operators.relational import sum_or_zero, union_all
from flatstar.quality.keys import key_usage
from flatstar.schemas import DIMENSIONS, Dimension
from flatstar.star.model import Star, get_dimensions_for

BROWSABLE_ATTRIBUTES = (
    *("offer_type", "market_label", "year", "quarter", "month"),
    *("country", "region", "city", "status_code", "population"),
    *("property_type", "floor", "area_code", "rooms_category"),
)
PARENTS = {
    child: parent
    for levels in HIERARCHIES.values()
    for parent, child in pairwise(levels)
}
# Maps each attribute that has a display label to its label column.
CAPTIONS = {
    "quarter": "quarter_label",
    "month": "month_label",
    "status_code": "status_label",
    "area_code": "area_category",
}


def member_key(attribute: str) -> tuple[str, ...]:
    """Return a member's key columns. Quarters and months include the year, so March 2021 differs from March 2022."""
    return ("year", attribute) if attribute in HIERARCHIES["time"][1:] else (attribute,)


def member_text(attribute: str) -> Column:
    """Format a member as a string. Quarters and months are prefixed with the year, e.g. `2022-3`."""
    *year, value = (F.col(name).cast("string") for name in member_key(attribute))
    return F.concat(*year, F.lit("-"), value) if year else value


def get_member_captions(star: Star, attribute: str) -> DataFrame:
    """Return each member key of an attribute in `CAPTIONS`, with its maximum label in code-point order."""
    (dimension,) = get_dimensions_for([attribute])
    label_col = CAPTIONS[attribute]
    return (
        star.table(dimension)
        .groupBy(*member_key(attribute))
        .agg(F.max(label_col).alias(label_col))
    )


def list_members(star: Star) -> DataFrame:
    """Return one row per `attribute`, `member` and `parent`, with its `caption`, `position` and `offers` count.

    Positions start at 1 and are ordered by member value, nulls first. Facts with any unknown key are not counted.
    """
    valid_facts = star.with_key_checks(star.fact).where(F.col("unknown_keys") == "")
    return (
        union_all(
            _dimension_members(star.table(dimension), dimension)
            for dimension in DIMENSIONS
        )
        .join(key_usage(valid_facts), ["dimension", "key"], "left")
        .groupBy("attribute", "member", "parent", "numbers")
        .agg(F.max("caption").alias("caption"), sum_or_zero("facts").alias("offers"))
        .select(
            "attribute",
            "member",
            "parent",
            F.max("caption")
            .over(Window.partitionBy("attribute", "member"))
            .alias("caption"),
            F.dense_rank()
            .over(Window.partitionBy("attribute").orderBy("numbers", "member"))
            .cast("bigint")
            .alias("position"),
            "offers",
        )
    )


def _dimension_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    def build_member(attribute: str) -> Column:
        numeric_keys = (
            name
            for name in member_key(attribute)
            if dimension.columns[name] != "string"
        )
        return F.struct(
            F.lit(attribute).alias("attribute"),
            member_text(attribute).alias("member"),
            (
                member_text(PARENTS[attribute])
                if attribute in PARENTS
                else F.lit(None).cast("string")
            ).alias("parent"),
            member_text(CAPTIONS.get(attribute, attribute)).alias("caption"),
            F.array(*numeric_keys).cast("array<bigint>").alias("numbers"),
        )

    members = F.array(
        *(
            build_member(attribute)
            for attribute in BROWSABLE_ATTRIBUTES
            if attribute in dimension.columns
        )
    )
    return df.select(
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.key).alias("key"),
        F.inline(members),
    )
