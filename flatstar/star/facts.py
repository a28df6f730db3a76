"""Look up each offer's dimension keys and build the fact table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.functions.housing import min_room_count
from flatstar.functions.months import year_month
from flatstar.operators.relational import join_null_safe
from flatstar.schemas import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PROPERTY,
    DIMENSIONS,
    FACT,
    Dimension,
)
from flatstar.star.dimensions import GRAIN
from flatstar.star.model import Star

# Sentinel values that replace null in a loose property lookup.
NULL_SENTINELS = {"property_type": "Unknown", "floor": 100, "area_code": -1}


@dataclass(frozen=True)
class LookupRules:
    """Rules for matching offers to dimension members. Each disabled flag can drop or duplicate offers.

    Attributes:
        whole_location: also match on region, coordinates and population. Otherwise an offer produces a
            fact row for every location with the same city name.
        rooms_by_band: match on the room category. Otherwise `4+` matches exactly four rooms, and larger
            flats are dropped.
        nulls_apart: null matches only null. Otherwise it also matches its entry in `NULL_SENTINELS`.
    """

    whole_location: bool = False
    rooms_by_band: bool = False
    nulls_apart: bool = False

    def compared(self, dimension: Dimension) -> dict[str, Column]:
        """Return the join key expressions, by attribute name, for matching offers to `dimension`."""
        if dimension is DIM_DATE:
            attributes = ("year", "month_label")
        elif dimension is DIM_LOCATION and not self.whole_location:
            attributes = ("city",)
        elif dimension is DIM_PROPERTY and not self.rooms_by_band:
            attributes = (*NULL_SENTINELS, "rooms")
        else:
            attributes = GRAIN[dimension]
        return {name: self._value(name) for name in attributes}

    def _value(self, name: str) -> Column:
        if name in NULL_SENTINELS and not self.nulls_apart:
            return F.coalesce(name, F.lit(NULL_SENTINELS[name]))
        return F.col(name)


LOOSE_RULES = LookupRules()
EXACT_RULES = LookupRules(whole_location=True, rooms_by_band=True, nulls_apart=True)


def build_lookup_table(
    members: DataFrame, dimension: Dimension, rules: LookupRules, *value_cols: str
) -> DataFrame:
    """Build a lookup table from `members`, with join keys named `match_<attribute>` followed by `value_cols`."""
    if dimension is DIM_PROPERTY:
        members = members.withColumn("rooms", min_room_count(F.col("rooms_category")))
    join_keys = _match_columns(dimension, rules)
    return members.withColumns(join_keys).select(*join_keys, *value_cols)


def join_lookup(
    offers: DataFrame,
    lookup: DataFrame,
    dimension: Dimension,
    rules: LookupRules,
    how: str = "inner",
) -> DataFrame:
    """Join `offers` to a table from `build_lookup_table`, adding its value columns. Each match produces a row."""
    join_keys = _match_columns(dimension, rules)
    return join_null_safe(
        offers.withColumns(join_keys), lookup, list(join_keys), how
    ).drop(*join_keys)


def build_facts(
    offers: DataFrame, star: Star, rules: LookupRules = LOOSE_RULES
) -> DataFrame:
    """Build distinct fact rows by joining `offers` to the dimensions of `star`. Unmatched offers are dropped.

    Deduplication runs after the lookups, so its single shuffle moves seven numeric columns and no strings.
    """
    for dimension in DIMENSIONS:
        lookup = build_lookup_table(
            star.table(dimension), dimension, rules, dimension.key
        )
        offers = join_lookup(offers, lookup, dimension, rules)
    return offers.select(*FACT.columns).distinct()


def with_year_month(facts: DataFrame, star: Star) -> DataFrame:
    """Add the `year_month` partition column, which is null if the date key is unknown."""
    month = year_month(F.col("year"), F.col("month")).alias("year_month")
    return facts.join(
        star.table(DIM_DATE).select("date_key", month), "date_key", "left"
    )


def _match_columns(dimension: Dimension, rules: LookupRules) -> dict[str, Column]:
    return {f"match_{name}": expr for name, expr in rules.compared(dimension).items()}
