"""Build dimension rows from offers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.functions.housing import area_category
from flatstar.functions.months import quarter_of, year_month
from flatstar.functions.text import POLISH_COLLATION
from flatstar.operators.numbering import number_rows
from flatstar.schemas import DIM_DATE, DIM_LOCATION, DIM_PROPERTY, DIMENSIONS, Dimension
from flatstar.star.statuses import build_default_statuses, with_status

# The grain of each dimension in an initial load. Dates and locations are finer-grained than their natural
# key: each spelling of a month, and each combination of a town's coordinates and population, is a member.
GRAIN = {dimension: dimension.identity for dimension in DIMENSIONS} | {
    DIM_DATE: ("year", "month", "month_label"),
    DIM_LOCATION: ("city", "region", "longitude", "latitude", "population"),
}


@dataclass(frozen=True)
class Geography:
    """Reference data for the location dimension. `statuses` defaults to Poland's capitals."""

    statuses: DataFrame | None = None
    country: str = "Poland"
    collation: str = POLISH_COLLATION

    def describe(self, towns: DataFrame) -> DataFrame:
        statuses = (
            build_default_statuses(towns.sparkSession)
            if self.statuses is None
            else self.statuses
        )
        return with_status(towns, statuses, self.collation).withColumn(
            "country", F.lit(self.country)
        )


def get_distinct_members(offers: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct members in `offers` at the dimension's `GRAIN`."""
    members = offers.select(*GRAIN[dimension]).distinct()
    return (
        members.where(F.col("month").isNotNull()) if dimension is DIM_DATE else members
    )


def count_offers_by_member(offers: DataFrame) -> DataFrame:
    """Count offers per member of each dimension, at its `GRAIN`, in a single scan for all five dimensions.

    Map-side partial aggregation means only member counts are shuffled, however skewed the offers are.
    """
    attributes = [name for grain in GRAIN.values() for name in grain]
    dimension_name = F.coalesce(
        *(
            F.when(F.grouping(grain[0]) == 0, dimension.name)
            for dimension, grain in GRAIN.items()
        )
    )
    grouped = offers.groupingSets(
        [list(grain) for grain in GRAIN.values()], *attributes
    )
    return grouped.agg(dimension_name.alias("dimension"), F.count("*").alias("offers"))


def get_dimension_counts(counts: DataFrame, dimension: Dimension) -> DataFrame:
    """Filter the output of `count_offers_by_member` to one dimension."""
    return counts.where(F.col("dimension") == dimension.name).select(
        *GRAIN[dimension], "offers"
    )


def build_dimension_rows(
    members: DataFrame,
    dimension: Dimension,
    geography: Geography = Geography(),
    key_offset: Column | int = 0,
) -> DataFrame:
    """Add labels and surrogate keys from `key_offset` + 1 to distinct `members`. Date keys follow calendar order."""
    bucket = F.col("year") if dimension is DIM_DATE else None
    df = number_rows(
        members, dimension.key, GRAIN[dimension], bucket=bucket, after=key_offset
    )
    if dimension is DIM_DATE:
        df = _with_calendar_attributes(df)
    elif dimension is DIM_LOCATION:
        df = geography.describe(df)
    elif dimension is DIM_PROPERTY:
        df = df.withColumn("area_category", area_category(F.col("area_code")))
    return dimension.conform(df)


def build_dimension(
    offers: DataFrame, dimension: Dimension, geography: Geography = Geography()
) -> DataFrame:
    """Build a complete dimension table from `offers`, with surrogate keys 1..n."""
    return build_dimension_rows(
        get_distinct_members(offers, dimension), dimension, geography
    )


def _with_calendar_attributes(months: DataFrame) -> DataFrame:
    quarter = quarter_of(F.col("month"))
    return months.withColumns(
        {
            "label": F.format_string("%s %d", "month_label", "year"),
            "year_month": year_month(F.col("year"), F.col("month")),
            "quarter": quarter,
            "quarter_label": F.format_string("Q%d %d", quarter, "year"),
        }
    )
