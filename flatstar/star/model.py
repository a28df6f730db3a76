"""Query a star schema by dimension attributes, at row level or pre-aggregated."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.functions.housing import is_priced, price_per_m2
from flatstar.functions.logic import is_among
from flatstar.schemas import DIMENSIONS, FACT, Dimension, Table
from flatstar.sources.warehouse import read_table

MEASURES = ("offers", "price_sum", "area_sum")
PARTIAL_SUMS = (*MEASURES, "rate_sum", "rated")
MOST_LISTED_KEYS = 1000

_DIMENSION_BY_COLUMN = {
    column: dimension for dimension in DIMENSIONS for column in dimension.columns
}


class Star:
    """The fact table and its five dimensions, each loaded lazily by `reader`.

    Attribute names are unique across dimensions, so a job requests attributes by name and only the
    required dimensions are joined. Facts with no matching key in a joined dimension are dropped.
    """

    def __init__(self, reader: Callable[[Table], DataFrame]):
        self.table = cache(reader)

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str) -> Star:
        """Open the star schema stored in a warehouse directory."""
        return cls(lambda table: read_table(spark, warehouse_dir, table))

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    def require_members(
        self, attribute: str, members: Collection, value_expr: Column | None = None
    ) -> None:
        """Raise if any of `members` is missing from the dimension, so that a typo can't silently return no rows."""
        (dimension,) = get_dimensions_for([attribute])
        value = F.col(attribute) if value_expr is None else value_expr
        matched_df = (
            self.table(dimension)
            .where(is_among(value, members))
            .select(value)
            .distinct()
        )
        if unknown := set(members) - {member for (member,) in matched_df.collect()}:
            raise ValueError(
                f"unknown {attribute}: {', '.join(sorted(map(repr, unknown)))}"
            )

    def restricted(self, dimension: Dimension, condition: Column) -> Star:
        """Return a star filtered to the facts whose `dimension` member satisfies `condition`.

        A small set of keys is pushed down as an IN predicate, so Parquet can skip files and pages. A
        larger set uses a semi join instead.
        """
        keys = self.table(dimension).where(condition).select(dimension.key).dropna()
        key_literals = [str(key) for (key,) in keys.take(MOST_LISTED_KEYS + 1)]
        if 0 < len(key_literals) <= MOST_LISTED_KEYS:
            fact = self.fact.where(f"{dimension.key} IN ({', '.join(key_literals)})")
        else:
            fact = self.fact.join(keys, dimension.key, "left_semi").select(
                *FACT.columns
            )
        return Star(lambda table: fact if table is FACT else self.table(table))

    def describe(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Join dimension `attributes` to `df`, which must contain the corresponding foreign keys."""
        for dimension in get_dimensions_for(attributes):
            selected_cols = [
                name for name in dimension.attributes if name in attributes
            ]
            df = df.join(
                self.table(dimension).select(dimension.key, *selected_cols),
                dimension.key,
            )
        return df

    def facts_with(self, *attributes: str) -> DataFrame:
        """Return `attributes`, area and price for each fact row."""
        return self.describe(self.fact, *attributes).select(
            *attributes, "area", "price"
        )

    def rates_with(self, *attributes: str) -> DataFrame:
        """Like `facts_with`, but keep only facts with a positive price and area, and add their ratio as `rate`."""
        return (
            self.facts_with(*attributes)
            .where(is_priced())
            .withColumn("rate", price_per_m2())
        )

    def cells_with(self, *attributes: str) -> DataFrame:
        """Return partial aggregates of the facts with `attributes`, for the caller to roll up.

        The fact table is aggregated on its integer keys before any join, so the joins process one row per
        distinct key combination regardless of skew. Spark prunes unused aggregates.
        """
        keys = [dimension.key for dimension in get_dimensions_for(attributes)]
        return self.describe(
            self.fact.groupBy(*keys).agg(*build_fact_aggregates()), *attributes
        )

    def with_key_checks(self, df: DataFrame) -> DataFrame:
        """Add `unknown_keys`: the comma-separated names of the row's unmatched foreign keys, or an empty string."""
        joined_df, missing_key_exprs = df, []
        for dimension in DIMENSIONS:
            found_col = f"_found_{dimension.key}"
            keys = self.table(dimension).select(
                dimension.key, F.lit(True).alias(found_col)
            )
            joined_df = joined_df.join(keys.distinct(), dimension.key, "left")
            missing_key_exprs.append(F.when(F.col(found_col).isNull(), dimension.key))
        return joined_df.select(
            *df.columns, F.concat_ws(",", *missing_key_exprs).alias("unknown_keys")
        )


def get_dimensions_for(attributes: Iterable[str]) -> list[Dimension]:
    """Return the dimensions that contain `attributes`. Raise if an attribute is unknown."""
    attributes = set(attributes)
    if unknown := attributes - _DIMENSION_BY_COLUMN.keys():
        raise ValueError(f"unknown attributes: {', '.join(sorted(unknown))}")
    return [
        dimension for dimension in DIMENSIONS if attributes & dimension.columns.keys()
    ]


def build_fact_aggregates() -> list[Column]:
    """Build additive aggregates over facts: the measures, plus the sum and count needed for the mean rate."""
    return [
        F.count("*").alias("offers"),
        F.sum("price").alias("price_sum"),
        F.sum("area").alias("area_sum"),
        F.sum(price_per_m2()).alias("rate_sum"),
        F.count(price_per_m2()).alias("rated"),
    ]


def sum_measures(measures: Iterable[str] = MEASURES) -> list[Column]:
    """Build aggregates that roll up partial sums into totals with the same column names."""
    return [F.sum(name).alias(name) for name in measures]


def mean_price() -> Column:
    """Compute the mean price from partial sums."""
    return F.try_divide(F.sum("price_sum"), F.sum("offers")).alias("avg_price")


def mean_rate() -> Column:
    """Compute the unweighted mean price per square metre from partial sums; null if no fact has a rate."""
    return F.try_divide(F.sum("rate_sum"), F.sum("rated")).alias("avg_price_m2")
