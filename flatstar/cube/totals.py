"""Measures with subtotals, rolled up along hierarchies or cubed across attributes.

All functions take cube cells: pre-aggregated rows with attributes and partial sums, as returned by
`Star.cells_with` or a stored cube. Subtotals replicate their input once per level, so they are computed
from cells, never from fact rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.star.model import sum_measures

HIERARCHIES = {
    "time": ("year", "quarter", "month"),
    "geography": ("country", "region", "city"),
}


def drill_down(
    cells: DataFrame,
    hierarchies: Mapping[str, Sequence[str]],
    *measures: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `measures` (by default the three additive ones) for every combination of hierarchy levels.

    `hierarchies` maps each level column name to a hierarchy's attributes, coarsest first. Level 0 is the
    total, and attributes below a row's level are null. Attributes in `by` are never rolled up.
    """
    attributes = list(itertools.chain(by, *hierarchies.values()))
    prefixes = [
        [levels[:depth] for depth in range(len(levels) + 1)]
        for levels in hierarchies.values()
    ]
    grouping_sets = [
        list(itertools.chain(by, *combination))
        for combination in itertools.product(*prefixes)
    ]
    depths = [
        sum(1 - F.grouping(attr) for attr in levels).alias(name)
        for name, levels in hierarchies.items()
    ]
    totals = cells.groupingSets(grouping_sets, *attributes).agg(
        *depths, *(measures or sum_measures())
    )
    return totals.select(*hierarchies, *totals.drop(*hierarchies).columns)


def aggregate_all_subtotals(cells: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Aggregate the measures by every subset of `attributes`.

    `totalled` is the grouping ID: one bit per attribute, most significant first, set when the attribute
    is rolled up. It distinguishes subtotal nulls from nulls in the data.
    """
    totals = cells.cube(*attributes).agg(
        F.grouping_id().cast("int").alias("totalled"), *sum_measures()
    )
    return totals.select("totalled", *totals.drop("totalled").columns)


def aggregate_time_by_geography(cells: DataFrame) -> DataFrame:
    """Aggregate year/quarter by region/city, adding each city's share of its region's offers."""
    totals = drill_down(
        cells, {"time_level": ("year", "quarter"), "place_level": ("region", "city")}
    )
    region_total = F.sum("offers").over(
        Window.partitionBy("time_level", "place_level", "year", "quarter", "region")
    )
    return totals.withColumn(
        "region_share",
        F.when(F.col("place_level") == 2, F.col("offers") / region_total),
    )


def status_totals(cells: DataFrame) -> DataFrame:
    """Aggregate the measures by town status. Expects one cell per location."""
    return cells.groupBy("status_code").agg(
        F.min("status_label").alias("status_label"),
        F.count("*").alias("locations"),
        *sum_measures(),
    )
