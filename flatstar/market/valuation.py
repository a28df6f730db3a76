"""Estimate offer prices from their k nearest comparables.

An offer's comparables are the previous month's offers in the same segment (town, market and number of rooms) that
are closest in area, with ties broken by highest `row_id`. Small segments are shuffled once and valued within a
single task. For segments too large for one task, comparables are computed once per month and area, then joined
back to the offers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.housing import price_per_m2
from flatstar.functions.months import month_index
from flatstar.operators.gathering import partition_small_groups
from flatstar.operators.neighbours import find_neighbouring_items
from flatstar.operators.relational import (
    SORT_KEY,
    TASK_ROWS,
    top_per_group,
    with_sort_key,
)
from flatstar.operators.salting import join_salted
from flatstar.sources.scratch import materialize_with_metric
from flatstar.star.offers import get_dated_offers

SEGMENT_KEY = ["city", "region", "market_label", "rooms"]
PEER_KEY = [*SEGMENT_KEY, "period"]
PROBE_KEY = [*PEER_KEY, "area"]
# A task sorts each offer once for ranking, twice as a probe and twice as a candidate item.
SORTS_PER_OFFER = 5


def estimate_valuations(
    staged: DataFrame, k: int, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Value each dated offer with a positive area as its area times the median rate of up to `k` comparables."""
    period = month_index(F.col("year"), F.col("month"))
    offers = (
        get_dated_offers(staged).where(F.col("area") > 0).withColumn("period", period)
    )
    offers_per_task = math.ceil(task_rows / SORTS_PER_OFFER)
    small, large = partition_small_groups(
        offers.select("row_id", "price", *PROBE_KEY), SEGMENT_KEY, offers_per_task
    )
    output_cols = [
        "row_id",
        "comparables",
        "nearest_row_id",
        (F.col("area") * F.col("rate")).alias("estimate"),
    ]
    return (
        _value_within_partitions(small, k)
        .select(output_cols)
        .union(_value_by_join(large, k, task_rows).select(output_cols))
    )


def _value_within_partitions(offers: DataFrame, k: int) -> DataFrame:
    """Summarise comparables for offers partitioned by segment. Each offer is its own probe, avoiding a join back."""
    rank = F.row_number().over(
        Window.partitionBy(SORT_KEY, *PROBE_KEY).orderBy(*_comparable_order())
    )
    points = _points(
        with_sort_key(offers, PROBE_KEY).withColumn("place", rank),
        k,
        is_probe=F.lit(True),
    )
    return _find_comparables(
        find_neighbouring_items(
            points, PEER_KEY, _neighbours_per_side(k), task_rows=None
        ),
        points,
        k,
        "row_id",
    )


def _value_by_join(offers: DataFrame, k: int, task_rows: int) -> DataFrame:
    """Summarise comparables once per `PROBE_KEY` and join them back to the offers. Handles segments of any size."""
    top_offers = top_per_group(
        with_sort_key(offers, PROBE_KEY), [SORT_KEY, *PROBE_KEY], _comparable_order(), k
    )
    points = _points(top_offers, k, is_probe=F.col("place") == 1)
    summaries = _find_comparables(
        find_neighbouring_items(points, PEER_KEY, _neighbours_per_side(k), task_rows),
        points,
        k,
    )
    return join_salted(offers, summaries, PROBE_KEY, "row_id")


def _find_comparables(
    probes_with_neighbours: DataFrame, points: DataFrame, k: int, *passthrough_cols: str
) -> DataFrame:
    """Summarise each probe's `k` nearest comparables in `points`, keeping `PROBE_KEY` and `passthrough_cols`."""
    probe_cols = [*PEER_KEY, "position"]
    probes = (
        probes_with_neighbours.withColumn(
            "by_gap", F.sort_array(F.transform("around", _distance_sort_key))
        )
        .withColumn("tied_gap", _boundary_tie_gap(k, _neighbours_per_side(k)))
        .select(
            *passthrough_cols,
            *probe_cols,
            "tied_gap",
            *_summarise_comparables(F.slice("by_gap", 1, k)),
        )
    )
    summaries, unresolved_count = materialize_with_metric(probes, F.count("tied_gap"))
    if unresolved_count:
        is_resolved = F.col("tied_gap").isNull()
        tied_probes = summaries.where(~is_resolved).select(
            *passthrough_cols, *probe_cols, "tied_gap"
        )
        recomputed = _find_comparables_within_gap(
            tied_probes.select(*probe_cols, "tied_gap").distinct(), points, k
        )
        summaries = summaries.where(is_resolved).unionByName(
            tied_probes.join(recomputed, probe_cols)
        )
    return summaries.drop("tied_gap").withColumnRenamed("position", "area")


def _neighbours_per_side(k: int) -> int:
    """Return the number of neighbours to fetch on each side of a probe.

    The last comparable on a side may be one of `k` with the same area. All of those must be fetched, plus one more.
    """
    return 2 * k


def _boundary_tie_gap(k: int, neighbours_per_side: int) -> Column:
    """Return the `k`-th comparable's area gap if a tie may extend beyond the fetched neighbours, otherwise null.

    This applies when `neighbours_per_side` neighbours on one side are within that gap. It requires distinct areas
    whose gaps round to the same double, for example when the probe has an extremely large area.
    """
    gap = F.get("by_gap", k - 1)["gap"]
    area = F.col("position")
    within_gap = F.filter(
        "around.position", lambda other_area: F.abs(other_area - area) <= gap
    )
    num_below = F.size(F.filter(within_gap, lambda other_area: other_area < area))
    # Check the total across both sides first: few probes pass, and only those need a per-side count.
    has_enough = F.get("by_gap", neighbours_per_side - 1)["gap"] <= gap
    return F.when(
        has_enough,
        F.when(
            F.greatest(num_below, F.size(within_gap) - num_below)
            >= neighbours_per_side,
            gap,
        ),
    )


def _find_comparables_within_gap(
    probes: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    """Summarise comparables for `probes` by searching all items within their `tied_gap`.

    Only each task's top candidates are shuffled.
    """
    items = points.where(F.col("item").isNotNull()).select(
        *PEER_KEY, F.struct("position", "item").alias("neighbour")
    )
    probe_cols = [*PEER_KEY, "position"]
    candidates = (
        items.join(probes.select(*probe_cols, "tied_gap"), PEER_KEY)
        .withColumn("candidate", _distance_sort_key(F.col("neighbour")))
        .where(F.col("candidate.gap") <= F.col("tied_gap"))
    )
    nearest = F.sort_array(F.collect_list("candidate"))
    return (
        top_per_group(candidates, probe_cols, ["candidate"], k)
        .groupBy(*probe_cols)
        .agg(*_summarise_comparables(nearest))
    )


def _summarise_comparables(nearest: Column) -> list[Column]:
    return [
        F.size(nearest).alias("comparables"),
        F.get(nearest, 0)["row_id"].alias("nearest_row_id"),
        _median_of_sorted(F.sort_array(nearest["rate"])).alias("rate"),
    ]


def _comparable_order() -> list[Column]:
    """Return the sort order for offers sharing a `PROBE_KEY`: positive prices first, then descending `row_id`."""
    return [~(F.col("price") > 0), F.desc("row_id")]


def _points(ranked: DataFrame, k: int, is_probe: Column) -> DataFrame:
    """Emit probes in their own month, and the top `k` priced offers per `PROBE_KEY` as items in the next month."""
    is_candidate = (F.col("price") > 0) & (F.col("place") <= k)
    is_item = F.col("months_later") == 1
    return (
        ranked.withColumn("months_later", F.explode(F.lit([0, 1])))
        .where(F.when(is_item, is_candidate).otherwise(is_probe))
        .withColumns(
            {
                "period": F.col("period") + F.col("months_later"),
                "position": F.col("area"),
                "item": F.when(
                    is_item, F.struct("row_id", price_per_m2().alias("rate"))
                ),
            }
        )
    )


def _distance_sort_key(neighbour: Column) -> Column:
    """Build a struct that sorts by distance to the probe, then by descending `row_id`."""
    gap = F.abs(neighbour["position"] - F.col("position"))
    item = neighbour["item"]
    row_id, rate = item["row_id"], item["rate"]
    return F.struct(
        gap.alias("gap"),
        F.bitwise_not(row_id),
        row_id.alias("row_id"),
        rate.alias("rate"),
    )


def _median_of_sorted(sorted_values: Column) -> Column:
    middle = (F.size(sorted_values) - 1) / 2
    return (
        F.get(sorted_values, F.floor(middle).cast("int"))
        + F.get(sorted_values, F.ceil(middle).cast("int"))
    ) / 2
