"""Exact quantiles per group, for groups of any size.

Spark's `percentile` collects all of a group's values in one task. This module uses a histogram to find the bins
containing the target ranks and sorts only their values. Bins too large for one task are subdivided first.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flatstar.functions.logic import any_of
from flatstar.operators.histograms import Histogram
from flatstar.operators.relational import TASK_ROWS
from flatstar.sources.scratch import materialize_with_metric


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
    *,
    size: str = "offers",
    interpolate: bool = True,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return one row per group that has values, with the value count as `size` and one column per quantile.

    Quantile p is the value at zero-based rank p * (n - 1) in ascending order. Fractional ranks are
    interpolated linearly, or use the lower value if `interpolate` is false.
    """
    positions = {
        name: p * (F.col("size") - 1).cast("double") for name, p in quantiles.items()
    }
    ranks = {f"{name}_below": F.floor(position) for name, position in positions.items()}
    ranks |= {f"{name}_above": F.ceil(position) for name, position in positions.items()}

    def build_quantile_column(name: str) -> Column:
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        interpolated = F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (positions[name] % 1)
        )
        return (interpolated if interpolate else lower).alias(name)

    rank_values = _values_at_ranks(Histogram(rows, group_cols, value), ranks, task_rows)
    return rank_values.select(
        *group_cols, F.col("size").alias(size), *map(build_quantile_column, quantiles)
    )


def exact_median(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    name: str,
    **options,
) -> DataFrame:
    """Compute the median per group as the column `name`. See `exact_quantiles` for the options."""
    return exact_quantiles(rows, group_cols, value, {name: 0.5}, **options)


def _values_at_ranks(
    histogram: Histogram, ranks: Mapping[str, Column], task_rows: int
) -> DataFrame:
    """Return each group's `size` and its value at each of `ranks`, which are expressions over `size`."""
    bins = _bins_containing_ranks(histogram, ranks.values(), task_rows)
    sorted_bins = (
        histogram.values_in(bins.where(_needs_sorting()))
        .groupBy("low", "high", *histogram.group, "size", "first_rank", "count")
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
    )

    def get_value_at_rank(rank: Column) -> Column:
        offset = rank - F.col("first_rank")
        bin_bound = F.when(offset == 0, F.col("low")).otherwise(F.col("high"))
        return F.max(
            F.when(
                _contains_rank(rank),
                F.coalesce(F.get("values", offset.try_cast("int")), bin_bound),
            )
        )

    return (
        sorted_bins.unionByName(bins.where(~_needs_sorting()), allowMissingColumns=True)
        .groupBy(*histogram.group, "size")
        .agg(*(get_value_at_rank(rank).alias(name) for name, rank in ranks.items()))
    )


def _bins_containing_ranks(
    histogram: Histogram, ranks: Collection[Column], task_rows: int
) -> DataFrame:
    """Return the bins containing any of `ranks`, with `first_rank` and group `size`, splitting any too big to sort."""
    group_cols = histogram.group
    has_target_rank = any_of(map(_contains_rank, ranks))
    is_oversized = _needs_sorting() & (F.col("count") > task_rows)

    def filter_target_bins(
        bins: DataFrame, window: WindowSpec, start_rank: Column | int
    ) -> DataFrame:
        running_count = F.sum("count").over(
            window.orderBy("low").rowsBetween(Window.unboundedPreceding, 0)
        )
        return bins.withColumn(
            "first_rank", running_count - F.col("count") + start_rank
        ).where(has_target_rank)

    group_window = Window.partitionBy(*group_cols)
    bins = filter_target_bins(
        histogram.bins().withColumn("size", F.sum("count").over(group_window)),
        group_window,
        0,
    )
    while True:
        bins, oversized_count = materialize_with_metric(bins, F.count_if(is_oversized))
        if not oversized_count:
            return bins
        sub_bins = histogram.subdivide(bins.where(is_oversized), "size", "first_rank")
        sub_bins = filter_target_bins(
            sub_bins, Window.partitionBy("parent_low", *group_cols), F.col("first_rank")
        )
        bins = bins.where(~is_oversized).unionByName(sub_bins.drop("parent_low"))


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("first_rank")) & (rank < F.col("first_rank") + F.col("count"))


def _needs_sorting() -> Column:
    """Check whether a bin needs sorting. Its bounds suffice if they are equal or it has at most two values."""
    return (F.col("low") < F.col("high")) & (F.col("count") > 2)
