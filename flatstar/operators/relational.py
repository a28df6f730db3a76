"""Helpers for common relational operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.logic import all_of

# Maximum number of rows from one group that an operator sends to a single task.
TASK_ROWS = 250_000
SORT_KEY = "sort_key"


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join keys from `left`."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_sort_key(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add `SORT_KEY`, a hash of `group`, to list before the grouping columns in windows and joins.

    Spark compares the eight-byte prefix of a sort key much faster than the rest. With the hash first, the prefix
    distinguishes nearly all groups, which roughly halves the sort time. The hash does not affect results.
    """
    return rows.withColumn(SORT_KEY, F.xxhash64(*group))


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit within each input partition before the shuffle (for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a large group is never shuffled to one task in full.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= limit)


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
