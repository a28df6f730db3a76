"""One-dimensional nearest neighbour search that uses sorting to avoid a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstar.operators.relational import (
    SORT_KEY,
    TASK_ROWS,
    join_null_safe,
    top_per_group,
    union_all,
    with_sort_key,
)
from flatstar.sources.scratch import materialize, materialize_with_metric


def find_neighbouring_items(
    points_df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    task_rows: int | None = TASK_ROWS,
) -> DataFrame:
    """Find the `k` preceding and `k` following items for each query point within its group.

    `points_df` has the `group_cols`, a `position` and an `item`, which is null for query points. Items must be unique,
    with few ties on position. Returns the query points with an `around` array of neighbouring positions and items.
    Groups with more than `task_rows` points are range-partitioned and processed per range. Pass None if every group
    is known to fit in one task; this preserves the input partitioning and the query points' other columns.
    """
    if task_rows is None:
        return (
            _collect_neighbours(points_df, group_cols, k)
            .select(*points_df.columns, "around")
            .drop("item")
        )

    points_df = materialize(points_df.select(*group_cols, "position", "item"))
    group_sizes_df = (
        points_df.groupBy(*group_cols).count().where(F.col("count") > task_rows)
    )
    skewed_keys_df, num_skewed_rows = materialize_with_metric(
        group_sizes_df, F.sum("count")
    )
    if not num_skewed_rows:
        return _collect_neighbours(points_df, group_cols, k).select(
            *group_cols, "position", "around"
        )

    ranges_df = materialize(
        join_null_safe(points_df, skewed_keys_df, group_cols, "left_semi")
        .repartitionByRange(num_skewed_rows // task_rows + 1, *group_cols, "position")
        .withColumn("range", F.spark_partition_id())
    )
    small_groups_df = join_null_safe(
        points_df, skewed_keys_df, group_cols, "left_anti"
    ).withColumn("range", F.lit(0))
    neighbours_df = _collect_neighbours(
        union_all(
            [
                small_groups_df,
                ranges_df,
                _replicate_boundary_items(ranges_df, group_cols, k),
            ]
        ),
        [*group_cols, "range"],
        k,
    )
    return neighbours_df.select(*group_cols, "position", "around")


def _collect_neighbours(
    points_df: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the query points with their neighbouring positions and items in `around`."""
    window = Window.partitionBy(SORT_KEY, *group_cols).orderBy("position", "item")
    item_expr = "IF(item IS NOT NULL, struct(position, item), NULL)"
    offsets = range(1, k + 1)
    preceding = [
        F.expr(f"lag({item_expr}, {offset}) IGNORE NULLS").over(window)
        for offset in reversed(offsets)
    ]
    following = [
        F.expr(f"lead({item_expr}, {offset}) IGNORE NULLS").over(window)
        for offset in offsets
    ]
    neighbours = F.array_compact(F.array(*preceding, *following))
    return (
        with_sort_key(points_df, group_cols)
        .withColumn("around", neighbours)
        .where(F.col("item").isNull())
    )


def _replicate_boundary_items(
    ranges_df: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Replicate into each range the adjacent items from other ranges, skipping over any empty ranges."""
    range_cols = [*group_cols, "range"]
    items_df = ranges_df.where(F.col("item").isNotNull())
    boundary_items_df = union_all(
        top_per_group(
            items_df, range_cols, [direction("position"), direction("item")], k
        ).drop("place")
        for direction in (F.asc, F.desc)
    )
    # Query 3 * k neighbours from the start of each range, since up to 2 * k are the range's own boundary items.
    tagged_df = boundary_items_df.distinct().withColumn(
        "item", F.struct("item", "range")
    )
    range_starts_df = ranges_df.groupBy(*range_cols).agg(
        F.min("position").alias("position")
    )
    return (
        _collect_neighbours(
            tagged_df.unionByName(range_starts_df, allowMissingColumns=True),
            group_cols,
            3 * k,
        )
        .select(*range_cols, F.inline("around"))
        .where(F.col("item.range") != F.col("range"))
        .withColumn("item", F.col("item.item"))
    )
