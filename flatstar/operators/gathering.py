"""Co-locate each group's rows in a single shuffle, separating out groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.operators.relational import SORT_KEY, sum_or_zero, with_sort_key
from flatstar.sources.scratch import materialize, materialize_with_metric


def partition_small_groups(
    df: DataFrame, group_cols: Sequence[str], task_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into small and large groups, repartitioning the small ones so per-group windows need no shuffle.

    Uses one partition per `task_rows` rows, or `spark.sql.shuffle.partitions` if that is higher. A group is
    small if it does not exceed the average partition size, so there are fewer large groups than partitions.
    """
    keyed_df = with_sort_key(df, group_cols)
    group_sizes_df, total_rows = materialize_with_metric(
        keyed_df.groupBy(SORT_KEY).count(), sum_or_zero("count")
    )
    num_partitions = max(
        total_rows // task_rows + 1,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    large_keys_df = materialize(
        group_sizes_df.where(F.col("count") > total_rows / num_partitions).select(
            SORT_KEY
        )
    )
    small_df, large_df = (
        keyed_df.join(large_keys_df, SORT_KEY, how).drop(SORT_KEY)
        for how in ("left_anti", "left_semi")
    )
    return small_df.repartition(num_partitions, *group_cols), large_df
