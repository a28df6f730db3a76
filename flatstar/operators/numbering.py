"""Gapless row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 1024


def number_rows(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    *,
    bucket: Column | None = None,
    after: Column | int = 0,
) -> DataFrame:
    """Add `output_col` with unique, consecutive row numbers starting at `after` + 1.

    Rows are numbered within buckets by `order_cols`; only the bucket counts go to a single partition. Rows are
    hash-bucketed by default. For globally ordered numbers, pass a `bucket` with a bounded range that increases
    with `order_cols`. Numbering is deterministic across retries and reruns if `order_cols` form a unique key.
    """
    if bucket is None:
        bucket = F.pmod(F.xxhash64(*order_cols), F.lit(HASH_BUCKETS))
    bucketed_df = df.withColumn("_bucket", bucket)
    preceding_count = F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("_bucket")
        .count()
        .select("_bucket", (preceding_count + after).alias("_offset"))
    )
    return (
        bucketed_df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)),
        )
        .join(offsets_df, "_bucket")
        .select((F.col("_offset") + F.col(output_col)).alias(output_col), *df.columns)
    )
