"""Grouped histograms whose bins can be iteratively subdivided to compute exact results.

Each bin is a row with its group columns, its `coarse_bin`, and the minimum (`low`), maximum (`high`) and
`count` of its values. Bins within a group never overlap. Rows are pre-aggregated into bins before the shuffle,
so each group produces a bounded number of rows regardless of its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.operators.relational import join_null_safe

# Coarse bins are about 1.6% wide; each subdivision splits a bin into PARTS_PER_BIN equal-width sub-bins.
BINS_PER_E_FOLD = 64
PARTS_PER_BIN = 4096


class Histogram:
    """Histogram of the double column `value` in `rows`, grouped by `group_cols`. Null values are skipped.

    `extra_aggs` are additional per-bin aggregates over the column `value`. Each method rescans `rows`,
    so it must be deterministic.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        value: Column | str,
        *extra_aggs: Column,
    ):
        self.group = list(group_cols)
        bounds = [F.min("value").alias("low"), F.max("value").alias("high")]
        self._summaries = [*bounds, F.count("*").alias("count"), *extra_aggs]
        signed_log = F.signum("value") * F.log1p(F.abs("value"))
        self._values = (
            rows.select(*group_cols, value)
            .toDF(*group_cols, "value")
            .where(F.col("value").isNotNull())
            .withColumn("coarse_bin", F.floor(signed_log * BINS_PER_E_FOLD))
        )

    def bins(self) -> DataFrame:
        """Return the non-empty bins on a fixed logarithmic scale."""
        return self._values.groupBy(*self.group, "coarse_bin").agg(*self._summaries)

    def values_in(self, bins_df: DataFrame) -> DataFrame:
        """Return every `value` that falls in a bin of `bins_df`, joined with that bin's columns."""
        candidates_df = join_null_safe(
            self._values, bins_df, [*self.group, "coarse_bin"]
        )
        return candidates_df.where(F.col("value").between(F.col("low"), F.col("high")))

    def subdivide(self, bins_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Split the bins in `bins_df` into sub-bins. Each bin must contain more than one distinct value.

        Sub-bins reference their parent bin by `parent_low` and inherit its `passthrough_cols`.
        """
        sub_bin = F.floor(
            (F.col("value") - F.col("low"))
            / (F.col("high") - F.col("low"))
            * PARTS_PER_BIN
        )
        return (
            self.values_in(bins_df)
            .groupBy(
                *self.group,
                "coarse_bin",
                F.col("low").alias("parent_low"),
                *passthrough_cols,
                sub_bin.alias("part"),
            )
            .agg(*self._summaries)
            .drop("part")
        )
