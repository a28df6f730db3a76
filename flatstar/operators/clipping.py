"""Per-group sigma clipping: iteratively remove outliers until none remain.

To avoid a scan per iteration, clipping runs on each group's histogram, whose bins store their own moments.
This is exact unless a clipping bound falls inside a bin. Such bins, across all iterations, are subdivided
in a single scan, and clipping is rerun until no bin straddles a bound.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.operators.histograms import Histogram
from flatstar.sources.scratch import materialize_with_metric

# Prevents floating-point error from removing a value that lies exactly on a clipping bound.
_TOLERANCE_FACTOR = 1 + 1e-12


def clipped_summary(
    df: DataFrame, group_cols: Sequence[str], value_col: str, num_stddevs: float
) -> DataFrame:
    """Sigma-clip the positive values of `value_col` on a log scale and summarise the retained values per group.

    Each iteration removes all values more than `num_stddevs` population standard deviations from the mean of the
    remaining values. Returns `size`, `kept`, `rounds` (the number of iterations that removed values), and the
    `mean`, `least` and `greatest` of the retained values.
    """
    if num_stddevs < 1:
        raise ValueError(
            "a limit below one standard deviation could remove every value"
        )
    histogram = Histogram(
        df,
        group_cols,
        value_col,
        F.avg(F.log("value")).alias("log_mean"),
        F.var_pop(F.log("value")).alias("log_variance"),
        F.sum("value").alias("total"),
    )
    bins_df = histogram.bins()
    while True:
        initial_df = bins_df.withColumns(
            {"is_kept": F.lit(True), "is_cut": F.lit(False), "rounds": F.lit(0)}
        )
        clipped_df = initial_df.groupBy(*group_cols).applyInPandas(
            lambda pdf: _clip(pdf, num_stddevs), initial_df.schema
        )
        flagged_df, num_bins_to_split = materialize_with_metric(
            clipped_df, F.count_if("is_cut")
        )
        if not num_bins_to_split:
            break
        unsplit_df = flagged_df.where(~F.col("is_cut")).select(*bins_df.columns)
        bins_df = unsplit_df.unionByName(
            histogram.subdivide(flagged_df.where("is_cut")).drop("parent_low")
        )

    retained_cols = {
        name: F.when(F.col("is_kept"), F.col(name))
        for name in ("count", "total", "low", "high")
    }
    return flagged_df.groupBy(*group_cols).agg(
        F.sum("count").alias("size"),
        F.sum(retained_cols["count"]).alias("kept"),
        F.max("rounds").alias("rounds"),
        (F.sum(retained_cols["total"]) / F.sum(retained_cols["count"])).alias("mean"),
        F.min(retained_cols["low"]).alias("least"),
        F.max(retained_cols["high"]).alias("greatest"),
    )


def _clip(bins_pdf: pd.DataFrame, num_stddevs: float) -> pd.DataFrame:
    """Sigma-clip one group's bins. Bins that straddle a bound are flagged, and classified by their mean."""
    bins_pdf = bins_pdf.sort_values("low")
    counts = bins_pdf["count"].to_numpy()
    variances = bins_pdf["log_variance"].to_numpy()
    low = np.log(bins_pdf["low"].to_numpy())
    high = np.log(bins_pdf["high"].to_numpy())
    bin_means = np.clip(bins_pdf["log_mean"].to_numpy(), low, high)
    is_kept = np.ones(len(bins_pdf), bool)
    needs_split = np.zeros(len(bins_pdf), bool)
    iterations = 0
    while low[is_kept].min() < high[is_kept].max():
        mean = np.average(bin_means, weights=counts * is_kept)
        threshold = (
            _TOLERANCE_FACTOR
            * num_stddevs
            * np.sqrt(
                np.average(
                    variances + (bin_means - mean) ** 2, weights=counts * is_kept
                )
            )
        )
        for bound in (mean - threshold, mean + threshold):
            needs_split |= is_kept & (low < high) & (low <= bound) & (bound <= high)
        is_outlier = is_kept & (np.abs(bin_means - mean) > threshold)
        if not is_outlier.any():
            break
        is_kept &= ~is_outlier
        iterations += 1
    return bins_pdf.assign(is_kept=is_kept, is_cut=needs_split, rounds=iterations)
