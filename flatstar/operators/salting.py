"""Salted joins between two large tables, one of which has skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.operators.relational import SORT_KEY, join_null_safe, with_sort_key
from flatstar.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
PIECES_PER_PARTITION = 8


def join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], id_col: str, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, salting hot keys by `id_col` to spread their rows across tasks.

    `lookup` must have few rows per key and the same key types as `df`. Sampling is used only to detect hot
    keys; the result is complete and independent of the sample.
    """
    df = with_sort_key(df, on)
    lookup = with_sort_key(lookup, on)
    hot_keys = F.broadcast(materialize(_find_hot_keys(df)))
    n_salts = F.coalesce("salts", F.lit(1))
    salted = df.join(hot_keys, SORT_KEY, "left").withColumn(
        "salt", F.pmod(F.xxhash64(id_col), n_salts)
    )
    exploded = lookup.join(hot_keys, SORT_KEY, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_null_safe(salted, exploded, [SORT_KEY, "salt", *on], how).drop(
        SORT_KEY, "salt", "salts"
    )


def _find_hot_keys(df: DataFrame) -> DataFrame:
    """Return salt counts for keys with over 1 / `n_buckets` of the sampled rows. Fewer than `n_buckets` can qualify."""
    n_buckets = PIECES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = df.sample(SAMPLE_FRACTION, seed=0).groupBy(SORT_KEY).count()
    n_salts = F.ceil(
        n_buckets * F.col("count") / key_counts.agg(F.sum("count")).scalar()
    )
    return (
        key_counts.where(F.col("count") > 1)
        .select(SORT_KEY, n_salts.alias("salts"))
        .where(F.col("salts") > 1)
    )
