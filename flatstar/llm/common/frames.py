"""Size-checked broadcasts, skew-safe lookups and bounded samples."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.operators.salting import join_salted
from flatstar.sources.scratch import materialize_with_metric

BROADCAST_SETTING = "spark.flatstar.llm.broadcastBytes"
BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize `table` and add a broadcast hint if it fits the size threshold. Use for joins without hot keys."""
    materialized_df, is_small = _materialize_and_check_size(table)
    return F.broadcast(materialized_df) if is_small else materialized_df


class SkewSafeLookup:
    """A materialized lookup table with one row per key, for joins where the other side may be heavily skewed.

    Uses a broadcast join if the table fits the size threshold, and otherwise a shuffle join with salted hot keys.
    """

    def __init__(self, table: DataFrame, *join_keys: str):
        self.table, self._small = _materialize_and_check_size(table)
        self._keys = list(join_keys)

    def onto(self, df: DataFrame, id_col: str, how: str = "inner") -> DataFrame:
        """Join the lookup table onto `df`; `how` is `inner` or `left`. Join keys must not be null."""
        if self._small:
            return df.join(F.broadcast(self.table), self._keys, how)
        return join_salted(df, self.table, self._keys, id_col, how)


def bounded_sample(df: DataFrame, key: Column | str, max_rows: int) -> DataFrame:
    """Deterministically sample at most `max_rows` rows, those with the lowest hashes of `key`, without a shuffle."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    scaled_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    cutoff = 2 * (max_rows + 10) / row_count
    lowest_df = (
        df.select(scaled_hash.alias("draw"))
        .where(F.col("draw") < cutoff)
        .orderBy("draw")
        .limit(max_rows + 1)
    )
    candidate_count, max_hash = lowest_df.agg(F.count("*"), F.max("draw")).first()
    return df.where(scaled_hash < (max_hash if candidate_count > max_rows else cutoff))


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def _materialize_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize `table` and check whether it fits the broadcast threshold.

    Size is estimated from each row's JSON length because, unlike file size, it is unaffected by compression.
    """
    spark = table.sparkSession
    row_bytes = F.octet_length(F.to_json(F.struct(*table.columns))) + 16
    df, num_bytes = materialize_with_metric(
        table.coalesce(spark.sparkContext.defaultParallelism), F.sum(row_bytes)
    )
    return df, (num_bytes or 0) <= int(
        spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )
