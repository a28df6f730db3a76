"""Distributed vector search as a block nested-loop join of queries and index shards.

Vectors are hash-partitioned by id into blocks of bounded size, so duplicate vectors can't cause skew.
Each (shard, query block) pair is searched within one task, and only the top hits of each pair are
shuffled. Neither side is broadcast, since both grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.arrays import positions_within_runs
from flatstar.operators.relational import top_per_group

# Approximate limit on vector components per block; higher-dimensional vectors get fewer rows per block.
BLOCK_COMPONENTS = 1 << 21
QUERY_BLOCK_ROWS = 4096
MAX_TASKS = 100_000

Block = dict[str, np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """One row per block: a `block` id below `count`, ascending `ids`, flattened `vectors` and optional extra arrays."""

    rows: DataFrame
    count: int


class Hits(NamedTuple):
    """Candidates found in a shard. `query` holds row indices into the query block."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def is_finite(vector: Column | str) -> Column:
    """Return whether all components are non-null and finite, or null for a null vector."""
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def pack_blocks(vectors: DataFrame, block_rows: int) -> Blocks:
    """Pack rows of `vec_id` and `embedding` into blocks.

    Drops null ids, zero-pads shorter vectors and deduplicates by id, keeping the lexicographically greatest vector.
    """
    valid = vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(
        F.col("vec_id").isNotNull()
    )
    num_rows, dim = valid.agg(
        F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(1))
    ).first()
    num_blocks = max(
        math.ceil(num_rows / block_rows),
        math.ceil(num_rows * dim / BLOCK_COMPONENTS),
        1,
    )
    padded = F.concat("embedding", F.array_repeat(F.lit(0), dim - F.size("embedding")))
    deduplicated = valid.groupBy("vec_id").agg(F.max(padded).alias("embedding"))
    bucketed = deduplicated.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    )
    members = F.sort_array(F.collect_list(F.struct("vec_id", "embedding")))
    packed = (
        bucketed.repartitionById(min(num_blocks, MAX_TASKS), "block")
        .groupBy("block")
        .agg(members.alias("members"))
    )
    columns = F.col("members.vec_id").alias("ids"), F.flatten(
        "members.embedding"
    ).alias("vectors")
    return Blocks(packed.select("block", *columns), num_blocks)


def unpack_block(row: pa.Table | pa.RecordBatch) -> Block:
    """Convert the list columns of a single packed row to NumPy arrays, reshaping `vectors` into a matrix."""
    block = {
        field.name: row[field.name][0].values.to_numpy()
        for field in row.schema
        if pa.types.is_list(field.type)
    }
    return block | {"vectors": block["vectors"].reshape(len(block["ids"]), -1)}


def search_blocks(
    shards: Blocks,
    queries: DataFrame,
    search_fn: Callable[[Block, Block], Hits],
    k: int,
    score_type: str,
) -> DataFrame:
    """Run `search_fn` on every shard and merge into each query's top `k`: `query_id`, `rank`, `vec_id`, `score`."""
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks = pack_blocks(queries, QUERY_BLOCK_ROWS)
    num_tasks = min(shards.count * query_blocks.count, MAX_TASKS)

    def group_by_pair(
        blocks: Blocks, other_blocks: Blocks, shard_col: str, query_block_col: str
    ):
        replicated = blocks.rows.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(other_blocks.count - 1)))
        )
        pair_id = F.col(shard_col).cast("bigint") * query_blocks.count + F.col(
            query_block_col
        )
        keyed = replicated.withColumns(
            {"meeting": pair_id, "task": (pair_id % num_tasks).cast("int")}
        )
        return keyed.repartitionById(num_tasks, "task").groupBy("task", "meeting")

    def search_pair(shard_row: pa.Table, query_row: pa.Table) -> pa.Table:
        if not (len(shard_row) and len(query_row)):
            return pa.table({})
        shard = unpack_block(shard_row)
        block = unpack_block(query_row)
        dim = shard["vectors"].shape[1]
        block["vectors"] = np.pad(
            block["vectors"][:, :dim],
            [(0, 0), (0, max(dim - block["vectors"].shape[1], 0))],
        )
        hits = search_fn(shard, block)
        return pa.table(
            {
                "query_id": block["ids"][hits.query],
                "vec_id": hits.vec_id,
                "score": hits.score,
            }
        )

    pairs = group_by_pair(shards, query_blocks, "block", "other").cogroup(
        group_by_pair(query_blocks, shards, "other", "block")
    )
    hits = pairs.applyInArrow(
        search_pair, f"query_id long, vec_id long, score {score_type}"
    )
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def top_k_hits(partial_hits: list[Hits], k: int) -> Hits:
    """Return the top `k` hits per query, sorted by query, descending score and ascending id."""
    query_idx, vec_ids, scores = map(np.concatenate, zip(*partial_hits))
    order = np.lexsort((vec_ids, -scores, query_idx))
    order = order[positions_within_runs(query_idx[order]) < k]
    return Hits(query_idx[order], vec_ids[order], scores[order])
