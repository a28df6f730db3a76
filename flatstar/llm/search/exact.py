"""Exact top-k search over integer vectors, pruned by segment statistics at several resolutions.

Split two vectors into the same segments. Given each segment's length n, means m and standard deviations s,

    |q - x|² >= sum of n * ((m_q - m_x)² + (s_q - s_x)²),

and the bound tightens as the segments get shorter (Hwang, Han and Ahn, CVPR 2012). Since
2 q·x = |q|² + |x|² - |q - x|², a lower bound on the distance gives an upper bound on the inner product.
The statistics have the same norm as their vector, so that upper bound is the inner product of the statistics.
Candidates whose bound can't beat a query's k-th best score are pruned, coarse to fine, and only the rest are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.arrays import positions_within_runs, slice_by_size
from flatstar.llm.search.blocks import (
    Block,
    Hits,
    top_k_hits,
    pack_blocks,
    is_finite,
    search_blocks,
)

SHARD_ROWS = 16_384
QUERY_BATCH_SIZE = 256
MAX_CANDIDATE_BATCH_SIZE = 1024
COMPONENTS_PER_BATCH = 1 << 17
# Upper bounds are relaxed by this fraction of |q| |x|, which far exceeds their rounding error.
BOUND_TOLERANCE = 1e-9


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `embedding` quantized as floor(scale * x). Null and non-finite vectors are dropped."""
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(is_finite("embedding")).select(
        "vec_id", quantized.alias("embedding")
    )


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each query's exact top `k` by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `embedding`; other columns are ignored. A query's own id is excluded,
    and ties go to the smaller id. Rows with a null id, vector or component are dropped; zero and empty vectors are
    kept. Ids are deduplicated, keeping the lexicographically greatest vector, and shorter vectors are zero-padded.
    Empty input returns no rows. Raises an error if the norms are large enough that a score could overflow int64.
    """

    def filter_valid(df: DataFrame) -> DataFrame:
        return df.where(is_finite("embedding")).select(
            "vec_id", F.col("embedding").cast("array<bigint>")
        )

    shards = pack_blocks(filter_valid(vectors), shard_rows)
    return search_blocks(
        shards,
        filter_valid(queries),
        lambda shard, block: search_shard(shard, block, k),
        k,
        "long",
    )


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations, scaled by sqrt(segment length), per resolution (coarse to fine)."""
    dim = vectors.shape[1]
    levels = []
    for segment_size in sorted(
        {2, *(2 * 4**power for power in range(dim.bit_length()) if 2 * 4**power < dim)}
    )[::-1]:
        starts = np.arange(0, dim, segment_size)
        lengths = np.diff(starts, append=dim)
        means = np.add.reduceat(vectors.astype(np.float64), starts, axis=1) / lengths
        sum_squares = np.add.reduceat(
            (vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
        )
        levels.append(np.hstack([means * np.sqrt(lengths), np.sqrt(sum_squares)]))
    return levels


def search_shard(shard: Block, queries: Block, k: int) -> Hits:
    """Return each query's top `k` in one shard. Candidates are scanned by ascending id, so later ones lose ties."""
    levels = list(
        zip(
            segment_statistics(queries["vectors"]), segment_statistics(shard["vectors"])
        )
    )
    upper_bounds = (
        np.linalg.norm(levels[0][0], axis=1)
        * np.linalg.norm(levels[0][1], axis=1).max()
    )
    if upper_bounds.max() * (1 + BOUND_TOLERANCE) >= 2.0**63:
        raise OverflowError(
            "inner products of these vectors don't fit 64 bits; use a smaller scale"
        )
    thresholds = np.full(len(upper_bounds), -np.inf)
    batch_hits = []
    for start in range(0, len(thresholds), QUERY_BATCH_SIZE):
        query_batch = np.arange(start, min(start + QUERY_BATCH_SIZE, len(thresholds)))
        top_k = Hits(*np.zeros((3, 0), np.int64))
        for candidate_batch in _candidate_batches(len(shard["ids"]), k):
            pair_mask = (
                queries["ids"][query_batch, None] != shard["ids"][candidate_batch]
            )
            batch_levels = [
                (left[query_batch], right[candidate_batch]) for left, right in levels
            ]
            rows, columns = prune_candidates(
                batch_levels, thresholds[query_batch], pair_mask
            )
            query_idx = query_batch[rows]
            candidate_idx = candidate_batch[columns]
            scores = _exact_scores(
                queries["vectors"], query_idx, shard["vectors"], candidate_idx
            )
            keep = scores >= thresholds[query_idx]
            top_k = top_k_hits(
                [
                    top_k,
                    Hits(
                        query_idx[keep], shard["ids"][candidate_idx[keep]], scores[keep]
                    ),
                ],
                k,
            )
            is_kth = positions_within_runs(top_k.query) == k - 1
            thresholds[top_k.query[is_kth]] = (
                top_k.score[is_kth]
                + 1
                - BOUND_TOLERANCE * upper_bounds[top_k.query[is_kth]]
            )
        batch_hits.append(top_k)
    return top_k_hits(batch_hits, k)


def prune_candidates(
    levels: list[tuple[np.ndarray, np.ndarray]],
    thresholds: np.ndarray,
    pair_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs in `pair_mask` whose upper bound meets the query's threshold at every resolution."""
    for query_stats, candidate_stats in levels:
        remaining = np.flatnonzero(pair_mask.any(axis=0))
        pair_mask[:, remaining] &= (
            query_stats @ candidate_stats[remaining].T >= thresholds[:, None]
        )
    return np.nonzero(pair_mask)


def _candidate_batches(num_candidates: int, k: int) -> Iterator[np.ndarray]:
    """Yield index batches of increasing size. The small early batches set the thresholds that prune later ones."""
    start = 0
    while start < num_candidates:
        stop = min(
            start + min(max(start, 2 * k), MAX_CANDIDATE_BATCH_SIZE), num_candidates
        )
        yield np.arange(start, stop)
        start = stop


def _exact_scores(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    scores = np.zeros(len(query_idx), np.int64)
    for batch in slice_by_size(
        np.full(len(query_idx), vectors.shape[1]), COMPONENTS_PER_BATCH
    ):
        scores[batch] = np.einsum(
            "ij,ij->i", queries[query_idx[batch]], vectors[candidate_idx[batch]]
        )
    return scores
