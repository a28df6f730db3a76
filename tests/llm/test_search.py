"""Test exact and approximate nearest-neighbour search against brute force."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from flatstar.llm import queries, sql
from flatstar.llm.search.approximate import GraphSettings, build_index, search_index
from flatstar.llm.search.exact import (
    exact_top_k,
    quantize,
    search_shard,
    segment_statistics,
    prune_candidates,
)
from tests.compare import assert_matches_sql
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
EDGE_CASE_VECTORS = [
    *[
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [2.0]),
        (4, [-1.0, 5.0]),
        (5, [0.0, 0.0]),
        (6, []),
    ],
    *[
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ],
]


def embeddings(spark, vectors):
    return table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_persisted_graph_index_has_high_recall_and_exact_scores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flatstar.llm.search.blocks.QUERY_BLOCK_ROWS", 40)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.3, size=(3000, 1))
    embeddings_df = embeddings(spark, vectors)
    build_index(embeddings_df, GraphSettings(shard_rows=1000)).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert index_df.selectExpr("count(*)", "sum(size(ids))").first() == (3, 3000)

    results = search_index(
        index_df, embeddings_df.where("vec_id % 30 = 0"), k=10, beam=40
    ).collect()
    assert (
        len(results) == 1000
        and recall(results, list(brute_force_knn(vectors, range(0, 3000, 30), 10)))
        >= 0.95
    )
    assert all(
        row.score == (vectors[row.query_id] * vectors[row.vec_id]).cumsum()[-1]
        for row in results
    )


def test_graph_search_matches_brute_force_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(450, 8))
    vectors[::3] = 3 * vectors[0]
    embeddings_df = embeddings(spark, vectors)
    result_df = search_index(
        build_index(embeddings_df, GraphSettings(shard_rows=200)),
        embeddings_df.where("vec_id < 12"),
        k=5,
    )
    assert sorted(result_df.collect()) == list(brute_force_knn(vectors, range(12), 5))


def test_graph_search_handles_edge_case_rows(spark):
    edge_case_df = with_conflicting_columns(
        table(spark, EDGE_CASE_VECTORS, EMBEDDING_SCHEMA), "block", "score", "rank"
    )
    result_df = search_index(
        build_index(edge_case_df), edge_case_df.where("vec_id IN (1, 5, 9)"), k=20
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 3, 2.0),
        (1, 2, 2, 1.0),
        (1, 3, 4, -1.0),
    ]


def test_exact_search_handles_edge_case_rows(spark):
    edge_case_df = with_conflicting_columns(
        quantize(table(spark, EDGE_CASE_VECTORS, EMBEDDING_SCHEMA), 1),
        "block",
        "score",
        "rank",
    )
    result_df = exact_top_k(edge_case_df, edge_case_df.where("vec_id IN (3, 9)"), k=20)
    assert sorted(result_df.collect()) == [
        (3, 1, 1, 2),
        (3, 2, 2, 2),
        (3, 3, 5, 0),
        (3, 4, 6, 0),
        (3, 5, 4, -2),
    ]


def test_empty_tables_return_no_results(spark):
    empty_df = table(spark, [], EMBEDDING_SCHEMA)
    single_row_df = table(spark, EDGE_CASE_VECTORS[:1], EMBEDDING_SCHEMA)
    for embeddings_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search_index(build_index(embeddings_df), queries_df, k=3).collect() == []
        assert exact_top_k(embeddings_df, queries_df, k=3).collect() == []


def test_exact_search_matches_brute_force_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr("flatstar.llm.search.blocks.QUERY_BLOCK_ROWS", 30)
    vectors = np.random.default_rng(3).integers(-2, 3, size=(2000, 11))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, vectors.astype(float))
    result_df = exact_top_k(
        embeddings_df, embeddings_df.where("vec_id % 40 = 0"), k=7, shard_rows=700
    )
    assert sorted(result_df.collect()) == list(
        brute_force_knn(vectors, range(0, 2000, 40), 7)
    )


def test_upper_bounds_tighten_from_coarse_to_fine_and_prune_most_candidates():
    vectors = np.random.default_rng(4).integers(-50, 50, size=(500, 37))
    levels = [
        (statistics[:20], statistics[20:]) for statistics in segment_statistics(vectors)
    ]
    scores = vectors[:20] @ vectors[20:].T
    assert (
        len(levels) == 3
        and (
            np.diff([*(left @ right.T for left, right in levels), scores], axis=0)
            < 1e-6
        ).all()
    )
    row_indices, _ = prune_candidates(
        levels, scores.max(axis=1), np.ones(scores.shape, dtype=bool)
    )
    assert 20 <= len(row_indices) < scores.size / 3


def test_scores_exceeding_64_bits_raise_overflow_error():
    block = {"ids": np.arange(2), "vectors": np.full((2, 2), 2**40)}
    with pytest.raises(OverflowError):
        search_shard(block, block, 1)


def test_exact_and_approximate_jobs_on_sample_embeddings(spark, small_dir):
    assert_matches_sql(
        queries.exact_neighbours(spark, small_dir), small_dir, sql.EXACT_NEIGHBOURS
    )
    vectors = np.stack(
        pd.read_parquet(Path(small_dir, "embeddings.parquet"))
        .sort_values("vec_id")
        .embedding
    )
    expected = list(
        brute_force_knn(vectors.astype(float), range(0, len(vectors), 20), 20)
    )
    assert (
        recall(queries.approximate_neighbours(spark, small_dir).collect(), expected)
        >= 0.95
    )
