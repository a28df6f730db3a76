"""Test signatures against exact weighted Jaccard similarity, and clusters against brute-force comparison."""

import itertools
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from flatstar.llm import queries
from flatstar.llm.dedup.classes import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from flatstar.llm.dedup.darts import NO_DART, compute_signatures
from flatstar.llm.dedup.shingles import WeightedSets
from tests.llm.corpus import (
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)


def compute_shingle_weights(text):
    tokens = text.lower().split()
    counts = Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def brute_force_clusters(texts):
    sets = [compute_shingle_weights(text) for text in texts]
    cluster_ids = np.arange(len(texts))
    for i, j in itertools.combinations(range(len(texts)), 2):
        overlap = sum(
            min(sets[i][shingle], sets[j][shingle])
            for shingle in sets[i].keys() & sets[j].keys()
        )
        if (
            overlap
            and overlap >= 0.8 * (sets[i].total() + sets[j].total() - overlap) - 1e-9
        ):
            min_id, max_id = sorted(cluster_ids[[i, j]])
            cluster_ids[cluster_ids == max_id] = min_id
    return cluster_ids.tolist()


def classes(df, *args):
    return [
        row.class_id
        for row in near_duplicate_classes(df, *args).orderBy("doc_id").collect()
    ]


def sign(*sets, length):
    set_indices = np.repeat(np.arange(len(sets)), [len(weights) for weights in sets])
    element_pool = np.random.default_rng(0).integers(
        0, 2**64, size=len(set_indices), dtype=np.uint64
    )
    elements = np.concatenate([element_pool[: len(weights)] for weights in sets])
    return compute_signatures(
        WeightedSets(set_indices, elements, np.concatenate(sets)), length
    )


@pytest.mark.parametrize(
    ("size", "other_size"), [(1, 1), (5, 3), (300, 300), (30_000, 20_000)]
)
def test_signatures_estimate_weighted_jaccard_similarity(size, other_size):
    rng = np.random.default_rng(size)
    left = rng.uniform(0.1, 4, size)
    right = rng.uniform(0.1, 4, other_size)
    overlap = np.minimum(left[:other_size], right).sum()
    signatures = sign(left, right, length=2048)
    assert (signatures != NO_DART).all() and (
        signatures[1] == sign(right, length=2048)[0]
    ).all()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        overlap / (left.sum() + right.sum() - overlap), abs=0.04
    )


@pytest.mark.parametrize("lookups", ["broadcast", "salted"])
def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, request, lookups
):
    if lookups == "salted":
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(1)

    def perturb(tokens, num_edits):
        positions = rng.sample(range(len(tokens)), num_edits)
        return [
            f"new{rng.random()}" if position in positions else word
            for position, word in enumerate(tokens)
        ]

    base, passage = words(120, 1), words(90, 2)
    variants = [perturb(base, rng.choice([0, 1, 2, 3, 4])) for _ in range(90)]
    # Each of these is similar to only one variant, which is rarely the pivot of an LSH bucket.
    indirect_variants = [perturb(tokens, 2) for tokens in variants[40:]]
    chain = list(
        itertools.accumulate(
            range(25), lambda tokens, _: perturb(tokens, 2), initial=words(120, 3)
        )
    )
    shared_prefix_docs = [passage + words(15, seed) for seed in range(10, 50)]
    texts = [
        " ".join(tokens)
        for tokens in variants + indirect_variants + chain + shared_prefix_docs
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 60 < len(set(expected)) < 120
    assert (
        classes(
            documents(spark, texts),
            SimilarityConfig(bands=24, band_rows=3, block_documents=16),
        )
        == expected
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = words(14, 1)
    prefix = generate_text(40_000, 2)
    texts = [" ".join(tokens), " ".join(tokens[:12]).upper(), " ".join(tokens[3:])]
    texts += [prefix, f"{prefix} one more", f"{prefix} {generate_text(20_000, 3)}"]
    assert classes(documents(spark, texts)) == [0, 0, 2, 3, 3, 5]


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "lo mi"),
        (4, "lo mi"),
        (5, "LO  MI"),
        (6, "lo"),
        (None, "lo"),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows), "class_id", "rows", "row", "bucket"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [row[:3] for row in deduplicated_df.orderBy("doc_id").collect()] == [
        (*rows[i], "extra") for i in (7, 0, 3, 6)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert classes(table(spark, [])) == []


def test_sample_corpus_clusters_match_brute_force(spark, small_dir):
    corpus = pd.read_parquet(Path(small_dir, "documents.parquet")).sort_values("doc_id")
    result = (
        queries.near_duplicate_documents(spark, small_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    assert (
        result.class_id.tolist()
        == corpus.doc_id.iloc[brute_force_clusters(corpus.text)].tolist()
    )
    assert result.keep.sum() == result.class_id.nunique() < len(result)
