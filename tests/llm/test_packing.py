"""Test split points against a quadratic-time reference, and packed sequences against the tokenizer's output."""

import random
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from flatstar.llm import queries
from flatstar.llm.settings import PACKING_TOKENIZER
from flatstar.llm.tokens.encoding import tokenizer_file
from flatstar.llm.tokens.packing import PackingConfig, find_optimal_cuts, pack_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def pack_to_pandas(df, config):
    segments = pack_sequences(df, tokenizer_file(PACKING_TOKENIZER), config).toPandas()
    return segments.sort_values(["sequence_id", "offset"], ignore_index=True)


def assert_matches_token_stream(segments, texts, max_length):
    encodings = Tokenizer.from_file(
        tokenizer_file(PACKING_TOKENIZER)
    ).encode_batch_fast([text or "" for text in texts])
    token_counts = [len(encoding) + 1 for encoding in encodings]
    assert np.frombuffer(b"".join(segments.ids), "<u4").tolist() == [
        token for encoding in encodings for token in [*encoding.ids, 2]
    ]
    assert (segments.ids.map(len) == 4 * segments.length).all() and (
        segments.length > 0
    ).all()
    assert (
        segments.offset
        == segments.groupby("sequence_id").length.cumsum() - segments.length
    ).all()
    assert (segments.offset + segments.length <= max_length).all()
    by_document = segments.groupby((segments.start == 0).cumsum())
    assert (segments.start == by_document.length.cumsum() - segments.length).all()
    assert (
        by_document.length.sum().tolist()
        == by_document.doc_tokens.min().tolist()
        == token_counts
    )


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_have_minimum_cost(seed):
    rng, max_length = random.Random(seed), 20
    positions = np.cumsum(
        [0, *(rng.randint(1, max_length) for _ in range(60))]
    ).tolist()
    penalties = {position: rng.choice([0, 3, 15]) for position in positions}

    def compute_cost(start, end):
        return (
            max_length - (end - start) + penalties[end]
            if end - start <= max_length
            else np.inf
        )

    min_costs = {0: 0}
    for end in positions[1:]:
        min_costs[end] = min(
            prefix_cost + compute_cost(start, end)
            for start, prefix_cost in min_costs.items()
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), max_length)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert (
        sum(compute_cost(*window) for window in pairwise(cuts))
        == min_costs[positions[-1]]
    )


def test_shards_preserve_order_and_are_independent_of_partitioning(spark, configure):
    texts = [
        generate_text(random.Random(seed).choice([3, 40, 600]), seed)
        for seed in range(300)
    ]
    input_df = table(spark, [(i**3 - 500, text) for i, text in enumerate(texts)][::-1])
    config = PackingConfig(end_id=2, length=512, shard_bytes=60_000)
    segments = pack_to_pandas(input_df, config)
    assert_matches_token_stream(segments, texts, 512)
    assert (segments.sequence_id // 2**40).nunique() > 3
    assert segments.length.sum() > 0.93 * 512 * segments.sequence_id.nunique()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert segments.equals(pack_to_pandas(input_df.repartition(5), config))


def test_prefers_document_boundaries_then_sentence_boundaries(spark):
    segments = pack_to_pandas(
        documents(spark, ["a b. c d", "e f g. h i j k. l m"]),
        PackingConfig(end_id=2, length=8),
    )
    assert segments[["doc_id", "start", "length", "offset"]].values.tolist() == [
        [0, 0, 6, 0],
        [1, 0, 4, 0],
        [1, 4, 8, 0],
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a"),
        (50, "a"),
        (50, "b"),
        (60, None),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows[::-1]), "shard", "start", "ids"
    )
    assert_matches_token_stream(
        pack_to_pandas(input_df, PackingConfig(end_id=2, shard_bytes=200_000)),
        [text for _, text in rows],
        4096,
    )
    assert pack_to_pandas(table(spark, []), PackingConfig(end_id=2)).empty
    assert pack_to_pandas(
        documents(spark, [None, ""]), PackingConfig(end_id=2)
    ).offset.tolist() == [0, 1]


def test_sample_corpus_has_low_padding_overhead(spark, data_dir):
    segments = queries.packed_sequences(spark, data_dir).toPandas()
    assert (
        segments.groupby("doc_id").length.sum()
        == segments.groupby("doc_id").doc_tokens.max()
    ).all()
    assert segments.length.sum() > 0.98 * 4096 * segments.sequence_id.nunique()
