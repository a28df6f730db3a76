"""Test piecewise encoding and incremental token counts against full-text tokenization."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from flatstar.llm import queries
from flatstar.llm.settings import COUNTING_TOKENIZER, PACKING_TOKENIZER
from flatstar.llm.tokens.counting import count_tokens, update_counts
from flatstar.llm.tokens.encoding import PieceEncoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

EDIT_SCHEMA = "doc_id long, start long, end long, replacement string"
# Fragments whose pre-token boundaries depend on the adjacent text.
FRAGMENTS = [
    *"ab1 ' \n.Σé😀\t\xa0　̸́<\x85\x1c",
    "  ",
    "'s",
    "'ll",
    "the",
    "\r\n",
    "<|endoftext|>",
]


@cache
def encoder(name):
    return PieceEncoder.load(tokenizer_file(name))


def reference_token_counts(texts):
    return [
        len(ids)
        for ids in encoder(COUNTING_TOKENIZER).encode_each(pa.array(texts)).to_pylist()
    ]


def generate_random_edits(texts, rng):
    """Return rows of random non-overlapping edits and the resulting texts."""
    edits, edited_texts = [], []
    for doc_id, text in enumerate(texts):
        limit = len(text)
        for start in sorted(
            rng.sample(range(len(text) + 1), min(len(text) + 1, 4)), reverse=True
        ):
            end = min(start + rng.choice([0, 1, 2, 60, 10_000]), limit)
            replacement = "".join(
                rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 3, 400]))
            )
            edits.append((doc_id, start, end, replacement))
            text = text[:start] + replacement + text[end:]
            limit = start
        edited_texts.append(text)
    return edits, edited_texts


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    expected = encoder(name).encode_each(pa.array(texts))
    encoded = encoder(name).encode(pa.array(["before", *texts])[1:])
    assert encoded.all_ids().tolist() == expected.flatten().to_pylist()
    assert (
        encoded.tokens_before()[encoded.text_starts].tolist()
        == expected.offsets.to_pylist()
    )


def test_rejects_tokenizer_that_adds_prefix_space(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="doesn't split"):
        PieceEncoder.load(str(tmp_path / "prefixed.json"))


def test_persisted_trees_stay_correct_across_edit_batches(spark, tmp_path):
    rng = random.Random(1)
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 2, 100, 900])))
        for _ in range(300)
    ]
    counts_df = count_tokens(documents(spark, texts), tokenizer_path)
    for batch_index in range(3):
        previous_counts = reference_token_counts(texts)
        edits, texts = generate_random_edits(texts, rng)
        update_counts(
            counts_df, tokenizer_path, table(spark, edits, EDIT_SCHEMA)
        ).write.parquet(str(tmp_path / str(batch_index)))
        counts_df = spark.read.parquet(str(tmp_path / str(batch_index)))
        results = (
            counts_df.orderBy("doc_id")
            .select("text", "tokens_before", "n_tokens", "edits_refused")
            .collect()
        )
        assert results == list(
            zip(texts, previous_counts, reference_token_counts(texts), [0] * len(texts))
        )


def test_edit_to_long_text_reencodes_only_surrounding_text(spark):
    text = generate_text(100_000, 1)
    edits_df = table(spark, [(0, 300_000, 300_003, "new words")], EDIT_SCHEMA)
    row = count_tokens(
        documents(spark, [text]), tokenizer_file(COUNTING_TOKENIZER), edits_df
    ).first()
    assert [row.n_tokens] == reference_token_counts(
        [f"{text[:300_000]}new words{text[300_003:]}"]
    )
    assert 0 < row.chars_reencoded < 300


def test_handles_edge_case_rows_and_invalid_edits(spark, without_broadcasts):
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "one two three"),
        (50, "one two three"),
    ]
    valid_edits = [
        (0, 0, 0, "new"),
        (50, 0, 4, None),
        (50, 0, 4, ""),
        (99, 0, 0, "unknown"),
        (None, 0, 0, "unknown"),
    ]
    invalid_edits = [
        (50, 2, 6, "overlaps"),
        (50, 9, 99, "beyond"),
        (50, None, 5, "nowhere"),
        (50, -1, 0, "before"),
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, rows), "tree", "edits", "n_tokens"
    )
    results = (
        count_tokens(
            edge_case_df,
            tokenizer_path,
            table(spark, valid_edits + invalid_edits, EDIT_SCHEMA),
        )
        .orderBy("doc_id")
        .collect()
    )
    expected_texts = ["no id", "new", *EDGE_CASE_TEXTS[1:], "two three", "two three"]
    assert [(row.text, row.n_tokens) for row in results] == list(
        zip(expected_texts, reference_token_counts(expected_texts))
    )
    assert (results[-1].edits_applied, results[-1].edits_refused) == (1, 4)
    assert count_tokens(
        table(spark, []), tokenizer_path, table(spark, [], EDIT_SCHEMA)
    ).isEmpty()


def test_sample_corpus_counts_change_only_for_redacted_documents(spark, small_dir):
    counts_pdf = queries.redacted_token_counts(spark, small_dir).toPandas()
    unedited_pdf = counts_pdf[counts_pdf.edits_applied == 0]
    assert (
        0 < len(unedited_pdf) < len(counts_pdf)
        and counts_pdf.n_tokens.sum() < counts_pdf.tokens_before.sum()
    )
    assert (
        unedited_pdf.n_tokens == unedited_pdf.tokens_before
    ).all() and not unedited_pdf.chars_reencoded.any()
