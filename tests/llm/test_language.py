"""Test Viterbi decoding against exhaustive search, and span detection on synthetic languages."""

import itertools
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from flatstar.llm import queries
from flatstar.llm.language.identification import fit_languages, identify_languages
from flatstar.llm.language.viterbi import best_paths
from tests.llm.corpus import documents, table, with_conflicting_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "soft": ["la", "mi", "no", "lu", "ma", "ne"],
    "hard": ["krz", "tok", "pak", "zgr", "ek", "rut"],
    "east": ["да", "ло", "ми", "ру", "не", "ка"],
}


def generate_language_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(1, 6)
    ]
    return fit_languages(
        table(
            spark,
            [*rows, (6, "la la", None), (7, None, "mute"), (None, "42", "mute")],
            LABELLED_SCHEMA,
        )
    )


def collect_language_predictions(df, model):
    return identify_languages(df, model).orderBy("doc_id").collect()


def test_viterbi_paths_are_optimal():
    rng = np.random.default_rng(0)
    scores = 2 * rng.normal(size=(30, 3))
    lengths = rng.integers(0, 7, size=40)
    codes = rng.integers(0, 30, size=lengths.sum())

    def score_path(sequence, labels):
        return scores[sequence, list(labels)].sum() - 1.5 * np.count_nonzero(
            np.diff(labels)
        )

    offsets = lengths.cumsum()[:-1]
    for sequence, path in zip(
        np.split(codes, offsets),
        np.split(best_paths(scores, codes, lengths, 1.5), offsets),
    ):
        best_score = max(
            score_path(sequence, labels)
            for labels in itertools.product(range(3), repeat=len(sequence))
        )
        assert score_path(sequence, path) == pytest.approx(best_score)


def test_detects_language_spans_and_ignores_isolated_foreign_word(spark, model):
    passages = [
        f"{generate_language_text('soft', 30)} ek {generate_language_text('soft', 30)}",
        generate_language_text("hard", 12).upper(),
        generate_language_text("soft", 9),
    ]
    text = "😀 " + ". ".join(passages) + "!"
    (row,) = collect_language_predictions(documents(spark, [text]), model)
    assert [text[span.start : span.end] for span in row.spans] == passages
    assert [span.lang for span in row.spans] == ["soft", "hard", "soft"]
    assert row.lang_pred == "soft" and 0.6 < row.score < 0.95


def test_script_restricts_candidate_languages_for_single_unseen_word(spark, model):
    (row,) = collect_language_predictions(
        documents(spark, ["lami nolu щ mane lama"]), model
    )
    assert [span.lang for span in row.spans] == ["soft", "east", "soft"]


def test_long_text_is_not_truncated(spark, model):
    (row,) = collect_language_predictions(
        documents(
            spark,
            [
                f"{generate_language_text('soft', 10_000)} {generate_language_text('hard', 30_000)}"
            ],
        ),
        model,
    )
    assert row.lang_pred == "hard" and len(row.spans) == 2


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        (None, "lami"),
        (0, None),
        (1, ""),
        (2, "12 ́ 😀"),
        (3, "tokpak"),
        (3, "tokpak"),
        (4, "漢字"),
    ]
    predictions = collect_language_predictions(
        with_conflicting_columns(table(spark, rows), "score", "verdict", "lang"), model
    )
    assert model.languages == ("east", "hard", "soft")
    assert [row.lang_pred for row in predictions[:-1]] == [
        "soft",
        "und",
        "und",
        "und",
        "hard",
        "hard",
    ]
    assert [(row.score, row.spans) for row in predictions[1:4]] == [(0, [])] * 3
    assert predictions[-1].lang_pred in model.languages and predictions[-1].score < 0.6
    assert [
        row.lang_pred
        for row in collect_language_predictions(documents(spark, ["", None]), model)
    ] == ["und", "und"]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert collect_language_predictions(table(spark, []), model) == []
    assert collect_language_predictions(
        documents(spark, ["lami"]), fit_languages(table(spark, [], LABELLED_SCHEMA))
    ) == [(0, "und", 0, [])]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(
            table(spark, [(1, "a", "x"), (2, "b", "y")], LABELLED_SCHEMA),
            max_languages=1,
        )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).drop("spans").toPandas()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(Path(data_dir, "documents.parquet"))
    )
    assert (
        predictions.score.between(0, 1).all()
        and (held_out.lang_pred == held_out.lang).mean() >= 0.98
    )
