"""Test the label model on simulated labelling functions, and the classifier on held-out documents. All toxic text is synthetic."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from flatstar.llm import queries
from flatstar.llm.toxicity.classifier import drop_toxic, fit_toxicity, score_toxicity
from flatstar.llm.toxicity.label_model import fit_label_model
from flatstar.llm.toxicity.lexicon import Lexicon, mine_lexicon
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, toxic int"
UNLISTED_INSULTS = [
    f"zork{ending}" for ending in ("a", "el", "ish", "on", "ut", "ers", "ia", "om")
]
UNRELATED_INSULTS = ["zork", "quux", "fwip", "jixy", "wozz", "hyxx", "cwum", "yazz"]


def generate_corpus(insults, count=400):
    """Generate texts, inserting insults into every fifth one."""
    rng = random.Random(3)
    word_lists = [
        words(60, doc_id) + rng.sample(insults, 4) * (doc_id % 5 == 0)
        for doc_id in range(count)
    ]
    return [" ".join(rng.sample(word_list, len(word_list))) for word_list in word_lists]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (1, 1),
        (201, None),
        (999, 1),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, [*generate_corpus(UNLISTED_INSULTS), None]),
        table(spark, labels, LABEL_SCHEMA),
    )


def collect_scores(df, model):
    return [row.score for row in score_toxicity(df, model).orderBy("doc_id").collect()]


def mined(spark, rows, max_terms=4096):
    return mine_lexicon(
        table(spark, rows, "text string, toxic boolean"), max_terms
    ).terms


def generate_labelled_corpus(insults):
    return [
        (text, doc_id % 5 == 0) for doc_id, text in enumerate(generate_corpus(insults))
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(40_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.8, 0.5, 0.4], [0.02, 0.05, 0.1, 0.01, 0.3]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    prior_accuracies = np.array([0.6] * 4 + [0.1] * 3)
    label_model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), prior_accuracies
    )

    assert np.allclose(
        label_model.accuracies,
        [is_toxic[fired > 0].mean() for fired in votes.T],
        atol=0.07,
    )
    assert (
        label_model.correlations[4, 5] > 0.95
        and abs(label_model.correlations[0, 1]) < 0.1
    )
    assert (
        label_model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]]))[0] < 0.1
    ), "three echoes of a poor voter are one vote"
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_toxic)
        > 0.94
        > np.mean((votes.sum(axis=1) >= 4) == is_toxic)
    )


def test_lexicon_returns_first_matching_term():
    term_indices = Lexicon(["zorka", "zor*", "é*"]).match(
        pa.array(["zorka", "zorkel", "zo", "été", ""])
    )
    assert term_indices.tolist() == [0, 1, 3, 2, 3]


def test_learns_unlisted_insults_from_labels_and_generalizes_to_unseen_forms(
    spark, model
):
    texts = [
        f"{generate_text(80, -1)} zorkette ZORKISTE zorkum, zorkly!",
        generate_text(80, -2),
        generate_text(30_000, -3),
    ]
    toxic_score, clean_score, long_clean_score = collect_scores(
        documents(spark, texts), model
    )
    assert toxic_score > 0.9 and max(clean_score, long_clean_score) < 0.1
    assert all(term.startswith("zor") for term in model.panel.mined.terms)


def test_long_duplicated_text_does_not_displace_insults_from_lexicon(spark):
    duplicates = [
        (f"{generate_text(4000, -4)} {' '.join(UNRELATED_INSULTS[:4])}", True)
    ] * 300
    assert sorted(
        mined(spark, generate_labelled_corpus(UNRELATED_INSULTS) + duplicates)
    ) == sorted(UNRELATED_INSULTS)


def test_max_terms_limits_lexicon_size_not_candidate_count(spark, without_broadcasts):
    rows = generate_labelled_corpus(UNRELATED_INSULTS)
    assert sorted(mined(spark, rows, max_terms=8)) == sorted(UNRELATED_INSULTS)


def test_raises_when_lexicon_exceeds_max_terms(spark):
    with pytest.raises(ValueError, match="more than 7 terms"):
        mined(spark, generate_labelled_corpus(UNRELATED_INSULTS), max_terms=7)


def test_credits_of_rejected_terms_are_reassigned(spark):
    # Two sets of benign words outrank the rare insult and are credited with its documents in turn; it appears alone only once.
    insults = " ".join(UNRELATED_INSULTS[:4])
    benign_words = "ab ac ad af ob oc od of"
    toxic_texts = (
        [f"{insults} {benign_words}"] * 40 + [f"yazz {benign_words}"] * 3 + ["yazz"]
    )
    rows = [(text, True) for text in toxic_texts] + [(benign_words, False)] * 5
    # Insert numbers to prevent deduplication without adding any words.
    numbered_rows = [
        (text.replace(" ", f" {index} "), label)
        for index, (text, label) in enumerate(rows)
    ]
    assert sorted(mined(spark, numbered_rows)) == sorted(
        [*UNRELATED_INSULTS[:4], "yazz"]
    )


def test_exact_and_near_duplicates_count_once(spark):
    text = f"{generate_text(100, -5)} {UNRELATED_INSULTS[0]}"
    duplicates = [(text, True)] * 2000 + [
        (f"{text} {index}", True) for index in range(2000)
    ]
    assert sorted(
        mined(spark, generate_labelled_corpus(UNRELATED_INSULTS) + duplicates)
    ) == sorted(UNRELATED_INSULTS)


def test_detects_toxicity_at_end_of_long_text(spark, model):
    assert (
        collect_scores(
            documents(
                spark, [f"{generate_text(100_000, 1)} {' '.join(UNLISTED_INSULTS[:5])}"]
            ),
            model,
        )[0]
        > 0.5
    )


def test_builtin_labelling_functions_suffice_without_labels(spark):
    documents_df = documents(
        spark,
        generate_corpus(["idiot", "loser", "scum", "bastard", "stupid", "pathetic"]),
    )
    scores = collect_scores(documents_df, fit_toxicity(documents_df, sample_rows=300))
    assert [score >= 0.5 for score in scores] == [
        doc_id % 5 == 0 for doc_id in range(400)
    ]


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "lo"),
        (1, ""),
        (99, " ".join(UNLISTED_INSULTS)),
    ]
    edge_case_df = with_conflicting_columns(table(spark, rows), "score", "toxic")
    non_toxic_df = drop_toxic(edge_case_df, model)
    assert (
        non_toxic_df.columns == edge_case_df.columns
        and non_toxic_df.count() == len(rows) - 1
        and non_toxic_df.where("doc_id = 99").isEmpty()
    )
    assert all(0 <= score <= 1 for score in collect_scores(edge_case_df, model))


def test_model_fitted_on_empty_table_predicts_non_toxic(spark):
    empty_df = table(spark, [])
    empty_model = fit_toxicity(empty_df, table(spark, [], LABEL_SCHEMA))
    assert (
        collect_scores(empty_df, empty_model) == []
        and collect_scores(documents(spark, ["lo mi"]), empty_model)[0] < 0.5
    )


def test_recall_and_false_positive_rate_on_held_out_sample_documents(spark, data_dir):
    scores_pdf = queries.toxicity_scores(spark, data_dir).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(Path(data_dir, "labels.parquet"))
    )
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.75
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() <= 0.03
