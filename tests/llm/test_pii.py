"""Test base PII spans against reference regexes, and model predictions on unseen texts. All addresses and numbers are fictional."""

import hashlib
import re
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatstar.llm import queries
from flatstar.llm.pii.detection import (
    find_personal_data,
    find_spans,
    redact,
    redact_personal_data,
)
from flatstar.llm.pii.examples import generate_synthetic_text, generate_synthetic_texts
from flatstar.llm.pii.formats import BASE_KINDS, find_base_spans
from flatstar.llm.pii.model import fit_span_model, threshold
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns

FRAGMENTS = [
    *"a@.-+ 1(é٣",
    "@b.c",
    "255.",
    "256.",
    "007.",
    "1.2",
    "4111",
    " 1111",
    "4111111111111111",
    "+49 30 1234",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_texts(spark))


def find_spans_with_regex(text):
    def extract_digits(candidate):
        return [int(character) for character in candidate if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                n if position % 2 == 0 else 2 * n - 9 * (n > 4)
                for position, n in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(extract_digits(candidate)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def redact_text(text, model):
    return redact(text, find_spans(pa.array([text]), model)[0])


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == find_spans_with_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Write to jane [at] example [dot] org today.", "Write to [EMAIL] today."),
        (
            "You can call (415) 555-0134, or 415-555-0199.",
            "You can call [PHONE], or [PHONE].",
        ),
        (
            "My SSN is 219-09-9999 and I was born 03/07/1984.",
            "My SSN is [NATIONAL_ID] and I was born [BIRTH_DATE].",
        ),
        ("Pay into DE89 3704 0044 0532 0130 00 now", "Pay into [IBAN] now"),
        (
            "He lives at 221 Maple Street with a cat.",
            "He lives at [ADDRESS] with a cat.",
        ),
        ("seen from 2001:db8::8a2e:370 twice", "seen from [IP] twice"),
        ("card 4111 1111 1111 1111 12/29 thanks", "card [CARD] 12/29 thanks"),
        ("ring +1 (826) 555-4081 190.137.223.204 soon", "ring [PHONE] [IP] soon"),
        ("from 97.51.17.173 4111111111111111 and", "from [IP] [CARD] and"),
        ("root@10.0.0.1 logged in", "[EMAIL] logged in"),
    ],
)
def test_personal_data_is_redacted(model, text, expected):
    assert redact_text(text, model) == expected


@pytest.mark.parametrize(
    "text",
    [
        "Order 4155550134 was published 03/07/1984.",
        "ISBN 978-3-161-48410-0, version 10.2.300.4512, from 1999-2004.",
        "The town has 1 250 000 people; read more at example.com at 10:30:15.",
        "lo mi 9807915762804491 ta",
    ],
)
def test_hard_negatives_are_not_redacted(model, text):
    assert redact_text(text, model) == text


def test_precision_recall_and_calibration_on_unseen_texts(model):
    texts, true_spans = zip(
        *(generate_synthetic_text(Random(seed)) for seed in range(100_000, 101_000))
    )
    predicted_spans = find_spans(pa.array(texts), model)
    expected = {
        (row, span["kind"], span["start"], span["end"])
        for row, spans in enumerate(true_spans)
        for span in spans
    }
    predicted = {
        (row, span["kind"], span["start"], span["end"]): span
        for row, spans in enumerate(predicted_spans)
        for span in spans
    }
    is_correct, probabilities = zip(
        *(
            (key in expected, span["chance"])
            for key, span in predicted.items()
            if not span["base"]
        )
    )
    assert (
        len(expected & predicted.keys()) >= 0.9 * len(expected)
        and np.mean(is_correct) >= 0.96
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(is_correct), abs=0.02)


def test_selects_lowest_threshold_meeting_target_precision():
    probabilities = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([0, 1, 0, 1, 1])
    assert threshold(probabilities, labels, 0.75) == 0.5
    assert 0.7 < threshold(probabilities, labels, 0.9) <= 0.8
    assert threshold(probabilities, 0 * labels, 0.9) > 0.9


def test_long_repetitive_inputs_take_linear_time(model):
    texts = [
        "a" * 300_000 + "@",
        "9" * 300_000,
        "0" * 9000 + "1.1.1.1",
        "+1" + " " * 300_000,
        "a@" * 100_000,
    ]
    assert [len(spans) for spans in find_spans(pa.array(texts), model)] == [
        0,
        0,
        1,
        0,
        0,
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        (None, "😀 a@b.c"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, EDGE_CASE_TEXTS[-1] + "1.2.3.4"),
        (60, "a@b.c"),
        (60, "a@b.c"),
    ]
    edge_case_df = with_conflicting_columns(table(spark, rows), "spans", "kind")
    results = find_personal_data(edge_case_df, model).orderBy("doc_id").collect()
    assert results[0].spans == [("email", 2, 7, True, 1.0)]
    assert [len(row.spans) for row in results] == [
        1,
        *[0] * len(EDGE_CASE_TEXTS),
        1,
        1,
        1,
    ]
    redacted_df = redact_personal_data(edge_case_df, model)
    assert redacted_df.columns == edge_case_df.columns
    expected = [
        "😀 [EMAIL]",
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + "[IP]",
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == expected


def test_empty_tables(spark, model):
    assert find_personal_data(table(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="too few candidates"):
        fit_span_model(generate_synthetic_texts(spark, 0))


def test_sample_corpus_report_matches_reference_regexes(spark, data_dir):
    report_pdf = queries.personal_data_report(spark, data_dir).toPandas()
    for row in report_pdf.merge(
        pd.read_parquet(Path(data_dir, "documents.parquet"))
    ).itertuples():
        spans = sorted(find_spans_with_regex(row.text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            getattr(row, f"n_{kind}") == sum(span[0] == kind for span in spans)
            for kind in BASE_KINDS
        )
    assert report_pdf.n_email.sum() > 0
