"""Test the pipeline on the sample corpus with injected documents. Their toxic text and email address are fictional."""

import shutil
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from flatstar.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

INJECTED_DOCUMENTS = {
    9001: f"{generate_text(200, 1)} you stupid worthless idiot, pathetic scum",
    9002: generate_text(300, 2),
    9003: generate_text(300, 2),
    9004: f"{generate_text(300, 2)} and a little more",
    9005: f"{generate_text(100, 3)} jane@example.org {generate_text(100, 4)}",
    9006: None,
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_ROWS = [
    (None, "no id", "en", "a", 5),
    (1, None, None, None, None),
    (2, "", "en", "b", 0),
    *[(3, "lo mi", None, "c", 5)] * 2,
    (4, EDGE_CASE_TEXTS[-1], "en", None, None),
]


def test_each_stage_consumes_previous_stage_output(
    spark, small_dir, tmp_path, monkeypatch
):
    corpus_pdf = pd.read_parquet(Path(small_dir, "documents.parquet"))
    injected_pdf = pd.DataFrame(
        {
            "doc_id": INJECTED_DOCUMENTS.keys(),
            "text": INJECTED_DOCUMENTS.values(),
            "n_chars": 0,
        }
    )
    pd.concat([corpus_pdf, injected_pdf]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    shutil.copy(Path(small_dir, "labels.parquet"), tmp_path)
    stage_outputs = []

    def materialize_and_capture(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    packed_pdf = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert len(stage_outputs) == 5 and all(
        df.columns == list(corpus_pdf.columns) for df in stage_outputs[:-1]
    )
    non_toxic_pdf, deduplicated_pdf, redacted_pdf, mixed_pdf = (
        df.toPandas().set_index("doc_id") for df in stage_outputs[:-1]
    )

    assert INJECTED_DOCUMENTS.keys() - set(non_toxic_pdf.index) == {9001} and len(
        non_toxic_pdf
    ) > 0.8 * len(corpus_pdf)
    assert (
        INJECTED_DOCUMENTS.keys() & set(deduplicated_pdf.index) == {9002, 9005, 9006}
        and deduplicated_pdf.text.is_unique
    )
    assert (
        set(redacted_pdf.index)
        == set(deduplicated_pdf.index)
        < set(non_toxic_pdf.index)
    )
    assert redacted_pdf.text[9005] == INJECTED_DOCUMENTS[9005].replace(
        "jane@example.org", "[EMAIL]"
    )
    assert redacted_pdf.text[9002] == INJECTED_DOCUMENTS[9002] and redacted_pdf.n_chars[
        9005
    ] == len(redacted_pdf.text[9005])
    assert mixed_pdf.index.is_unique and set(mixed_pdf.index) < set(redacted_pdf.index)
    assert (
        set(packed_pdf.doc_id) == set(mixed_pdf.index)
        and packed_pdf.groupby("sequence_id").length.sum().max() <= 4096
    )


def test_mixing_keeps_all_rows_when_corpus_matches_target_weights(spark, tmp_path):
    rows = [
        (doc_id, "lo mi ta", "en" if doc_id % 4 else "fr", "a", 8)
        for doc_id in range(400)
    ]
    assert (
        corpus_pipeline.mix(spark, table(spark, rows, SCHEMA), tmp_path).count() == 400
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [None, 1, 2, 3, 3, 4]),
        ("near_dedup", [None, 1, 3, 4]),
        ("pii", [None, 1, 2, 3, 3, 4]),
        ("mixing", [None, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, tmp_path, name, kept
):
    pd.DataFrame({"doc_id": [3, 99], "toxic": [0, 1]}).to_parquet(
        tmp_path / "labels.parquet"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_df = with_conflicting_columns(
        table(spark, EDGE_CASE_ROWS, SCHEMA),
        "toxic",
        "class_id",
        "spans",
        "path",
        "shard",
    )
    result_df = stage(spark, edge_case_df, tmp_path)
    if name == "packing":
        result_df = result_df.where("start = 0")
    else:
        assert result_df.dtypes == edge_case_df.dtypes
    assert [
        doc_id for (doc_id,) in result_df.select("doc_id").orderBy("doc_id").collect()
    ] == kept
    assert stage(spark, table(spark, [], SCHEMA), tmp_path).isEmpty()
