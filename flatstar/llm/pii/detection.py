"""PII detection and redaction over full documents.

Unambiguous formats produce the base spans. Candidate generators then match looser formats, possibly overlapping,
and boosted trees score each candidate by format and context. Candidates that meet their kind's threshold are added
greedily by descending probability, skipping overlaps. Texts are processed within their partition, with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.words import map_texts
from flatstar.llm.pii.candidates import PREFILTER_PATTERN, features, generate_candidates
from flatstar.llm.pii.formats import Span, find_base_spans
from flatstar.llm.pii.model import SpanModel

SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, base: boolean, chance: double>>"
)
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "base": pa.bool_(),
        "chance": pa.float64(),
    }
)
CANDIDATE_BATCH_SIZE = 20_000


def personal_data_spans(text: Column | str, model: SpanModel) -> Column:
    """Return the PII spans of `text`, sorted by `start`, then `kind`. Base spans have `chance` 1 and may overlap."""
    return map_texts(
        text,
        lambda texts: pa.array(find_spans(texts, model), pa.list_(SPAN_TYPE)),
        SPANS_SCHEMA,
    )


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and the PII `spans` of `text` for every row, including duplicates.

    Offsets are in code points, end exclusive. Null or empty texts have no spans, and long texts are not truncated.
    Probability ties go to the earlier candidate, then the longer. Other columns are ignored. Empty input returns
    no rows.
    """
    return documents.select("doc_id", personal_data_spans("text", model).alias("spans"))


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and take the first span's kind. Null texts and texts without spans are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, find_spans(texts, model))
        return pa.array(
            [
                redact(text.as_py(), spans) if spans else None
                for text, spans in text_spans
            ],
            pa.string(),
        )

    return documents.withColumn(
        "text", F.coalesce(map_texts("text", redact_batch, "string"), "text")
    )


def redaction_edits(detections: DataFrame) -> DataFrame:
    """Convert the output of `find_personal_data` to edits: `doc_id`, `start`, `end` and `replacement`."""
    spans = detections.select("doc_id", F.inline_outer("spans")).where(
        F.col("kind").isNotNull()
    )
    return spans.select(
        "doc_id",
        "start",
        "end",
        F.format_string("[%s]", F.upper("kind")).alias("replacement"),
    )


def find_spans(texts: pa.Array, model: SpanModel) -> list[list[dict]]:
    """Return the PII spans of each text as dicts matching `SPANS_SCHEMA`."""
    matched_rows = np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    text_by_row = dict(zip(matched_rows.tolist(), texts.take(matched_rows).to_pylist()))
    candidates = (
        (row, span)
        for row, text in text_by_row.items()
        for span in generate_candidates(text)
    )
    accepted: dict[int, dict[Span, float]] = defaultdict(dict)
    for batch in batched(candidates, CANDIDATE_BATCH_SIZE):
        probabilities, is_accepted = model.judge(
            np.float32([features(text_by_row[row], span) for row, span in batch])
        )
        for i in np.flatnonzero(is_accepted):
            row, span = batch[i]
            accepted[row][span] = float(probabilities[i])
    return [
        _select_spans(text_by_row[row], accepted[row]) if row in text_by_row else []
        for row in range(len(texts))
    ]


def redact(text: str, detected_spans: list[dict]) -> str:
    """Redact the given spans, then repeat for any base spans exposed by redacting adjacent text."""
    spans = [Span(span["kind"], span["start"], span["end"]) for span in detected_spans]
    while spans:
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span.reading_order):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
        spans = find_base_spans(text)
    return text


def _select_spans(text: str, accepted: dict[Span, float]) -> list[dict]:
    base_spans = find_base_spans(text)
    selected = {span: {"base": True, "chance": 1.0} for span in base_spans}
    covered = np.zeros(len(text), dtype=bool)
    for span in base_spans:
        covered[span.start : span.end] = True
    for span in sorted(
        accepted, key=lambda span: (-accepted[span], span.start, -span.end, span.kind)
    ):
        if not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            selected[span] = {"base": False, "chance": accepted[span]}
    return [
        span._asdict() | selected[span]
        for span in sorted(selected, key=lambda span: span.reading_order)
    ]
