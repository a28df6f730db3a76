"""Diagnostics for inspecting a delivery before or after importing it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.functions.csv_text import first_line, split_fields
from flatstar.functions.numbers import finite_or_null
from flatstar.functions.text import truncate_for_display, stripped
from flatstar.ingest.validation import (
    CONSTRAINT,
    PARSE,
    REQUIRED_FIELDS,
    validate_records,
    number_of,
    parse_fields,
    rejected_records,
    text_of,
)
from flatstar.operators.relational import sum_or_zero, top_per_group
from flatstar.schemas import OFFER_FIELDS, OPTIONAL_FIELDS, TEXT_FIELDS, MAX_TEXT_LENGTH

SAMPLE_SIZE = 20
DISPLAY_WIDTH = 100
FIELD_OUTCOMES = ("empty", "cut", "unreadable", "out_of_range", "good")


def check_headers(files: DataFrame) -> DataFrame:
    """Compare the first line of `content` with the standard header for each `file_id`."""
    expected = F.lit(list(OFFER_FIELDS))
    names = F.when(F.col("header") != "", split_fields(F.col("header"))).otherwise(
        F.array()
    )
    missing = F.array_except(expected, "names")
    extra = F.filter("names", lambda name: ~F.array_contains(expected, name))
    return (
        files.select("file_id", first_line(F.col("content")).alias("header"))
        .select("file_id", names.alias("names"))
        .select(
            "file_id",
            F.concat_ws(",", missing).alias("missing_fields"),
            F.concat_ws(",", extra).alias("extra_fields"),
            (F.col("names") == expected).alias("is_standard"),
            F.forall(missing, lambda name: name.isin(*OPTIONAL_FIELDS)).alias(
                "is_importable"
            ),
        )
    )


def count_import_outcomes(raw_offers: DataFrame) -> DataFrame:
    """Count inserted and rejected records per `batch_id`, adding a grand total row with a null ID."""
    stages = {
        "inserted": None,
        "parse_rejected": PARSE,
        "constraint_rejected": CONSTRAINT,
    }
    counts = [
        F.count_if(F.col("stage").eqNullSafe(stage)).alias(name)
        for name, stage in stages.items()
    ]
    per_batch = (
        validate_records(raw_offers)
        .groupBy("batch_id")
        .agg(*counts, F.count("*").alias("total"))
    )
    grand_total = per_batch.agg(
        *(sum_or_zero(name).alias(name) for name in (*stages, "total"))
    )
    return per_batch.unionByName(grand_total, allowMissingColumns=True)


def format_required_fields() -> Column:
    """Format the required fields of a raw record for display, one `name: text` line each."""
    field_lines = [
        F.concat(
            F.lit(f"{field}: "),
            truncate_for_display(stripped(F.col(field)), DISPLAY_WIDTH),
        )
        for field in REQUIRED_FIELDS
    ]
    return F.concat_ws("\n", *field_lines)


def first_parse_rejects(
    raw_offers: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first `sample_size` unparsable records of each batch, after deduplication."""
    rejects_df = (
        rejected_records(validate_records(raw_offers))
        .where(F.col("stage") == PARSE)
        .select("batch_id", "record_no", *REQUIRED_FIELDS)
        .distinct()
    )
    sample_df = top_per_group(rejects_df, ["batch_id"], ["record_no"], sample_size)
    return sample_df.select(
        "batch_id", "record_no", format_required_fields().alias("raw_values")
    )


def count_field_outcomes(records: DataFrame) -> DataFrame:
    """Count the values of each export field by import outcome (see `FIELD_OUTCOMES`).

    Records are pre-aggregated by their combination of outcomes, which has low cardinality, to avoid
    updating all 75 totals for every record.
    """
    patterns = (
        parse_fields(records)
        .groupBy(*(_field_outcome(field).alias(field) for field in OFFER_FIELDS))
        .count()
    )

    def sum_outcomes(field: str) -> Column:
        counts = [
            sum_or_zero(F.when(F.col(field) == name, F.col("count"))).alias(name)
            for name in FIELD_OUTCOMES
        ]
        return F.struct(F.lit(field).alias("field"), *counts)

    return patterns.agg(
        F.array(*map(sum_outcomes, OFFER_FIELDS)).alias("fields")
    ).select(F.inline("fields"))


def _field_outcome(field: str) -> Column:
    outcome = F.when(text_of(field) == "", "empty")
    if field in TEXT_FIELDS:
        return outcome.when(
            F.length(text_of(field)) > MAX_TEXT_LENGTH, "cut"
        ).otherwise("good")
    return (
        outcome.when(finite_or_null(number_of(field)).isNull(), "unreadable")
        .when(F.col(field).isNull(), "out_of_range")
        .otherwise("good")
    )
