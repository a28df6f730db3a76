"""Parse raw export records and validate them for staging.

A record can be rejected at one of two stages. At `parse`, a required field is missing or unparsable.
At `constraint`, all required fields were parsed, but the record violates a staging table constraint.
An unparsable optional field just becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.functions.logic import any_of, pushdown_barrier
from flatstar.functions.numbers import (
    finite_or_null,
    is_infinite,
    point_number,
    whole,
    with_decimal_point,
)
from flatstar.functions.text import stripped
from flatstar.schemas import (
    INTEGER_RANGES,
    NUMERIC_FIELDS,
    OFFER_FIELDS,
    TEXT_FIELDS,
    MAX_TEXT_LENGTH,
    VALIDATION_COLUMNS,
)

PARSE = "parse"
CONSTRAINT = "constraint"

# A record missing any of these fields is rejected at the parse stage. Samples display them in this order.
REQUIRED_FIELDS = (
    "price",
    "price_per_meter",
    "rooms",
    "year",
    "population",
    "longitude",
    "latitude",
    "offer_type",
    "market",
    "city_name",
    "voivodeship",
)
REASON_FORMAT = "  %s: Missing or invalid (raw value: '%s')"


def text_of(field: str) -> Column:
    """Return the `parse_fields` output column holding a field's trimmed text."""
    return F.col(f"text_{field}")


def number_of(field: str) -> Column:
    """Return the `parse_fields` output column holding a field's numeric value before range checks."""
    return F.col(f"number_{field}")


def parse_fields(records: DataFrame) -> DataFrame:
    """Cast the export fields to their types, keeping `raw_<field>` and the `text_of` and `number_of` columns."""
    # Trimming in a loop keeps the generated code small enough for the JVM to compile it.
    return (
        records.withColumn("texts", F.transform(F.array(*OFFER_FIELDS), stripped))
        .withColumnsRenamed({field: f"raw_{field}" for field in OFFER_FIELDS})
        .withColumns(
            {
                f"text_{field}": F.get("texts", index)
                for index, field in enumerate(OFFER_FIELDS)
            }
        )
        .withColumns(
            {
                f"number_{field}": with_decimal_point(text_of(field))
                for field in NUMERIC_FIELDS
            }
        )
        .withColumns(
            {
                f"number_{field}": point_number(number_of(field))
                for field in NUMERIC_FIELDS
            }
        )
        .withColumns({field: _cast_field(field) for field in OFFER_FIELDS})
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse the export fields and add the validation columns `stage`, `failed_fields` and `reasons`.

    All three are null for accepted records. Rejected records also keep their original values as `raw_<field>`.
    """
    parse_failures = {
        field: _fails_parsing(field)
        for field in OFFER_FIELDS
        if _is_checked_on_parsing(field)
    }
    constraint_failures = {
        field: F.col(field).isNull() for field in ("month", "year", "population")
    }
    stage = F.when(any_of(parse_failures.values()), PARSE).when(
        any_of(constraint_failures.values()), CONSTRAINT
    )
    parse_failed = F.col("stage") == PARSE
    is_rejected = F.col("stage").isNotNull()
    failed_fields = F.when(parse_failed, _failed_field_names(parse_failures)).when(
        is_rejected, _failed_field_names(constraint_failures)
    )
    reasons = [
        F.when(failed, F.format_string(REASON_FORMAT, F.lit(field), text_of(field)))
        for field, failed in parse_failures.items()
    ]
    return (
        parse_fields(records)
        .withColumn("stage", pushdown_barrier(stage))
        .select(
            *records.columns,
            "stage",
            failed_fields.alias("failed_fields"),
            F.when(parse_failed, F.concat_ws("\n", *reasons)).alias("reasons"),
            *(
                F.when(is_rejected, F.col(f"raw_{field}")).alias(f"raw_{field}")
                for field in OFFER_FIELDS
            ),
        )
    )


def is_accepted() -> Column:
    """Return whether a row from `validate_records` passed validation."""
    return F.col("stage").isNull()


def accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows from `validate_records`, with typed fields for staging."""
    return validated_df.where(is_accepted()).drop(
        *VALIDATION_COLUMNS, *(f"raw_{field}" for field in OFFER_FIELDS)
    )


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows from `validate_records`, with validation columns and raw field values."""
    rejects_df = validated_df.where(~is_accepted()).drop(*OFFER_FIELDS)
    return rejects_df.withColumnsRenamed(
        {f"raw_{field}": field for field in OFFER_FIELDS}
    )


def _cast_field(field: str) -> Column:
    if field in TEXT_FIELDS:
        return F.when(
            text_of(field) != "", F.substring(text_of(field), 1, MAX_TEXT_LENGTH)
        )
    if field in INTEGER_RANGES:
        return whole(number_of(field), *INTEGER_RANGES[field]).cast(OFFER_FIELDS[field])
    return finite_or_null(number_of(field))


def _is_checked_on_parsing(field: str) -> bool:
    return field in REQUIRED_FIELDS or field == "floor"


def _fails_parsing(field: str) -> Column:
    if field == "floor":
        return is_infinite(number_of(field))
    if field in ("year", "population"):
        # Any finite number passes here; the range is checked at the constraint stage.
        return finite_or_null(number_of(field)).isNull()
    return F.col(field).isNull()


def _failed_field_names(failures: dict[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(failed, field) for field, failed in failures.items())
    )
