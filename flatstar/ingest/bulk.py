"""Strict bulk load: fields are read by position, with no trimming or repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.functions.logic import all_of, pushdown_barrier
from flatstar.functions.numbers import (
    digits_number,
    finite_or_null,
    point_number,
    whole,
)
from flatstar.schemas import (
    INTEGER_RANGES,
    OFFER_FIELDS,
    OPTIONAL_FIELDS,
    STAGING,
    TEXT_FIELDS,
    MAX_TEXT_LENGTH,
    Table,
)
from flatstar.sources.warehouse import Warehouse

REJECTED_LINES = Table(
    "refused_lines", {"delivery": "string", "line_no": "bigint", "line": "string"}
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into typed fields and add a `loads` flag that is true if all of them are valid."""
    text_cols = {
        f"text_{field}": F.get("fields", index)
        for index, field in enumerate(OFFER_FIELDS)
    }
    is_loadable = all_of(
        [F.size("fields") == len(OFFER_FIELDS), *map(_is_valid, OFFER_FIELDS)]
    )
    return (
        lines.withColumn("fields", F.split("line", ","))
        .withColumns(text_cols)
        .withColumns({field: _parse_field(field) for field in OFFER_FIELDS})
        .withColumns({field: _null_if_out_of_range(field) for field in OFFER_FIELDS})
        .select(
            *lines.columns, *OFFER_FIELDS, pushdown_barrier(is_loadable).alias("loads")
        )
    )


def bulk_load(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `staging` with the valid rows of `Deliveries.lines` and `refused_lines` with the rest.

    Returns `loaded`, `refused` and the control total `price_sum` for each delivery with at least one line.
    """
    validated_df = validate_lines(lines)
    # A strict load treats every line as one record.
    staging_df = validated_df.where("loads").withColumnRenamed("line_no", "record_no")
    warehouse.replace_all(
        {STAGING: staging_df, REJECTED_LINES: validated_df.where(~F.col("loads"))}
    )
    return (
        warehouse.read(STAGING)
        .unionByName(warehouse.read(REJECTED_LINES), allowMissingColumns=True)
        .groupBy("delivery")
        .agg(
            F.count("price").alias("loaded"),
            F.count("line").alias("refused"),
            F.sum("price").alias("price_sum"),
        )
    )


def _parse_field(field: str) -> Column:
    text = F.col(f"text_{field}")
    if field in TEXT_FIELDS:
        return text
    return digits_number(text) if field in INTEGER_RANGES else point_number(text)


def _null_if_out_of_range(field: str) -> Column:
    value = F.col(field)
    if field in TEXT_FIELDS:
        return F.when(F.length(value).between(1, MAX_TEXT_LENGTH), value)
    if field in INTEGER_RANGES:
        return whole(value, *INTEGER_RANGES[field]).cast(OFFER_FIELDS[field])
    return finite_or_null(value)


def _is_valid(field: str) -> Column:
    has_value = F.col(field).isNotNull()
    return (
        has_value | F.col(f"text_{field}").eqNullSafe("")
        if field in OPTIONAL_FIELDS
        else has_value
    )
