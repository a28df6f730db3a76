"""Column-level checks for declared width and nullability constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.operators.relational import sum_or_zero, union_all
from flatstar.schemas import DIMENSIONS, FACT, TEXT_FIELDS, Table
from flatstar.star.model import Star
from flatstar.star.offers import STAR_COLUMN_MAPPING, count_offers_by_label

_STAR_WIDTHS = {
    name: width for dimension in DIMENSIONS for name, width in dimension.widths.items()
}


def check_staged_widths(staged: DataFrame) -> DataFrame:
    """Check each staged text field against the width of its target column in the star schema."""

    def build_field_metrics(field: str) -> Column:
        width = _STAR_WIDTHS[STAR_COLUMN_MAPPING.get(field, field)]
        length = F.when(F.col("field") == field, F.length("spelling"))
        is_null = (F.col("field") == field) & F.col("spelling").isNull()
        return F.struct(
            F.lit(field).alias("field"),
            F.lit(width).alias("max_width"),
            F.max(length).alias("longest"),
            sum_or_zero(F.when(length > width, F.col("offers"))).alias("too_long"),
            F.count_if(length > width).alias("too_long_values"),
            sum_or_zero(F.when(is_null, F.col("offers"))).alias("nulls"),
        )

    return (
        count_offers_by_label(staged)
        .agg(F.array(*map(build_field_metrics, TEXT_FIELDS)).alias("fields"))
        .select(F.inline("fields"))
    )


def check_star_constraints(star: Star) -> DataFrame:
    """Count nullability and width violations for each column of the stored star schema."""
    return union_all(
        _check_table_constraints(table, star.table(table))
        for table in (*DIMENSIONS, FACT)
    )


def _check_table_constraints(table: Table, df: DataFrame) -> DataFrame:
    def build_column_metrics(name: str) -> Column:
        width = table.widths.get(name)
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(name not in table.optional).alias("is_required"),
            F.count_if(F.col(name).isNull()).alias("nulls"),
            F.lit(width).cast("int").alias("max_width"),
            F.count_if(F.length(name) > width if width else F.lit(False)).alias(
                "too_long"
            ),
        )

    passed = (F.col("too_long") == 0) & ~(F.col("is_required") & (F.col("nulls") > 0))
    metrics = df.agg(
        F.array(*map(build_column_metrics, table.columns)).alias("columns")
    )
    return metrics.select(F.inline("columns")).withColumn("passed", passed)
