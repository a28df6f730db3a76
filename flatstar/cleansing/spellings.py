"""Normalization of label spellings that differ only in case or in the Unicode encoding of accents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.text import caseless
from flatstar.schemas import TEXT_FIELDS
from flatstar.sources.scratch import materialize
from flatstar.star.offers import count_offers_by_label


def spelling_variants(staged: DataFrame) -> DataFrame:
    """Return the spellings that have variants, each with the most frequent one in its group as `canonical`."""
    variant_window = Window.partitionBy("field", "caseless")
    return (
        count_offers_by_label(staged)
        .where(F.col("spelling").isNotNull())
        .withColumn("caseless", caseless(F.col("spelling")))
        .select(
            "field",
            "spelling",
            F.min(F.struct(-F.col("offers"), "spelling"))
            .over(variant_window)["spelling"]
            .alias("canonical"),
            "offers",
            F.sum("offers").over(variant_window).alias("group_offers"),
        )
        .where(F.col("offers") < F.col("group_offers"))
    )


def with_canonical_spellings(staged: DataFrame) -> DataFrame:
    """Replace every label in `staged` with its canonical spelling, emulating a case-insensitive warehouse."""
    variants = materialize(
        spelling_variants(staged).where(F.col("spelling") != F.col("canonical"))
    )
    conformed = staged
    for field in TEXT_FIELDS:
        lookup = variants.where(F.col("field") == field).select(
            F.col("spelling").alias(field), "canonical"
        )
        conformed = conformed.join(lookup, field, "left").withColumn(
            field, F.coalesce("canonical", field)
        )
        conformed = conformed.select(*staged.columns)
    return conformed
