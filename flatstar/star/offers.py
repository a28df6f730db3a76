"""Map staged offers to the star schema's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.functions.housing import area_code, repaired_area, rooms_category
from flatstar.functions.months import month_number
from flatstar.schemas import TEXT_FIELDS

# Staging columns that are renamed in the star schema.
STAR_COLUMN_MAPPING = {
    "market": "market_label",
    "month": "month_label",
    "city_name": "city",
    "voivodeship": "region",
    "offer_type_of_building": "property_type",
    "area": "typed_area",
}


def transform_staged_offers(staged: DataFrame, area: str | None = None) -> DataFrame:
    """Rename staging columns using `STAR_COLUMN_MAPPING` and derive the remaining star schema attributes.

    The area comes from `repaired_area`, unless `area` names a column to use instead. `month` is the month
    number, or null if the month name can't be parsed.
    """
    return (
        staged.withColumnsRenamed(STAR_COLUMN_MAPPING)
        .withColumns(
            {
                "year": F.col("year").cast("int"),
                "month": month_number("month_label"),
                "area": F.col(area) if area else repaired_area(F.col("typed_area")),
                "rooms_category": rooms_category(F.col("rooms")),
            }
        )
        .withColumn("area_code", area_code(F.col("area")))
    )


def get_dated_offers(staged: DataFrame) -> DataFrame:
    """Apply `transform_staged_offers` and drop rows whose month can't be parsed."""
    return transform_staged_offers(staged).where(F.col("month").isNotNull())


def get_undated_rows(staged: DataFrame) -> DataFrame:
    """Return the original staged rows that `get_dated_offers` drops."""
    return staged.where(month_number("month").isNull())


def count_offers_by_label(staged: DataFrame) -> DataFrame:
    """Count offers by text `field` and `spelling`, including nulls, in a single scan."""
    labels = staged.unpivot([], list(TEXT_FIELDS), "field", "spelling")
    return labels.groupBy("field", "spelling").agg(F.count("*").alias("offers"))
