"""Business rules for floor areas, rooms and prices per square metre."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw areas above the first limit are assumed to be missing their decimal point (4223 for 42.23).
# Up to the second they could also be real, very large properties; beyond it they are outliers.
AREA_REPAIR_LIMIT = 1500
AREA_OUTLIER_LIMIT = 4500

# Divisors that correct a raw area whose decimal point is off by zero, one or two places.
AREA_DIVISORS = (1, 10, 100)

# The labels of area bands 1..10, and the lower bound of each band after the first.
AREA_LABELS = (
    "00-19",
    "20-29",
    "30-39",
    "40-49",
    "50-59",
    "60-69",
    "70-79",
    "80-89",
    "90-99",
    "100+",
)
AREA_BAND_STARTS = range(20, 101, 10)

# Flats with this many rooms or more share one band.
MANY_ROOMS = 4
MANY_ROOMS_LABEL = "4+"


def repaired_area(area: Column) -> Column:
    """Restore a missing decimal point in a raw area, assuming two decimal places."""
    return F.when(area > AREA_REPAIR_LIMIT, F.round(area) / 100).otherwise(area)


def area_quality(area: Column) -> Column:
    """Classify a raw area as `missing`, `ok`, `ambiguous` or `outlier`."""
    return (
        F.when(area.isNull(), "missing")
        .when(area <= AREA_REPAIR_LIMIT, "ok")
        .when(area <= AREA_OUTLIER_LIMIT, "ambiguous")
        .otherwise("outlier")
    )


def area_code(area: Column) -> Column:
    """Bucket a repaired area into bands 1..10 using `AREA_BAND_STARTS`. Nulls are preserved."""
    return sum(((area >= start).cast("int") for start in AREA_BAND_STARTS), F.lit(1))


def area_category(code: Column) -> Column:
    """Return the label of an area band. Nulls are preserved."""
    return F.split_part(F.lit(",".join(AREA_LABELS)), F.lit(","), code)


def rooms_category(rooms: Column) -> Column:
    """Return the room band: the count as a string, or `MANY_ROOMS_LABEL` for large flats."""
    return F.when(rooms >= MANY_ROOMS, MANY_ROOMS_LABEL).otherwise(rooms.cast("string"))


def min_room_count(category: Column) -> Column:
    """Return the minimum room count of a room band, or null for an invalid label."""
    return F.when(category == MANY_ROOMS_LABEL, MANY_ROOMS).when(
        category.rlike(r"\A[0-9]+\z"), category.try_cast("int")
    )


def price_per_m2(price_col: str = "price", area_col: str = "area") -> Column:
    """Divide price by area, returning null if the area is null or zero."""
    return F.try_divide(price_col, area_col)


def is_priced() -> Column:
    """Return whether `price` and `area` are both positive, so that their ratio is meaningful."""
    return (F.col("price") > 0) & (F.col("area") > 0)
