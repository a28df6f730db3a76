"""Locale-independent number parsing and range checks. Unparsable text becomes null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts '1.0d', 'nan', hexadecimal and padding, so validate with a regex first.
_NUMBER = r"\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?))\z"
_INTEGER = r"\A[+-]?[0-9]++\z"


def point_number(text: Column) -> Column:
    """Parse an ASCII decimal with optional sign and exponent. `inf` and overflowing values are infinite."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def with_decimal_point(text: Column) -> Column:
    """Replace every comma in `text` with a decimal point."""
    return F.replace(text, F.lit(","), F.lit("."))


def digits_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a double."""
    return F.when(text.rlike(_INTEGER), text.try_cast("double"))


def is_infinite(number: Column) -> Column:
    """Return whether `number` is infinite; false for null."""
    return F.abs(number).eqNullSafe(math.inf)


def finite_or_null(number: Column) -> Column:
    """Return `number` if it is finite, otherwise null."""
    return F.when(F.abs(number) < math.inf, number)


def whole(number: Column, min_value: int, max_value: int) -> Column:
    """Truncate `number` toward zero, returning null if the result is outside `min_value`..`max_value`."""
    return F.when(
        (number > min_value - 1.0) & (number < max_value + 1.0), number.try_cast("int")
    )


def clamp(number: Column, min_value: float, max_value: float) -> Column:
    """Clamp `number` to the range `min_value`..`max_value`. Null becomes `min_value`."""
    return F.least(F.greatest(number, F.lit(min_value)), F.lit(max_value))
