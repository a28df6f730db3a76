"""Month names and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_SPELLINGS = ",".join([*MONTH_NAMES, *(name[:3] for name in MONTH_NAMES)]).lower()


def month_number(column: str) -> Column:
    """Parse an English month name or three-letter abbreviation to 1..12, or null if unrecognised.

    Matching is case-insensitive. Nearly all values use the canonical spelling, which is tried first
    because it needs no lower-casing.
    """
    exact_cases = " ".join(
        f"WHEN '{name}' THEN {number}" for number, name in enumerate(MONTH_NAMES, 1)
    )
    # An unknown name has position 0, so the remainder is -1, which becomes 0 and then null.
    fallback = (
        f"nullif((find_in_set(lower(`{column}`), '{_SPELLINGS}') - 1) % 12 + 1, 0)"
    )
    return F.expr(f"CASE `{column}` {exact_cases} ELSE {fallback} END")


def month_name(month: Column) -> Column:
    """Return the full English name of month 1..12."""
    return F.split_part(F.lit(",".join(MONTH_NAMES)), F.lit(","), month)


def quarter_of(month: Column) -> Column:
    """Return the calendar quarter of month 1..12."""
    return F.ceil(month / 3).cast("smallint")


def year_month(year: Column, month: Column) -> Column:
    """Return a sortable YYYYMM integer such as 202203."""
    return year.cast("int") * 100 + month


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year.cast("int") * 12 + month - 1


def index_year(index: Column) -> Column:
    """Return the year of a `month_index`."""
    return F.floor(index / 12).cast("int")


def index_month(index: Column) -> Column:
    """Return the month 1..12 of a `month_index`."""
    return (F.pmod(index, F.lit(12)) + 1).cast("int")


def index_year_month(index: Column) -> Column:
    """Convert a `month_index` to a YYYYMM integer."""
    return year_month(index_year(index), index_month(index))
