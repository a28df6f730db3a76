"""Text cleaning and comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Ignores case and accents, but treats ą, ć, ę, ł, ń, ó, ś, ź and ż as distinct letters.
POLISH_COLLATION = "pl_CI_AI"


def stripped(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes an empty string.

    Trimming by a set of characters is slow, so it is skipped for text that begins and ends in visible ASCII.
    """
    is_trimmed = text.between("!", "\x7f") & F.substring(text, -1, 1).between(
        "!", "\x7f"
    )
    return F.when(is_trimmed, text).otherwise(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    )


def truncate_for_display(text: Column, width: int) -> Column:
    """Truncate `text` beyond `width` code points, appending `...`. Empty strings become `[EMPTY]`."""
    return (
        F.when(text == "", "[EMPTY]")
        .when(
            F.length(text) > width, F.concat(F.substring(text, 1, width), F.lit("..."))
        )
        .otherwise(text)
    )


def town_name_keys(
    name: Column, collation: str = POLISH_COLLATION
) -> dict[str, Column]:
    """Build join keys for matching town names under `collation`.

    A collation alone would equate a no-break space with a plain one, so whitespace is compared separately.
    """
    return {
        "name_letters": F.collate(name, collation),
        "name_spaces": F.regexp_replace(name, r"(?U)\S", ""),
    }


def caseless(text: Column) -> Column:
    """Normalise `text` to NFC and lower-case it.

    Spark has no Unicode normalisation, so this uses a pandas UDF: apply it to distinct values only.
    """

    def compose(texts):
        return texts.str.normalize("NFC").str.lower()

    return F.pandas_udf(compose, "string")(text)


def fold_case_and_accents(name: Column) -> Column:
    """Lower-case `name`, strip accents and map ł to l. Uses a pandas UDF, like `caseless`."""

    def decompose(names):
        return names.str.normalize("NFD").str.lower()

    return F.translate(
        F.regexp_replace(F.pandas_udf(decompose, "string")(name), r"\p{M}", ""),
        "ł",
        "l",
    )
