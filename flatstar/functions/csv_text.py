"""Split CSV text into records and fields.

A double quote opens a quoted section only at the start of a field. Inside it, commas and line breaks are
literal and a doubled quote is an escaped quote. Anywhere else a quote is an ordinary character. All regex
quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_PLAIN_RECORD = r'[^"\r\n]++(?=\r?\n|\z)'
_RECORD = rf"{_PLAIN_RECORD}|(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'


def strip_byte_order_mark(content: Column) -> Column:
    """Remove the byte order mark (BOM) that some editors put at the start of a UTF-8 file."""
    return F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def first_line(content: Column) -> Column:
    """Return the first non-empty line of a file, or an empty string if there is none."""
    return F.regexp_extract(
        strip_byte_order_mark(content), r"(?:[^\r\n]++|\r(?!\n))++", 0
    )


def split_records(content: Column) -> Column:
    """Split a file into an array of records, keeping the header and dropping line endings and empty lines."""
    return F.regexp_extract_all(strip_byte_order_mark(content), F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, unquoted but not trimmed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(line: Column, *, begins_inside: bool) -> Column:
    """Return whether a quoted field is still open at the end of `line`."""
    from_field_start = F.concat(F.lit('"'), line) if begins_inside else line
    return F.when(
        line.contains('"'), from_field_start.rlike(_UNCLOSED_QUOTE)
    ).otherwise(begins_inside)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
