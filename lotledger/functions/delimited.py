"""Strict CSV line parsing using only built-in expressions.

Spark's CSV reader assumes the same column order for all files and silently repairs malformed
quoting. Column order varies between sales files and malformed lines must be reported, so the
files are read as text and split into fields here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|(?!")[^,]*+)'
_LINE_PATTERN = rf"(?s)\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, unescaped field values, ignoring a trailing CR.

    Returns null if a quoted field is unterminated or has text after its closing quote. Most
    lines contain no quotes and take a fast path that splits on commas.
    """
    body = strip_carriage_return(line)
    fields = F.regexp_extract_all(
        F.concat(body, F.lit(",")), F.lit(f"(?s)({_FIELD_PATTERN}),")
    )
    values = F.transform(fields, _unquote)
    return F.when(~line.contains('"'), F.split(body, ",")).when(
        body.rlike(_LINE_PATTERN), values
    )


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or out of range."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by a CRLF line ending."""
    all_but_last_byte = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1)
    return F.when(line.endswith("\r"), all_but_last_byte.cast("string")).otherwise(line)


def _unquote(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(~field.startswith('"'), field)
        .when(~field.contains("\\"), unquoted)
        .otherwise(F.regexp_replace(unquoted, r'\\(["\\])', "$1"))
    )
