"""Strict CSV field parsing, and number formatting for published forecasts.

Spark's casts trim whitespace and accept suffixes such as ``1d``; deliveries must use plain numeric literals.
"""

from __future__ import annotations

from demandcast.functions.sql import text

# A field is either quoted, with inner quotes doubled, or runs to the next comma. The quantifiers are
# possessive, so that long free text is matched without backtracking.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. Return NULL if a quote is unclosed.

    Lines without quotes take a fast path that skips regex matching.
    """
    return (
        f"CASE WHEN NOT contains({line}, '\"') THEN split({line}, ',', -1)"
        f" WHEN {line} RLIKE {text(_RECORD_PATTERN)} THEN regexp_extract_all(concat(',', {line}), {text(f',({_FIELD_PATTERN})')}) END"
    )


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape inner ones. Empty fields become NULL."""
    unquoted = f"replace(substring({field}, 2, length({field}) - 2), '\"\"', '\"')"
    return f"CASE WHEN {field} IN ('', '\"\"') THEN NULL WHEN startswith({field}, '\"') THEN {unquoted} ELSE {field} END"


def integer_or_null(value: str, sql_type: str) -> str:
    return f"CASE WHEN {value} RLIKE {text(_INTEGER_PATTERN)} THEN try_cast({value} AS {sql_type}) END"


def finite_or_null(value: str) -> str:
    number = f"try_cast({value} AS DOUBLE)"
    return f"CASE WHEN {value} RLIKE {text(_NUMBER_PATTERN)} AND abs({number}) < double('inf') THEN {number} END"


def format_16g(value: str) -> str:
    """Format a number like C's ``%.16g``. Java's formatter keeps the trailing zeros that C drops."""
    trailing_zeros = r"(?:(\.[0-9]*[1-9])|\.)0*(?=e|\z)"
    return f"regexp_replace(format_string('%.16g', {value}), {text(trailing_zeros)}, {text('$1')})"
