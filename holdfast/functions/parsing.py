"""Strict parsing of raw strings into typed values. Malformed values become null."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from holdfast.functions.sql import literal, quoted

# Accepted formats. Timestamps are yyyy-MM-dd, dd/MM/yyyy, or yyyy-MM-dd HH:mm:ss with a space or T separator.
ISO_TIME = r"(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:[0-5]\d)?"
DAY_FIRST_DATE = r"\d\d/\d\d/(?!0000)\d{4}"
IDENTIFIER = r"\d{1,18}"
INTEGER = r"-?\d{1,19}"
AMOUNT = r"-?\d{1,16}(\.\d{1,2})?"

_END_MARK = "_end"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def matches(text: str, pattern: str) -> str:
    """Check that the entire string matches the pattern. A trailing newline does not match."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored)}"


def _cast_if(text: str, pattern: str, sql_type: str) -> str:
    return f"if({matches(text, pattern)}, try_cast({text} AS {sql_type}), NULL)"


def parse_identifier(text: str) -> str:
    """Parse a numeric id of 1 to 18 digits as a bigint."""
    return _cast_if(text, IDENTIFIER, "bigint")


def parse_time(text: str) -> str:
    """Parse a valid date or timestamp in any accepted format as ``timestamp_ntz``. Dates default to midnight."""
    trimmed = f"trim({text})"
    iso_date = f"concat_ws('-', substr({trimmed}, 7, 4), substr({trimmed}, 4, 2), substr({trimmed}, 1, 2))"
    return (
        f"try_cast(CASE WHEN {matches(trimmed, ISO_TIME)} THEN {trimmed} "
        f"WHEN {matches(trimmed, DAY_FIRST_DATE)} THEN {iso_date} END AS timestamp_ntz)"
    )


def parse_as(text: str, sql_type: str) -> str:
    """Parse a string as one of the column types used in the source tables."""
    if sql_type == "string":
        return text
    if sql_type in ("date", "timestamp_ntz"):
        return f"cast({parse_time(text)} AS {sql_type})"
    if sql_type in ("int", "bigint"):
        return _cast_if(text, INTEGER, sql_type)
    if sql_type.startswith("decimal"):
        return _cast_if(text, AMOUNT, sql_type)
    if sql_type == "boolean":
        return _cast_if(text, "(?i)true|false", sql_type)
    raise ValueError(f"no parser for type {sql_type}")


def parse_json_object(text: str, fields: Sequence[str]) -> str:
    """Parse ``fields`` into a struct of strings, returning null unless the input is exactly one JSON object.

    ``from_json`` stops reading after the first value, so the input is wrapped in an array that ends with a sentinel.
    The parser only reaches the sentinel if the input is not truncated and has no trailing content. The sentinel is
    randomly generated on each call so that a payload cannot spoof it.
    """
    schema = f"array<struct<{', '.join(f'{quoted(name)}: string' for name in (*fields, _END_MARK))}>>"
    sentinel = secrets.token_hex(16)
    suffix = literal(f',{{"{_END_MARK}":"{sentinel}"}}]')
    parsed = (
        f"from_json(concat('[', {text}, {suffix}), {literal(schema)}, {_STRICT_JSON})"
    )
    is_complete = f"size(items) = 2 AND get(items, 1).{_END_MARK} = {literal(sentinel)}"
    return f"transform(array({parsed}), items -> if({is_complete}, items[0], NULL))[0]"
