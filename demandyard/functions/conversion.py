"""Strict conversion of CSV text to typed values. These functions take and return SQL expression strings.

Spark's casts and CSV reader accept many values that a feed must not contain: ``+1``, ``1e3``, padded numbers,
``2025-1-5``, ``yes`` or a stray quote. A value is therefore valid only if it also matches its type's pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

# Possessive quantifiers never backtrack, so text of any length matches in linear time and constant stack space.
_FRACTION = "(?:[.][0-9]++)?"
_UNQUOTED_FIELD = "[^,]*+"
_QUOTABLE_FIELD = '"(?:[^"]++|"")*+"|[^,"]*+'

# The accepted format for each type. The cast then catches numeric overflow and invalid dates.
_TYPE_PATTERNS = {
    "int": "-?[0-9]++",
    "decimal": f"-?[0-9]++{_FRACTION}",
    "double": f"-?[0-9]++{_FRACTION}",
    "boolean": "[01]",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# MM-DD values that are valid in every year, which excludes February 29.
_COMMON_DAYS = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"


def split_fields(line: str, quoted: bool) -> str:
    """Build an expression that splits a CSV line into an array of fields.

    If ``quoted`` is false, every comma is a delimiter. Otherwise, a double-quoted field can contain commas and
    escaped (doubled) quotes, and any other quote makes the result null.
    """
    simple_split = f"split({line}, ',', -1)"
    if not quoted:
        return simple_split
    terminated_line = f"concat({line}, ',')"
    field_pattern = f"({_QUOTABLE_FIELD}),"
    unquote_expr = """if(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""CASE WHEN NOT contains({line}, '"') THEN {simple_split}
        WHEN {_matches(terminated_line, f"(?:{field_pattern})*+")}
        THEN transform(regexp_extract_all({terminated_line}, '{field_pattern}'), raw -> {unquote_expr}) END"""


def is_valid(field: str, data_type: str) -> str:
    """Build a predicate that checks whether a field is empty or a valid value of ``data_type``."""
    if data_type == "string":
        return "true"
    cast_expr = f"try_cast({field} AS {data_type})"
    # A double overflows to infinity instead of failing.
    in_range = (
        f"abs({cast_expr}) < double('inf')"
        if data_type == "double"
        else f"{cast_expr} IS NOT NULL"
    )
    return f"({field} = '' OR {_matches(field, _TYPE_PATTERNS[data_type.partition('(')[0]])} AND {in_range})"


def cast_field(field: str, data_type: str) -> str:
    """Build an expression that casts a valid field to ``data_type``, treating an empty field as null."""
    cast_expr = f"try_cast(if({field} = '', NULL, {field}) AS {data_type})"
    # Adding zero normalizes -0.0 to 0.0, so equal numbers have the same representation.
    return f"({cast_expr} + 0)" if data_type == "double" else cast_expr


def passes_fast_validation(line: str, data_types: Iterable[str], quoted: bool) -> str:
    """Build a single-regex predicate that checks that all fields are present and well within their types' ranges.

    Nearly every valid line passes. A line that fails may still be valid and must be checked with ``is_valid``.
    """
    string_pattern = _QUOTABLE_FIELD if quoted else _UNQUOTED_FIELD
    field_patterns = (
        string_pattern if data_type == "string" else _get_strict_pattern(data_type)
        for data_type in data_types
    )
    return _matches(line, ",".join(f"(?:{pattern})?+" for pattern in field_patterns))


def _get_strict_pattern(data_type: str) -> str:
    """Return a regex that matches only valid values of ``data_type``."""
    if data_type == "date":
        return f"[1-9][0-9]{{3}}-(?:{_COMMON_DAYS})"
    if data_type.startswith("decimal"):
        precision, scale = map(int, re.findall("[0-9]+", data_type))
        return f"-?[0-9]{{1,{precision - scale - 1}}}{_FRACTION}"
    return {
        "int": "-?[0-9]{1,9}",
        "double": f"-?[0-9]{{1,300}}{_FRACTION}",
        "boolean": "[01]",
    }[data_type]


def _matches(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"
