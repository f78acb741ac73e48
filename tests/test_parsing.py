"""Tests for parsing landing lines against a character-by-character reference parser. Malformed lines are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from demandyard.feeds import FEEDS, REGION_MAPPING_FEED, Feed
from demandyard.operators.parsing import rejected_lines, typed_rows
from tests.comparing import collect_tuples
from tests.extracts import generate_edge_case_lines, make_dataframe, make_landing_rows


def split_csv_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def parse_field(text: str, data_type: str) -> object:
    if data_type == "string" or not text:
        return text or None
    if data_type == "boolean":
        return bool(["0", "1"].index(text))
    if data_type == "date":
        if date.fromisoformat(text).isoformat() != text:
            raise ValueError(text)
        return date.fromisoformat(text)
    parts = text.removeprefix("-").split(".")
    if len(parts) > (1 if data_type == "int" else 2) or not all(
        part.isascii() and part.isdigit() for part in parts
    ):
        raise ValueError(text)
    if data_type == "int":
        value = int(text)
        in_range = -(2**31) <= int(text) < 2**31
    elif data_type == "double":
        value = float(text)
        in_range = math.isfinite(float(text))
    else:
        precision, scale = map(int, re.findall("[0-9]+", data_type))
        value = Decimal(text).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=500)
        )
        in_range = abs(value) < 10 ** (precision - scale)
    if not in_range:
        raise ValueError(text)
    return value


def parse_line(line: str, feed: Feed) -> tuple[tuple | None, tuple | None]:
    """Return ``(values, None)`` for a valid line or ``(None, (reason, column))`` for a rejected one."""
    fields = split_csv_line(line) if feed.quoted else line.split(",")
    if fields is None or len(fields) != len(feed.columns):
        return None, ("bad_quoting" if fields is None else "field_count", None)
    values = []
    for text, (name, data_type) in zip(fields, feed.columns.items()):
        try:
            values.append(parse_field(text, data_type))
        except ValueError:
            return None, ("bad_value", name)
    return tuple(values), None


def assert_matches_reference_parser(spark, feed: Feed, raw_lines: list[str]) -> None:
    lines_df = make_dataframe(
        spark,
        "landing_lines",
        make_landing_rows(f"{feed.name}_20250101_a.csv", *raw_lines),
    )
    expected = [
        (text, *parse_line(text, feed)) for text in raw_lines if text.strip(" ")
    ]
    accepted = Counter(values for _, values, _ in expected if values)
    rejected = Counter((text, *error) for text, _, error in expected if error)
    assert accepted and rejected
    assert Counter(collect_tuples(typed_rows(lines_df, feed))) == accepted
    assert (
        Counter(
            collect_tuples(
                rejected_lines(lines_df, feed), "line_text reason column_name"
            )
        )
        == rejected
    )


@pytest.mark.parametrize(
    "feed",
    [feed for feed in FEEDS.values() if not feed.lists],
    ids=lambda feed: feed.name,
)
def test_feed_parsing_matches_reference_parser(spark, feed):
    assert_matches_reference_parser(
        spark, feed, generate_edge_case_lines(feed, 1500, random.Random(1))
    )


def test_accepts_only_valid_calendar_dates(spark):
    years = ("0000", "0999", "1900", "2000", "2024", "2025")
    raw_lines = [
        f"{year}-{month:02d}-{day:02d}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    assert_matches_reference_parser(spark, Feed("days", {"day": "date"}), raw_lines)


def test_rejects_numeric_overflow_after_rounding(spark):
    feed = Feed("numbers", {"amount": "decimal(8,3)", "size": "double"})
    raw_lines = [
        "99999.9994,1",
        "99999.9995,1",
        "-99999.9995,1",
        "9999.9995,1",
        "-0.0005,1",
        "1," + "9" * 400,
        "1,1\n",
    ]
    assert_matches_reference_parser(spark, feed, raw_lines)


def test_large_quoted_field_is_not_truncated(spark):
    feed = Feed("notes", {"note": "string", "size": "int"}, quoted=True)
    note = 'a,""' * 100_000
    assert_matches_reference_parser(
        spark, feed, [f'"{note}","7"', f'"{note},7', f'"{note}",7']
    )


def test_list_elements_are_preserved_verbatim(spark):
    lines_df = make_dataframe(
        spark,
        "landing_lines",
        make_landing_rows(
            "region_mapping_20250101_a.csv", 'Z,R,"QA, QB,,",C,S', 'Y,R,"",C,S'
        ),
    )
    states = dict(
        typed_rows(lines_df, REGION_MAPPING_FEED)
        .select("source_region", "us_states")
        .collect()
    )
    assert states == {"Z": ["QA", " QB", "", ""], "Y": None}
