"""Parse raw CSV lines into typed rows. Each line is accepted or rejected as a whole."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from demandyard.feeds import Feed
from demandyard.functions.conversion import (
    passes_fast_validation,
    is_valid,
    split_fields,
    cast_field,
)
from demandyard.operators.frames import labelled_union, literal_dataframe
from demandyard.operators.joins import lookup_join
from demandyard.schemas import TABLES
from demandyard.session import materialize

_BLOCK_KEY = ("file_name", "block_start")


class ParsedLines(NamedTuple):
    """A feed's ``typed_rows`` and ``rejected_lines``."""

    rows: DataFrame
    rejected: DataFrame


def parse_lines(lines_df: DataFrame, feed: Feed) -> ParsedLines:
    """Split a feed's lines, either captured or read directly from text files, into typed rows and rejected lines.

    Text files are read and parsed in one pass that retains the raw text of malformed lines only. Only those lines
    are numbered; for valid lines it is enough to identify each file's header.
    """
    if "line_no" in lines_df.columns:
        return ParsedLines(typed_rows(lines_df, feed), rejected_lines(lines_df, feed))
    fields_expr = f"if({_is_well_formed(feed)}, {split_fields('line_text', feed.quoted)}, NULL) AS fields"
    parsed_df = materialize(
        lines_df.selectExpr(
            "*", "monotonically_increasing_id() AS position", fields_expr
        ).selectExpr(
            *_BLOCK_KEY,
            "position",
            "if(fields IS NULL, line_text, NULL) AS line_text",
            *_typed_fields(feed),
        )
    )
    offsets_df = _block_line_offsets(parsed_df)
    headers_df = offsets_df.where("block_start = 0").selectExpr("1 - shift AS position")
    valid_df = lookup_join(
        parsed_df.where("line_text IS NULL"), headers_df, ["position"], "left_anti"
    )
    malformed_df = parsed_df.where("line_text IS NOT NULL").withColumn(
        "feed", F.lit(feed.name)
    )
    return ParsedLines(
        valid_df.select(*feed.columns),
        rejected_lines(_apply_line_offsets(malformed_df, offsets_df), feed),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to lines read directly from text files; captured lines already have it."""
    if "line_no" in lines_df.columns:
        return lines_df
    indexed_df = materialize(
        lines_df.withColumn("position", F.monotonically_increasing_id())
    )
    return _apply_line_offsets(indexed_df, _block_line_offsets(indexed_df))


def typed_rows(lines_df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the feed's well-formed lines into typed rows, with the passthrough columns in ``keep`` first.

    Fields are mapped by position, regardless of the header. List columns are split into arrays.
    """
    return (
        _data_lines(lines_df, feed)
        .where(_is_well_formed(feed))
        .selectExpr(*keep, f"{split_fields('line_text', feed.quoted)} AS fields")
        .selectExpr(*keep, *_typed_fields(feed))
    )


def rejected_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's malformed data lines with their raw text, file name, line number and ``reason``.

    The reason is ``bad_quoting``, ``field_count`` or ``bad_value``. For ``bad_value``, ``column_name`` is the first
    invalid field.
    """
    return (
        _data_lines(lines_df, feed)
        .where(f"NOT {_is_well_formed(feed)}")
        .selectExpr("*", f"{_parse_error(feed)} AS fault")
        .selectExpr(
            "file_name",
            "line_no",
            "feed",
            "fault[0] AS reason",
            "fault[1] AS column_name",
            "line_text",
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``filled_values`` and ``distinct_values`` of every column of every feed's table.

    List columns are counted by element. Columns of an empty table are reported with zero counts.
    """
    spark = next(iter(tables.values())).sparkSession
    placeholder_rows = [
        (feed, name, None) for feed, df in tables.items() for name in df.columns
    ]
    return (
        labelled_union(
            "feed", {feed: _unpivot_columns(df) for feed, df in tables.items()}
        )
        .unionByName(
            literal_dataframe(
                spark, placeholder_rows, "feed string, column_name string, value string"
            )
        )
        .groupBy("feed", "column_name")
        .agg(
            F.count("value").alias("filled_values"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    array_cols = [
        (
            F.col(field.name)
            if isinstance(field.dataType, ArrayType)
            else F.array(field.name)
        )
        .cast("array<string>")
        .alias(field.name)
        for field in df.schema
    ]
    unpivoted_df = df.select(*array_cols).unpivot(
        [], df.columns, "column_name", "entries"
    )
    return unpivoted_df.select("column_name", F.explode("entries").alias("value"))


def _typed_fields(feed: Feed) -> list[str]:
    exprs = {
        name: cast_field(f"get(fields, {i})", data_type)
        for i, (name, data_type) in enumerate(feed.columns.items())
    }
    exprs |= {name: split_fields(exprs[name], quoted=False) for name in feed.lists}
    return [f"{expr} AS {name}" for name, expr in exprs.items()]


def _block_line_offsets(indexed_df: DataFrame) -> DataFrame:
    """Compute the offset (``shift``) from ``position`` to line number for each file block.

    A large file is read in parallel blocks, each in file order. A line's number is its position within its block
    plus the line count of the preceding blocks, so no file has to pass through a single task. Block boundaries
    depend on cluster size, so ``indexed_df`` must be materialized.
    """
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    ) - F.col("lines")
    return materialize(
        indexed_df.groupBy(*_BLOCK_KEY)
        .agg(F.count("*").alias("lines"), F.min("position").alias("first_position"))
        .select(
            *_BLOCK_KEY, (lines_before + 1 - F.col("first_position")).alias("shift")
        )
    )


def _apply_line_offsets(indexed_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    numbered_df = lookup_join(indexed_df, offsets_df, _BLOCK_KEY).withColumn(
        "line_no", F.col("position") + F.col("shift")
    )
    return numbered_df.select(*TABLES["landing_lines"])


def _data_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    return lines_df.where(
        f"feed = '{feed.name}' AND line_no <> 1 AND rtrim(line_text) <> ''"
    )


def _is_well_formed(feed: Feed) -> str:
    return f"({passes_fast_validation('line_text', feed.columns.values(), feed.quoted)} OR {_parse_error(feed)} IS NULL)"


def _parse_error(feed: Feed) -> str:
    """Build SQL for a line's rejection reason and column, or null if valid. The lambda avoids repeated splitting."""
    bad_value_cases = " ".join(
        f"WHEN NOT {is_valid(f'fields[{i}]', data_type)} THEN array('bad_value', '{name}')"
        for i, (name, data_type) in enumerate(feed.columns.items())
    )
    return f"""transform(array({split_fields("line_text", feed.quoted)}), fields -> CASE
        WHEN fields IS NULL THEN array('bad_quoting', NULL)
        WHEN size(fields) <> {len(feed.columns)} THEN array('field_count', NULL)
        {bad_value_cases} END)[0]"""
