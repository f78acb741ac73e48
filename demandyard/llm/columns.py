"""Column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def prevent_inlining(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into each downstream filter that references it."""
    return F.explode(F.array(expr))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    return restore_input_columns(
        df.select(*alias_input_columns(df), struct_col.alias("result")),
        df,
        ["result.*"],
    )


def alias_input_columns(df: DataFrame) -> list[Column]:
    """Alias input columns by position to avoid name collisions with an operator's own columns."""
    return [
        F.col(f"`{name.replace('`', '``')}`").alias(f"input_{i}")
        for i, name in enumerate(df.columns)
    ]


def restore_input_columns(
    aliased_df: DataFrame, input_df: DataFrame, result_cols: Sequence[Column | str]
) -> DataFrame:
    """Undo ``alias_input_columns`` and append ``result_cols``, which replace input columns of the same name."""
    result_names = aliased_df.select(*result_cols).columns
    alias_to_name = {
        f"input_{i}": name
        for i, name in enumerate(input_df.columns)
        if name.lower() not in result_names
    }
    return aliased_df.select(*alias_to_name, *result_cols).toDF(
        *alias_to_name.values(), *result_names
    )
