"""Fact aggregates that support partial aggregation, so they can be pushed below a join.

Distinct counts are also exact and mergeable. Dates and surrogate keys map to integers, so each bucket of 64
consecutive values is stored as one bitmap: partials merge with bitwise OR, and the count is the number of set bits.
This shuffles far less data than one row per value. With several distinct-count columns, each fact is expanded
into one row per column, indexed by ``lane``, and only ``lane = 0`` contributes to the non-distinct aggregates.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that use bitmap distinct counts, mapped to the SQL expression that encodes each as an integer.
BITMAP_COLUMNS = {
    "demand_date": "unix_date(demand_date)",
    "sku_key": "sku_key",
    "retailer_key": "retailer_key",
}


@dataclass(frozen=True)
class Aggregate(ABC):
    """An aggregate of the SQL expression ``value`` over the facts that match the SQL predicate ``where``."""

    value: str
    where: str = "true"

    @abstractmethod
    def of_rows(self) -> str:
        """Return the SQL expression that aggregates fact rows."""

    @abstractmethod
    def of_parts(self, partial_col: str) -> str:
        """Return the SQL expression that merges the partial ``of_rows`` results in ``partial_col``."""


class Sum(Aggregate):
    """The sum of the non-null values, or null if there are none."""

    def of_rows(self) -> str:
        return f"sum({self.value})"

    def of_parts(self, partial_col: str) -> str:
        return f"sum({partial_col})"


@dataclass(frozen=True)
class Count(Aggregate):
    """The number of non-null values, or the row count if ``value`` is omitted."""

    value: str = "1"

    def of_rows(self) -> str:
        return f"count({self.value})"

    def of_parts(self, partial_col: str) -> str:
        return f"coalesce(sum({partial_col}), 0)"


class Max(Aggregate):
    """The maximum non-null value."""

    def of_rows(self) -> str:
        return f"max({self.value})"

    def of_parts(self, partial_col: str) -> str:
        return f"max({partial_col})"


class Min(Aggregate):
    """The minimum non-null value."""

    def of_rows(self) -> str:
        return f"min({self.value})"

    def of_parts(self, partial_col: str) -> str:
        return f"min({partial_col})"


class Distinct(Aggregate):
    """The exact count of distinct non-null values in a fact or dimension column. Partial results are bitmaps."""

    def of_rows(self) -> str:
        return "bit_or(shiftleft(1L, int(counted & 63)))"

    def of_parts(self, partial_col: str) -> str:
        return f"bit_or({partial_col})"


Aggregates = Mapping[str, Aggregate]


def distinct_count_columns(aggregates: Aggregates) -> list[str]:
    """Return the columns that need a distinct count, ordered by ``lane`` index."""
    return list(
        dict.fromkeys(
            agg.value for agg in aggregates.values() if isinstance(agg, Distinct)
        )
    )


def aggregate_rows(
    df: DataFrame, by: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Aggregate fact rows into one row per group, with one column per named aggregate."""
    buckets = _aggregate_by(
        _expand_for_distinct(df, aggregates),
        [*by, *_bitmap_bucket_keys(aggregates)],
        _aggregate_expressions(aggregates),
    )
    return _count_bitmaps(buckets, by, aggregates)


def partial_aggregate(
    df: DataFrame, by: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Compute partial aggregates per group of fact rows, to be combined by ``merge_partials``.

    A distinct-count column outside ``BITMAP_COLUMNS`` must be in ``by``, or be joined to the partials before merging.
    """
    bucket_keys = ["lane", "block"] if distinct_count_columns(aggregates) else []
    return _aggregate_by(
        _expand_for_distinct(df, aggregates),
        [*by, *bucket_keys],
        _aggregate_expressions(aggregates),
    )


def merge_partials(
    partials: DataFrame, by: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Merge partial aggregates into one row per group. Final sums and counts are also valid partials."""
    buckets = _aggregate_by(
        partials,
        [*by, *_bitmap_bucket_keys(aggregates)],
        merge_expressions(partials, aggregates),
    )
    return _count_bitmaps(buckets, by, aggregates)


def merge_expressions(partials: DataFrame, aggregates: Aggregates) -> list[Column]:
    """Build the expressions that merge ``partials``, preserving column names and types."""
    dtypes = dict(partials.dtypes)
    return [
        F.expr(f"cast({agg.of_parts(name)} AS {dtypes[name]}) AS {name}")
        for name, agg in aggregates.items()
    ]


def _expand_for_distinct(df: DataFrame, aggregates: Aggregates) -> DataFrame:
    """Emit each row once per distinct-count column.

    Adds ``lane`` (the column's index), ``counted`` (its integer value) and ``block`` (its 64-value bitmap bucket).
    """
    value_exprs = [
        f"bigint({BITMAP_COLUMNS.get(column, 0)})"
        for column in distinct_count_columns(aggregates)
    ]
    if not value_exprs:
        return df
    if len(value_exprs) == 1:
        expanded = df.selectExpr("*", "0 AS lane", f"{value_exprs[0]} AS counted")
    else:
        expanded = df.selectExpr(
            "*", f"posexplode(array({', '.join(value_exprs)})) AS (lane, counted)"
        )
    return expanded.selectExpr("*", "shiftright(counted, 6) AS block")


def _aggregate_expressions(aggregates: Aggregates) -> list[Column]:
    distinct_cols = distinct_count_columns(aggregates)

    def build_filter(aggregate: Aggregate) -> str:
        column_index = (
            distinct_cols.index(aggregate.value)
            if isinstance(aggregate, Distinct)
            else 0
        )
        return (
            f"lane = {column_index} AND ({aggregate.where})"
            if distinct_cols
            else aggregate.where
        )

    return [
        F.expr(f"{agg.of_rows()} FILTER (WHERE {build_filter(agg)}) AS {name}")
        for name, agg in aggregates.items()
    ]


def _bitmap_bucket_keys(aggregates: Aggregates) -> list[str]:
    """Return the keys that identify a bitmap within a group.

    A column outside ``BITMAP_COLUMNS`` gets a single-bit bitmap per value.
    """
    distinct_cols = distinct_count_columns(aggregates)
    value_exprs = [
        f"if(lane = {column_index}, {column}, NULL) AS counted_{column}"
        for column_index, column in enumerate(distinct_cols)
        if column not in BITMAP_COLUMNS
    ]
    return ["lane", "block", *value_exprs] if distinct_cols else []


def _count_bitmaps(
    buckets: DataFrame, by: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    if not distinct_count_columns(aggregates):
        return buckets
    exprs = dict(zip(aggregates, merge_expressions(buckets, aggregates)))
    for name, aggregate in aggregates.items():
        if isinstance(aggregate, Distinct):
            key_col = (
                "block"
                if aggregate.value in BITMAP_COLUMNS
                else f"counted_{aggregate.value}"
            )
            exprs[name] = F.expr(
                f"coalesce(sum(bit_count({name})) FILTER (WHERE {key_col} IS NOT NULL), 0) AS {name}"
            )
    return _aggregate_by(buckets, by, exprs.values())


def _aggregate_by(
    df: DataFrame, by: Sequence[str], exprs: Iterable[Column]
) -> DataFrame:
    return df.groupBy(*map(F.expr, by)).agg(*exprs)
