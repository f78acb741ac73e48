"""Ratios and means with consistent null and zero handling across reports.

Amounts are summed as exact decimals and cast to double only for the final division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0 if the divisor is 0 or null, and otherwise null if the dividend is null."""
    return F.when(
        divisor != 0, dividend.cast("double") / divisor.cast("double")
    ).otherwise(0.0)


def percent(part: Column, whole: Column) -> Column:
    """Return ``ratio`` as a percentage."""
    return ratio(part.cast("double") * 100, whole)


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, treating a null ``current`` as 0."""
    return percent(zero_if_null(current) - previous, previous)


def mean(total: Column, count: Column) -> Column:
    """Compute a mean from a sum and count, or null if there are no values."""
    return F.try_divide(total.cast("double"), count)


def truncated_mean(total: Column, count: Column) -> Column:
    """Compute an integer mean truncated toward zero, or null if there are no values."""
    return F.when(count > 0, F.call_function("div", total, count))
