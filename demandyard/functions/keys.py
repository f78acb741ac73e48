"""Natural key normalization. Comparisons ignore only case and trailing spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandyard.schemas import Dimension


def normalize_key(column: Column | str) -> Column:
    """Normalize a key for comparison by trimming trailing spaces and converting to uppercase."""
    return F.upper(F.rtrim(column))


def build_join_keys(dimension: Dimension) -> dict[str, Column]:
    """Map a dimension's temporary join columns to their normalized natural key expressions."""
    return {
        join_column: normalize_key(name)
        for join_column, name in zip(dimension.match_columns, dimension.natural_key)
    }


def has_natural_key(dimension: Dimension) -> Column:
    """Check that every natural key column is non-null. Blank strings count as ordinary values."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in dimension.natural_key))


def is_blank(column: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return F.coalesce(F.rtrim(column), F.lit("")) == ""
