"""Optional cleansing steps applied to staged rows before loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.functions.keys import has_natural_key, build_join_keys
from demandyard.schemas import Dimension

# Maps pack type variants in source data to their canonical warehouse values.
PACK_TYPE_SPELLINGS = {
    "each": "Each",
    "ea": "Each",
    "sleeve": "Sleeve",
    "slv": "Sleeve",
    "tray": "Tray",
    "tr": "Tray",
    "case": "Case",
    "cs": "Case",
}


def normalize_values(
    df: DataFrame, column: str, value_map: Mapping[str, str]
) -> DataFrame:
    """Trim ``column`` and map it to canonical values using ``value_map``, ignoring case.

    Unmapped values are only trimmed.
    """
    return df.withColumn(column, _normalize_column(column, value_map))


def spelling_counts(
    df: DataFrame, column: str, value_map: Mapping[str, str]
) -> DataFrame:
    """Return each raw value of ``column`` with its ``normalize_values`` result and row count."""
    raw_col = f"raw_{column}"
    counts = df.groupBy(F.col(column).alias(raw_col)).agg(
        F.count("*").alias("row_count")
    )
    return counts.select(
        raw_col, _normalize_column(raw_col, value_map).alias(column), "row_count"
    )


def repair_demand_keys(
    staged: DataFrame, value_map: Mapping[str, str] = PACK_TYPE_SPELLINGS
) -> DataFrame:
    """Trim the natural keys of staged demand and normalize its pack types."""
    trimmed = staged.withColumns(
        {name: F.trim(name) for name in ("sku", "retailer_id")}
    )
    return normalize_values(trimmed, "pack_type", value_map)


def dedupe_natural_key(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate by natural key, with each key's row count in ``copies``. Rows with an incomplete key are dropped.

    Keeps the row with the fewest nulls, breaking ties by all columns in order (ascending, nulls last). The row is
    selected with an aggregate, so duplicates of a hot key are reduced before the shuffle.
    """
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in staged.columns))
    sort_keys = [
        expr for name in staged.columns for expr in (F.isnull(name), F.col(name))
    ]
    return (
        staged.where(has_natural_key(dimension))
        .groupBy(*build_join_keys(dimension).values())
        .agg(
            F.min(F.struct(null_count, *sort_keys)).alias("kept"),
            F.count("*").alias("copies"),
        )
        .select(*(f"kept.{name}" for name in staged.columns), "copies")
    )


def _normalize_column(column: str, value_map: Mapping[str, str]) -> Column:
    trimmed = F.trim(column)
    matches = [
        F.when(F.lower(trimmed) == variant.lower(), canonical)
        for variant, canonical in value_map.items()
    ]
    return F.coalesce(*matches, trimmed)
