"""Distributed assignment of consecutive surrogate keys in a given sort order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.session import checkpoint

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the highest key in use, or 0 if ``df`` is empty."""
    return df.agg(F.max(key_col)).first()[0] or 0


def range_partition(
    df: DataFrame, order_by: Sequence[str], ranges: int | None = None
) -> DataFrame:
    """Range-partition ``df`` on ``order_by`` into partitions of roughly equal size.

    The input partition ID breaks ties, so a long run of duplicates spans several partitions and the assignment is
    deterministic across task retries. Unless ``ranges`` fixes the partition count, Spark then coalesces partitions
    by compressed size, to which duplicates contribute very little.
    """
    tagged_df = df.withColumn("origin", F.spark_partition_id())
    partition_cols = [*order_by, "origin"]
    return tagged_df.repartitionByRange(
        *([ranges, *partition_cols] if ranges else partition_cols)
    ).drop("origin")


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    after: int = 0,
    ranges: int | None = None,
) -> DataFrame:
    """Prepend ``key_col`` with consecutive keys from ``after + 1``, sorted by ``order_by`` ascending, nulls first.

    Rows are split with ``range_partition``, then sorted and numbered within each partition; only the partition sizes
    are collected. The numbered rows are checkpointed, so losing an executor cannot change a key.
    """
    sorted_df = range_partition(df, order_by, ranges).sortWithinPartitions(*order_by)
    numbered_df = checkpoint(
        sorted_df.withColumns(
            {"range_id": F.spark_partition_id(), "position": row_index_in_partition()}
        )
    )
    sizes = dict(numbered_df.groupBy("range_id").count().collect())
    start_keys = accumulate(
        (sizes.get(range_id, 0) for range_id in range(max(sizes, default=0))),
        initial=after + 1,
    )
    start_key = F.from_json(F.lit(str(list(start_keys))), "array<bigint>")[
        F.col("range_id")
    ]
    return numbered_df.select(
        (start_key + F.col("position")).alias(key_col), *df.columns
    )
