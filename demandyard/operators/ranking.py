"""Exact ranks and percentiles that avoid sorting a whole group in one task.

Equal values are first aggregated into one row with a count, which handles any number of ties. The distinct values
are then range-partitioned into roughly equal sizes, regardless of their distribution. A running total over the
partitions gives each its starting rank, and each partition is sorted independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandyard.operators.joins import (
    SkewDetector,
    lookup_join,
    null_safe_lookup_join,
    inputs_fit_broadcast,
)
from demandyard.session import materialize

# Each bucket spans 0.1% of its values' magnitude. The full range of a 38-digit decimal needs under 180,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1024


def compute_rank_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct non-null value of ``value_col``, with the counts needed to rank it.

    Within the group, ``ties`` counts rows with this value, ``ahead`` rows with a higher value and ``peers`` all rows
    with a non-null value. Rows are weighted by ``weight_col`` if given.
    """
    counts_df = (
        df.where(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.sum(weight_col or F.lit(1)).alias("ties"))
    )
    group_size = F.sum("ties").over(Window.partitionBy(*group_cols)).alias("peers")
    if inputs_fit_broadcast(df):
        return counts_df.select(
            "*", _rows_before(group_cols, F.desc(value_col)).alias("ahead"), group_size
        )

    # Range boundaries are sampled, so materialize to make both reads see the same partitions.
    partitioned_df = materialize(
        counts_df.repartitionByRange(*group_cols, value_col).withColumn(
            "range", F.spark_partition_id()
        )
    )
    sizes_df = partitioned_df.groupBy(*group_cols, "range").agg(
        F.sum("ties").alias("ties")
    )
    offsets_df = sizes_df.select(
        *group_cols,
        "range",
        _rows_before(group_cols, F.desc("range")).alias("range_start"),
        group_size,
    )
    rows_ahead = F.col("range_start") + _rows_before(
        [*group_cols, "range"], F.desc(value_col)
    )
    joined_df = null_safe_lookup_join(
        partitioned_df, materialize(offsets_df), [*group_cols, "range"]
    )
    return joined_df.select(
        *group_cols, value_col, "ties", rows_ahead.alias("ahead"), "peers"
    )


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_cols: Mapping[str, str],
    weight_col: str | None = None,
) -> DataFrame:
    """Add one rank column per entry of ``rank_cols``, which maps each output name to the column to rank by.

    The highest value in a group has rank 1; ties share a rank and leave a gap. ``df`` is read more than
    once, so materialize it if it is expensive to compute.
    """
    unpivoted_df = df.unpivot(
        [*group_cols, *filter(None, [weight_col])],
        list(rank_cols.values()),
        "ranked_by",
        "value",
    )
    counts_df = materialize(
        compute_rank_counts(
            unpivoted_df, [*group_cols, "ranked_by"], "value", weight_col
        )
    )
    value_type = counts_df.schema["value"].dataType

    def join_key(column: str) -> Column:
        return F.struct(
            *group_cols, F.col(column).cast(value_type).alias("value")
        ).alias("place")

    ranked_df = df
    for name, column in rank_cols.items():
        lookup_df = counts_df.where(F.col("ranked_by") == column).select(
            join_key("value"), (F.col("ahead") + 1).alias(name)
        )
        keyed_df = ranked_df.select("*", join_key(column))
        ranked_df = lookup_join(
            keyed_df,
            lookup_df,
            ["place"],
            probe=SkewDetector(df.select(join_key(column)), ["place"]),
        ).drop("place")
    return ranked_df


def exact_percentiles(
    df: DataFrame, value_col: str, fractions: Sequence[float]
) -> DataFrame:
    """Return one row per ``fraction`` with the non-null count (``values``) and the percentile by two methods.

    ``interpolated`` is the linear interpolation at index ``fraction * (values - 1)`` of the sorted values.
    ``nearest`` is the nearest-rank percentile: the lowest value whose cumulative share is at least ``fraction``.
    The result is empty if there are no non-null values.

    The first pass builds a histogram of narrow logarithmic buckets. The second ranks only the buckets around each
    target index, so very little is shuffled unless the values are concentrated in those buckets.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"fractions must lie between 0 and 1, unlike {fractions}")
    exact_fractions = F.lit([Decimal(str(fraction)) for fraction in set(fractions)])
    position = F.col("fraction") * (F.col("values") - 1)

    def contains_index(index: Column) -> Column:
        return (F.col("below") <= index) & (index < F.col("below") + F.col("ties"))

    def value_at(index: Column) -> Column:
        return F.max(F.when(contains_index(index), F.col("value")))

    bucketed_df = df.where(F.col(value_col).isNotNull()).select(
        F.col(value_col).alias("value"), _value_bucket(value_col).alias("band")
    )
    target_buckets_df = (
        bucketed_df.groupBy("band")
        .agg(F.count("*").alias("ties"))
        .withColumn("fraction", F.explode(exact_fractions))
        .withColumn("below", _rows_before(["fraction"], F.asc("band")))
        .withColumn("values", F.sum("ties").over(Window.partitionBy("fraction")))
        .where(contains_index(F.floor(position)) | contains_index(F.ceil(position)))
        .drop("ties")
    )
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    candidates_df = bucketed_df.join(F.broadcast(target_buckets_df), "band")
    return (
        compute_rank_counts(candidates_df, ["fraction", "values", "below"], "value")
        .withColumn("below", F.expr("below + peers - ahead - ties"))
        .groupBy("fraction", "values")
        .agg(
            (lower + (position - F.floor(position)) * (upper - lower))
            .cast("double")
            .alias("interpolated"),
            value_at(F.expr("greatest(ceil(fraction * values) - 1, 0)")).alias(
                "nearest"
            ),
        )
    )


def _value_bucket(value_col: str) -> Column:
    """Return a logarithmic bucket number that is monotonically non-decreasing in the value."""
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _rows_before(partition_cols: Sequence[str], order_by: Column) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("ties").over(window) - F.col("ties")
