"""Transform staged demand into facts: key lookup, rejection, surrogate key assignment and change detection."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.functions.arithmetic import zero_if_null
from demandyard.functions.dates import timestamp
from demandyard.functions.keys import build_join_keys
from demandyard.operators.dimensions import member_keys
from demandyard.operators.joins import SkewDetector, lookup_join
from demandyard.operators.numbering import (
    assign_surrogate_keys,
    range_partition,
    row_index_in_partition,
)
from demandyard.schemas import FACT_GRAIN, MEASURE_COLUMNS, PRODUCTS, RETAILERS, TABLES
from demandyard.session import checkpoint, materialize

# All fact columns except the surrogate key and load timestamp.
FACT_CONTENT_COLUMNS = (*FACT_GRAIN, *MEASURE_COLUMNS)

# Maps each rejection flag to the column that triggers it when null.
_REJECTION_FLAGS = {
    "missing_date": "demand_date",
    "missing_sku": "sku_key",
    "missing_retailer": "retailer_key",
}
_IS_LOADABLE = " AND ".join(
    f"{column} IS NOT NULL" for column in _REJECTION_FLAGS.values()
)


class FactChanges(NamedTuple):
    """The distinct fact rows that a batch adds and the existing ones it supersedes (content columns only)."""

    added: DataFrame
    outdated: DataFrame


def resolve_keys(
    staged: DataFrame, dim_sku: DataFrame, dim_retailer: DataFrame
) -> DataFrame:
    """Add ``sku_key`` and ``retailer_key`` to every staged row; null where the dimension has no match."""
    keyed = staged.withColumns(
        {**build_join_keys(PRODUCTS), **build_join_keys(RETAILERS)}
    )
    skew_detector = SkewDetector(keyed, PRODUCTS.match_columns, RETAILERS.match_columns)
    resolved = keyed
    for dimension, dim_df in ((PRODUCTS, dim_sku), (RETAILERS, dim_retailer)):
        resolved = lookup_join(
            resolved,
            member_keys(dim_df, dimension),
            dimension.match_columns,
            probe=skew_detector,
        )
    return resolved.select(*staged.columns, PRODUCTS.key, RETAILERS.key)


def loadable_rows(resolved: DataFrame) -> DataFrame:
    """Select the fact content columns of rows with a date and both keys. Measures are copied, never recomputed."""
    return resolved.where(_IS_LOADABLE).select(*FACT_CONTENT_COLUMNS)


def rejected_rows(resolved: DataFrame) -> DataFrame:
    """Return the staged rows missing a date or dimension key, with one flag per rejection reason."""
    flags = [
        F.isnull(column).alias(reason) for reason, column in _REJECTION_FLAGS.items()
    ]
    return resolved.where(f"NOT ({_IS_LOADABLE})").select(*TABLES["stg_demand"], *flags)


def reconcile(resolved: DataFrame) -> DataFrame:
    """Return staged, loadable and rejected row counts and revenue per month. Undated rows get a null month."""
    filters = {
        "staged": F.lit(True),
        "loadable": F.expr(_IS_LOADABLE),
        "rejected": ~F.expr(_IS_LOADABLE),
    }
    return resolved.groupBy(F.trunc("demand_date", "month").alias("month_start")).agg(
        *(F.count_if(cond).alias(f"{name}_rows") for name, cond in filters.items()),
        *(
            zero_if_null(F.sum(F.when(cond, F.col("revenue")))).alias(f"{name}_revenue")
            for name, cond in filters.items()
        ),
    )


def build_new_facts(df: DataFrame, load_time: datetime, last_key: int) -> DataFrame:
    """Build complete fact rows with unique keys above ``last_key``. Write the result only once.

    A single shuffle range-partitions the rows by date, so each task writes a few large files. Keys are interleaved
    across partitions, which avoids a second pass and leaves gaps only to the extent that partition sizes differ.
    """
    num_partitions = max(1, df.rdd.getNumPartitions())
    df = (
        range_partition(df, FACT_GRAIN, num_partitions)
        if num_partitions > 1
        else df.coalesce(1)
    )
    fact_key = (
        row_index_in_partition() * num_partitions
        + F.spark_partition_id()
        + (last_key + 1)
    ).alias("fact_key")
    return df.select(
        fact_key, *FACT_CONTENT_COLUMNS, timestamp(load_time).alias("load_date")
    )


def assign_fact_keys(df: DataFrame, last_key: int) -> DataFrame:
    """Prepend a sequential ``fact_key`` starting at ``last_key + 1``, ordered by all columns.

    ``df`` is evaluated twice, so checkpoint it if it is expensive to compute.
    """
    num_partitions = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    return assign_surrogate_keys(df, "fact_key", df.columns, last_key, num_partitions)


def build_renumbered_facts(df: DataFrame, load_time: datetime) -> DataFrame:
    """Build complete fact rows with keys starting at 1, ordered by content so that the keys are deterministic."""
    return assign_fact_keys(df.select(*FACT_CONTENT_COLUMNS), last_key=0).withColumn(
        "load_date", timestamp(load_time)
    )


def find_changes(existing: DataFrame, incoming: DataFrame) -> FactChanges:
    """Compare incoming fact content with the existing facts for the same date, product and retailer.

    Rows present on both sides are unchanged and appear in neither result. The comparison is null-safe.
    """
    matched = lookup_join(
        existing, incoming.select(*FACT_GRAIN).distinct(), FACT_GRAIN, "left_semi"
    )
    symmetric_diff = checkpoint(
        matched.select(*FACT_CONTENT_COLUMNS, F.lit(True).alias("is_stored"))
        .unionByName(
            incoming.select(*FACT_CONTENT_COLUMNS, F.lit(False).alias("is_stored"))
        )
        .groupBy(*FACT_CONTENT_COLUMNS)
        .agg(
            F.bool_and("is_stored").alias("only_stored"),
            F.bool_and(~F.col("is_stored")).alias("only_delivered"),
        )
        .where("only_stored OR only_delivered")
    )
    return FactChanges(
        added=symmetric_diff.where("only_delivered").select(*FACT_CONTENT_COLUMNS),
        outdated=materialize(
            symmetric_diff.where("only_stored").select(*FACT_CONTENT_COLUMNS)
        ),
    )


def monthly_summary(facts: DataFrame) -> DataFrame:
    """Summarize ``facts`` by month: row count, units, revenue, and first and last date."""
    return facts.groupBy(F.trunc("demand_date", "month").alias("month_start")).agg(
        F.count("*").alias("fact_rows"),
        F.sum("units_sold").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.min("demand_date").alias("first_date"),
        F.max("demand_date").alias("last_date"),
    )


def collect_months(df: DataFrame) -> list[date]:
    """Collect the sorted, distinct month start dates of ``df``, whose ``demand_date`` must be non-null.

    The result is bounded by the number of calendar months, so it is safe to collect to the driver.
    """
    return sorted(
        month
        for (month,) in df.select(F.trunc("demand_date", "month")).distinct().collect()
    )
