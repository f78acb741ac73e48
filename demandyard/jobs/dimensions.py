"""Upsert staged products and retailers into their dimension tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from demandyard.jobs.runs import Load
from demandyard.operators.dimensions import merge_members, validate_members
from demandyard.schemas import Dimension
from demandyard.sources.warehouse import Warehouse

_MERGE_ACTIONS = ("inserted", "updated", "untouched")


class UpsertCounts(NamedTuple):
    """Row counts from an upsert. ``rejected_rows`` counts staged rows; the others count dimension rows."""

    table_name: str
    inserted_rows: int
    updated_rows: int
    untouched_rows: int
    rejected_rows: int
    row_count: int


def upsert_dimension(
    warehouse: Warehouse, dimension: Dimension, staged: DataFrame, load: Load
) -> UpsertCounts:
    """Validate ``staged``, record the rejected rows with their reasons and upsert the valid rows.

    The dimension table is replaced atomically, so a failure leaves it unchanged.
    """
    valid_df, rejected_df = validate_members(staged, dimension)
    rejected_count = warehouse.record(dimension.rejects_table, rejected_df, load.id)

    table = warehouse.table(dimension.table)
    merged_df = merge_members(
        table.read(), valid_df, dimension, load.time, table.version().last_key
    )
    action_counts = Observation()
    observed_df = merged_df.observe(
        action_counts,
        *(F.count_if(F.col("action") == name).alias(name) for name in _MERGE_ACTIONS),
    )
    row_count = table.replace(observed_df.drop("action"))
    return UpsertCounts(
        dimension.table,
        *(action_counts.get[name] for name in _MERGE_ACTIONS),
        rejected_count,
        row_count,
    )
