"""Streaming upserts of retailer files into the dimension, tolerating out-of-order arrival."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandyard.feeds import RETAILER_FEED
from demandyard.functions.keys import has_natural_key, build_join_keys
from demandyard.jobs.runs import Load
from demandyard.operators.dimensions import member_keys, merge_members
from demandyard.operators.parsing import number_lines, rejected_lines, typed_rows
from demandyard.schemas import RETAILER_COLUMNS, RETAILERS
from demandyard.sources.warehouse import Warehouse
from demandyard.streaming.batches import start_stream


def stream_retailers(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest line for each retailer from ``read_landing_stream``.

    File names include their date, so the latest line is determined by file name and then by line number.
    """
    return start_stream(
        warehouse,
        "retailer_upsert",
        lines,
        partial(merge_retailer_lines, warehouse),
        interval,
    )


def merge_retailer_lines(warehouse: Warehouse, lines: DataFrame, load: Load) -> None:
    """Upsert one micro-batch. A line changes the dimension only if it is the latest seen for its retailer.

    A retailer that existed before the stream saw it keeps the stored spelling of its ID. A retailer inserted by
    the stream takes the spelling from its latest line, so the result does not depend on arrival order.
    """
    lines = number_lines(lines)
    warehouse.record(
        RETAILER_FEED.rejects_table, rejected_lines(lines, RETAILER_FEED), load.id
    )

    dimension = warehouse.table(RETAILERS.table)
    existing = dimension.read()
    latest_lines = _update_latest_lines(warehouse, lines, existing, load)
    updates = latest_lines.where(F.col("line.load_id") == str(load.id)).select(
        "line.member.*", "brought_in"
    )
    merged = merge_members(
        existing,
        updates,
        RETAILERS,
        load.time,
        dimension.version().last_key,
        respell="brought_in",
    )
    dimension.replace(merged.drop("action"), load.id)


def _update_latest_lines(
    warehouse: Warehouse, lines: DataFrame, existing: DataFrame, load: Load
) -> DataFrame:
    """Update and return the state table: the latest line for each ID, and whether the stream inserted that ID."""
    join_keys = RETAILERS.match_columns
    member = F.struct(*RETAILER_COLUMNS).alias("member")
    candidates = (
        typed_rows(lines, RETAILER_FEED, keep=["file_name", "line_no"])
        .where(has_natural_key(RETAILERS))
        .withColumns(build_join_keys(RETAILERS))
        .groupBy(*join_keys)
        .agg(
            F.max(
                F.struct(
                    "file_name", "line_no", F.lit(str(load.id)).alias("load_id"), member
                )
            ).alias("line")
        )
        .join(member_keys(existing, RETAILERS), join_keys, "left")
        .select(*join_keys, "line", F.isnull(RETAILERS.key).alias("brought_in"))
    )
    state_table = warehouse.table("newest_retailer_lines")
    if state_table.exists():
        candidates = (
            candidates.unionByName(state_table.read())
            .groupBy(*join_keys)
            .agg(
                F.max("line").alias("line"), F.bool_or("brought_in").alias("brought_in")
            )
        )
    state_table.replace(candidates, load.id)
    return state_table.read()
