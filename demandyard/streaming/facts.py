"""Streaming ingestion of demand files into the fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandyard.feeds import DEMAND_FEED
from demandyard.jobs.facts import append_facts
from demandyard.jobs.runs import Load
from demandyard.operators.parsing import parse_lines
from demandyard.sources.warehouse import Warehouse
from demandyard.streaming.batches import start_stream


def stream_facts(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends demand lines from ``read_landing_stream`` to the fact table.

    Late-arriving rows are written to their own month's partition, so no watermark is needed and none are dropped.
    """
    return start_stream(
        warehouse, "fact_load", lines, partial(load_demand_lines, warehouse), interval
    )


def load_demand_lines(warehouse: Warehouse, lines: DataFrame, load: Load) -> int:
    """Parse and append one micro-batch, record its rejected lines, and return the number of facts appended."""
    valid_df, rejected_df = parse_lines(lines, DEMAND_FEED)
    warehouse.record(DEMAND_FEED.rejects_table, rejected_df, load.id)
    return append_facts(warehouse, valid_df, load)
