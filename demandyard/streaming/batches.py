"""Shared streaming setup: a checkpoint location in the warehouse and one load ID per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandyard.functions.dates import utc_now
from demandyard.jobs.runs import Load
from demandyard.session import scratch_scope
from demandyard.sources.tables import Batch
from demandyard.sources.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Load], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``batch_handler``.

    The query triggers every ``trigger_interval``. If that is unset, it processes all available data and stops.

    On restart, Spark replays the in-flight batch with the same rows and batch ID. The load ID is derived from the
    batch ID and tables commit each load ID once, which gives exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, Load(Batch(name, batch_id), utc_now()))

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.path(f"streams/{name}")
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start()
