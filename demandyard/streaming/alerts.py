"""Generate an alert for each failed run of a load job from the job history stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandyard.analytics.monitoring import failed_runs
from demandyard.jobs.runs import Load
from demandyard.sources.tables import Table
from demandyard.sources.warehouse import Warehouse
from demandyard.streaming.batches import start_stream

_SCHEMA = "instance_id bigint, job_name string, started_at timestamp_ntz, error_message string"


def alerts_table(warehouse: Warehouse) -> Table:
    """Return the alerts table, which holds one row per failed run for downstream notification systems."""
    return warehouse.audit("job_failure_alerts", _SCHEMA)


def stream_failure_alerts(
    warehouse: Warehouse,
    jobs_df: DataFrame,
    history_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream failed runs of the jobs in ``jobs_df`` into the alerts table. No notifications are sent."""
    alerts_table(warehouse).create_if_missing()

    def append_alerts(batch_df: DataFrame, load: Load) -> None:
        alerts_table(warehouse).append(failed_runs(jobs_df, batch_df), load.id)

    return start_stream(
        warehouse, "job_failure_alerts", history_df, append_alerts, trigger_interval
    )
