"""Health metrics for warehouse jobs, derived from the execution log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.analytics.monitoring import success_rate
from demandyard.functions.arithmetic import zero_if_null, truncated_mean
from demandyard.operators.frames import literal_dataframe, union_all
from demandyard.status import FAILED, RUNNING, SUCCESS, WARNING


def summarize_job_runs(log_df: DataFrame) -> DataFrame:
    """Return one row per run attempt with its start time, row count, duration in whole seconds and worst step status.

    An attempt with an unfinished step is ``Running`` unless a step failed.
    """

    def count_steps(status: str) -> Column:
        return F.count_if(F.col("status") == status)

    status = (
        F.when(count_steps(FAILED) > 0, FAILED)
        .when(count_steps(RUNNING) > F.count("execution_end_time"), RUNNING)
        .when(count_steps(WARNING) > 0, WARNING)
        .otherwise(SUCCESS)
    )
    started_at = F.min("execution_start_time")
    return log_df.groupBy("job_name", "run_id", "attempt").agg(
        started_at.alias("started_at"),
        status.alias("status"),
        zero_if_null(F.sum("row_count")).alias("row_count"),
        F.timestamp_diff("SECOND", started_at, F.max("execution_end_time")).alias(
            "seconds"
        ),
    )


def summarize_job_health(
    log_df: DataFrame, expected_jobs: Sequence[str] = ()
) -> DataFrame:
    """Return each job's run counts, success rate, latest status, row count and durations. Warnings count as successes.

    Any ``expected_jobs`` missing from the log are reported as ``Never Run``.
    """
    runs_df = union_all(
        [
            summarize_job_runs(log_df),
            literal_dataframe(
                log_df.sparkSession, zip(expected_jobs), "job_name string"
            ),
        ]
    )
    latest_status = F.max(F.struct("started_at", "attempt", "status"))["status"]
    totals = runs_df.groupBy("job_name").agg(
        F.count("status").alias("total_runs"),
        F.count_if(F.col("status").isin(SUCCESS, WARNING)).alias("successful_runs"),
        F.count_if(F.col("status") == FAILED).alias("failed_runs"),
        F.coalesce(latest_status, F.lit("Never Run")).alias("last_status"),
        zero_if_null(F.sum("row_count")).alias("total_rows"),
        F.min("seconds").alias("min_duration_seconds"),
        truncated_mean(F.sum("seconds"), F.count("seconds")).alias(
            "avg_duration_seconds"
        ),
        F.max("seconds").alias("max_duration_seconds"),
    )
    return totals.select(*totals.columns[:4], success_rate(), *totals.columns[4:])
