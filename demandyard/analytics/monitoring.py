"""Reports on a scheduler's history of load jobs.

``jobs`` lists the jobs to report on, usually the scheduler's job table after ``filter_monitored_jobs``. ``history``
has one row per logged step, where step 0 records the outcome of the whole run.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.functions.arithmetic import zero_if_null, truncated_mean
from demandyard.functions.dates import from_packed_digits, seconds_until
from demandyard.operators.aggregates import (
    Count,
    Max,
    Min,
    Sum,
    partial_aggregate,
    merge_partials,
)
from demandyard.operators.joins import SkewDetector, lookup_join

LOAD_JOB_PATTERN = "ETL_%"

# The scheduler's status codes. Any other code maps to Unknown.
RUN_STATUSES = {0: "Failed", 1: "Succeeded", 2: "Retry", 3: "Cancelled"}

_IS_FAILURE = "run_status = 0"
_IS_SUCCESS = "run_status = 1"
_IS_OUTCOME = "step_id = 0"
_RECENCY_COLUMNS = ("run_date", "run_time", "instance_id")


def filter_monitored_jobs(
    jobs: DataFrame, pattern: str = LOAD_JOB_PATTERN
) -> DataFrame:
    """Return the jobs whose name matches a LIKE pattern, where ``_`` matches any single character."""
    return jobs.where(F.col("job_name").like(pattern))


def decode_history(jobs: DataFrame, history: DataFrame) -> DataFrame:
    """Return the history of ``jobs`` with job names, start times and status names in place of codes."""
    return _decode_history_columns(_join_job_names(jobs, history))


def get_recent_history(
    jobs: DataFrame, history: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the latest ``limit`` decoded rows across all ``jobs``, including both steps and run outcomes."""
    return _decode_history_columns(
        _get_latest_records(_join_job_names(jobs, history), limit)
    )


def get_recent_failures(
    jobs: DataFrame, history: DataFrame, limit: int = 10, since: date | None = None
) -> DataFrame:
    """Return the latest ``limit`` failed steps and runs across all ``jobs``, optionally on or after ``since``."""
    failures = history.where(_IS_FAILURE)
    if since is not None:
        failures = failures.where(F.col("run_date") >= int(f"{since:%Y%m%d}"))
    return _get_latest_records(_join_job_names(jobs, failures), limit).select(
        "instance_id",
        "job_name",
        "step_name",
        _started_at(),
        F.col("message").alias("error_message"),
    )


def failed_runs(jobs: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per failed run. A failed step that was retried does not count as a failed run."""
    failures = _join_job_names(jobs, history.where(_IS_OUTCOME).where(_IS_FAILURE))
    return failures.select(
        "instance_id",
        "job_name",
        _started_at(),
        F.col("message").alias("error_message"),
    )


def last_status(jobs: DataFrame, history: DataFrame, now: datetime) -> DataFrame:
    """Return the status, start time and age of each job's latest run, or ``Never Run``."""
    latest_runs = (
        history.where(_IS_OUTCOME)
        .groupBy("job_id")
        .agg(F.max(F.struct(*_RECENCY_COLUMNS, "run_status")).alias("run"))
    )
    started_at = from_packed_digits("run_date", "run_time")
    return jobs.join(latest_runs.select("job_id", "run.*"), "job_id", "left").select(
        "job_name",
        "description",
        "enabled",
        F.when(F.isnull("instance_id"), "Never Run")
        .otherwise(_status_name())
        .alias("last_run_status"),
        started_at.alias("last_run_time"),
        seconds_until(started_at, now).alias("seconds_since_last_run"),
    )


def get_running_jobs(jobs: DataFrame, activity: DataFrame, now: datetime) -> DataFrame:
    """Return the requested runs that have not stopped, with their elapsed seconds (null if not started)."""
    open_requests = activity.where(
        "run_requested_date IS NOT NULL AND stop_execution_date IS NULL"
    )
    seconds_running = seconds_until("start_execution_date", now).alias(
        "seconds_running"
    )
    return _join_job_names(jobs, open_requests).select(
        "job_name", "session_id", "run_requested_date", seconds_running
    )


def compute_success_rates(jobs: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each job's successful, failed and total run counts and its ``success_rate`` (0 if it never ran)."""
    counts = {
        "successful_runs": Count(where=_IS_SUCCESS),
        "failed_runs": Count(where=_IS_FAILURE),
        "total_runs": Count(),
    }
    run_counts = partial_aggregate(history.where(_IS_OUTCOME), ["job_id"], counts)
    jobs_with_counts = jobs.join(run_counts, "job_id", "left")
    return jobs_with_counts.select(
        "job_name", *(zero_if_null(name).alias(name) for name in counts), success_rate()
    )


def success_rate() -> Column:
    """Return ``successful_runs`` as a percentage of ``total_runs`` to two decimal places, or 0 if there are no runs."""
    # Integer division gives exact half-up rounding; decimal division would lose precision before rounding.
    basis_points = F.expr(
        "(20000 * successful_runs + total_runs) div nullif(2 * total_runs, 0)"
    )
    return (
        (zero_if_null(basis_points).cast("decimal(5,0)") / 100)
        .cast("decimal(5,2)")
        .alias("success_rate_percent")
    )


def summarize_step_durations(jobs: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the run count and the truncated mean, minimum and maximum duration per job and step name."""
    aggregates = {
        "run_count": Count(),
        "seconds": Sum("duration_seconds"),
        "timed_runs": Count("duration_seconds"),
        "min_duration_seconds": Min("duration_seconds"),
        "max_duration_seconds": Max("duration_seconds"),
    }
    steps = history.where("step_id > 0")
    partials = _join_job_names(
        jobs,
        partial_aggregate(steps, ["job_id", "step_name"], aggregates),
        SkewDetector(steps, ["job_id"]),
    )
    return merge_partials(partials, ["job_name", "step_name"], aggregates).select(
        "job_name",
        "step_name",
        "run_count",
        truncated_mean(F.col("seconds"), F.col("timed_runs")).alias(
            "avg_duration_seconds"
        ),
        "min_duration_seconds",
        "max_duration_seconds",
    )


def _join_job_names(
    jobs: DataFrame, df: DataFrame, skew_detector: SkewDetector | None = None
) -> DataFrame:
    return lookup_join(
        df, jobs.select("job_id", "job_name"), ["job_id"], "inner", skew_detector
    )


def _get_latest_records(df: DataFrame, limit: int) -> DataFrame:
    return df.orderBy(*map(F.desc, _RECENCY_COLUMNS)).limit(limit)


def _decode_history_columns(df: DataFrame) -> DataFrame:
    step_columns = ["instance_id", "job_name", "step_id", "step_name"]
    return df.select(
        *step_columns,
        _status_name().alias("status"),
        _started_at(),
        "duration_seconds",
        "message",
    )


def _started_at() -> Column:
    return from_packed_digits("run_date", "run_time").alias("started_at")


def _status_name() -> Column:
    cases = [
        F.when(F.col("run_status") == code, name) for code, name in RUN_STATUSES.items()
    ]
    return F.coalesce(*cases, F.lit("Unknown"))
