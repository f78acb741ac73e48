"""Monitoring queries for the scheduler's load jobs: those named ``ETL`` followed by at least one character."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from demandyard.analytics import monitoring
from demandyard.plans.defaults import NOW, TODAY
from demandyard.sources.extract import read_table


def decode_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full run history with job names, start times and status names."""
    return monitoring.decode_history(
        *_read_jobs_and_table(spark, data_dir, "job_history")
    )


def job_last_status(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each job's latest run status and the time elapsed since that run started."""
    return monitoring.last_status(
        *_read_jobs_and_table(spark, data_dir, "job_history"), now
    )


def job_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent job history rows."""
    return monitoring.get_recent_history(
        *_read_jobs_and_table(spark, data_dir, "job_history")
    )


def jobs_running(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the jobs that were requested and have not stopped, with their elapsed run time."""
    return monitoring.get_running_jobs(
        *_read_jobs_and_table(spark, data_dir, "job_activity"), now
    )


def job_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's successful, failed and total run counts and its success rate."""
    return monitoring.compute_success_rates(
        *_read_jobs_and_table(spark, data_dir, "job_history")
    )


def job_recent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent failures with their error messages."""
    return monitoring.get_recent_failures(
        *_read_jobs_and_table(spark, data_dir, "job_history")
    )


def job_failures_last_day(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the 10 most recent failures since the start of yesterday. An empty result means nothing failed."""
    yesterday = today - timedelta(days=1)
    return monitoring.get_recent_failures(
        *_read_jobs_and_table(spark, data_dir, "job_history"), since=yesterday
    )


def job_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count and the average, minimum and maximum duration of each job step."""
    return monitoring.summarize_step_durations(
        *_read_jobs_and_table(spark, data_dir, "job_history")
    )


def _read_jobs_and_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return monitoring.filter_monitored_jobs(
        read_table(spark, data_dir, "etl_jobs")
    ), read_table(spark, data_dir, table)
