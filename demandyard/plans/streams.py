"""Replay an extract through each streaming job in several batches, restarting the query between batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandyard.analytics.monitoring import filter_monitored_jobs
from demandyard.feeds import DEMAND_FEED, RETAILER_FEED
from demandyard.plans.defaults import create_warehouse_copy, new_warehouse
from demandyard.sources.extract import read_table
from demandyard.sources.landing import (
    read_landing,
    read_landing_stream,
    read_table_stream,
)
from demandyard.streaming.alerts import alerts_table, stream_failure_alerts
from demandyard.streaming.facts import stream_facts
from demandyard.streaming.replay import replay
from demandyard.streaming.retailers import stream_retailers
from demandyard.streaming.summary import (
    SUMMARY_INPUTS,
    stream_daily_summary,
    summary_table,
)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the demand landing files into an empty fact table, and return it."""
    warehouse = create_warehouse_copy(spark, data_dir, "dim_sku", "dim_retailer")
    warehouse.facts.create_if_missing()
    replay(
        read_landing(spark, data_dir, DEMAND_FEED),
        _file_date(),
        lambda path: stream_facts(
            warehouse, read_landing_stream(spark, path, DEMAND_FEED, captured=True)
        ),
    )
    return warehouse.facts.read()


def stream_retailer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed retailer landing files into the retailer dimension, and return it without ``load_date``."""
    warehouse = create_warehouse_copy(spark, data_dir, "dim_retailer")
    replay(
        read_landing(spark, data_dir, RETAILER_FEED),
        _file_date(),
        lambda path: stream_retailers(
            warehouse, read_landing_stream(spark, path, RETAILER_FEED, captured=True)
        ),
    )
    return warehouse.table("dim_retailer").read().drop("load_date")


def stream_daily_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts into the daily summary in load order, and return the summary."""
    warehouse = create_warehouse_copy(spark, data_dir, "dim_sku", "dim_retailer")
    replay(
        read_table(spark, data_dir, "fact_demand").select("fact_key", *SUMMARY_INPUTS),
        F.col("fact_key"),
        lambda path: stream_daily_summary(
            warehouse, read_table_stream(spark, path, "fact_demand")
        ),
    )
    return summary_table(warehouse).read()


def stream_job_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scheduler's job history, and return one alert per failed run of a load job."""
    warehouse = new_warehouse(spark)
    jobs_df = filter_monitored_jobs(read_table(spark, data_dir, "etl_jobs"))
    replay(
        read_table(spark, data_dir, "job_history"),
        F.col("instance_id"),
        lambda path: stream_failure_alerts(
            warehouse, jobs_df, read_table_stream(spark, path, "job_history")
        ),
    )
    return alerts_table(warehouse).read()


def _file_date() -> Column:
    """Parse the date in a landing file name as days since the Unix epoch."""
    date_str = F.regexp_extract("file_name", "_([0-9]{8})", 1)
    return F.unix_date(F.try_to_date(date_str, "yyyyMMdd"))
