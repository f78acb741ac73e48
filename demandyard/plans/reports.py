"""Standard reports and pre-aggregated summaries of the fact table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from demandyard.analytics import reports, sketches, summaries
from demandyard.jobs.facts import merge_facts
from demandyard.jobs.publishing import publish, refresh_summaries
from demandyard.jobs.runs import Load
from demandyard.jobs.summary import read_daily_summary
from demandyard.plans.defaults import (
    NEXT_LOAD,
    NEXT_REFRESH,
    NOW,
    TODAY,
    create_warehouse_copy,
    new_warehouse,
)
from demandyard.schemas import STAR_TABLES
from demandyard.sources.extract import read_star, read_table


def sales_summary_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trading days, sales, price, deliveries and stock per SKU and pack type, highest revenue first."""
    return reports.sales_summary_by_sku(read_star(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retailer count, sales, delivery time and promo revenue per region and channel, highest revenue first."""
    return reports.regional_performance(read_star(spark, data_dir))


def category_trends(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return units, revenue and distinct SKU count per day and category, starting 30 days before ``today``."""
    return reports.category_trends(read_star(spark, data_dir), today)


def daily_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the totals per day, category and region, and return the published table."""
    return publish(
        new_warehouse(spark),
        "daily_aggregate",
        summaries.daily_aggregate(read_star(spark, data_dir)),
    )


def incremental_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    before: datetime = NOW,
    load: Load = NEXT_LOAD,
    after: datetime = NEXT_REFRESH,
) -> DataFrame:
    """Publish the daily summary, merge the staged demand, refresh only the changed months, and return the summary."""
    warehouse = create_warehouse_copy(spark, data_dir, *STAR_TABLES)
    refresh_summaries(warehouse, before)
    merge_facts(warehouse, read_table(spark, data_dir, "stg_demand"), load)
    refresh_summaries(warehouse, after)
    return read_daily_summary(warehouse).drop("month_start")


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subtotals for every combination of year, category, region and channel."""
    return summaries.sales_cube(read_star(spark, data_dir))


def date_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per day, month, quarter and year, plus a grand total."""
    return summaries.build_date_drilldown(read_star(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sketches per day and category, then merge them to estimate distinct retailers and products per period."""
    daily_sketches_df = sketches.daily_distinct_sketches(read_star(spark, data_dir))
    return sketches.roll_up_sketches(
        publish(new_warehouse(spark), "daily_distinct_sketches", daily_sketches_df)
    )


def approx_revenue_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 90th percentile of fact revenue for each category."""
    return sketches.approximate_revenue_threshold(read_star(spark, data_dir))
