"""Queries for KPI status, anomaly detection, revenue driver analysis and ML models."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from demandyard.analytics import anomalies, elasticity, factors, kpis
from demandyard.analytics.high_sales import fit_high_sales_model
from demandyard.analytics.isolation_forest import fit_isolation_forest
from demandyard.functions.dates import add_months
from demandyard.jobs.facts import append_facts
from demandyard.jobs.kpis import refresh_kpis, read_kpi_alerts
from demandyard.jobs.publishing import publish
from demandyard.jobs.runs import Load
from demandyard.operators.frames import literal_dataframe
from demandyard.operators.slicers import Period
from demandyard.plans.defaults import (
    NEXT_LOAD,
    NEXT_REFRESH,
    NOW,
    TODAY,
    create_warehouse_copy,
    new_warehouse,
)
from demandyard.schemas import STAR_TABLES
from demandyard.session import checkpoint
from demandyard.sources.extract import read_star, read_table


def kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six KPIs against their targets for each region and day."""
    return kpis.kpi_status(read_star(spark, data_dir))


def kpi_alerts(
    spark: SparkSession,
    data_dir: str,
    before: datetime = NOW,
    load: Load = NEXT_LOAD,
    after: datetime = NEXT_REFRESH,
) -> DataFrame:
    """Refresh KPIs before and after appending staged demand, and return each alert with its current KPI status."""
    warehouse = create_warehouse_copy(spark, data_dir, *STAR_TABLES)
    refresh_kpis(warehouse, before)
    append_facts(warehouse, read_table(spark, data_dir, "stg_demand"), load)
    refresh_kpis(warehouse, after)
    return read_kpi_alerts(warehouse)


def kpi_history_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per channel, with a colour band based on its percentile rank within the channel."""
    return kpis.compute_percentile_bands(read_star(spark, data_dir)).withColumnRenamed(
        "total_revenue", "daily_revenue"
    )


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a retailer's revenue is an outlier relative to its median."""
    return anomalies.detect_revenue_anomalies(read_star(spark, data_dir))


def revenue_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single isolation forest on the daily revenue of all retailers and score each row."""
    daily_revenue_df = checkpoint(anomalies.daily_revenue(read_star(spark, data_dir)))
    model = fit_isolation_forest(
        daily_revenue_df, "daily_revenue", row_key=["retailer_key", "demand_date"]
    )
    return model.score(daily_revenue_df, "daily_revenue")


def revenue_change_drivers(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Break down the latest month-over-month revenue change by brand, category, pack type, channel and region."""
    return factors.revenue_change_drivers(
        read_star(spark, data_dir), *_last_two_months(today)
    )


def revenue_decomposition_tree(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Drill down one attribute at a time to the slice with the largest revenue drop in the last complete month."""
    return factors.revenue_decomposition_tree(
        read_star(spark, data_dir), *_last_two_months(today)
    )


def key_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean revenue per fact row for each attribute value, and its lift over the overall mean."""
    return factors.key_influencers(read_star(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity as the regression slope of log units on log price."""
    return elasticity.estimate_price_elasticity(read_star(spark, data_dir))


def high_sales_model(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Train a high-sales classifier on prior years, publish each feature's influence, and score the current year."""
    star = read_star(spark, data_dir)
    year_start = today.replace(month=1, day=1)
    model = fit_high_sales_model(
        star.during(Period(last=year_start - timedelta(days=1)))
    )
    if model is None:
        return literal_dataframe(
            spark, [], "fact_key bigint, is_high boolean, probability double"
        )
    publish(new_warehouse(spark), "high_sales_influences", model.influences())
    return model.score(star.during(Period(first=year_start)))


def _last_two_months(today: date) -> tuple[Period, Period]:
    return Period.month_of(add_months(today, -2)), Period.month_of(
        add_months(today, -1)
    )
