"""Queries that parse CSV feeds from the landing zone into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandyard import feeds
from demandyard.jobs.ingest import ingest_feeds, quarantine_bad_lines
from demandyard.jobs.runs import Load
from demandyard.operators.parsing import parse_lines, profile_columns
from demandyard.plans.defaults import NEXT_LOAD, new_warehouse
from demandyard.sources.landing import LandingFileSet


def ingest_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product files into typed rows, skipping malformed lines."""
    return _read_feed(spark, data_dir, feeds.SKU_FEED)


def ingest_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the retailer files into typed rows, skipping malformed lines."""
    return _read_feed(spark, data_dir, feeds.RETAILER_FEED)


def ingest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the daily demand files into typed rows, skipping malformed lines."""
    return _read_feed(spark, data_dir, feeds.DEMAND_FEED)


def ingest_customer_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order and satisfaction files into typed rows, unquoting fields and skipping malformed lines."""
    return _read_feed(spark, data_dir, feeds.CUSTOMER_EXPERIENCE_FEED)


def conversion_errors(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Quarantine product, retailer and demand lines that fail type conversion, and return them with error reasons."""
    return quarantine_bad_lines(new_warehouse(spark), data_dir, feeds.STAR_FEEDS, load)


def ingest_to_staging(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Reload the three staging tables from the landing files; return file, row and rejected line counts for each."""
    return ingest_feeds(new_warehouse(spark), data_dir, feeds.STAR_FEEDS, load).drop(
        "feed"
    )


def ingest_auxiliary_files(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Stage the customer role, facility, manufacturer and region files, and profile every column."""
    warehouse = new_warehouse(spark)
    counts_df = ingest_feeds(warehouse, data_dir, feeds.AUXILIARY_FEEDS, load)
    profile_df = profile_columns(
        {
            feed.name: warehouse.table(feed.table).read()
            for feed in feeds.AUXILIARY_FEEDS
        }
    )
    columns = [
        "feed",
        "column_name",
        "row_count",
        "rejected_rows",
        "filled_values",
        "distinct_values",
    ]
    return profile_df.join(counts_df, "feed").select(*columns)


def _read_feed(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    return parse_lines(LandingFileSet(spark, data_dir).lines(feed), feed).rows
