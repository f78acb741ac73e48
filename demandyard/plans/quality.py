"""Data quality checks for the staging tables and the loaded star schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from demandyard.jobs.quality import record_alerts, record_gates
from demandyard.jobs.runs import Load
from demandyard.operators import quality
from demandyard.operators.constraints import (
    STAGING_CONSTRAINTS,
    STAR_CONSTRAINTS,
    count_violations,
)
from demandyard.operators.frames import labelled_union
from demandyard.plans.defaults import NOW, new_warehouse
from demandyard.schemas import DIMENSIONS, STAGING_TABLES, STAR_TABLES
from demandyard.sources.extract import read_star, read_table


def quality_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of star schema checks: row counts, blank and duplicate keys, orphans, anomalies and freshness."""
    return quality.quality_counts(read_star(spark, data_dir)).drop("revenue")


def quality_gates(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Log and return each quality gate's count and status, and whether the overall run succeeded."""
    return record_gates(
        new_warehouse(spark),
        quality.gate_counts(read_star(spark, data_dir)),
        Load.at(now),
    )


def quality_alerts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Store and return an alert message and severity for each triggered check."""
    return record_alerts(
        new_warehouse(spark), quality_check_report(spark, data_dir), Load.at(now)
    )


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each staging table."""
    return quality.row_counts(_read_tables(spark, data_dir, STAGING_TABLES))


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of both dimensions and the fact table."""
    return quality.row_counts(_read_tables(spark, data_dir, STAR_TABLES))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each not-null, length, unique and foreign key constraint of the warehouse."""
    return count_violations(
        _read_tables(spark, data_dir, [*STAGING_TABLES, "dim_sku", "dim_retailer"]),
        STAGING_CONSTRAINTS,
    )


def warehouse_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the star schema rows that violate each not-null, length, primary key, unique and foreign key constraint."""
    return count_violations(
        _read_tables(spark, data_dir, STAR_TABLES), STAR_CONSTRAINTS
    )


def duplicate_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and retailer natural keys that are duplicated within a staging or dimension table."""
    duplicates_by_table = {}
    for dimension in DIMENSIONS:
        for table_name, df in _read_tables(
            spark, data_dir, [dimension.staging, dimension.table]
        ).items():
            duplicates_df = quality.duplicate_natural_keys(df, dimension)
            duplicates_by_table[table_name] = duplicates_df.withColumnRenamed(
                dimension.natural_key[0], "natural_id"
            )
    return labelled_union("table_name", duplicates_by_table)


def duplicate_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicates at the fact grain (date, product, retailer) and the excess revenue they add."""
    return quality.duplicate_fact_grain(read_table(spark, data_dir, "fact_demand"))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that reference a missing product or retailer."""
    return quality.orphan_facts(read_star(spark, data_dir))


def price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts whose price differs from the product's list price by more than 50%."""
    return quality.price_mismatches(read_star(spark, data_dir))


def _read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
