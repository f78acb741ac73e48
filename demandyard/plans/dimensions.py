"""Queries that cleanse staged products and retailers and upsert them into their dimension tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from demandyard.jobs.dimensions import upsert_dimension
from demandyard.jobs.runs import Load
from demandyard.operators.cleansing import (
    PACK_TYPE_SPELLINGS,
    dedupe_natural_key,
    normalize_values,
    spelling_counts,
)
from demandyard.operators.dimensions import detect_changes
from demandyard.operators.frames import labelled_union, literal_dataframe
from demandyard.plans.defaults import NEXT_LOAD, create_warehouse_copy, new_warehouse
from demandyard.schemas import DIMENSIONS, PRODUCTS, RETAILERS, Dimension
from demandyard.session import run_concurrently
from demandyard.sources.extract import read_table


def normalize_pack_types(
    spark: SparkSession,
    data_dir: str,
    column: str = "pack_type",
    spellings: Mapping[str, str] = PACK_TYPE_SPELLINGS,
) -> DataFrame:
    """Write staged products and demand with normalized pack types; return row counts by raw and normalized value."""
    warehouse = new_warehouse(spark)
    staged_dfs = {
        name: read_table(spark, data_dir, name) for name in ("stg_skus", "stg_demand")
    }

    def write_normalized(name: str) -> None:
        warehouse.table(name).replace(
            normalize_values(staged_dfs[name], column, spellings)
        )

    run_concurrently(spark, write_normalized, staged_dfs)
    counts_by_table = {
        name: spelling_counts(df, column, spellings) for name, df in staged_dfs.items()
    }
    return labelled_union("table_name", counts_by_table)


def dedupe_staged_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged products, returning the most complete row and the source row count per natural key."""
    return dedupe_natural_key(read_table(spark, data_dir, "stg_skus"), PRODUCTS)


def detect_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged product and retailer as invalid, new, changed or unchanged, and list changed columns."""

    def get_changes(dimension: Dimension) -> DataFrame:
        target_df, staged_df = (
            read_table(spark, data_dir, name)
            for name in (dimension.table, dimension.staging)
        )
        return detect_changes(target_df, staged_df, dimension).withColumnRenamed(
            dimension.natural_key[0], "natural_id"
        )

    changes_df = labelled_union(
        "table_name",
        {dimension.staging: get_changes(dimension) for dimension in DIMENSIONS},
    )
    return changes_df.select(
        "table_name", "natural_id", "pack_type", "change_type", "changed_columns"
    )


def upsert_dim_sku(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Upsert staged products into the product dimension, and return the updated table."""
    return _upsert_dimension(spark, data_dir, PRODUCTS, load)


def upsert_dim_retailer(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Upsert staged retailers into the retailer dimension, and return the updated table."""
    return _upsert_dimension(spark, data_dir, RETAILERS, load)


def upsert_dimensions(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Merge both dimensions, and return for each how many rows were inserted, updated, left alone and rejected."""
    warehouse = create_warehouse_copy(spark, data_dir, "dim_sku", "dim_retailer")

    def upsert(dimension: Dimension) -> tuple:
        return upsert_dimension(
            warehouse, dimension, read_table(spark, data_dir, dimension.staging), load
        )

    schema = """table_name string, inserted_rows bigint, updated_rows bigint, untouched_rows bigint,
        rejected_rows bigint, row_count bigint"""
    return literal_dataframe(spark, run_concurrently(spark, upsert, DIMENSIONS), schema)


def _upsert_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, load: Load
) -> DataFrame:
    warehouse = create_warehouse_copy(spark, data_dir, dimension.table)
    upsert_dimension(
        warehouse, dimension, read_table(spark, data_dir, dimension.staging), load
    )
    return warehouse.table(dimension.table).read()
