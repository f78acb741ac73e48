"""Queries that resolve surrogate keys and load, refresh and archive facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandyard.jobs import facts as fact_jobs
from demandyard.jobs.runs import Load
from demandyard.operators.facts import (
    loadable_rows,
    monthly_summary,
    assign_fact_keys,
    reconcile,
    rejected_rows,
    resolve_keys,
)
from demandyard.operators.frames import labelled_union
from demandyard.operators.numbering import get_max_key
from demandyard.plans.defaults import NEXT_LOAD, TODAY, create_warehouse_copy
from demandyard.schemas import FACT_GRAIN, STAR_TABLES
from demandyard.session import checkpoint
from demandyard.sources.extract import read_table


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load: return the loadable staged demand, with natural keys replaced by surrogate keys."""
    return loadable_rows(_read_resolved_demand(spark, data_dir))


def rejected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged demand that a load would reject, with flags for a missing date, product or retailer."""
    return rejected_rows(_read_resolved_demand(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged, loadable and rejected row counts and revenue per month."""
    return reconcile(_read_resolved_demand(spark, data_dir))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign fact keys above the current maximum to loadable rows, ordered by date, product, retailer and revenue."""
    loadable_df = checkpoint(
        loadable_rows(_read_resolved_demand(spark, data_dir)).select(
            *FACT_GRAIN, "revenue"
        )
    )
    return assign_fact_keys(
        loadable_df, get_max_key(read_table(spark, data_dir, "fact_demand"), "fact_key")
    )


def cleansed_demand_load(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Cleanse and resolve the keys of staged demand, drop duplicate rows, then write and return the result."""
    warehouse = create_warehouse_copy(spark, data_dir, "dim_sku", "dim_retailer")
    return fact_jobs.cleanse_demand(
        warehouse, _read_staged_demand(spark, data_dir), load
    )


def load_facts(spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD) -> DataFrame:
    """Append all loadable staged demand, and return the full fact table."""
    warehouse = create_warehouse_copy(spark, data_dir, *STAR_TABLES)
    fact_jobs.append_facts(warehouse, _read_staged_demand(spark, data_dir), load)
    return warehouse.facts.read()


def load_facts_incremental(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Append the staged demand dated after the latest existing fact, and return the inserted rows."""
    warehouse = create_warehouse_copy(spark, data_dir, *STAR_TABLES)
    last_key = warehouse.facts.version().last_key
    fact_jobs.append_newer_facts(warehouse, _read_staged_demand(spark, data_dir), load)
    return warehouse.facts.read().where(F.col("fact_key") > last_key)


def reload_facts(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Overwrite the fact table with the staged demand, and return the result."""
    warehouse = create_warehouse_copy(spark, data_dir, *STAR_TABLES)
    fact_jobs.reload_facts(warehouse, _read_staged_demand(spark, data_dir), load)
    return warehouse.facts.read()


def merge_changed_facts(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Upsert new, late-arriving and corrected demand, skip rows already loaded, and return the full fact table."""
    warehouse = create_warehouse_copy(spark, data_dir, *STAR_TABLES)
    fact_jobs.merge_facts(warehouse, _read_staged_demand(spark, data_dir), load)
    return warehouse.facts.read()


def refresh_fact_months(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD, since: date = TODAY
) -> DataFrame:
    """Overwrite months present in staging, from the month of ``since`` onward; return totals for all stored months."""
    warehouse = create_warehouse_copy(spark, data_dir, *STAR_TABLES)
    refreshed_months = fact_jobs.refresh_months(
        warehouse, _read_staged_demand(spark, data_dir), load, since
    )
    is_refreshed = F.col("month_start").isin(refreshed_months).alias("refreshed")
    return monthly_summary(warehouse.facts.read()).select(
        "month_start", is_refreshed, "fact_rows", "units", "revenue"
    )


def archive_old_facts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Move facts older than two years to the archive, and return monthly totals for the archive and current tables."""
    warehouse = create_warehouse_copy(spark, data_dir, "fact_demand")
    fact_jobs.archive_facts(warehouse, today)
    tables = {"archive": warehouse.archive, "current": warehouse.facts}
    return labelled_union(
        "location",
        {name: monthly_summary(table.read()) for name, table in tables.items()},
    )


def _read_staged_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_demand")


def _read_resolved_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_keys(
        *(
            read_table(spark, data_dir, name)
            for name in ("stg_demand", "dim_sku", "dim_retailer")
        )
    )
