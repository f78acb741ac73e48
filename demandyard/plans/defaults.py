"""Default timestamps and scratch warehouse helpers for the built-in queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from demandyard.jobs.runs import Load
from demandyard.session import new_scratch_path
from demandyard.sources.warehouse import Warehouse

# Reports run as of the refresh that followed the last load; load jobs default to the next load.
NOW = datetime(2025, 6, 16, 3)
TODAY = NOW.date()
NEXT_LOAD = Load.at(datetime(2025, 10, 1, 2))
NEXT_REFRESH = datetime(2025, 10, 1, 3)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse at a new path in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_warehouse_copy(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a warehouse and copy the given tables into it from an extract."""
    warehouse = new_warehouse(spark)
    warehouse.import_tables(data_dir, *tables)
    return warehouse
