"""Read-only access to an extract: a directory with one Parquet dataset per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandyard.operators.star import Star
from demandyard.schemas import STAR_TABLES, TABLES, to_ddl


def read_table(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    """Read a table from the extract using its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        f"{extract_dir}/{name}.parquet"
    )


def read_star(spark: SparkSession, extract_dir: str) -> Star:
    """Read the fact and dimension tables from the extract."""
    return Star(**{name: read_table(spark, extract_dir, name) for name in STAR_TABLES})
