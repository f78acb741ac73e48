"""Published tables: plain Parquet datasets that BI tools can read by path, without this library."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandyard.files import Folder
from demandyard.operators.frames import literal_dataframe
from demandyard.sources.tables import MONTH


class PublishedTable:
    """The dataset at ``<output>/<name>``, which holds only a single copy of the current rows.

    New data is written to a temporary directory and swapped in with two renames, so a failed write changes nothing.
    Readers may find the directory missing between the renames. Replaced data is kept in ``<output>/_superseded``.
    """

    def __init__(self, spark: SparkSession, output: str, name: str) -> None:
        self.spark = spark
        self.name = name
        self._output = Folder(spark, output)
        self.path = f"{self._output.path}/{name}"

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. With a ``schema``, inference is skipped and a table without files is read as empty."""
        if schema is None:
            return self.spark.read.parquet(self.path)
        if not self._output.has(self.name):
            return literal_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def months(self) -> list[date]:
        """List the month partitions of a table written by ``replace_months``."""
        partitions = Folder(self.spark, self.path).names()
        return [
            date.fromisoformat(partition.removeprefix(f"{MONTH}="))
            for partition in partitions
        ]

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        temp_path = self._new_path("_drafts")
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(temp_path)
        self._swap(self._output, self.name, temp_path)
        return observation.get["rows"]

    def replace_months(self, rows: DataFrame, months: Collection[date]) -> int:
        """Overwrite ``months`` with ``rows``, partitioned by month of ``demand_date``, and return the row count."""
        temp_dir = Folder(self.spark, self._new_path("_drafts"))
        observation = Observation()
        rebalanced_df = rows.withColumn(MONTH, F.trunc("demand_date", "month")).hint(
            "rebalance", MONTH
        )
        rebalanced_df.observe(
            observation, F.count("*").alias("rows")
        ).write.partitionBy(MONTH).parquet(temp_dir.path)

        table_dir = Folder(self.spark, self.path)
        new_partitions = set(temp_dir.names())
        table_dir.create()
        for partition in (f"{MONTH}={month}" for month in months):
            self._swap(
                table_dir,
                partition,
                f"{temp_dir.path}/{partition}" if partition in new_partitions else None,
            )
        return observation.get["rows"]

    def _swap(self, parent_dir: Folder, name: str, temp_path: str | None) -> None:
        if parent_dir.has(name):
            backup_dir = Folder(self.spark, self._new_path("_superseded"))
            backup_dir.create()
            backup_dir.move_in(f"{parent_dir.path}/{name}", name)
        if temp_path:
            parent_dir.move_in(temp_path, name)

    def _new_path(self, subdir: str) -> str:
        return f"{self._output.path}/{subdir}/{self.name}-{uuid.uuid4().hex}"
