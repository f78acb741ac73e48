"""The warehouse: a root directory with staging, star schema, gold, audit and published layers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandyard.files import Folder
from demandyard.operators.numbering import range_partition
from demandyard.operators.star import Star
from demandyard.schemas import FACT_GRAIN, STAGING_TABLES, STAR_TABLES, TABLES, to_ddl
from demandyard.session import run_concurrently
from demandyard.sources.execution_log import ExecutionLog
from demandyard.sources.extract import read_table
from demandyard.sources.published import PublishedTable
from demandyard.sources.tables import LoadId, Table

_FEW_FILES_PER_MONTH = 8


class Warehouse:
    """The tables under ``root`` and those published to ``output``. Both paths must be accessible to all executors."""

    def __init__(
        self, spark: SparkSession, root: str, output: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.output = output or f"{self.root}/published"
        self._generations = Folder(spark, f"{self.root}/generations")

    def path(self, layer: str) -> str:
        """Return the path of a layer in the current warehouse generation."""
        latest = self._generations.last_name()
        return (
            f"{self.root}/{self._generations.read_text(latest)}/{layer}"
            if latest
            else f"{self.root}/{layer}"
        )

    @property
    def log(self) -> ExecutionLog:
        """The execution log of all job steps."""
        return ExecutionLog(self.spark, self.path("audit/execution_log"))

    def table(self, name: str) -> Table:
        """Return the named star schema table, or a staging table for any other name."""
        return self._declared_table(self.path(_relative_table_path(name)), name)

    @property
    def facts(self) -> Table:
        """The current fact table, partitioned by month."""
        return self.table("fact_demand")

    @property
    def archive(self) -> Table:
        """The archive of facts that have aged out of the current fact table."""
        return Table(self.spark, self.path("star/fact_demand_archive"), monthly=True)

    def gold(
        self, name: str, schema: str | None = None, monthly: bool = False
    ) -> Table:
        """Return a gold-layer summary table maintained by a batch or streaming job."""
        return Table(self.spark, self.path(f"gold/{name}"), schema, monthly=monthly)

    def published(self, name: str) -> PublishedTable:
        """Return a published table for external consumers."""
        return PublishedTable(self.spark, self.output, name)

    def audit(self, name: str, schema: str | None = None) -> Table:
        """Return an audit table for rejected input, check results or alerts."""
        return Table(self.spark, self.path(f"audit/{name}"), schema)

    def record(self, name: str, df: DataFrame, load_id: LoadId) -> int:
        """Idempotently append a load's rows to an audit table, adding a trailing ``load_id`` column."""
        return self.audit(name).append(
            df.withColumn("load_id", F.lit(str(load_id))), load_id
        )

    def recorded(self, name: str, load_id: LoadId) -> DataFrame:
        """Read the rows that a load appended to an audit table, without scanning other loads' directories."""
        return (
            self.audit(name)
            .read(load_id=load_id)
            .where(F.col("load_id") == str(load_id))
            .drop("load_id")
        )

    def star(self) -> Star:
        """Read the current fact and dimension tables."""
        return Star(
            self.facts.read(with_month=True),
            self.table("dim_sku").read(),
            self.table("dim_retailer").read(),
        )

    def create_tables(self) -> None:
        """Reset the warehouse by creating empty staging and star tables with their declared schemas.

        The tables go in a new generation, as do subsequent logs, audit records, summaries and stream checkpoints.
        No load history carries over, so earlier loads can be rerun. The previous generation is left in place.
        """
        generation = f"generation-{uuid.uuid4().hex}"
        for name in (*STAGING_TABLES, *STAR_TABLES):
            self._declared_table(
                f"{self.root}/{generation}/{_relative_table_path(name)}", name
            ).create_if_missing()
        self._generations.add_numbered(generation)

    def import_tables(self, extract_dir: str, *table_names: str) -> None:
        """Overwrite the named staging or star tables with data from an extract.

        Facts with many input partitions are range-partitioned by date first. Otherwise each task would write a
        small file to every month partition.
        """

        def import_table(name: str) -> None:
            df = read_table(self.spark, extract_dir, name)
            needs_repartition = (
                name == "fact_demand"
                and df.rdd.getNumPartitions() > _FEW_FILES_PER_MONTH
            )
            self.table(name).replace(
                range_partition(df, FACT_GRAIN) if needs_repartition else df
            )

        run_concurrently(self.spark, import_table, table_names)

    def _declared_table(self, path: str, name: str) -> Table:
        schema = to_ddl(TABLES[name]) if name in TABLES else None
        key = next(iter(TABLES[name])) if name in STAR_TABLES else None
        return Table(self.spark, path, schema, key, monthly=name == "fact_demand")


def _relative_table_path(name: str) -> str:
    return f"{'star' if name in STAR_TABLES else 'staging'}/{name}"
