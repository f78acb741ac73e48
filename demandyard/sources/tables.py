"""Versioned Parquet tables with a write-then-commit protocol.

Overwriting a Parquet directory in place deletes the old rows before the new ones exist, and a directory cannot be
overwritten while it is being read. Each change is therefore written to a new directory and committed with a small
version file listing the table's directories. A failed write changes nothing, and readers keep their snapshot.

Superseded directories remain until the storage retention policy removes them.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from demandyard.files import Folder
from demandyard.operators.frames import literal_dataframe

MONTH = "month_start"


class Batch(NamedTuple):
    """A load ID that identifies one micro-batch of a stream."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}#{self.number}"


LoadId = str | Batch


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot: its schema, data directories, committed loads and highest assigned key.

    A stream replays only its last batch, so ``batches`` stores just the latest batch ID and row count per stream.
    """

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    batches: dict[str, list[int]] = field(default_factory=dict)
    last_load: str | None = None
    last_key: int = 0

    def having_taken(self, load_id: LoadId | None, rows: int) -> TableVersion:
        """Return a copy of this version that records the load and its row count."""
        if isinstance(load_id, Batch):
            return replace(
                self,
                batches=self.batches | {load_id.stream: [load_id.number, rows]},
                last_load=None,
            )
        return replace(
            self,
            loads=self.loads if load_id is None else self.loads | {load_id: rows},
            last_load=load_id,
        )


class Table:
    """A versioned Parquet table, partitioned by the month of ``demand_date`` if ``monthly`` is set.

    A declared ``schema`` is enforced on every write; otherwise the latest overwrite determines the schema. If a
    ``key`` column is given, the table tracks its high-water mark.

    Writes with a ``load_id`` are idempotent: each ID is committed once, so retrying a step after a crash adds no
    duplicates. Every write returns the number of rows written, or the original count if its ID is already committed.

    A ``Table`` instance is pinned to the version it first read, plus its own commits. If another job commits in the
    meantime, the next write fails rather than overwrite that job's changes or reuse its keys. Simultaneous commits
    are detected only on file systems where a rename fails if the target exists, such as HDFS.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: str | None = None,
        monthly: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._key = key
        self._monthly = monthly
        self._versions = Folder(spark, f"{path}/versions")
        self._version: TableVersion | None = None

    def version(self) -> TableVersion:
        """Return the pinned version, or version 0 if the table has never been written."""
        if self._version is None:
            latest = self._versions.last_name()
            self._version = (
                TableVersion(**json.loads(self._versions.read_text(latest)))
                if latest
                else TableVersion()
            )
        return self._version

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def create_if_missing(self) -> None:
        """Create the table with its declared schema if it does not exist."""
        if not self.exists():
            self._announce(
                TableVersion(1, StructType.fromDDL(self._schema).jsonValue())
            )

    def rows_of(self, load_id: LoadId | None) -> int | None:
        """Return the number of rows a load wrote, or ``None`` if no commit is recorded for it."""
        if isinstance(load_id, Batch):
            batch_id, row_count = self.version().batches.get(
                load_id.stream, (None, None)
            )
            return row_count if batch_id == load_id.number else None
        return self.version().loads.get(load_id)

    def months(self) -> list[date]:
        """List the non-empty partitions of a monthly table."""
        return sorted(self.folders_by_month())

    def folders_by_month(self) -> dict[date, list[str]]:
        """Group the data directories by month. They are immutable, so a month with the same list is unchanged."""
        by_month = defaultdict(list)
        for folder in self.version().folders:
            by_month[_parse_partition_month(folder)].append(folder)
        return dict(by_month)

    def read(
        self,
        months: Collection[date] | None = None,
        with_month: bool = False,
        load_id: LoadId | None = None,
    ) -> DataFrame:
        """Read the table. For a monthly table, optionally prune to ``months`` or include the partition column.

        With a ``load_id``, directories written by other loads are skipped.
        """
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = StructType.fromJson(version.schema)
        if with_month:
            schema.add(MONTH, DateType())
        folders = [
            folder
            for folder in version.folders
            if months is None or _parse_partition_month(folder) in months
        ]
        if load_id is not None:
            included_prefixes = _write_prefix(load_id), _write_prefix(None)
            folders = [
                folder for folder in folders if folder.startswith(included_prefixes)
            ]
        if not folders:
            return literal_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).select(*schema.names)

    def replace(self, rows: DataFrame, load_id: LoadId | None = None) -> int:
        """Overwrite the table with ``rows``."""
        declared_schema = self._schema and StructType.fromDDL(self._schema).jsonValue()
        return self._publish(
            rows,
            replace(self.version(), schema=declared_schema, folders=[], last_key=0),
            load_id,
        )

    def append(
        self,
        rows: DataFrame,
        load_id: LoadId | None = None,
        replacing: Collection[date] = (),
    ) -> int:
        """Append ``rows``, dropping the existing data for the months in ``replacing`` in the same commit."""
        current = self.version()
        retained = [
            folder
            for folder in current.folders
            if not replacing or _parse_partition_month(folder) not in replacing
        ]
        return self._publish(rows, replace(current, folders=retained), load_id)

    def compact(self) -> int:
        """Compact data that appends have fragmented across directories, per partition for a monthly table."""
        if not self._monthly:
            return self._publish(
                self.read().hint("rebalance"), replace(self.version(), folders=[]), None
            )
        fragmented_months = [
            month
            for month, folders in self.folders_by_month().items()
            if len(folders) > 1
        ]
        return self.append(
            self.read(fragmented_months).hint("rebalance", "demand_date"),
            replacing=fragmented_months,
        )

    def superseded_folders(self) -> list[str]:
        """List data directories not in the latest version. They can be deleted once no job reads or writes them."""
        active_folders = set(Table(self.spark, self.path).version().folders)
        write_dirs = Folder(self.spark, f"{self.path}/data").names()
        all_folders = [
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        ]
        return [
            f"{self.path}/data/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _publish(
        self, rows: DataFrame, base_version: TableVersion, load_id: LoadId | None
    ) -> int:
        if (committed_row_count := self.rows_of(load_id)) is not None:
            return committed_row_count
        if base_version.schema is not None:
            rows = rows.to(StructType.fromJson(base_version.schema))

        write_dir = _write_prefix(load_id) + uuid.uuid4().hex
        observation = Observation()
        observed_df = rows.observe(
            observation,
            F.count("*").alias("rows"),
            F.max(self._key or F.lit(0)).alias("key"),
        )
        if self._monthly:
            writer = observed_df.withColumn(
                MONTH, F.trunc("demand_date", "month")
            ).write.partitionBy(MONTH)
        else:
            writer = observed_df.write
        writer.parquet(f"{self.path}/data/{write_dir}")

        metrics = observation.get
        new_version = replace(
            base_version,
            number=base_version.number + 1,
            schema=rows.schema.toNullable().jsonValue(),
            folders=base_version.folders
            + (self._folders_of(write_dir) if metrics["rows"] else []),
            last_key=max(base_version.last_key, metrics["key"] or 0),
        )
        self._announce(new_version.having_taken(load_id, metrics["rows"]))
        return metrics["rows"]

    def _announce(self, version: TableVersion) -> None:
        self._versions.add_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )
        self._version = version

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self._monthly:
            return [write_dir]
        return [
            f"{write_dir}/{month}"
            for month in Folder(self.spark, f"{self.path}/data/{write_dir}").names()
        ]


def _write_prefix(load_id: LoadId | None) -> str:
    """Return the directory name prefix for a load, or the default prefix for writes without a load ID."""
    return (
        "write=w"
        if load_id is None
        else f"write=load-{sha256(str(load_id).encode()).hexdigest()[:12]}-"
    )


def _parse_partition_month(folder: str) -> date:
    return date.fromisoformat(folder.rpartition(f"{MONTH}=")[2])
