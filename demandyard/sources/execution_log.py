"""The execution log: one entry when a step of a run starts, and one when it ends."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandyard.files import Folder
from demandyard.operators.frames import literal_dataframe

_SCHEMA = """run_id string, job_name string, step_name string, attempt int, status string,
    execution_start_time timestamp_ntz, execution_end_time timestamp_ntz, duration_seconds double,
    row_count bigint, error_message string"""


@dataclass(frozen=True)
class LogEntry:
    """The state of one step in one attempt of a run."""

    run_id: str
    job_name: str
    step_name: str
    attempt: int
    status: str
    execution_start_time: datetime
    execution_end_time: datetime | None = None
    duration_seconds: float | None = None
    row_count: int | None = None
    error_message: str | None = None


class ExecutionLog:
    """Log entries stored as JSON Lines, with one directory per run.

    Entries are written from the driver, so even cluster failures are recorded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def add(self, entry: LogEntry) -> None:
        """Append one entry."""
        line = json.dumps(asdict(entry), default=datetime.isoformat)
        Folder(self.spark, self._run_path(entry.run_id)).add_text(
            f"{uuid.uuid4().hex}.json", line + "\n"
        )

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read the entries for ``run_id``, or for all runs if it is omitted."""
        path = self.path if run_id is None else self._run_path(run_id)
        if Folder(self.spark, path).last_name() is None:
            return literal_dataframe(self.spark, [], _SCHEMA)
        entries_df = self.spark.read.schema(_SCHEMA).json(
            path, recursiveFileLookup=True, mode="FAILFAST"
        )
        return (
            entries_df
            if run_id is None
            else entries_df.where(F.col("run_id") == run_id)
        )

    def _run_path(self, run_id: str) -> str:
        return f"{self.path}/run-{re.sub('[^A-Za-z0-9_]', '-', run_id)}"
