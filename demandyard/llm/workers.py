"""Set up the executors' Python workers to run this package's batch functions."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from demandyard.files import Folder
from demandyard.session import get_shared_dir

# Text lengths vary by orders of magnitude, so batches must be limited by bytes to bound worker memory.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = __name__.partition(".")[0]
_ARCHIVE_NAME = f"{_PACKAGE}-modules.zip"
_SHIP_PACKAGE_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size, unless the session already configures it."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    with _SHIP_PACKAGE_LOCK:
        if not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, source in _sources(files(_PACKAGE), _PACKAGE):
            zip_file.writestr(name, source)
    folder = Folder(spark, Folder(spark, get_shared_dir(spark)).new_scratch_path())
    folder.add_bytes(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{_ARCHIVE_NAME}")


def _sources(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
