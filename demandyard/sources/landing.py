"""Read the landing directory as raw lines with ``file_name``, ``feed`` and ``line_text`` columns.

Input arrives either as UTF-8 CSV files or as lines already captured in Parquet. Captured lines include ``line_no``.
CSV lines include ``block_start`` instead, from which the line number is derived when needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from demandyard.feeds import Feed
from demandyard.files import Folder
from demandyard.operators.frames import literal_dataframe
from demandyard.operators.parsing import number_lines
from demandyard.schemas import TABLES, to_ddl
from demandyard.sources.extract import read_table


@dataclass(frozen=True)
class LandingFileSet:
    """The files in a landing directory that are loaded together.

    Includes all files unless filtered by ``selection``, a SQL predicate on ``file_name`` and ``feed``.
    """

    spark: SparkSession
    folder: str
    selection: str | None = None

    @cached_property
    def captured(self) -> bool:
        """Whether the directory stores its raw lines in ``landing_lines.parquet``."""
        return Folder(self.spark, self.folder).has("landing_lines.parquet")

    def lines(self, feed: Feed) -> DataFrame:
        """Read the raw lines of a feed."""
        if self.captured:
            lines_df = read_table(self.spark, self.folder, "landing_lines").where(
                F.col("feed") == feed.name
            )
        else:
            lines_df = _with_file_metadata(
                self.spark.read.text(self.folder, pathGlobFilter=_file_pattern(feed)),
                feed,
            )
        return lines_df.where(self.selection or "true")

    def files(self, feeds: Sequence[Feed]) -> DataFrame:
        """Return ``feed`` and ``file_name`` for each file in ``feeds``. CSV files are listed, not read."""
        if self.captured:
            lines_df = read_table(self.spark, self.folder, "landing_lines").select(
                "feed", "file_name"
            )
            files_df = lines_df.where(
                F.col("feed").isin([feed.name for feed in feeds])
            ).distinct()
        else:
            names = Folder(self.spark, self.folder).names()
            matches = [
                (feed.name, name)
                for feed in feeds
                for name in names
                if fnmatchcase(name, _file_pattern(feed))
            ]
            files_df = literal_dataframe(
                self.spark, matches, "feed string, file_name string"
            )
        return files_df.where(self.selection or "true")

    def file_counts(self, feeds: Sequence[Feed]) -> dict[str, int]:
        """Return file counts keyed by feed name."""
        return {feed.name: 0 for feed in feeds} | dict(
            self.files(feeds).groupBy("feed").count().collect()
        )


def read_landing(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read all lines of a feed, with line numbers."""
    return number_lines(LandingFileSet(spark, path).lines(feed))


def read_landing_stream(
    spark: SparkSession,
    path: str,
    feed: Feed,
    captured: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a feed's lines from new CSV files, or from Parquet files if ``captured`` is set.

    Each file is read only once, so it must be fully written before it appears under its final name.
    """
    if captured:
        return read_table_stream(spark, path, "landing_lines", files_per_batch).where(
            F.col("feed") == feed.name
        )
    return _with_file_metadata(
        _file_stream_reader(spark, files_per_batch).text(
            path, pathGlobFilter=_file_pattern(feed)
        ),
        feed,
    )


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from new Parquet files using the schema of ``table``."""
    return (
        _file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(TABLES[table]))
        .parquet(path, recursiveFileLookup=True)
    )


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark silently skips files last modified more than a week before the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _file_pattern(feed: Feed) -> str:
    return f"{feed.name}_[0-9]*.csv"


def _with_file_metadata(text_df: DataFrame, feed: Feed) -> DataFrame:
    # Spark URI-encodes the file name but leaves "+" as is, so escape it to avoid decoding it as a space.
    return text_df.select(
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))").alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.lit(feed.name).alias("feed"),
        F.col("value").alias("line_text"),
    )
