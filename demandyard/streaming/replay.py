"""Backfill a stream's output by replaying stored rows through it unchanged."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandyard.files import Folder
from demandyard.session import get_shared_dir

DELIVERIES = 3


def replay(
    df: DataFrame,
    arrival_col: Column,
    start_query: Callable[[str], StreamingQuery],
    num_deliveries: int = DELIVERIES,
) -> None:
    """Replay ``df`` as Parquet files, split into ``num_deliveries`` equal-width ranges of the numeric ``arrival_col``.

    ``start_query(path_glob)`` starts the stream on the files delivered so far. The query runs to completion after each
    delivery, so every delivery after the first resumes from the checkpoint. Files are written once and never moved,
    because a move is a copy on an object store. They are deleted after the last delivery.
    """
    spark = df.sparkSession
    min_arrival, max_arrival = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    bucket = F.width_bucket(
        arrival_col, F.lit(min_arrival or 0), F.lit(max_arrival or 0), num_deliveries
    )
    delivery = F.least(F.coalesce(bucket, F.lit(1)), F.lit(num_deliveries))

    with ExitStack() as cleanup:
        staging_dir = Folder(
            spark, Folder(spark, get_shared_dir(spark)).new_scratch_path(cleanup)
        )
        df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
            staging_dir.path
        )
        partitions = sorted(
            staging_dir.names(), key=lambda name: int(name.partition("=")[2])
        )
        patterns = [
            "{" + ",".join(partitions[: i + 1]) + "}" for i in range(len(partitions))
        ]
        for pattern in patterns or ["delivery=*"]:
            start_query(f"{staging_dir.path}/{pattern}").awaitTermination()
