"""Write pages to WARC files with a capture index, and fetch them by URL.

An archive is a directory containing ``records`` and ``index``. The index is written last and references only files from
successful tasks, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demandyard.files import Folder
from demandyard.llm.archive_files import MemberReader, MemberWriter
from demandyard.llm.capture_index import (
    BLOCK_LINES,
    key_prefixes,
    search_index,
    url_key,
    write_index,
)
from demandyard.llm.columns import sanitize_text
from demandyard.llm.warc_records import (
    Page,
    Record,
    format_record,
    parse_record,
    payload_digest,
)
from demandyard.llm.workers import BATCH_BYTES, prepare_workers
from demandyard.operators.joins import SkewDetector, lookup_join
from demandyard.session import materialize, shuffle_partitions

# Records within the same byte range of this size are fetched by one task, in file order.
_READ_RANGE_BYTES = 1 << 18
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_WRITE_RESULT_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("digest", pa.string()),
        ("revisited", pa.bool_()),
        *_LOCATION_FIELDS,
    ]
)
_FETCH_RESULT_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("captured_at", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
        *_LOCATION_FIELDS,
    ]
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    block_lines: int = BLOCK_LINES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per row to a new archive. ``folder`` must be accessible to all executors.

    The payload is the full page in UTF-8, or empty if the page is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest id stores the payload and the others become revisit
    records. Null ids sort lowest, and rows tied for the largest id are all stored. Spaces and control characters in a
    URL are percent-encoded, and a null or empty URL is read back as null. ``captured_at`` is in UTC. Empty input
    produces an empty archive, and other columns are ignored.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    target = Folder(spark, folder)
    if target.has("index/shards"):
        raise FileExistsError(f"{folder} already holds an archive")
    uri = target.uri()
    archive_id = uuid.uuid4()
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            results = []
            for page_id, url, payload, original_id, original_url in zip(
                *batch.to_pydict().values()
            ):
                original = (
                    None
                    if original_id in (None, page_id)
                    else Page(original_id, original_url)
                )
                record = Record(
                    Page(page_id, url), date, payload_digest(payload), payload, original
                )
                writer = writer or MemberWriter(f"{uri}/records", ".warc.gz")
                revisited = original_id is not None and original is None
                results.append(
                    (
                        url,
                        record.digest,
                        revisited,
                        writer.name,
                        *writer.append(format_record(record, archive_id)),
                    )
                )
                if writer.size >= max_file_bytes:
                    writer.finish()
                    writer = None
            yield _to_record_batch(results, _WRITE_RESULT_SCHEMA)
        if writer:
            writer.finish()

    payloads_df = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        sanitize_text(url_col).alias("url"),
        sanitize_text(html_col).cast("binary").alias("payload"),
    )
    captures_df = materialize(
        _with_original_pages(payloads_df, min_revisit_bytes).mapInArrow(
            write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        )
    )
    write_index(
        _build_index_lines(captures_df, captured_at), f"{uri}/index", block_lines
    )


def fetch_captures(
    urls: DataFrame, folder: str, match: str = "exact", url_col: str = "url"
) -> DataFrame:
    """Fetch the archived captures that match the given URLs exactly, by ``prefix`` or by ``domain``.

    Returns ``page_id``, ``url``, ``captured_at``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload`` and
    the record's ``file``, ``offset`` and ``length``, all read from the archive. A revisit includes the payload of its
    original response, and a digest mismatch fails the job. URLs are compared by ``url_key`` and deduplicated; null
    matches captures without a URL. A capture that matches several distinct prefixes is returned once per prefix.
    """
    uri = Folder(urls.sparkSession, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(MemberReader(f"{uri}/records")) as reader:
            locations = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            yield from _read_captures(reader, locations)

    prefixes_df = urls.select(
        F.explode(key_prefixes(sanitize_text(url_col), match)).alias("prefix")
    )
    fields = F.split("line", " ")
    location_cols = [
        prefix + name for prefix in ("", "payload_") for name, _ in _LOCATION_FIELDS
    ]
    locations_df = search_index(prefixes_df, f"{uri}/index").select(
        *(
            fields[3 + i].cast("long" if i % 3 else "string").alias(name)
            for i, name in enumerate(location_cols)
        )
    )
    # Set the partition count explicitly: Spark would size tasks by these small rows, not the records they point to.
    return (
        locations_df.repartition(
            shuffle_partitions(urls.sparkSession),
            "file",
            F.expr(f"offset div {_READ_RANGE_BYTES}"),
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_FETCH_RESULT_SCHEMA))
    )


def _with_original_pages(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the original page's id and URL for duplicate payloads. Pages are shuffled only if many payloads repeat."""
    hashed_df = df.withColumn("hash", F.unhex(F.sha2("payload", 256)))
    metadata_df = materialize(
        hashed_df.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals_df = materialize(
        metadata_df.groupBy("hash")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "hash", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    return lookup_join(
        hashed_df, originals_df, ["hash"], probe=SkewDetector(metadata_df, ["hash"])
    ).drop("hash")


def _build_index_lines(captures_df: DataFrame, captured_at: datetime) -> DataFrame:
    """Build space-separated index lines: URL key, timestamp, digest, record location and payload location."""
    locations_df = captures_df.withColumn(
        "place", F.concat_ws(" ", "file", "offset", "length")
    )
    originals_df = materialize(
        locations_df.where("revisited")
        .groupBy("digest")
        .agg(F.min("place").alias("payload_place"))
    )
    timestamp = F.lit(f"{captured_at:%Y%m%d%H%M%S}")
    line = F.concat_ws(
        " ",
        url_key(F.col("url")),
        timestamp,
        "digest",
        "place",
        F.coalesce("payload_place", "place"),
    )
    return lookup_join(locations_df, originals_df, ["digest"]).select(
        line.alias("line")
    )


def _read_captures(
    reader: MemberReader, locations: Iterator[tuple]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=8)
    def read_record(*location: str | int) -> Record:
        record = parse_record(reader.read(*location))
        if record.original is None and payload_digest(record.payload) != record.digest:
            raise ValueError(f"the payload at {location} does not match its digest")
        return record

    buffer, buffered_bytes = [], 0
    for row in locations:
        record, response = read_record(*row[:3]), read_record(*row[3:])
        if response.original or response.digest != record.digest:
            raise ValueError(
                f"the record at {row[3:]} does not hold the payload of the one at {row[:3]}"
            )
        refers_to = record.original.page_id if record.original else None
        buffer.append(
            (
                *record.page,
                record.date,
                record.record_type,
                refers_to,
                record.digest,
                response.payload,
                *row[:3],
            )
        )
        buffered_bytes += len(response.payload) + row[2]
        if buffered_bytes >= BATCH_BYTES:
            yield _to_record_batch(buffer, _FETCH_RESULT_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield _to_record_batch(buffer, _FETCH_RESULT_SCHEMA)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
