"""A two-level index of captured URLs.

Each capture is a line starting with a URL key, whose host is reversed so that a site's pages sort together. Lines
are range-partitioned into sorted shards and compressed in blocks. Each shard ends with a sparse directory holding
the first line of each block, and a small manifest lists the shards. A lookup binary-searches the manifest, then the
shard's directory, and finally the block, which it reads by byte range.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from demandyard.llm.archive_files import MemberReader, MemberWriter
from demandyard.llm.workers import prepare_workers

BLOCK_LINES = 1000
_LINES_PER_BATCH = 5000
_SHARD_SCHEMA = (
    "first_line string, file string, directory_offset long, directory_length long"
)
# Captures a URL's host, port, path and query, skipping any scheme, user info and leading www.
_URL_PATTERN = r"(?s)^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]/]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """The key of a URL: ``https://www.Example.com/a?y=2&x=1#top`` gives ``com,example)/a?x=1&y=2``.

    Case, scheme, user, default port and fragment are dropped and the query is sorted. A null URL is the empty one.
    """
    cleaned = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(cleaned, _URL_PATTERN, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.array_remove(F.split(host, r"\."), "")), ","),
        F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def key_prefixes(url: Column, match_type: str) -> Column:
    """Return the index line prefixes for an ``exact``, ``prefix`` or ``domain`` match on a URL."""
    key = url_key(url)
    host = F.substring_index(key, ")", 1)
    prefixes = {
        "exact": [F.concat(key, F.lit(" "))],
        "prefix": [key],
        "domain": [F.concat(host, F.lit(delimiter)) for delimiter in "),:"],
    }
    if match_type not in prefixes:
        raise ValueError(f"match must be one of {', '.join(prefixes)}")
    return F.array(*prefixes[match_type])


def write_index(
    lines_df: DataFrame, index_dir: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index the ``line`` column. Partitioning by the full line lets a heavily captured URL span several shards."""
    prepare_workers(lines_df.sparkSession)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = batched(
            chain.from_iterable(batch["line"].to_pylist() for batch in batches),
            block_lines,
        )
        if first := next(blocks, None):
            shard = MemberWriter(f"{index_dir}/blocks", ".cdx.gz")
            directory = [
                (block[0], *shard.append("\n".join(block).encode()))
                for block in chain([first], blocks)
            ]
            offset, length = shard.append(json.dumps(directory).encode())
            shard.finish()
            location = {
                "file": shard.name,
                "directory_offset": offset,
                "directory_length": length,
            }
            yield pa.RecordBatch.from_pylist([{"first_line": first[0], **location}])

    sorted_df = (
        lines_df.select("line").repartitionByRange("line").sortWithinPartitions("line")
    )
    sorted_df.mapInArrow(write_shard, _SHARD_SCHEMA).write.parquet(
        f"{index_dir}/shards"
    )


def search_index(prefixes_df: DataFrame, index_dir: str) -> DataFrame:
    """Return each indexed ``line`` that starts with a value in the ``prefix`` column, once per distinct prefix.

    Only the shard manifest is broadcast. It has one row per task that wrote the index.
    """
    spark = prefixes_df.sparkSession
    prepare_workers(spark)
    manifest = sorted(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{index_dir}/shards").collect()
    )
    broadcast_manifest = spark.sparkContext.broadcast(manifest)

    @F.arrow_udf("array<int>")
    def find_shard_ids(prefixes: pa.Array) -> pa.Array:
        first_lines = [shard.first_line for shard in broadcast_manifest.value]
        return pa.array(
            [
                list(_find_prefix_range(first_lines, prefix))
                for prefix in prefixes.to_pylist()
            ],
            pa.list_(pa.int32()),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        with closing(MemberReader(f"{index_dir}/blocks")) as reader:
            for lines in batched(
                _iter_matching_lines(reader, broadcast_manifest.value, lookups),
                _LINES_PER_BATCH,
            ):
                yield pa.record_batch({"line": lines})

    return (
        prefixes_df.select("prefix")
        .distinct()
        .select(F.explode(find_shard_ids("prefix")).alias("shard"), "prefix")
        .repartitionById(max(1, len(manifest)), "shard")
        .sortWithinPartitions("shard", "prefix")
        .mapInArrow(search_partition, "line string")
    )


class _ShardReader:
    """Reads a shard, caching its directory and the most recent block, which sorted lookups usually reuse."""

    def __init__(self, reader: MemberReader, shard: Row) -> None:
        self.file = shard.file
        self._reader = reader
        self._directory = json.loads(
            reader.read(shard.file, shard.directory_offset, shard.directory_length)
        )
        self._first_lines = [first_line for first_line, _, _ in self._directory]
        self._block, self._lines = -1, []

    def lines_with(self, prefix: str) -> Iterator[str]:
        for block in _find_prefix_range(self._first_lines, prefix):
            if block != self._block:
                _, offset, length = self._directory[block]
                self._block, self._lines = block, self._reader.read(
                    self.file, offset, length
                ).decode().split("\n")
            yield from self._lines[
                bisect_left(self._lines, prefix) : _find_prefix_end(self._lines, prefix)
            ]


def _iter_matching_lines(
    reader: MemberReader, shards: Sequence[Row], lookups: Iterable[tuple[int, str]]
) -> Iterator[str]:
    shard = None
    for shard_id, prefix in lookups:
        if shard is None or shard.file != shards[shard_id].file:
            shard = _ShardReader(reader, shards[shard_id])
        yield from shard.lines_with(prefix)


def _find_prefix_range(first_lines: Sequence[str], prefix: str) -> range:
    """Return the range of shards or blocks that may contain ``prefix`` matches, given the first line of each."""
    return range(
        max(0, bisect_left(first_lines, prefix) - 1),
        _find_prefix_end(first_lines, prefix),
    )


def _find_prefix_end(lines: Sequence[str], prefix: str) -> int:
    """Return the exclusive end index of the ``prefix`` matches in sorted ``lines``."""
    return bisect_left(lines, True, key=lambda line: line[: len(prefix)] > prefix)
