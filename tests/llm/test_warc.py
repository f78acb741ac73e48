"""Test lossless WARC round trips and capture index searches. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from demandyard.llm.capture_index import search_index, url_key, write_index
from demandyard.llm.warc import fetch_captures, write_archive
from demandyard.llm.warc_records import parse_record
from demandyard.operators.frames import literal_dataframe
from tests.comparing import collect_tuples
from tests.llm.corpora import prose, with_conflicting_columns

NOON = datetime(2025, 6, 1, 12)
PAGES = [
    (1, "http://example.com/a", "same"),
    (2, "https://www.Example.com/a#top", "<p>Größe 商店</p>\r\n\r\nWARC/1.1\r\n\r\n"),
    (3, "http://example.com/a/b?y=2&x=1", "same"),
    (4, "http://blog.example.com/", prose(0, 300_000)),
    (5, "http://example.community/", None),
    (6, None, ""),
    (7, "http://example.org/two words\r\nWARC-Type: forged", "twice"),
    (7, "http://example.org/two words\r\nWARC-Type: forged", "twice"),
    (None, "http://example.com:8080/", "same"),
]


def make_pages_df(spark, rows):
    return literal_dataframe(spark, rows, "page_id long, url string, html string")


def make_urls_df(spark, *urls):
    return literal_dataframe(spark, zip(urls), "url string")


@pytest.fixture(scope="module")
def archive(shuffling_spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("web archive"))
    pages_df = with_conflicting_columns(
        make_pages_df(shuffling_spark, PAGES), "payload hash digest"
    )
    write_archive(pages_df, archive_dir, NOON, max_file_bytes=600, block_lines=2)
    return archive_dir


def test_round_trip_preserves_all_pages_and_payloads(spark, archive):
    captures_df = fetch_captures(make_pages_df(spark, PAGES), archive)
    rows = collect_tuples(
        captures_df, "page_id record_type refers_to payload payload_digest url"
    )
    assert [(row[0], row[2]) for row in rows if row[1] == "revisit"] == [
        (1, 3),
        (5, 6),
        (None, 3),
    ]
    for (page_id, url, html), row in zip(PAGES, rows, strict=True):
        payload = (html or "").encode()
        escaped_url = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        assert row[0] == page_id
        assert row[3:] == (
            payload,
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            escaped_url,
        )


def test_writes_standard_gzipped_warc_with_deduplicated_payloads(archive):
    files = sorted(Path(archive, "records").iterdir())
    assert len(files) > 1 and all(file.name.endswith(".warc.gz") for file in files)
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    records = []
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        records.append((fields, rest[:length].partition(b"\r\n\r\n")[2]))
        content = rest[length + 4 :]

    responses = {
        fields["WARC-Record-ID"]: body
        for fields, body in records
        if fields["WARC-Type"] == "response"
    }
    revisits = [
        (responses[fields["WARC-Refers-To"]], body)
        for fields, body in records
        if "WARC-Refers-To" in fields
    ]
    assert len(records) == len(PAGES) and sorted(revisits) == [
        (b"", b""),
        (b"same", b""),
        (b"same", b""),
    ]
    assert {fields["WARC-Date"] for fields, _ in records} == {"2025-06-01T12:00:00Z"}


@pytest.mark.parametrize(
    ("match", "urls", "page_ids"),
    [
        (
            "exact",
            [
                "example.com/a",
                "http://EXAMPLE.com:80/a",
                "http://a.aaa/",
                "http://z.zzz/",
            ],
            [1, 2],
        ),
        ("prefix", ["example.com/a"], [1, 2, 3]),
        ("domain", ["http://example.com/anything"], [1, 2, 3, 4, None]),
    ],
)
def test_fetches_captures_by_match_type(spark, archive, match, urls, page_ids):
    assert collect_tuples(
        fetch_captures(make_urls_df(spark, *urls), archive, match), "page_id"
    ) == list(zip(page_ids))


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://user@www2.Example.com:443/A?y=2&x=1#top": "com,example)/a?x=1&y=2",
        " http://m.example.com.:8080": "com,example,m:8080)/",
        "http://[::1]/a b": "[::1])/a%20b",
        None: ")/",
    }
    assert (
        dict(
            make_urls_df(spark, *expected)
            .withColumn("key", url_key(F.col("url")))
            .collect()
        )
        == expected
    )


def test_hot_key_spans_shards_and_search_reads_only_matching_blocks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lines_df = session.range(3000).selectExpr(
        "format_string('key%04d %d', if(id % 3 = 0, 1500, id), id) AS line"
    )
    write_index(lines_df, str(tmp_path), block_lines=20)

    def count_matches(prefix):
        return search_index(
            literal_dataframe(session, [(prefix,)], "prefix string"), str(tmp_path)
        ).count()

    shards = sorted(session.read.parquet(str(tmp_path / "shards")).collect())
    assert (
        sum(shard.first_line.startswith("key1500 ") for shard in shards) >= 2
        and count_matches("key1500 ") == 1000
    )

    # Corrupt the first block so that any search that reads it fails.
    first_shard_path = tmp_path / "blocks" / shards[0].file
    first_shard_path.write_bytes(bytes(20) + first_shard_path.read_bytes()[20:])
    assert count_matches("key0100 ") == 1
    with pytest.raises(PythonException, match=zlib.error.__module__):
        count_matches("key0001 ")


def test_small_payloads_are_not_deduplicated_and_overwrite_is_rejected(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(page_id, "u", "abcde"[: 4 + page_id % 2]) for page_id in range(4)]
    )
    write_archive(pages_df, str(tmp_path), NOON, min_revisit_bytes=5)
    captures_df = fetch_captures(pages_df, str(tmp_path))
    assert collect_tuples(captures_df, "page_id refers_to") == [
        (0, None),
        (1, 3),
        (2, None),
        (3, None),
    ]
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path), NOON)


def test_empty_archive_has_no_captures(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path), NOON)
    assert (
        fetch_captures(
            make_urls_df(spark, "example.com", None), str(tmp_path)
        ).collect()
        == []
    )


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="whole"):
        parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
