"""Tests for reading CSV files from a landing directory."""

from demandyard.feeds import DEMAND_FEED, SKU_FEED
from demandyard.operators.parsing import parse_lines
from demandyard.sources.landing import LandingFileSet, read_landing
from tests.comparing import collect_tuples


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    all_lines = [f"line {number} ü" * (number % 4) for number in range(1800)]
    files = {
        "demand_20250101_a.csv": all_lines[:900],
        "demand_20250102_a.csv": all_lines[900:],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    assert session.read.text(str(tmp_path)).rdd.getNumPartitions() > 10

    lines_df = read_landing(session, str(tmp_path), DEMAND_FEED)

    expected = [
        (name, "demand", line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert collect_tuples(lines_df) == expected
    assert collect_tuples(lines_df.where("line_text <> ''")) == [
        line for line in expected if line[3]
    ]


def test_reads_only_files_matching_feed_pattern(spark, tmp_path):
    (tmp_path / "skus_20250101_south + 5%.csv").write_bytes(
        b"\xef\xbb\xbfheader\r\nfirst\r\nlast"
    )
    for ignored_file in (
        "demand_20250101_a.csv",
        "skus_notes.csv",
        "skus_20250101_a.csv.part",
    ):
        (tmp_path / ignored_file).write_text("other\n")
    lines_df = read_landing(spark, str(tmp_path), SKU_FEED)
    assert collect_tuples(lines_df, "line_no line_text") == [
        (1, "header"),
        (2, "first"),
        (3, "last"),
    ]
    assert lines_df.first().file_name == "skus_20250101_south + 5%.csv"


def test_feed_without_files_returns_empty_dataframe(spark, tmp_path):
    assert read_landing(spark, str(tmp_path), SKU_FEED).count() == 0


def test_parsing_stores_raw_text_only_for_rejects_and_preserves_line_numbers(
    spark, tmp_path
):
    lines = [
        f"2025-06-30,A,Each,R1,,,{'n/a' if line_no % 100 == 0 else line_no},,,,,,,,"
        for line_no in range(1, 501)
    ]
    (tmp_path / "demand_20250101_a.csv").write_text("\n".join(lines))
    (tmp_path / "demand_20250102_a.csv").write_text("\n".join(["", *lines[1:4], "  "]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    valid_df, rejected_df = parse_lines(
        LandingFileSet(session, str(tmp_path)).lines(DEMAND_FEED), DEMAND_FEED
    )

    assert collect_tuples(valid_df, "units_sold") == sorted(
        (units,) for units in [*range(2, 501), 2, 3, 4] if units % 100
    )
    assert collect_tuples(rejected_df, "line_no line_text") == [
        (line_no, lines[line_no - 1]) for line_no in range(100, 501, 100)
    ]
    stored_df = session.read.schema("line_text string").parquet(*valid_df.inputFiles())
    assert stored_df.where("trim(line_text) <> ''").count() == 5
