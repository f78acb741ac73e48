"""Tests for versioned tables, which write data files before committing a new version."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from demandyard import Warehouse
from demandyard.files import Folder
from demandyard.operators.frames import literal_dataframe
from demandyard.sources.tables import Batch, Table
from tests.comparing import collect_tuples

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *pairs: literal_dataframe(spark, pairs, "id bigint, demand_date date")


@pytest.fixture
def table(spark, tmp_path, rows):
    monthly_table = Table(spark, str(tmp_path / "table"), key="id", monthly=True)
    monthly_table.replace(rows((1, JANUARY), (5, date(2025, 2, 28))))
    return monthly_table


def test_append_adds_rows_and_replace_overwrites_table(table, rows):
    assert table.append(rows((6, JANUARY), (7, MARCH))) == 2
    assert collect_tuples(table.read(), "id") == [(1,), (5,), (6,), (7,)]
    assert table.months() == [JANUARY, FEBRUARY, MARCH]
    table.replace(rows((2, MARCH)))
    assert collect_tuples(table.read()) == [(2, MARCH)]
    assert table.version().last_key == 2


def test_partition_overwrite_preserves_files_in_other_partitions(table, rows):
    january_files = table.read([JANUARY]).inputFiles()
    table.append(rows((3, FEBRUARY)), replacing=[FEBRUARY])
    assert collect_tuples(table.read(), "id") == [(1,), (3,)]
    assert table.read([JANUARY]).inputFiles() == january_files


def test_deleted_row_key_is_not_reused(table, rows):
    table.append(rows(), replacing=[FEBRUARY])
    assert table.version().last_key == 5


def test_append_is_idempotent_per_load_id(table, rows):
    assert table.append(rows((6, MARCH)), "night-1") == 1
    assert table.append(rows((7, MARCH), (8, MARCH)), "night-1") == 1
    assert table.read().count() == 3


def test_tracks_only_latest_batch_per_stream(table, rows):
    for load_id in (
        "night-1",
        Batch("files", 0),
        Batch("other", 0),
        Batch("files", 1),
        Batch("files", 1),
    ):
        table.append(rows((6, MARCH)), load_id)
    assert (table.version().loads, table.version().batches) == (
        {"night-1": 1},
        {"other": [0, 1], "files": [1, 1]},
    )
    assert table.read([MARCH]).count() == 4


def test_append_is_idempotent_when_load_id_resembles_batch_id(spark, table, rows):
    for load_id in ("run#1", "run#2", "run#1"):
        Table(spark, table.path, key="id", monthly=True).append(
            rows((6, MARCH)), load_id
        )
    assert Table(spark, table.path).read([MARCH]).count() == 2


def test_audit_lookup_reads_only_requested_load_folder(warehouse, rows):
    for night in range(3):
        warehouse.record("notes", rows((night, MARCH)), f"night-{night}")
    assert len(warehouse.recorded("notes", "night-1").inputFiles()) == 1
    warehouse.audit("notes").compact()
    assert collect_tuples(warehouse.recorded("notes", "night-1")) == [(1, MARCH)]


@pytest.mark.parametrize("change", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    original_version = table.version()
    failing_df = spark.range(0, 100, numPartitions=4).select(
        "id",
        F.when(F.col("id") < 99, F.lit(MARCH))
        .otherwise(F.raise_error("lost"))
        .alias("demand_date"),
    )
    with pytest.raises(PySparkException):
        change(table, failing_df)
    reopened = Table(spark, table.path)
    assert table.version() == reopened.version() == original_version
    assert reopened.read().count() == 2


def test_self_overwrite_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))
    assert collect_tuples(table.read(), "id") == [(11,), (15,)]
    assert collect_tuples(snapshot_df, "id") == [(1,), (5,)]


def test_second_concurrent_writer_fails(spark, table, rows):
    Table(spark, table.path, key="id", monthly=True).append(rows((6, MARCH)))
    with pytest.raises(FileExistsError):
        table.append(rows((6, JANUARY)))
    assert collect_tuples(Table(spark, table.path).read().where("id = 6")) == [
        (6, MARCH)
    ]


def test_superseded_folders_are_listed_but_not_deleted(table, rows):
    table.append(rows((9, FEBRUARY)), replacing=[FEBRUARY])
    [folder] = table.superseded_folders()
    assert folder.endswith("month_start=2025-02-01") and Path(folder).is_dir()
    assert not any(folder in file for file in table.read().inputFiles())


def test_compaction_merges_fragmented_partitions_and_preserves_load_ids(table, rows):
    table.append(rows((6, FEBRUARY)), "night-1")
    expected_rows = collect_tuples(table.read())
    january_files = table.read([JANUARY]).inputFiles()
    assert table.compact() == 2
    table.append(rows((6, FEBRUARY)), "night-1")
    assert (
        collect_tuples(table.read()) == expected_rows
        and len(table.version().folders) == 2
    )
    assert table.read([JANUARY]).inputFiles() == january_files


def test_fact_import_coalesces_small_files(spark, warehouse, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "24")
    facts_df = session.range(0, 240, numPartitions=24).toDF("fact_key")
    dated_df = facts_df.withColumn(
        "demand_date", F.add_months(F.lit(JANUARY), (F.col("fact_key") % 3).cast("int"))
    )
    dated_df.write.parquet(str(tmp_path / "fact_demand.parquet"))
    Warehouse(session, warehouse.root).import_tables(str(tmp_path), "fact_demand")
    assert (
        warehouse.facts.read().count() == 240
        and len(warehouse.facts.read().inputFiles()) == 3
    )


def test_write_conforms_rows_to_declared_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "declared"), "amount decimal(8,2), id bigint")
    table.replace(spark.range(1).selectExpr("int(id) AS id", "5 AS amount"))
    assert table.read().dtypes == [("amount", "decimal(8,2)"), ("id", "bigint")]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "missing")).read()


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("1.json", "first ü")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "second")
    assert folder.names() == ["1.json"] and folder.read_text("1.json") == "first ü"
