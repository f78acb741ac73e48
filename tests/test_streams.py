"""Tests for file-based streams: restarts, replayed batches and out-of-order files. All input lines are synthetic."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from demandyard import Load
from demandyard.feeds import DEMAND_FEED, RETAILER_FEED
from demandyard.files import Folder
from demandyard.session import get_shared_dir
from demandyard.sources.landing import read_landing_stream, read_table_stream
from demandyard.streaming.alerts import alerts_table, stream_failure_alerts
from demandyard.streaming.facts import stream_facts
from demandyard.streaming.replay import replay
from demandyard.streaming.retailers import merge_retailer_lines, stream_retailers
from demandyard.streaming.summary import stream_daily_summary, summary_table
from tests.comparing import collect_tuples
from tests.crashing import inject_crash
from tests.extracts import make_arrow_table, make_dataframe, make_landing_rows, records


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


@pytest.fixture(autouse=True)
def members(spark, warehouse):
    skus = records("sku_key sku pack_type category", (4, "A", "Each", "Bakery"))
    warehouse.table("dim_sku").replace(make_dataframe(spark, "dim_sku", skus))
    retailers = records("retailer_key retailer_id customer_name", (9, "r1", "Stored"))
    warehouse.table("dim_retailer").replace(
        make_dataframe(spark, "dim_retailer", retailers)
    )


def crash_then_restart(monkeypatch, start_stream, method, table, after=True):
    """Fail a micro-batch before or after its write, then restart the stream to replay it."""
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash(patch, method, table, after)
        start_stream().awaitTermination()
    start_stream().awaitTermination()


def test_demand_files_load_exactly_once_after_crash(
    spark, warehouse, inbox, monkeypatch
):
    def start_stream():
        return stream_facts(
            warehouse, read_landing_stream(spark, str(inbox), DEMAND_FEED)
        )

    line = "{},A,Each,R1,,,{},,,,,,,,".format
    (inbox / "demand_20250701_a.csv").write_text(
        "\n".join(["header", line("2025-06-30", 1), line("2025-06-30", 1)])
    )
    start_stream().awaitTermination()
    (inbox / "demand_20250708_a.csv").write_text(
        "\n".join(["header", line("2019-01-01", 2), "", line("soon", 3)])
    )
    crash_then_restart(monkeypatch, start_stream, "append", warehouse.facts)

    facts_df = warehouse.facts.read()
    assert collect_tuples(facts_df, "demand_date units_sold") == [
        (date(2019, 1, 1), 2),
        *[(date(2025, 6, 30), 1)] * 2,
    ]
    assert facts_df.select("fact_key").distinct().count() == 3
    rejected_df = warehouse.audit("rejected_demand_lines").read()
    assert collect_tuples(rejected_df, "file_name line_no column_name") == [
        ("demand_20250708_a.csv", 4, "demand_date")
    ]


def test_loads_late_file_with_old_modification_time(spark, warehouse, inbox):
    for units, modified_at in ((1, datetime(2025, 7, 1)), (2, datetime(2020, 1, 1))):
        file = inbox / f"demand_2025070{units}_a.csv"
        file.write_text(f"header\n2025-06-30,A,Each,R1,,,{units},,,,,,,,")
        os.utime(file, (modified_at.timestamp(), modified_at.timestamp()))
        stream_facts(
            warehouse, read_landing_stream(spark, str(inbox), DEMAND_FEED)
        ).awaitTermination()
    assert collect_tuples(warehouse.facts.read(), "units_sold") == [(1,), (2,)]


def test_stream_processes_backlog_with_configured_batch_size(spark, warehouse, inbox):
    for units in (1, 2):
        (inbox / f"demand_2025070{units}_a.csv").write_text(
            f"header\n2025-06-30,A,Each,R1,,,{units},,,,,,,,"
        )
    lines_df = read_landing_stream(spark, str(inbox), DEMAND_FEED, files_per_batch=1)
    query = stream_facts(warehouse, lines_df, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        warehouse.facts.read().groupBy("load_date").count(), "count"
    ) == [(1,), (1,)]
    assert warehouse.facts.version().batches == {"fact_load": [1, 1]}


def test_stream_reloads_recreated_warehouse_and_cleans_up_scratch_dirs(
    spark, warehouse, inbox
):
    (inbox / "demand_20250701_a.csv").write_text(
        "header\n2025-06-30,A,Each,R1,,,5,,,,,,,,"
    )
    existing = set(Folder(spark, get_shared_dir(spark)).names())
    stream_facts(
        warehouse, read_landing_stream(spark, str(inbox), DEMAND_FEED)
    ).awaitTermination()
    assert not [
        name
        for name in set(Folder(spark, get_shared_dir(spark)).names()) - existing
        if "scratch" in name
    ]

    dimensions = {
        name: warehouse.table(name).read() for name in ("dim_sku", "dim_retailer")
    }
    warehouse.create_tables()
    assert warehouse.facts.read().isEmpty()
    for name, df in dimensions.items():
        warehouse.table(name).replace(df)
    stream_facts(
        warehouse, read_landing_stream(spark, str(inbox), DEMAND_FEED)
    ).awaitTermination()
    assert collect_tuples(warehouse.facts.read(), "units_sold") == [(5,)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)], ids=["in order", "older file last"])
def test_retailer_upsert_keeps_latest_record_regardless_of_arrival_order(
    spark, warehouse, order
):
    files = [
        make_landing_rows(
            "retailers_20250801_a.csv", "R1,,August,,,,,,", "N1,,August,,,,,,"
        ),
        make_landing_rows(
            "retailers_20250901_a.csv",
            "R1,,Early,,,,,,",
            "R1 ,,,,,,,,",
            "n1,,September,,,,,,",
        ),
    ]
    for batch in order:
        merge_retailer_lines(
            warehouse,
            make_dataframe(spark, "landing_lines", files[batch]),
            Load(str(batch), datetime.now()),
        )
    retailers_df = warehouse.table("dim_retailer").read()
    assert collect_tuples(retailers_df, "retailer_key retailer_id customer_name") == [
        (9, "r1", None),
        (10, "n1", "September"),
    ]


def test_retailer_stream_recovers_from_crash_between_state_and_dimension_writes(
    spark, warehouse, inbox, monkeypatch
):
    def start_stream():
        return stream_retailers(
            warehouse, read_landing_stream(spark, str(inbox), RETAILER_FEED)
        )

    (inbox / "retailers_20250801_a.csv").write_text("header\nN1,,New,,,,,,\n")
    dimension = warehouse.table("dim_retailer")
    crash_then_restart(monkeypatch, start_stream, "replace", dimension, after=False)
    assert collect_tuples(dimension.read(), "retailer_key customer_name") == [
        (9, "Stored"),
        (10, "New"),
    ]


def test_summary_counts_late_facts_and_replayed_batch_exactly_once(
    spark, warehouse, inbox, monkeypatch
):
    def start_stream():
        return stream_daily_summary(
            warehouse, read_table_stream(spark, str(inbox), "fact_demand")
        )

    def write_fact_file(name, *facts):
        pq.write_table(
            make_arrow_table(
                "fact_demand", records("demand_date sku_key units_sold", *facts)
            ),
            inbox / name,
        )

    old_date = date(2023, 1, 5)
    recent_date = date(2025, 6, 1)
    write_fact_file("1.parquet", (old_date, 4, None), (recent_date, 4, 5))
    start_stream().awaitTermination()
    write_fact_file("2.parquet", (old_date, 4, -2), (old_date, 77, None))
    crash_then_restart(monkeypatch, start_stream, "append", summary_table(warehouse))

    assert collect_tuples(
        summary_table(warehouse).read(),
        "demand_date category fact_rows units negative_units_count",
    ) == [
        (old_date, "Bakery", 2, -2, 1),
        (old_date, None, 1, None, 0),
        (recent_date, "Bakery", 1, 5, 0),
    ]


def test_failed_job_run_alerts_exactly_once_after_crash(
    spark, warehouse, inbox, monkeypatch
):
    jobs_df = make_dataframe(
        spark, "etl_jobs", records("job_id job_name", (1, "ETL_load"))
    )
    history = records(
        "instance_id job_id step_id run_status",
        (1, 1, 1, 0),
        (2, 1, 0, 0),
        (3, 1, 0, 3),
    )
    pq.write_table(make_arrow_table("job_history", history), inbox / "1.parquet")

    def start_stream():
        return stream_failure_alerts(
            warehouse, jobs_df, read_table_stream(spark, str(inbox), "job_history")
        )

    crash_then_restart(monkeypatch, start_stream, "append", alerts_table(warehouse))
    assert collect_tuples(alerts_table(warehouse).read(), "instance_id") == [(2,)]


@pytest.mark.parametrize(
    ("n_rows", "batches"), [(9, [[0, 1, 2], [3, 4, 5], [6, 7, 8]]), (1, [[0]]), (0, [])]
)
def test_backfill_emits_each_batch_once_and_cleans_up_files(
    spark, tmp_path, n_rows, batches
):
    received, inboxes = [], set()

    def start_stream(source_path):
        inboxes.add(source_path.rpartition("/")[0])
        df = read_table_stream(spark, source_path, "fact_demand").select("fact_key")
        writer = df.writeStream.foreachBatch(
            lambda batch, _: received.append(sorted(key for (key,) in batch.collect()))
        )
        return writer.trigger(availableNow=True).start(checkpointLocation=str(tmp_path))

    source_df = spark.range(n_rows).toDF("fact_key")
    replay(source_df, source_df.fact_key, start_stream)

    assert received == batches
    assert [Folder(spark, inbox).names() for inbox in inboxes] == [[]]
