"""Tests for warehouse jobs: idempotency, crash recovery and resumed runs."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from demandyard import Load, run_nightly_load
from demandyard.analytics.health import summarize_job_health
from demandyard.cli import main
from demandyard.feeds import STAR_FEEDS
from demandyard.jobs import facts
from demandyard.jobs.deliveries import load_waiting_deliveries
from demandyard.jobs.dimensions import upsert_dimension
from demandyard.jobs.ingest import ingest_feeds
from demandyard.jobs.night import NIGHTLY_JOBS
from demandyard.jobs.nightly import FACT_LOADS
from demandyard.jobs.runs import StepResult, run_steps
from demandyard.operators.facts import FACT_CONTENT_COLUMNS, build_new_facts
from demandyard.schemas import RETAILERS, STAGING_TABLES, STAR_TABLES
from demandyard.sources.execution_log import LogEntry
from tests.comparing import collect_tuples
from tests.crashing import SimulatedCrash, inject_crash
from tests.extracts import make_dataframe, records

FIRST = Load.at(datetime(2025, 7, 1, 2))
SECOND = Load.at(datetime(2025, 7, 2, 2))
MAY = date(2025, 5, 20)
JUNE = date(2025, 6, 20)
JULY = date(2025, 7, 20)


@pytest.fixture
def stocked(spark, warehouse):
    """Seed the warehouse with one SKU, one retailer and one fact row each for May and June."""
    warehouse.table("dim_sku").replace(
        make_dataframe(
            spark, "dim_sku", records("sku_key sku pack_type", (4, "A", "Each"))
        )
    )
    retailers = records("retailer_key retailer_id channel", (9, "r1", "Online"))
    warehouse.table("dim_retailer").replace(
        make_dataframe(spark, "dim_retailer", retailers)
    )
    fact_rows = records(
        "fact_key demand_date sku_key retailer_key units_sold",
        (1, MAY, 4, 9, 1),
        (2, JUNE, 4, 9, 2),
    )
    warehouse.facts.replace(make_dataframe(spark, "fact_demand", fact_rows))
    return warehouse


@pytest.fixture
def demand(spark):
    def make_staging_df(*sales):
        rows = [(day, units, "a ", "EACH", "R1") for day, units in sales]
        return make_dataframe(
            spark,
            "stg_demand",
            records("demand_date units_sold sku pack_type retailer_id", *rows),
        )

    return make_staging_df


@pytest.fixture
def landing(tmp_path):
    """Write a sample delivery with one malformed line, one unknown SKU and one product return."""
    lines_by_feed = {
        "skus": ["A,Alder,Value,Bakery,Each,2.5,3,1,10,10,100,0,30", "B,cut short"],
        "retailers": ["R1,C1,Acme,Lakelands,Online,3,2020-01-01,1000,Active"],
        "demand": [
            "2025-06-30,A,Each,R1,,,4,4,1,8,9,2.5,10,0,2",
            "2025-06-30,a,each ,r1,,,-1,0,0,0,9,2.5,-2.5,0,2",
            "2025-06-30,B,Each,R1,,,1,1,1,1,1,1,1,0,2",
        ],
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for feed, lines in lines_by_feed.items():
        (landing_dir / f"{feed}_20250701_site00.csv").write_text(
            "\n".join(["header", *lines])
        )
    return str(landing_dir)


def test_upsert_overwrites_with_nulls_preserves_keys_and_records_reject_reasons(
    spark, stocked
):
    staged = [
        ("R1 ", None),
        ("n", "Online"),
        ("N", "Online"),
        ("X", "Online"),
        ("x", "online"),
        (None, "Online"),
    ]
    staged = make_dataframe(
        spark, "stg_retailers", records("retailer_id channel", *staged)
    )

    assert upsert_dimension(stocked, RETAILERS, staged, FIRST)[1:] == (1, 1, 0, 3, 2)
    assert upsert_dimension(stocked, RETAILERS, staged, SECOND)[1:] == (0, 2, 0, 3, 2)

    assert collect_tuples(
        stocked.table("dim_retailer").read(),
        "retailer_key retailer_id channel load_date",
    ) == [
        (9, "r1", None, SECOND.time),
        (10, "N", "Online", SECOND.time),
    ]
    assert collect_tuples(
        stocked.recorded("rejected_stg_retailers", FIRST.id), "retailer_id reason"
    ) == [
        ("X", "conflicting_attributes"),
        ("x", "conflicting_attributes"),
        (None, "null_key"),
    ]


def test_append_is_idempotent_per_load(stocked, demand):
    staging_df = demand((JUNE, 2), (None, 3))
    assert [
        facts.append_facts(stocked, staging_df, load) for load in (FIRST, FIRST, SECOND)
    ] == [1, 1, 1]
    assert (
        stocked.facts.read().select("fact_key").distinct().count()
        == stocked.facts.read().count()
        == 4
    )
    assert collect_tuples(
        stocked.recorded(facts.REJECTS_TABLE, FIRST.id), "units_sold missing_date"
    ) == [(3, True)]


def test_incremental_load_skips_late_rows_and_is_idempotent(stocked, demand):
    staging_df = demand((MAY, 7), (JUNE, 8), (JULY, 9), (JULY, 9))
    assert [
        facts.append_newer_facts(stocked, staging_df, load) for load in (FIRST, SECOND)
    ] == [2, 0]


def test_incremental_load_handles_max_date_watermark(stocked, demand):
    assert [
        facts.append_newer_facts(stocked, demand((date.max, 1)), load)
        for load in (FIRST, SECOND)
    ] == [1, 0]


def test_full_reload_is_idempotent(stocked, demand):
    for _ in range(2):
        facts.reload_facts(stocked, demand((JULY, 9), (JULY, 8)), FIRST)
        assert collect_tuples(stocked.facts.read(), "fact_key units_sold") == [
            (1, 8),
            (2, 9),
        ]


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(stocked, demand):
    may_files = stocked.facts.read([MAY.replace(day=1)]).inputFiles()
    staging_df = demand((MAY, 1), (JUNE, 5), (JULY, None), (JULY, None))

    assert facts.merge_facts(stocked, staging_df, FIRST) == 2
    merged_rows = collect_tuples(stocked.facts.read())
    assert facts.merge_facts(stocked, staging_df, SECOND) == 0

    assert collect_tuples(stocked.facts.read()) == merged_rows
    assert collect_tuples(stocked.facts.read(), "demand_date units_sold") == [
        (MAY, 1),
        (JUNE, 5),
        (JULY, None),
    ]
    assert stocked.facts.read([MAY.replace(day=1)]).inputFiles() == may_files


def test_refresh_replaces_recent_months_only(stocked, demand):
    for load in (FIRST, SECOND):
        months = facts.refresh_months(
            stocked, demand((MAY, 7), (JUNE.replace(day=1), 8)), load, since=JUNE
        )
        assert months == [JUNE.replace(day=1)]
        assert collect_tuples(stocked.facts.read(), "units_sold") == [(1,), (8,)]


def test_archive_recovers_from_crash_between_writes(stocked, monkeypatch):
    today = date(2027, 6, 20)
    rows_before = collect_tuples(stocked.facts.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, "append", stocked.facts)
        facts.archive_facts(stocked, today)

    assert [facts.archive_facts(stocked, today) for _ in range(2)] == [0, 0]
    assert (
        collect_tuples(stocked.archive.read()),
        collect_tuples(stocked.facts.read()),
    ) == (rows_before[:1], rows_before[1:])


def test_nightly_load_resumes_after_crash_without_duplicates(
    spark, warehouse, landing, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, "append", warehouse.facts, after=True)
        run_nightly_load(spark, landing, warehouse.root, FIRST.time)

    result = run_nightly_load(spark, landing, warehouse.root, FIRST.time)

    assert result.succeeded
    assert collect_tuples(result.summary()) == [
        ("dim_retailer", 1, 0, None, "Success"),
        ("dim_sku", 1, 0, None, "Success"),
        ("fact_demand", 2, 1, 7.5, "Warning"),
        ("stg_demand", 3, 0, 8.5, "Success"),
        ("stg_retailers", 1, 0, None, "Success"),
        ("stg_skus", 1, 1, None, "Success"),
    ]
    assert collect_tuples(
        warehouse.log.read().where("status <> 'Running'"), "attempt step_name status"
    ) == [
        (1, "check_delivery", "Success"),
        (1, "ingest_demand", "Success"),
        (1, "ingest_retailers", "Success"),
        (1, "ingest_skus", "Success"),
        (1, "load_facts", "Failed"),
        (1, "upsert_dim_retailer", "Success"),
        (1, "upsert_dim_sku", "Success"),
        (2, "load_facts", "Success"),
        (2, "quality_gates", "Warning"),
    ]
    alerts_df = warehouse.recorded("quality_alerts", FIRST.id)
    assert collect_tuples(alerts_df, "check_name severity") == [
        ("negative_units", "Warning")
    ]


def test_resume_fails_when_later_load_overwrote_staging(
    spark, warehouse, landing, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, "replace", warehouse.table("dim_sku"))
        run_nightly_load(spark, landing, warehouse.root, FIRST.time)
    counts_df = ingest_feeds(warehouse, landing, STAR_FEEDS, SECOND)
    assert collect_tuples(counts_df, "feed file_count row_count") == [
        ("demand", 1, 3),
        ("retailers", 1, 1),
        ("skus", 1, 1),
    ]

    with pytest.raises(RuntimeError, match=SECOND.id):
        run_nightly_load(spark, landing, warehouse.root, FIRST.time)


def test_same_load_can_be_rerun_after_recreating_tables(spark, warehouse, landing):
    run_nightly_load(spark, landing, warehouse.root, FIRST.time)
    rows_before = collect_tuples(warehouse.facts.read())
    warehouse.create_tables()
    assert warehouse.facts.read().isEmpty()
    assert run_nightly_load(spark, landing, warehouse.root, FIRST.time).succeeded
    assert (
        len(rows_before) == 2 and collect_tuples(warehouse.facts.read()) == rows_before
    )


@pytest.mark.parametrize("mode", FACT_LOADS)
def test_missing_demand_file_fails_load_without_modifying_tables(
    stocked, landing, mode
):
    def get_table_versions():
        return [
            stocked.table(name).version() for name in (*STAGING_TABLES, *STAR_TABLES)
        ]

    demand_file = Path(landing, "demand_20250701_site00.csv")
    demand_file.rename(demand_file.with_suffix(".csv.part"))
    versions_before = get_table_versions()

    options = [
        "--warehouse",
        stocked.root,
        "--landing",
        landing,
        "--facts",
        mode,
        "--time",
        "2025-07-01",
    ]
    assert main(["load", *options]) == 1

    assert get_table_versions() == versions_before
    finished_steps_df = stocked.log.read().where("status <> 'Running'")
    assert collect_tuples(finished_steps_df, "step_name status error_message") == [
        ("check_delivery", "Failed", "IncompleteDelivery: no file arrived for: demand")
    ]


def test_backfill_loads_each_delivery_once_and_defers_incomplete_deliveries(
    spark, warehouse, landing
):
    def run_backfill():
        return collect_tuples(
            load_waiting_deliveries(spark, landing, warehouse.root, FIRST.time)
        )

    Path(landing, "demand_20250601_site00.csv").write_text(
        "header\n2025-05-30,A,Each,R1,,,1,,,,,,100,,"
    )
    Path(landing, "skus_7.csv").write_text("header")
    expected_july = ("202507", 3, None, True, 2, "Warning", 1, 1, 2, 7.5)
    assert run_backfill() == [
        ("202506", 1, "retailers,skus", False, None, None, 0, 0, 0, None),
        expected_july,
        (None, 1, "demand,retailers", False, None, None, 1, 1, 2, 7.5),
    ]

    for feed in ("retailers", "skus"):
        Path(landing, f"{feed}_20250602_site00.csv").touch()
    assert run_backfill()[:2] == [
        ("202506", 3, None, True, 0, "Warning", 1, 1, 3, 107.5),
        expected_july,
    ]
    assert warehouse.facts.read().count() == 3
    assert collect_tuples(
        warehouse.audit("delivery_alerts").read(), "load_id missing_feeds"
    ) == [
        ("delivery-202506", "retailers,skus"),
        ("delivery-undated", "demand,retailers"),
    ]


def test_nightly_run_logs_all_jobs_or_stops_at_ingest_without_files(
    warehouse, landing, tmp_path
):
    base_args = ["night", "--warehouse", warehouse.root, "--landing"]
    assert main([*base_args, str(tmp_path), "--time", "2025-07-01"]) == 1
    assert main([*base_args, landing, "--time", "2025-07-02"]) == 0
    assert collect_tuples(
        summarize_job_health(warehouse.log.read(), NIGHTLY_JOBS),
        "job_name total_runs last_status total_rows",
    ) == [
        ("archive_old_facts", 1, "Success", 0),
        ("daily_aggregate", 1, "Success", 1),
        ("ingest_to_staging", 2, "Success", 5),
        ("load_facts", 1, "Success", 2),
        ("quality_gates", 1, "Warning", 2),
        ("upsert_dimensions", 1, "Success", 2),
    ]


def test_job_health_uses_worst_step_status_per_attempt(warehouse):
    def log_step(job, day, step, status, duration_seconds, row_count):
        start = datetime(2025, 7, day)
        warehouse.log.add(LogEntry(f"day {day}", job, step, 1, "Running", start))
        if status:
            end = start.replace(second=duration_seconds)
            warehouse.log.add(
                LogEntry(
                    f"day {day}",
                    job,
                    step,
                    1,
                    status,
                    start,
                    end,
                    duration_seconds,
                    row_count,
                )
            )

    log_step("load", 1, "a", "Success", 2, 10)
    log_step("load", 1, "b", "Failed", 5, 0)
    log_step("load", 2, "a", "Success", 1, 20)
    log_step("load", 3, "a", "Warning", 2, 30)
    log_step("stuck", 1, "a", None, None, None)
    assert collect_tuples(
        summarize_job_health(warehouse.log.read(), ["idle", "load"])
    ) == [
        ("idle", 0, 0, 0, 0, "Never Run", 0, None, None, None),
        ("load", 3, 2, 1, Decimal("66.67"), "Warning", 60, 1, 2, 5),
        ("stuck", 1, 0, 0, 0, "Running", 0, None, None, None),
    ]


def test_fact_keys_are_unique_and_compact_across_partitions(spark, stocked):
    template_df = (
        stocked.facts.read().select(*FACT_CONTENT_COLUMNS).limit(1).drop("sku_key")
    )
    partitioned_df = (
        spark.range(0, 8000, numPartitions=8).toDF("sku_key").join(template_df)
    )
    keys = [
        key
        for (key,) in collect_tuples(
            build_new_facts(partitioned_df, FIRST.time, last_key=50), "fact_key"
        )
    ]
    assert len(set(keys)) == 8000 and 50 < keys[0] and keys[-1] < 16_000


def test_failed_step_stops_run_and_is_retried_on_rerun(warehouse):
    downstream_steps = {"later": lambda: StepResult(2)}
    assert not run_steps(
        warehouse.log,
        "job",
        "run",
        [{"gate": lambda: StepResult(0, "Failed", "no rows")}, downstream_steps],
    )
    assert run_steps(
        warehouse.log, "job", "run", [{"gate": lambda: StepResult(1)}, downstream_steps]
    )
    assert collect_tuples(
        warehouse.log.read("run").where("status <> 'Running'"),
        "attempt step_name error_message",
    ) == [
        (1, "gate", "no rows"),
        (2, "gate", None),
        (2, "later", None),
    ]


@pytest.mark.usefixtures("spark")
def test_cli_runs_end_to_end_from_init_to_published_datasets(tmp_path, landing, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "new")]
    assert main(["init", *warehouse_args]) == 0
    assert main(["check", *warehouse_args]) == 1
    assert (
        main(
            [
                "load",
                *warehouse_args,
                "--landing",
                landing,
                "--facts",
                "merge",
                "--time",
                "2025-07-01T04:00+02",
            ]
        )
        == 0
    )
    assert main(["init", *warehouse_args]) == 0
    assert main(["refresh", *warehouse_args, "--time", "2025-07-01T03:00"]) == 0
    assert (
        main(["archive", *warehouse_args, "--time", "2025-08-31", "--months", "1"]) == 0
    )
    assert main(["compact", *warehouse_args]) == 0
    assert main(["health", *warehouse_args]) == 0
    stdout = capsys.readouterr().out
    assert (
        "Load time: 2025-07-01T02:00:00\n" in stdout
        and stdout.count("No longer in use") == 1
    )
    for line in (
        "Created: nothing",
        "data_completeness: 3 rows",
        "daily_aggregate: 1 rows",
        "Archived facts: 2",
    ):
        assert line in stdout
    for job in (
        "quality_gates",
        "nightly_load",
        "refresh",
        "archive_old_facts",
        "compact_facts",
    ):
        assert f"|{job}" in stdout


def test_cli_writes_predefined_query_result_to_parquet(spark, tmp_path, landing):
    assert (
        main(
            [
                "query",
                "conversion_errors",
                "--extract",
                landing,
                "--output",
                str(tmp_path / "errors"),
            ]
        )
        == 0
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "errors")), "line_no reason"
    ) == [(3, "field_count")]
