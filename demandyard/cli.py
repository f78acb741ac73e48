"""Command-line interface for running the warehouse jobs from a scheduler.

The exit code is 1 if a delivery is missing a feed or a critical quality gate fails. Every job writes to the execution log.
"""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from demandyard.analytics.health import summarize_job_health
from demandyard.functions.dates import utc_now
from demandyard.jobs.deliveries import load_waiting_deliveries
from demandyard.jobs.facts import ARCHIVE_AFTER_MONTHS, archive_facts
from demandyard.jobs.ingest import IncompleteDelivery
from demandyard.jobs.kpis import refresh_kpis
from demandyard.jobs.night import run_nightly_jobs
from demandyard.jobs.nightly import FACT_LOADS, run_nightly_load
from demandyard.jobs.publishing import (
    publish_reports,
    refresh_dashboards,
    refresh_summaries,
)
from demandyard.jobs.quality import GATES_TABLE, check_warehouse
from demandyard.jobs.runs import Load, StepResult, run_job
from demandyard.plans.listing import discover_queries
from demandyard.schemas import STAR_TABLES
from demandyard.session import build_session
from demandyard.sources.landing import LandingFileSet
from demandyard.sources.warehouse import Warehouse
from demandyard.status import FAILED


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        return args.command(args)
    except IncompleteDelivery as error:
        print(f"Nothing was loaded: {error}", file=sys.stderr)
        return 1


def _init(args: Namespace) -> int:
    """Create any missing star schema tables, either empty or from an extract."""
    warehouse = _open_warehouse(args)
    missing_tables = [
        name for name in STAR_TABLES if not warehouse.table(name).exists()
    ]
    if args.extract:
        warehouse.import_tables(args.extract, *missing_tables)
    for name in missing_tables:
        warehouse.table(name).create_if_missing()
    print(f"Created: {', '.join(missing_tables) or 'nothing'}")
    return 0


def _load(args: Namespace) -> int:
    """Load the landed files. Rerun with the same time to resume an interrupted load."""
    print(f"Load time: {args.time.isoformat()}", flush=True)
    result = run_nightly_load(
        build_session(), args.landing, args.warehouse, args.time, args.facts
    )
    result.summary().orderBy("table_name").show()
    return 0 if result.succeeded else 1


def _backfill(args: Namespace) -> int:
    """Load the landed files month by month, skipping the months that are already loaded."""
    report = load_waiting_deliveries(
        build_session(), args.landing, args.warehouse, args.time
    )
    report.show(report.count())
    return (
        0
        if all(
            delivery.loaded and delivery.gate_status != FAILED
            for delivery in report.collect()
        )
        else 1
    )


def _run_nightly(args: Namespace) -> int:
    """Load and validate the landed files, then archive old facts and update the daily summary."""
    warehouse = _open_warehouse(args)
    delivery = LandingFileSet(warehouse.spark, args.landing)
    return (
        0
        if run_nightly_jobs(warehouse, delivery, Load.at(args.time), args.time.date())
        else 1
    )


def _check(args: Namespace) -> int:
    """Run the quality gates and record alerts."""
    warehouse = _open_warehouse(args)
    run = Load(f"check-{args.time.isoformat()}", args.time)
    result = run_job(
        warehouse.log, "quality_gates", lambda: check_warehouse(warehouse, run)
    )
    warehouse.recorded(GATES_TABLE, run.id).show()
    return 1 if result.status == FAILED else 0


def _refresh(args: Namespace) -> int:
    """Update the daily summary, and publish the dashboard datasets, the standard reports and the KPIs."""
    warehouse, now = _open_warehouse(args), args.time

    def refresh() -> StepResult:
        star, row_counts = warehouse.star(), refresh_summaries(warehouse, now)
        row_counts |= {
            name: row_count
            for name, _, row_count in refresh_dashboards(
                warehouse, star, now, skip=row_counts
            ).collect()
        }
        row_counts |= publish_reports(warehouse, star, now.date()) | refresh_kpis(
            warehouse, now
        )
        for name, row_count in row_counts.items():
            print(f"{name}: {row_count} rows")
        return StepResult(sum(row_counts.values()))

    run_job(warehouse.log, "refresh", refresh)
    return 0


def _archive(args: Namespace) -> int:
    """Move old facts to the archive table."""
    warehouse = _open_warehouse(args)
    today = args.time.date()
    months = args.months
    result = run_job(
        warehouse.log,
        "archive_old_facts",
        lambda: StepResult(archive_facts(warehouse, today, months)),
    )
    print(f"Archived facts: {result.row_count}")
    return 0


def _compact(args: Namespace) -> int:
    """Compact the monthly fact partitions fragmented by appends, and list the folders that are no longer in use."""
    warehouse = _open_warehouse(args)
    result = run_job(
        warehouse.log, "compact_facts", lambda: StepResult(warehouse.facts.compact())
    )
    print(f"Rewritten facts: {result.row_count}")
    for folder in warehouse.facts.superseded_folders():
        print(f"No longer in use: {folder}")
    return 0


def _health(args: Namespace) -> int:
    """Show each job's runs, success rate, last status, rows and durations."""
    summarize_job_health(_open_warehouse(args).log.read()).orderBy("job_name").show(
        truncate=False
    )
    return 0


def _query(args: Namespace) -> int:
    """Run a predefined query on an extract, and show or save its result."""
    result = discover_queries()[args.name](build_session(), args.extract)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return 0


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="demandyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    warehouse_options = ArgumentParser(add_help=False)
    time_options = ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="the warehouse folder"
    )
    warehouse_options.add_argument(
        "--output",
        help="the folder of the published tables; default: published, in the warehouse",
    )
    now = utc_now().replace(microsecond=0)
    time_options.add_argument(
        "--time",
        type=_parse_utc_time,
        default=now,
        help="in UTC unless it has an offset; default: now",
    )

    def add_command(
        name: str, command: Callable[[Namespace], int], *shared_options: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            parents=shared_options,
        )
        subparser.set_defaults(command=command)
        return subparser

    extract_help = "a folder with one <table>.parquet per table"
    add_command("init", _init, warehouse_options).add_argument(
        "--extract", help=extract_help
    )
    load_parser = add_command("load", _load, warehouse_options)
    nightly_parser = add_command("night", _run_nightly, warehouse_options)
    for command_parser in (load_parser, nightly_parser):
        # There is no default, because a retry with a new timestamp would load the same files again.
        command_parser.add_argument(
            "--time",
            type=_parse_utc_time,
            required=True,
            help="names the load; in UTC unless it has an offset",
        )
    for command_parser in (
        load_parser,
        nightly_parser,
        add_command("catch-up", _backfill, warehouse_options, time_options),
    ):
        command_parser.add_argument(
            "--landing", required=True, help="the folder with the landed files"
        )
    load_parser.add_argument(
        "--facts",
        choices=FACT_LOADS,
        default="append",
        help="how demand enters the fact table",
    )
    add_command("check", _check, warehouse_options, time_options)
    add_command("refresh", _refresh, warehouse_options, time_options)
    archive_parser = add_command("archive", _archive, warehouse_options, time_options)
    archive_parser.add_argument(
        "--months",
        type=int,
        default=ARCHIVE_AFTER_MONTHS,
        help="the age up to which facts stay",
    )
    add_command("compact", _compact, warehouse_options)
    add_command("health", _health, warehouse_options)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument("--extract", required=True, help=extract_help)
    query_parser.add_argument(
        "--output", help="a new folder to store the whole result in, as Parquet"
    )
    return parser
