"""Ingest job: load landing files into typed staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from demandyard.feeds import Feed
from demandyard.jobs.runs import Load, StepResult, Steps, run_steps
from demandyard.operators.frames import literal_dataframe, union_all
from demandyard.operators.parsing import parse_lines
from demandyard.sources.landing import LandingFileSet
from demandyard.sources.warehouse import Warehouse

ALERTS_TABLE = "delivery_alerts"
_ALERT_SCHEMA = "missing_feeds string, severity string, subject string, body string, raised_at timestamp_ntz, load_id string"


class IncompleteDelivery(Exception):
    """Raised when a delivery has no file for one or more feeds."""


def check_delivery(
    warehouse: Warehouse, delivery: LandingFileSet, feeds: Sequence[Feed], load: Load
) -> StepResult:
    """Check that every feed has a file, even one without data rows. Otherwise, record an alert once and raise."""
    missing_feeds = ",".join(
        sorted(
            name
            for name, file_count in delivery.file_counts(feeds).items()
            if not file_count
        )
    )
    if missing_feeds:
        message = f"no file arrived for: {missing_feeds}"
        alert = (
            missing_feeds,
            "Critical",
            "DW Alert: Critical",
            message,
            load.time,
            str(load.id),
        )
        warehouse.audit(ALERTS_TABLE).append(
            literal_dataframe(warehouse.spark, [alert], _ALERT_SCHEMA),
            f"{load.id}: {message}",
        )
        raise IncompleteDelivery(message)
    return StepResult(0)


def stage_feed(
    warehouse: Warehouse, delivery: LandingFileSet, feed: Feed, load: Load
) -> StepResult:
    """Overwrite the feed's staging table with valid rows and record malformed lines with their rejection reasons."""
    valid_df, rejected_df = parse_lines(delivery.lines(feed), feed)
    staged_count = warehouse.table(feed.table).replace(valid_df, load.id)
    warehouse.record(feed.rejects_table, rejected_df, load.id)
    return StepResult(staged_count)


def build_ingest_phases(
    warehouse: Warehouse,
    delivery: LandingFileSet,
    feeds: Sequence[Feed],
    load: Load,
    complete: bool = True,
) -> list[Steps]:
    """Build a staging phase with one step per feed, preceded by a completeness check if ``complete`` is true."""
    staging_steps = {
        f"ingest_{feed.name}": partial(stage_feed, warehouse, delivery, feed, load)
        for feed in feeds
    }
    check_steps = {
        "check_delivery": partial(check_delivery, warehouse, delivery, feeds, load)
    }
    return [check_steps, staging_steps] if complete else [staging_steps]


def ingest_feeds(
    warehouse: Warehouse, landing_path: str, feeds: Sequence[Feed], load: Load
) -> DataFrame:
    """Stage the feeds as a logged job and return the file, staged row and rejected row counts for each feed.

    A CSV directory must contain a file for every feed. Captured lines skip this completeness check.
    """
    delivery = LandingFileSet(warehouse.spark, landing_path)
    phases = build_ingest_phases(
        warehouse, delivery, feeds, load, complete=not delivery.captured
    )
    run_steps(warehouse.log, "ingest", load.id, phases)

    file_counts = delivery.file_counts(feeds)

    def get_feed_counts(feed: Feed) -> tuple[str, str, int, int, int]:
        output_tables = warehouse.table(feed.table), warehouse.audit(feed.rejects_table)
        return (
            feed.name,
            feed.table,
            file_counts[feed.name],
            *(table.rows_of(load.id) for table in output_tables),
        )

    schema = "feed string, table_name string, file_count bigint, row_count bigint, rejected_rows bigint"
    return literal_dataframe(warehouse.spark, map(get_feed_counts, feeds), schema)


def quarantine_bad_lines(
    warehouse: Warehouse, landing_path: str, feeds: Sequence[Feed], load: Load
) -> DataFrame:
    """Validate a delivery without staging it, then quarantine and return the lines that would be rejected."""
    delivery = LandingFileSet(warehouse.spark, landing_path)
    rejected_dfs = (parse_lines(delivery.lines(feed), feed).rejected for feed in feeds)
    warehouse.record("quarantine", union_all(rejected_dfs), load.id)
    return warehouse.recorded("quarantine", load.id)
