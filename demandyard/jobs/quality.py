"""Data quality job: validate the star schema, record results and alerts, and report the overall status."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandyard.jobs.runs import Load, StepResult
from demandyard.operators.quality import (
    GATES,
    compose_alerts,
    evaluate_gates,
    quality_counts,
)
from demandyard.session import run_concurrently
from demandyard.sources.warehouse import Warehouse
from demandyard.status import OUTCOMES, SUCCESS

REPORTS_TABLE = "quality_reports"
GATES_TABLE = "quality_gates"
ALERTS_TABLE = "quality_alerts"


def record_gates(warehouse: Warehouse, counts: DataFrame, load: Load) -> DataFrame:
    """Record each quality gate's count and status, and return the recorded rows."""
    warehouse.record(GATES_TABLE, evaluate_gates(counts), load.id)
    return warehouse.recorded(GATES_TABLE, load.id)


def record_alerts(warehouse: Warehouse, counts: DataFrame, load: Load) -> DataFrame:
    """Record and return one alert per triggered check. No notifications are sent."""
    warehouse.record(ALERTS_TABLE, compose_alerts(counts, load.time), load.id)
    return warehouse.recorded(ALERTS_TABLE, load.id)


def check_warehouse(warehouse: Warehouse, load: Load) -> StepResult:
    """Run all checks on the stored star schema and return the fact row count and most severe gate status.

    Each load is checked once, so its report, gates and alerts reflect the state after that load. Nothing is rolled back.
    """
    warehouse.record(REPORTS_TABLE, quality_counts(warehouse.star()), load.id)
    counts = warehouse.recorded(REPORTS_TABLE, load.id)
    run_concurrently(
        warehouse.spark,
        lambda record_fn: record_fn(warehouse, counts, load),
        (record_gates, record_alerts),
    )
    report = counts.first()
    statuses = {check.name: check.status(report[check.name]) for check in GATES}
    violations = ", ".join(
        f"{name} is {report[name]}"
        for name, status in statuses.items()
        if status != SUCCESS
    )
    return StepResult(
        report.fact_rows, max(statuses.values(), key=OUTCOMES.index), violations or None
    )


def was_checked(warehouse: Warehouse, load: Load) -> bool:
    """Return whether both gate results and alerts have been recorded for the load."""
    return all(
        warehouse.audit(name).rows_of(load.id) is not None
        for name in (GATES_TABLE, ALERTS_TABLE)
    )
