"""Run job steps in order, using an execution log to resume interrupted runs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from demandyard.functions.dates import utc_now
from demandyard.session import run_concurrently
from demandyard.sources.execution_log import ExecutionLog, LogEntry
from demandyard.sources.tables import LoadId
from demandyard.status import FAILED, RUNNING, SUCCESS, WARNING


@dataclass(frozen=True)
class Load:
    """A load of one delivery: an ID that serves as its idempotency key, and the timestamp written to its rows.

    Rerunning a job with the same ID resumes that load. A different ID starts a new one.
    """

    id: LoadId
    time: datetime

    @classmethod
    def at(cls, time: datetime) -> Load:
        """Create a load whose ID is its timestamp in ISO format."""
        return cls(time.isoformat(), time)


class StepResult(NamedTuple):
    """A step's result, as recorded in the execution log."""

    row_count: int
    status: str = SUCCESS
    message: str | None = None


# Mutually independent steps, keyed by name.
Steps = Mapping[str, Callable[[], StepResult]]


def run_steps(
    log: ExecutionLog, job_name: str, run_id: str, phases: Sequence[Steps]
) -> bool:
    """Run the steps not completed by a previous attempt of this run, and return whether the run succeeded.

    Phases run sequentially, and steps within a phase run concurrently. A step that reports a failure ends the run;
    exceptions are logged and re-raised. Steps must be idempotent, because a crash can occur after a step finishes
    but before its result is logged.
    """
    previous_entries = [
        entry for entry in log.read(run_id).collect() if entry.job_name == job_name
    ]
    completed_steps = {
        entry.step_name
        for entry in previous_entries
        if entry.status in (SUCCESS, WARNING)
    }
    attempt = 1 + max((entry.attempt for entry in previous_entries), default=0)

    def run_step(named_step: tuple[str, Callable[[], StepResult]]) -> str:
        name, step = named_step
        return _run_logged(
            log, LogEntry(run_id, job_name, name, attempt, RUNNING, utc_now()), step
        ).status

    for steps in phases:
        pending_steps = [
            (name, step) for name, step in steps.items() if name not in completed_steps
        ]
        if FAILED in run_concurrently(log.spark, run_step, pending_steps):
            return False
    return True


def run_job(
    log: ExecutionLog, job_name: str, step: Callable[[], StepResult]
) -> StepResult:
    """Run and log a single-step job. Each call starts a new run."""
    start = utc_now()
    return _run_logged(
        log,
        LogEntry(
            f"{job_name}-{start.isoformat()}", job_name, job_name, 1, RUNNING, start
        ),
        step,
    )


def _run_logged(
    log: ExecutionLog, start_entry: LogEntry, step: Callable[[], StepResult]
) -> StepResult:
    log.add(start_entry)
    try:
        result = step()
    except Exception as error:
        log.add(
            _build_end_entry(
                start_entry, StepResult(0, FAILED, f"{type(error).__name__}: {error}")
            )
        )
        raise
    log.add(_build_end_entry(start_entry, result))
    return result


def _build_end_entry(start_entry: LogEntry, result: StepResult) -> LogEntry:
    end = max(utc_now(), start_entry.execution_start_time)
    return replace(
        start_entry,
        status=result.status,
        execution_end_time=end,
        duration_seconds=(end - start_entry.execution_start_time).total_seconds(),
        row_count=result.row_count,
        error_message=result.message,
    )
