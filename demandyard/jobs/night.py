"""Nightly orchestration: run loading, quality checks, archiving and aggregation as separate logged jobs."""

from __future__ import annotations

from datetime import date
from functools import partial

from demandyard.feeds import STAR_FEEDS
from demandyard.jobs.facts import archive_facts
from demandyard.jobs.ingest import IncompleteDelivery, build_ingest_phases
from demandyard.jobs.nightly import build_star_phases
from demandyard.jobs.quality import check_warehouse
from demandyard.jobs.runs import Load, StepResult, run_steps
from demandyard.jobs.summary import refresh_daily_summary
from demandyard.sources.landing import LandingFileSet
from demandyard.sources.warehouse import Warehouse

# Job names as they appear in the execution log, in run order.
NIGHTLY_JOBS = (
    "ingest_to_staging",
    "upsert_dimensions",
    "load_facts",
    "quality_gates",
    "archive_old_facts",
    "daily_aggregate",
)


def run_nightly_jobs(
    warehouse: Warehouse, delivery: LandingFileSet, load: Load, today: date
) -> bool:
    """Run the six nightly jobs and return True if none failed. Rerunning the same load resumes it.

    A missing feed aborts the run before any table changes. A failed quality gate does not block later jobs.
    """
    dimension_steps, fact_steps = build_star_phases(warehouse, load)
    job_phases = (
        build_ingest_phases(warehouse, delivery, STAR_FEEDS, load),
        [dimension_steps],
        [fact_steps],
        [{"quality_gates": partial(check_warehouse, warehouse, load)}],
        [{"archive_facts": lambda: StepResult(archive_facts(warehouse, today))}],
        [
            {
                "refresh_daily_summary": lambda: StepResult(
                    refresh_daily_summary(warehouse, load.time).rows
                )
            }
        ],
    )
    try:
        succeeded = [
            run_steps(warehouse.log, job, load.id, phases)
            for job, phases in zip(NIGHTLY_JOBS, job_phases)
        ]
    except IncompleteDelivery:
        return False
    return all(succeeded)
