"""End-to-end load: stage landing files, load dimensions and facts, and run quality gates as logged steps."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from demandyard.feeds import STAR_FEEDS
from demandyard.jobs import dimensions, facts, ingest, quality
from demandyard.jobs.runs import Load, StepResult, Steps, run_steps
from demandyard.operators.frames import literal_dataframe
from demandyard.operators.quality import GATES
from demandyard.schemas import DIMENSIONS, Dimension
from demandyard.sources.landing import LandingFileSet
from demandyard.sources.warehouse import Warehouse
from demandyard.status import FAILED, OUTCOMES, SUCCESS

# Strategies for loading staged demand into the fact table.
FACT_LOADS = {
    "append": facts.append_facts,
    "newer": facts.append_newer_facts,
    "merge": facts.merge_facts,
    "reload": facts.reload_facts,
}

# Maps each target table to the audit table that holds its rejected lines or staged rows.
_REJECTS_TABLES = {
    **{feed.table: feed.rejects_table for feed in STAR_FEEDS},
    **{dimension.table: dimension.rejects_table for dimension in DIMENSIONS},
    "fact_demand": facts.REJECTS_TABLE,
}


@dataclass(frozen=True)
class LoadResult:
    """Result of a load whose quality gates have run. Uses their recorded counts to avoid scanning the fact table."""

    warehouse: Warehouse
    load: Load

    @cached_property
    def counts(self) -> Row:
        """The warehouse quality report recorded at the end of this load."""
        return self.warehouse.recorded(quality.REPORTS_TABLE, self.load.id).first()

    @property
    def succeeded(self) -> bool:
        """False if a critical quality gate failed. Loaded data is not rolled back."""
        return self.gate_status() != FAILED

    def gate_status(self, table: str | None = None) -> str:
        """Return the most severe gate status for ``table``, or across all tables if it is None."""
        statuses = (
            check.status(self.counts[check.name])
            for check in GATES
            if table in (None, check.table)
        )
        return max(statuses, key=OUTCOMES.index, default=SUCCESS)

    def rejected_rows(self) -> dict[str, int]:
        """Return the number of lines or staged rows this load rejected, by target table."""
        return {
            name: self.warehouse.audit(rejects).rows_of(self.load.id) or 0
            for name, rejects in _REJECTS_TABLES.items()
        }

    def summary(self) -> DataFrame:
        """Return each table's row count, revenue, rejected row count for this load and most severe gate status."""
        totals = {
            **{feed.table: self._staged_size(feed.table) for feed in STAR_FEEDS},
            **{
                dimension.table: (self.counts[f"{dimension.table}_rows"], None)
                for dimension in DIMENSIONS
            },
            "fact_demand": (self.counts.fact_rows, self.counts.revenue),
        }
        rejected = self.rejected_rows()
        rows = [
            (name, count, rejected[name], revenue, self.gate_status(name))
            for name, (count, revenue) in totals.items()
        ]
        schema = "table_name string, row_count bigint, rejected_rows bigint, revenue decimal(28,4), status string"
        return literal_dataframe(self.warehouse.spark, rows, schema)

    def _staged_size(self, name: str) -> Row:
        staged_df = self.warehouse.table(name).read()
        return staged_df.agg(
            F.count("*"),
            F.sum("revenue") if "revenue" in staged_df.columns else F.lit(None),
        ).first()


def build_star_phases(
    warehouse: Warehouse, load: Load, fact_load_mode: str = "append"
) -> tuple[Steps, Steps]:
    """The steps from filled staging tables to the star: both dimensions first, and then the facts."""
    fact_loader = FACT_LOADS[fact_load_mode]

    def upsert(dimension: Dimension) -> StepResult:
        staged_df = _read_staging_table(warehouse, dimension.staging, load)
        counts = dimensions.upsert_dimension(warehouse, dimension, staged_df, load)
        return StepResult(counts.inserted_rows + counts.updated_rows)

    def load_facts() -> StepResult:
        return StepResult(
            fact_loader(
                warehouse, _read_staging_table(warehouse, "stg_demand", load), load
            )
        )

    return {
        f"upsert_{dimension.table}": partial(upsert, dimension)
        for dimension in DIMENSIONS
    }, {"load_facts": load_facts}


def load_from_staging(warehouse: Warehouse, load: Load) -> LoadResult:
    """Load the star schema from the current staging tables and run the quality gates."""
    return _run_and_check(
        warehouse, "load_from_staging", load, *build_star_phases(warehouse, load)
    )


def run_nightly_load(
    spark: SparkSession,
    landing_path: str,
    warehouse_path: str,
    load_time: datetime,
    fact_load_mode: str = "append",
) -> LoadResult:
    """Load the files in ``landing_path`` into the warehouse at ``warehouse_path``.

    ``load_time`` identifies the run. Reuse it to resume an interrupted load: completed steps are skipped and no
    fact is loaded twice. ``fact_load_mode`` is a key of ``FACT_LOADS``. A CSV directory with a missing feed raises
    ``IncompleteDelivery`` before any table changes; captured lines skip this completeness check.
    """
    delivery = LandingFileSet(spark, landing_path)
    return load_delivery(
        Warehouse(spark, warehouse_path),
        delivery,
        Load.at(load_time),
        fact_load_mode,
        not delivery.captured,
    )


def load_delivery(
    warehouse: Warehouse,
    delivery: LandingFileSet,
    load: Load,
    fact_load_mode: str = "append",
    require_complete: bool = True,
) -> LoadResult:
    """Stage, load and validate one delivery. With ``require_complete``, reject it unless every feed has a file."""
    ingest_phases = ingest.build_ingest_phases(
        warehouse, delivery, STAR_FEEDS, load, require_complete
    )
    return _run_and_check(
        warehouse,
        "nightly_load",
        load,
        *ingest_phases,
        *build_star_phases(warehouse, load, fact_load_mode),
    )


def get_completed_load(warehouse: Warehouse, load: Load) -> LoadResult | None:
    """Return the load's result if its quality gates have already run, otherwise None."""
    return LoadResult(warehouse, load) if quality.was_checked(warehouse, load) else None


def _read_staging_table(warehouse: Warehouse, name: str, load: Load) -> DataFrame:
    """Read a staging table, raising if another load has overwritten it since this one was interrupted."""
    table = warehouse.table(name)
    if (last_load_id := table.version().last_load) not in (None, load.id):
        raise RuntimeError(
            f"{name} now holds load {last_load_id}; run the delivery of {load.id} as a new load"
        )
    return table.read()


def _run_and_check(
    warehouse: Warehouse, job_name: str, load: Load, *phases: Steps
) -> LoadResult:
    quality_steps = {"quality_gates": partial(quality.check_warehouse, warehouse, load)}
    run_steps(warehouse.log, job_name, load.id, [*phases, quality_steps])
    return LoadResult(warehouse, load)
