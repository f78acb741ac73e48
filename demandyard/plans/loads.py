"""End-to-end loads: initial build, nightly load, delivery backlog and recovery from an interrupted load."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandyard.functions.keys import normalize_key
from demandyard.jobs import deliveries
from demandyard.jobs.nightly import (
    load_from_staging,
    run_nightly_load,
    build_star_phases,
)
from demandyard.jobs.runs import Load, StepResult, Steps, run_steps
from demandyard.operators.quality import row_counts
from demandyard.plans.defaults import NEXT_LOAD, create_warehouse_copy, new_warehouse
from demandyard.schemas import STAGING_TABLES, STAR_TABLES
from demandyard.sources.warehouse import Warehouse
from demandyard.status import SUCCESS


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt of a restart drill."""


def initial_warehouse_build(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Create an empty warehouse, load it from staging and validate it. Return each fact with its dimension keys."""
    warehouse = new_warehouse(spark)
    warehouse.create_tables()
    warehouse.import_tables(data_dir, *STAGING_TABLES)
    load_from_staging(warehouse, load)

    natural_keys = ("sku", "pack_type", "retailer_id")
    key_columns = ("fact_key", "sku_key", "retailer_key", "demand_date", *natural_keys)
    facts_df = warehouse.star().rows(
        *key_columns, "category", "us_region", "units_sold", "revenue"
    )
    return facts_df.withColumns({name: normalize_key(name) for name in natural_keys})


def nightly_warehouse_load(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Run the nightly load on the landing files. Return row and reject counts, revenue and status per table."""
    warehouse = create_warehouse_copy(spark, data_dir, *STAR_TABLES)
    return run_nightly_load(spark, data_dir, warehouse.root, load.time).summary()


def load_waiting_deliveries(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Load the landing files by month, rejecting months with a missing feed. Return each delivery's outcome."""
    warehouse = create_warehouse_copy(spark, data_dir, *STAR_TABLES)
    return deliveries.load_waiting_deliveries(
        spark, data_dir, warehouse.root, load.time
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, load: Load = NEXT_LOAD
) -> DataFrame:
    """Simulate a failure during a load, resume the load and return the log entries of its successful steps.

    The failure is injected at the worst-case point: after the facts are written but before the write is logged.
    The two attempts share no state other than the persisted warehouse.
    """
    warehouse = create_warehouse_copy(spark, data_dir, *STAGING_TABLES, *STAR_TABLES)
    *upsert_phases, fact_phase = _sequential_phases(warehouse, load)

    def load_facts_then_fail() -> StepResult:
        fact_phase["load_facts"]()
        raise _SimulatedFailure("stopped on purpose after the facts were written")

    with suppress(_SimulatedFailure):
        run_steps(
            warehouse.log,
            "restart_drill",
            load.id,
            [*upsert_phases, {"load_facts": load_facts_then_fail}],
        )

    resumed_warehouse = Warehouse(spark, warehouse.root)
    run_steps(
        resumed_warehouse.log,
        "restart_drill",
        load.id,
        _sequential_phases(resumed_warehouse, load),
    )

    target_tables = {
        "upsert_dim_sku": "dim_sku",
        "upsert_dim_retailer": "dim_retailer",
        "load_facts": "fact_demand",
    }
    row_counts_df = row_counts(
        {
            step: resumed_warehouse.table(name).read()
            for step, name in target_tables.items()
        }
    )
    successful_steps_df = resumed_warehouse.log.read(load.id).where(
        F.col("status") == SUCCESS
    )
    return successful_steps_df.join(
        row_counts_df.toDF("step_name", "table_rows"), "step_name"
    ).select(
        "step_name",
        "attempt",
        "status",
        "row_count",
        "table_rows",
        "execution_start_time",
        "execution_end_time",
    )


def _sequential_phases(warehouse: Warehouse, load: Load) -> list[Steps]:
    """Put the product, retailer and fact steps in separate phases so they run sequentially."""
    return [
        {name: step}
        for phase in build_star_phases(warehouse, load)
        for name, step in phase.items()
    ]
