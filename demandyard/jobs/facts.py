"""Strategies for loading staged demand into the fact table, and archival of old facts.

Only the affected monthly partitions are read or rewritten, and each change is committed atomically.
Staged rows that cannot be loaded are written to the audit table ``rejected_stg_demand``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.functions.dates import add_months, month_end
from demandyard.jobs.runs import Load
from demandyard.operators.cleansing import repair_demand_keys
from demandyard.operators.facts import (
    FACT_CONTENT_COLUMNS,
    find_changes,
    loadable_rows,
    collect_months,
    build_new_facts,
    rejected_rows,
    build_renumbered_facts,
    resolve_keys,
)
from demandyard.operators.joins import null_safe_lookup_join
from demandyard.session import checkpoint
from demandyard.sources.tables import Table
from demandyard.sources.warehouse import Warehouse

REJECTS_TABLE = "rejected_stg_demand"
ARCHIVE_AFTER_MONTHS = 24


def append_facts(warehouse: Warehouse, staged: DataFrame, load: Load) -> int:
    """Append one fact per valid row, even if it duplicates an existing fact, and return the number appended."""
    return _append(warehouse, warehouse.facts, staged, load)


def append_newer_facts(warehouse: Warehouse, staged: DataFrame, load: Load) -> int:
    """Append only the rows dated after the latest stored fact. Use ``merge_facts`` to include late-arriving rows."""
    table = warehouse.facts
    high_watermark = (
        table.read(table.months()[-1:]).agg(F.max("demand_date")).first()[0]
    )
    incremental_df = (
        staged if high_watermark is None else _filter_after_date(staged, high_watermark)
    )
    return _append(warehouse, table, incremental_df, load)


def reload_facts(warehouse: Warehouse, staged: DataFrame, load: Load) -> int:
    """Overwrite the fact table with the valid rows, restarting surrogate keys at 1."""
    return warehouse.facts.replace(
        build_renumbered_facts(
            _validate_and_resolve_keys(warehouse, staged, load), load.time
        )
    )


def refresh_months(
    warehouse: Warehouse, staged: DataFrame, load: Load, since: date
) -> list[date]:
    """Overwrite each partition that has valid staged rows, from the month of ``since`` on, and return those months.

    The delivery must contain the complete data for these months. Older staged rows are ignored.
    """
    table = warehouse.facts
    valid_df = _validate_and_resolve_keys(
        warehouse, _filter_after_date(staged, month_end(add_months(since, -1))), load
    )
    months = collect_months(valid_df)
    table.append(
        build_new_facts(valid_df, load.time, table.version().last_key), replacing=months
    )
    return months


def merge_facts(warehouse: Warehouse, staged: DataFrame, load: Load) -> int:
    """Upsert facts: insert new and late-arriving rows once, replace corrected facts and skip resent duplicates.

    A monthly partition is rewritten only if one of its facts is corrected; otherwise new facts are just appended.
    Returns the number of facts added.
    """
    table = warehouse.facts
    valid_df = _validate_and_resolve_keys(warehouse, staged, load)
    inserts_df, superseded_df = find_changes(
        table.read(collect_months(valid_df)), valid_df
    )
    corrected_months = collect_months(superseded_df)
    unchanged_df = null_safe_lookup_join(
        table.read(corrected_months), superseded_df, FACT_CONTENT_COLUMNS, "left_anti"
    )
    new_facts = build_new_facts(inserts_df, load.time, table.version().last_key)
    table.append(unchanged_df.unionByName(new_facts), replacing=corrected_months)
    return inserts_df.count()


def cleanse_demand(warehouse: Warehouse, staged: DataFrame, load: Load) -> DataFrame:
    """Clean natural keys, resolve surrogate keys and deduplicate, then store and return the result."""
    table = warehouse.table("cleansed_demand")
    table.replace(
        _validate_and_resolve_keys(
            warehouse, repair_demand_keys(staged), load
        ).distinct()
    )
    return table.read()


def archive_facts(
    warehouse: Warehouse, today: date, months: int = ARCHIVE_AFTER_MONTHS
) -> int:
    """Move the facts dated more than ``months`` months before ``today`` to the archive, and return the row count.

    The archive is written first, skipping facts that are already archived. A failure between the two writes
    therefore loses no data, and a retry creates no duplicates.
    """
    fact_table = warehouse.facts
    archive_table = warehouse.archive
    cutoff = add_months(today, -months)
    affected_months = [month for month in fact_table.months() if month < cutoff]
    expired_df = fact_table.read(affected_months).where(F.col("demand_date") < cutoff)
    if archive_table.exists():
        archived_df = archive_table.read(affected_months)
        expired_df = expired_df.join(
            archived_df,
            [
                expired_df[name].eqNullSafe(archived_df[name])
                for name in expired_df.columns
            ],
            "left_anti",
        )
    archived_count = archive_table.append(expired_df)

    boundary_months = [
        month for month in affected_months if month == cutoff.replace(day=1)
    ]
    fact_table.append(
        fact_table.read(boundary_months).where(F.col("demand_date") >= cutoff),
        replacing=affected_months,
    )
    return archived_count


def _append(warehouse: Warehouse, table: Table, staged: DataFrame, load: Load) -> int:
    if (appended_count := table.rows_of(load.id)) is not None:
        return appended_count
    return table.append(
        build_new_facts(
            _validate_and_resolve_keys(warehouse, staged, load),
            load.time,
            table.version().last_key,
        ),
        load.id,
    )


def _filter_after_date(staged: DataFrame, cutoff: date) -> DataFrame:
    """Return the staged rows dated after ``cutoff``. Rows with a null date are kept so they are recorded as rejected."""
    return staged.where(F.isnull("demand_date") | (F.col("demand_date") > cutoff))


def _validate_and_resolve_keys(
    warehouse: Warehouse, staged: DataFrame, load: Load
) -> DataFrame:
    """Resolve surrogate keys once, record the rejected rows and return the content columns of the valid rows."""
    dimensions = (warehouse.table(name).read() for name in ("dim_sku", "dim_retailer"))
    resolved_df = checkpoint(resolve_keys(staged, *dimensions))
    warehouse.record(REJECTS_TABLE, rejected_rows(resolved_df), load.id)
    return loadable_rows(resolved_df)
