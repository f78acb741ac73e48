"""Incrementally refresh the published daily summary by recomputing only changed month partitions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from demandyard.analytics import summaries
from demandyard.files import Folder
from demandyard.functions.dates import timestamp
from demandyard.operators.facts import collect_months
from demandyard.operators.joins import lookup_join
from demandyard.operators.star import Star
from demandyard.schemas import PRODUCTS, RETAILERS, Dimension
from demandyard.session import materialize, run_concurrently
from demandyard.sources.tables import Table
from demandyard.sources.warehouse import Warehouse

SUMMARY_TABLE = "daily_aggregate"
_SCHEMA = """demand_date date, category string, us_region string, fact_rows bigint, units bigint, delivered bigint,
    pallets bigint, weight_lbs decimal(28,2), revenue decimal(28,4), promo_revenue decimal(28,4),
    refreshed_at timestamp_ntz, month_start date"""
_GROUPING_ATTRIBUTES = {PRODUCTS: "category", RETAILERS: "us_region"}


class RefreshResult(NamedTuple):
    """The months recomputed by a refresh and the number of rows written."""

    months: list[date]
    rows: int


def read_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Read the published totals by day, category and region, including ``refreshed_at`` and ``month_start``."""
    return warehouse.published(SUMMARY_TABLE).read(_SCHEMA)


def refresh_daily_summary(warehouse: Warehouse, now: datetime) -> RefreshResult:
    """Recompute the months whose facts changed since the last refresh, leaving other partitions untouched.

    Each refresh checkpoints the fact table's directories by month, so changes are detected without scanning the
    facts. A month is also stale if one of its products or retailers changed category or region. Stale months are
    removed from the checkpoint before being rewritten, so the next refresh completes an interrupted one.
    """
    facts = warehouse.facts
    summary = warehouse.published(SUMMARY_TABLE)
    checkpoint_dir = Folder(
        warehouse.spark, warehouse.path(f"gold/{SUMMARY_TABLE}_sources")
    )
    fact_dirs = facts.folders_by_month()
    published_months = set(summary.months())
    groupings = [
        _DimensionGrouping(warehouse, dimension) for dimension in _GROUPING_ATTRIBUTES
    ]

    valid = {
        month
        for month, dirs in _read_checkpoint(checkpoint_dir).items()
        if fact_dirs.get(month) == dirs
    } & published_months
    for grouping in groupings:
        valid -= grouping.moved_months(facts, valid)
    stale = sorted((fact_dirs.keys() | published_months) - valid)

    _write_checkpoint(checkpoint_dir, {month: fact_dirs[month] for month in valid})
    run_concurrently(warehouse.spark, _DimensionGrouping.remember, groupings)
    if not stale:
        return RefreshResult([], 0)
    star = Star(
        facts.read(stale, with_month=True),
        *(grouping.members for grouping in groupings),
    )
    row_count = summary.replace_months(
        summaries.daily_aggregate(star).withColumn("refreshed_at", timestamp(now)),
        stale,
    )
    _write_checkpoint(checkpoint_dir, fact_dirs)
    return RefreshResult(stale, row_count)


class _DimensionGrouping:
    """Detects changes to a dimension's grouping attribute by comparing it with a snapshot from the last refresh."""

    def __init__(self, warehouse: Warehouse, dimension: Dimension) -> None:
        table = warehouse.table(dimension.table)
        self.members = table.read().select(
            dimension.key, _GROUPING_ATTRIBUTES[dimension]
        )
        self._key = dimension.key
        self._version = f"version {table.version().number}"
        self._remembered = warehouse.gold(f"{SUMMARY_TABLE}_{dimension.table}")

    def moved_months(self, facts: Table, months: set[date]) -> set[date]:
        """Return the ``months`` whose facts reference a dimension member that was added, removed or reclassified."""
        if not months or self._remembered.version().last_load == self._version:
            return set()
        union_df = self.members.union(self._remembered.read())
        changed_df = materialize(
            union_df.groupBy(*union_df.columns)
            .count()
            .where("count = 1")
            .select(self._key)
            .distinct()
        )
        if changed_df.isEmpty():
            return set()
        return set(
            collect_months(
                lookup_join(facts.read(months), changed_df, [self._key], "left_semi")
            )
        )

    def remember(self) -> None:
        """Snapshot the current attribute values for comparison in the next refresh."""
        self._remembered.replace(self.members, self._version)


def _read_checkpoint(checkpoint_dir: Folder) -> dict[date, list[str]]:
    latest_file = checkpoint_dir.last_name()
    checkpoint = (
        json.loads(checkpoint_dir.read_text(latest_file)) if latest_file else {}
    )
    return {date.fromisoformat(month): dirs for month, dirs in checkpoint.items()}


def _write_checkpoint(
    checkpoint_dir: Folder, dirs_by_month: Mapping[date, list[str]]
) -> None:
    checkpoint_dir.add_numbered(
        json.dumps({month.isoformat(): dirs for month, dirs in dirs_by_month.items()})
    )
