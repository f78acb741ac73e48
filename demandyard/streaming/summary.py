"""Incremental updates to the daily summary from a stream of facts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandyard.analytics.summaries import DAILY_GRAIN, SALES_AGGREGATES
from demandyard.jobs.runs import Load
from demandyard.measures.catalog import MEASURES
from demandyard.operators.aggregates import merge_partials
from demandyard.operators.facts import collect_months
from demandyard.operators.star import Star
from demandyard.session import checkpoint
from demandyard.sources.tables import Table
from demandyard.sources.warehouse import Warehouse
from demandyard.streaming.batches import start_stream

# Fact columns that the summary depends on.
SUMMARY_INPUTS = (
    "demand_date",
    "sku_key",
    "retailer_key",
    "units_sold",
    "revenue",
    "stock_available",
)
_COUNTERS = {
    name: MEASURES[name].aggregate
    for name in ("negative_units_count", "zero_stock_days_count")
}
_TOTALS = {**SALES_AGGREGATES, **_COUNTERS}
_SCHEMA = """demand_date date, category string, us_region string, fact_rows bigint, units bigint,
    revenue decimal(28,4), negative_units_count bigint, zero_stock_days_count bigint"""


def summary_table(warehouse: Warehouse) -> Table:
    """Return the gold table of totals and data quality counts by day, category and region."""
    return warehouse.gold("live_daily_summary", _SCHEMA, monthly=True)


def stream_daily_summary(
    warehouse: Warehouse, facts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that enriches facts with dimension attributes and aggregates them into the summary.

    The summary table is the only state, so arbitrarily late facts are counted without a growing state store.
    """
    summary_table(warehouse).create_if_missing()
    return start_stream(
        warehouse, "daily_summary", facts, partial(add_to_summary, warehouse), interval
    )


def add_to_summary(warehouse: Warehouse, facts: DataFrame, load: Load) -> None:
    """Aggregate one micro-batch of facts and rewrite the affected monthly partitions of the summary."""
    star = Star(
        facts, warehouse.table("dim_sku").read(), warehouse.table("dim_retailer").read()
    )
    batch_totals = checkpoint(star.totals(DAILY_GRAIN, _TOTALS))
    months = collect_months(batch_totals)
    table = summary_table(warehouse)
    # Range-partition by the grain so that the aggregation and the file layout share one shuffle.
    partial_totals = (
        table.read(months).unionByName(batch_totals).repartitionByRange(*DAILY_GRAIN)
    )
    table.append(
        merge_partials(partial_totals, DAILY_GRAIN, _TOTALS), load.id, replacing=months
    )
