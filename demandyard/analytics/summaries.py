"""Additive summaries that reports read instead of the fact table.

Subtotals are rolled up from the finest grain, so fact rows are aggregated once and never replicated per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.functions.dates import explode_periods
from demandyard.operators.aggregates import (
    Count,
    Sum,
    merge_partials,
    merge_expressions,
)
from demandyard.operators.slicers import Period
from demandyard.operators.star import Star

DAILY_GRAIN = ("demand_date", "category", "us_region")
CUBE_COLUMNS = ("sales_year", "category", "us_region", "channel")
DATE_LEVELS = ("total", "year", "quarter", "month", "day")
REVENUE_TREND_DAYS = 30
REGIONAL_TREND_DAYS = 60

SALES_AGGREGATES = {
    "fact_rows": Count(),
    "units": Sum("units_sold"),
    "revenue": Sum("revenue"),
}

_DAILY_AGGREGATES = {
    "fact_rows": Count(),
    "units": Sum("units_sold"),
    "delivered": Sum("delivered_qty"),
    "pallets": Sum("pallets_shipped"),
    "weight_lbs": Sum("weight_lbs_shipped"),
    "revenue": Sum("revenue"),
    "promo_revenue": Sum("revenue", where="promotion_flag"),
}


def daily_aggregate(star: Star) -> DataFrame:
    """Compute counts and sums per day, category and region."""
    return star.totals(DAILY_GRAIN, _DAILY_AGGREGATES)


def build_daily_datasets(summary: DataFrame, today: date) -> dict[str, DataFrame]:
    """Build the dashboard datasets that need only a stored ``daily_aggregate``, which must include ``month_start``."""
    column_renames = {
        "revenue": "total_revenue",
        "units": "total_units_sold",
        "pallets": "total_pallets_shipped",
    }

    def roll_up(
        group_by: Sequence[str], measures: Sequence[str], days: int | None = None
    ) -> DataFrame:
        period = Period() if days is None else Period.last_days(today, days)
        aggregates = {name: _DAILY_AGGREGATES[name] for name in measures}
        return merge_partials(
            summary.where(period.condition()), group_by, aggregates
        ).withColumnsRenamed(column_renames)

    return {
        "revenue_trend": roll_up(
            ["demand_date"], ["revenue", "units"], REVENUE_TREND_DAYS
        ),
        "revenue_by_region": roll_up(["us_region"], ["revenue"]),
        "regional_trends": roll_up(
            ["demand_date", "us_region"], ["revenue"], REGIONAL_TREND_DAYS
        ),
        "pallets_trend": roll_up(["demand_date"], ["pallets"]),
    }


def sales_cube(star: Star, columns: Sequence[str] = CUBE_COLUMNS) -> DataFrame:
    """Compute totals for every subset of ``columns``.

    ``rolled_up`` is the grouping ID, which distinguishes a subtotal from a real null. It has one bit set per
    rolled-up column, with the first column as the most significant bit.
    """
    base_totals = star.totals(columns, SALES_AGGREGATES)
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    cube = base_totals.cube(*columns).agg(
        grouping_id, *merge_expressions(base_totals, SALES_AGGREGATES)
    )
    return cube.select("rolled_up", *columns, *SALES_AGGREGATES)


def build_date_drilldown(star: Star) -> DataFrame:
    """Compute totals for every day, month, quarter and year with facts, plus a grand total."""
    daily_totals = star.totals(["demand_date"], SALES_AGGREGATES).select(
        "*", explode_periods("demand_date", DATE_LEVELS)
    )
    return merge_partials(
        daily_totals, ["period_level", "period_start"], SALES_AGGREGATES
    )
