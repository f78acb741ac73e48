"""Classification of daily KPIs against their targets and historical values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandyard.measures.evaluation import evaluate_measures
from demandyard.operators.aggregates import Count, Sum
from demandyard.operators.star import Star

BASELINE_DAYS = 30

# A day is green if its percent rank within its group is above 90%, and red if below 70%.
GREEN_THRESHOLD = 0.9
RED_THRESHOLD = 0.7


class KpiThresholds(NamedTuple):
    """Threshold conditions for a KPI's status, evaluated in field order. A value matching none gets ``watch``."""

    critical: str
    warning: str
    target: str


# Revenue and units thresholds are percentages of the baseline; the others apply directly to the KPI value.
KPI_THRESHOLDS = {
    "revenue": KpiThresholds("<= 90", "<= 95", ">= 105"),
    "units": KpiThresholds("<= 80", "<= 90", ">= 100"),
    "delivery_days": KpiThresholds("> 5", ">= 4", "< 3"),
    "fulfillment": KpiThresholds("< 90", "<= 95", "> 95"),
    "stock": KpiThresholds("< 50", "<= 80", "> 80"),
    "promo_share": KpiThresholds("< 15", "< 20", "<= 30"),
}

_DAILY_AGGREGATES = {
    "revenue": Sum("revenue"),
    "units": Sum("units_sold"),
    "delivered": Sum("delivered_qty"),
    "promoted": Sum("revenue", where="promotion_flag"),
    "delivery_days_sum": Sum("avg_delivery_days"),
    "delivery_days_count": Count("avg_delivery_days"),
    "stock_sum": Sum("stock_available"),
    "stock_count": Count("stock_available"),
}


def kpi_status(
    star: Star, by: Sequence[str] = ("us_region",), baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return one row per group, day and KPI with its value, baseline (if any) and status.

    The baseline is the group's rolling mean over the preceding ``baseline_days`` calendar days. The window runs
    over daily aggregates, so the date range bounds its partition size.
    """
    baseline_window = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date("demand_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_cols = {}
    for kpi in ("revenue", "units"):
        baseline_cols |= {
            f"{kpi}_before": F.sum(kpi).over(baseline_window),
            f"{kpi}_days": F.count(kpi).over(baseline_window),
        }
    kpis = [
        _build_baseline_metric("revenue"),
        _build_baseline_metric("units"),
        _build_mean_metric("delivery_days"),
        _share(
            "fulfillment",
            "coalesce(delivered, 0)",
            "coalesce(delivered, 0) + coalesce(units, 0)",
        ),
        _build_mean_metric("stock"),
        _share("promo_share", "coalesce(promoted, 0)", "coalesce(revenue, 0)"),
    ]
    daily_df = star.totals([*by, "demand_date"], _DAILY_AGGREGATES).withColumns(
        baseline_cols
    )
    metrics_df = daily_df.select(*by, "demand_date", F.inline(F.array(*kpis)))
    return metrics_df.withColumn("status", _classify_metric()).drop(
        "dividend", "divisor"
    )


def compute_percentile_bands(
    star: Star, measure: str = "total_revenue", by: Sequence[str] = ("channel",)
) -> DataFrame:
    """Return each day's ``measure``, its percent rank within the group and the corresponding colour band."""
    daily_df = evaluate_measures(star, [measure], [*by, "demand_date"]).where(
        F.isnotnull(measure)
    )
    ranked_df = daily_df.withColumn(
        "history_rank", F.percent_rank().over(Window.partitionBy(*by).orderBy(measure))
    )
    rank = F.col("history_rank")
    band = (
        F.when(rank > GREEN_THRESHOLD, "green")
        .when(rank < RED_THRESHOLD, "red")
        .otherwise("yellow")
    )
    return ranked_df.withColumn("band", band)


def _build_baseline_metric(kpi: str) -> Column:
    return _build_metric(
        kpi,
        value=kpi,
        dividend=f"cast({kpi} AS decimal(28,4)) * {kpi}_days * 100",
        divisor=f"{kpi}_before",
        baseline=f"try_divide(double({kpi}_before), {kpi}_days)",
    )


def _build_mean_metric(kpi: str) -> Column:
    value = f"try_divide(double({kpi}_sum), {kpi}_count)"
    return _build_metric(kpi, value, dividend=f"{kpi}_sum", divisor=f"{kpi}_count")


def _share(kpi: str, numerator: str, denominator: str) -> Column:
    return _build_metric(
        kpi,
        value=f"coalesce(try_divide(double({numerator}) * 100, double({denominator})), 0)",
        dividend=f"{numerator} * 100 * int(sign({denominator}))",
        divisor=f"if({denominator} = 0, 1, abs({denominator}))",
    )


def _build_metric(
    kpi: str, value: str, dividend: str, divisor: str, baseline: str = "NULL"
) -> Column:
    """Build a KPI struct from SQL expressions for its value, its baseline and the exact fraction used to classify it."""
    return F.struct(
        F.lit(kpi).alias("kpi"),
        F.expr(f"double({value}) AS kpi_value"),
        F.expr(f"double({baseline}) AS baseline"),
        F.expr(f"cast({dividend} AS decimal(34,4)) AS dividend"),
        F.expr(f"cast({divisor} AS decimal(34,4)) AS divisor"),
    )


def _classify_metric() -> Column:
    """Return the KPI status expression. Thresholds are multiplied by the divisor to avoid floating-point error."""
    status = F.when(F.isnull("dividend") | F.isnull("divisor"), None)
    for kpi, thresholds in KPI_THRESHOLDS.items():
        for name, condition in thresholds._asdict().items():
            status = status.when(
                F.expr(f"kpi = '{kpi}' AND dividend {condition} * divisor"), name
            )
    return status.otherwise("watch")
