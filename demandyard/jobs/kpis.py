"""KPI job: publish KPI statuses and the sales cube, and record one alert per warning or critical status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.analytics.kpis import kpi_status
from demandyard.analytics.summaries import sales_cube
from demandyard.functions.dates import timestamp
from demandyard.jobs.publishing import publish_all
from demandyard.operators.joins import null_safe_lookup_join
from demandyard.sources.warehouse import Warehouse

KPI_TABLE = "kpi_status"
ALERTS_TABLE = "kpi_alerts"
_KPI_KEY_COLUMNS = ("us_region", "demand_date", "kpi")


def refresh_kpis(warehouse: Warehouse, now: datetime) -> dict[str, int]:
    """Rebuild the KPI table and sales cube from all facts, append new alerts, and return written row counts by table.

    A warning or critical status on any date produces an alert, deduplicated against existing alerts by region, date,
    KPI and severity. Alerts are append-only, so a repeated refresh adds none. No notifications are sent.
    """
    star = warehouse.star()
    row_counts = publish_all(
        warehouse, {KPI_TABLE: kpi_status(star), "sales_cube": sales_cube(star)}
    )
    alerts_df = _build_alerts(warehouse.published(KPI_TABLE).read(), now)
    alerts_table = warehouse.audit(ALERTS_TABLE)
    if alerts_table.exists():
        dedup_keys = [*_KPI_KEY_COLUMNS, "severity"]
        alerts_df = null_safe_lookup_join(
            alerts_df, alerts_table.read().select(*dedup_keys), dedup_keys, "left_anti"
        )
    return row_counts | {ALERTS_TABLE: alerts_table.append(alerts_df)}


def read_kpi_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the full alert history, joined to each KPI's ``current_status`` from the published table."""
    status_df = (
        warehouse.published(KPI_TABLE)
        .read()
        .select(*_KPI_KEY_COLUMNS, F.col("status").alias("current_status"))
    )
    return null_safe_lookup_join(
        warehouse.audit(ALERTS_TABLE).read(), status_df, _KPI_KEY_COLUMNS
    )


def _build_alerts(kpis_df: DataFrame, now: datetime) -> DataFrame:
    severity = F.when(F.col("status") == "critical", "Critical").when(
        F.col("status") == "warning", "Warning"
    )
    return kpis_df.where(severity.isNotNull()).select(
        *_KPI_KEY_COLUMNS,
        severity.alias("severity"),
        "kpi_value",
        "baseline",
        timestamp(now).alias("raised_at"),
        F.concat(F.lit("DW Alert: "), severity).alias("subject"),
    )
