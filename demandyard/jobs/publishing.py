"""Post-load refresh: publish datasets and reports as plain Parquet tables for BI tools."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from demandyard.analytics import reports, summaries
from demandyard.analytics.dashboard import PAGES, Click, Dashboard, build_page_datasets
from demandyard.jobs.summary import (
    SUMMARY_TABLE,
    read_daily_summary,
    refresh_daily_summary,
)
from demandyard.operators.frames import literal_dataframe
from demandyard.operators.slicers import Slicers
from demandyard.operators.star import Star
from demandyard.session import run_concurrently
from demandyard.sources.warehouse import Warehouse


def publish(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a published table with ``df`` and return its new contents."""
    table = warehouse.published(name)
    table.replace(df)
    return table.read(df.schema)


def publish_all(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Publish multiple tables concurrently and return their row counts."""
    row_counts = run_concurrently(
        warehouse.spark,
        lambda name: warehouse.published(name).replace(tables[name]),
        tables,
    )
    return dict(zip(tables, row_counts))


def publish_reports(warehouse: Warehouse, star: Star, today: date) -> dict[str, int]:
    """Publish the three standard reports and return their row counts."""
    tables = {
        "sales_summary_by_sku": reports.sales_summary_by_sku(star),
        "regional_performance": reports.regional_performance(star),
        "category_trends": reports.category_trends(star, today),
    }
    return publish_all(warehouse, tables)


def refresh_summaries(warehouse: Warehouse, now: datetime) -> dict[str, int]:
    """Refresh the daily summary's changed months and publish the datasets that depend only on that summary.

    Returns the number of rows written to each table.
    """
    row_counts = {SUMMARY_TABLE: refresh_daily_summary(warehouse, now).rows}
    return row_counts | publish_all(
        warehouse,
        summaries.build_daily_datasets(read_daily_summary(warehouse), now.date()),
    )


def refresh_dashboards(
    warehouse: Warehouse, star: Star, now: datetime, skip: Collection[str] = ()
) -> DataFrame:
    """Publish each dashboard dataset not in ``skip`` as its own table and return the row counts."""
    page_by_dataset = {
        name: page
        for page, names in PAGES.items()
        for name in names
        if name not in skip
    }
    dashboard = Dashboard(star, now)
    dashboard.share_summaries(page_by_dataset)

    def publish_dataset(name: str) -> tuple[str, str, int]:
        return (
            name,
            page_by_dataset[name],
            warehouse.published(name).replace(dashboard.dataset(name)),
        )

    row_counts = run_concurrently(warehouse.spark, publish_dataset, page_by_dataset)
    return literal_dataframe(
        warehouse.spark, row_counts, "dataset string, page string, row_count bigint"
    )


def refresh_page(
    warehouse: Warehouse,
    star: Star,
    now: datetime,
    page: str,
    slicers: Slicers,
    click: Click | None = None,
) -> dict[str, DataFrame]:
    """Apply the user's filters to a page, publish each dataset as ``<page>_page_<dataset>``, and return the datasets."""
    datasets = build_page_datasets(star.sliced(slicers), now, page, click)

    def publish_dataset(name: str) -> DataFrame:
        return publish(warehouse, f"{page}_page_{name}", datasets[name])

    return dict(
        zip(datasets, run_concurrently(warehouse.spark, publish_dataset, datasets))
    )
