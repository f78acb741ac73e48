"""Backfill from a landing folder, loading monthly deliveries in order and only once each."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandyard.feeds import STAR_FEEDS
from demandyard.jobs.ingest import IncompleteDelivery
from demandyard.jobs.nightly import get_completed_load, load_delivery
from demandyard.jobs.runs import Load
from demandyard.operators.frames import literal_dataframe
from demandyard.operators.quality import STAR_SIZE, star_size
from demandyard.sources.landing import LandingFileSet
from demandyard.sources.warehouse import Warehouse

# Extract yyyymm as the first six consecutive digits in the file name; empty if there is no match.
_FILE_MONTH_EXPR = "regexp_extract(file_name, '[0-9]{6}', 0)"
_REPORT_SCHEMA = """delivery string, file_count bigint, missing_feeds string, loaded boolean, rejected_rows bigint,
    gate_status string, dim_sku_rows bigint, dim_retailer_rows bigint, fact_rows bigint, revenue decimal(28,4)"""


def load_waiting_deliveries(
    spark: SparkSession, landing_path: str, warehouse_path: str, load_time: datetime
) -> DataFrame:
    """Load the pending deliveries in ``landing_path`` into the warehouse, and return one report row per delivery.

    Files are grouped into deliveries by the year and month in their names; undated files form a final delivery. A
    delivery with a missing feed changes no table; it is logged as failed and raises an alert without blocking the
    others. A rerun retries it and skips completed deliveries. The report includes the warehouse size after each delivery.
    """
    warehouse = Warehouse(spark, warehouse_path)
    files = LandingFileSet(spark, landing_path).files(STAR_FEEDS)
    deliveries = (
        files.groupBy(F.expr(_FILE_MONTH_EXPR).alias("month"))
        .agg(F.count("*"), F.collect_set("feed"))
        .collect()
    )

    report_rows, size_metrics = [], None
    for month, file_count, feeds in sorted(
        deliveries, key=lambda delivery: (not delivery.month, delivery.month)
    ):
        load = Load(f"delivery-{month or 'undated'}", load_time)
        result = get_completed_load(warehouse, load)
        with suppress(IncompleteDelivery):
            result = result or load_delivery(
                warehouse,
                LandingFileSet(spark, landing_path, f"{_FILE_MONTH_EXPR} = '{month}'"),
                load,
            )
        size_metrics = (
            [result.counts[name] for name in STAR_SIZE]
            if result
            else size_metrics or star_size(warehouse.star()).first()
        )
        missing_feeds = (
            ",".join(sorted({feed.name for feed in STAR_FEEDS} - set(feeds))) or None
        )
        outcome = (
            (True, sum(result.rejected_rows().values()), result.gate_status())
            if result
            else (False, None, None)
        )
        report_rows.append(
            (month or None, file_count, missing_feeds, *outcome, *size_metrics)
        )
    return literal_dataframe(spark, report_rows, _REPORT_SCHEMA)
