"""Tests for the contents of published tables after a refresh."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from demandyard import Click, Dashboard, Load, Period, Slicers, read_star
from demandyard.analytics.summaries import daily_aggregate
from demandyard.jobs.facts import append_facts, archive_facts, merge_facts
from demandyard.jobs.kpis import refresh_kpis, read_kpi_alerts
from demandyard.jobs.publishing import (
    refresh_dashboards,
    refresh_page,
    refresh_summaries,
)
from demandyard.jobs.summary import (
    SUMMARY_TABLE,
    read_daily_summary,
    refresh_daily_summary,
)
from demandyard.plans import dashboards_sql
from demandyard.plans.defaults import NOW
from demandyard.sources.published import PublishedTable
from tests.comparing import assert_same_rows, run_sql, collect_tuples
from tests.crashing import SimulatedCrash
from tests.extracts import make_dataframe, records, make_star

MARCH, APRIL, MAY, JUNE = (date(2025, month, 1) for month in (3, 4, 5, 6))
LATER = datetime(2025, 6, 17, 3)


@pytest.fixture
def stocked(spark, warehouse):
    """Seed the warehouse with two SKUs and one fact each in April, May and June. Only April uses the second SKU."""
    skus = records(
        "sku_key sku pack_type category",
        (1, "A", "Each", "Bakery"),
        (2, "B", "Each", "Coffee"),
    )
    facts = [(1, APRIL, 2, 9, 10, 1), (2, MAY, 1, 9, 20, 4), (3, JUNE, 1, 9, 30, 9)]
    tables = {
        "dim_sku": skus,
        "dim_retailer": records("retailer_key retailer_id", (9, "R1")),
        "fact_demand": records(
            "fact_key demand_date sku_key retailer_key revenue avg_delivery_days",
            *facts
        ),
    }
    for name, rows in tables.items():
        warehouse.table(name).replace(make_dataframe(spark, name, rows))
    return warehouse


def demand(spark, *sales):
    rows = [("A", "Each", "R1", *sale) for sale in sales]
    return make_dataframe(
        spark,
        "stg_demand",
        records(
            "sku pack_type retailer_id demand_date revenue avg_delivery_days", *rows
        ),
    )


def read_published_with_pyarrow(warehouse, name):
    return pq.read_table(warehouse.published(name).path)


def test_refresh_fully_overwrites_every_dataset(
    spark, warehouse, sample_dir, awkward_dir
):
    refresh_dashboards(warehouse, read_star(spark, sample_dir), NOW)

    datasets = refresh_dashboards(
        warehouse, read_star(spark, awkward_dir), NOW
    ).collect()

    assert len(datasets) == 21
    for name, _, _ in datasets:
        expected = run_sql(awkward_dir, getattr(dashboards_sql, name.upper()))
        assert_same_rows(read_published_with_pyarrow(warehouse, name), expected)


def test_incremental_refresh_rewrites_only_changed_months_and_matches_full_refresh(
    spark, stocked
):
    refresh_summaries(stocked, NOW)
    original_files = set(read_daily_summary(stocked).inputFiles())
    updates_df = demand(
        spark, (MARCH, 5, 1), (MAY, 20, 4), (JUNE, 31, 9)
    )  # Late-arriving, resent and corrected rows.

    merge_facts(stocked, updates_df, Load.at(LATER))
    rows_written = refresh_summaries(stocked, LATER)

    summary_df = read_daily_summary(stocked)
    assert collect_tuples(summary_df, "demand_date revenue refreshed_at") == [
        (MARCH, 5, LATER),
        (APRIL, 10, NOW),
        (MAY, 20, NOW),
        (JUNE, 31, LATER),
    ]
    assert (
        len(original_files & set(summary_df.inputFiles()))
        == rows_written.pop(SUMMARY_TABLE)
        == 2
    )
    published = read_published_with_pyarrow(stocked, SUMMARY_TABLE).drop_columns(
        ["refreshed_at", "month_start"]
    )
    assert_same_rows(published, daily_aggregate(stocked.star()))
    for name in rows_written:
        assert_same_rows(
            read_published_with_pyarrow(stocked, name),
            Dashboard(stocked.star(), LATER).dataset(name),
        )

    merge_facts(stocked, updates_df, Load("again", LATER))
    assert refresh_daily_summary(stocked, datetime.max).months == []


def test_refresh_handles_recategorized_skus_and_archived_months_after_crash(
    stocked, monkeypatch
):
    def crash(*_):
        raise SimulatedCrash

    refresh_daily_summary(stocked, NOW)
    sku_table = stocked.table("dim_sku")
    sku_table.replace(sku_table.read().replace("Coffee", "Tea"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PublishedTable, "replace_months", crash)
        refresh_daily_summary(stocked, LATER)

    assert refresh_daily_summary(stocked, LATER) == ([APRIL], 1)
    assert collect_tuples(read_daily_summary(stocked), "demand_date category")[0] == (
        APRIL,
        "Tea",
    )
    archive_facts(stocked, JUNE, months=1)
    assert refresh_daily_summary(stocked, LATER) == ([APRIL], 0)
    assert read_published_with_pyarrow(stocked, SUMMARY_TABLE)[
        "demand_date"
    ].to_pylist() == [MAY, JUNE]


def test_kpi_breach_alerts_once_per_severity_and_alerts_persist_after_recovery(
    spark, stocked
):
    refresh_kpis(stocked, NOW)
    append_facts(stocked, demand(spark, (MAY, 1, 8), (JUNE, 1, -7)), Load.at(LATER))
    refresh_kpis(stocked, LATER)

    assert refresh_kpis(stocked, datetime.max)["kpi_alerts"] == 0
    alerts_df = read_kpi_alerts(stocked).where(
        "kpi = 'delivery_days' AND us_region IS NULL"
    )
    assert collect_tuples(
        alerts_df, "demand_date raised_at subject kpi_value current_status"
    ) == [
        (MAY, NOW, "DW Alert: Warning", 4, "critical"),
        (MAY, LATER, "DW Alert: Critical", 6, "critical"),
        (JUNE, NOW, "DW Alert: Critical", 9, "target"),
    ]
    assert read_published_with_pyarrow(stocked, "kpi_status").num_rows == 3 * 6


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_page_applies_slicers_and_cross_filter_on_null(request, session, warehouse):
    skus = [
        (1, "A", "Bakery", 6),
        (2, "B", None, None),
        (3, "C", "Bakery", 30),
        (4, "D", "Coffee", None),
    ]
    sales = [
        (1, True, 1),
        (1, False, 2),
        (2, None, 4),
        (3, True, 8),
        (4, True, 16),
        (99, True, 32),
    ]
    facts = records("sku_key promotion_flag revenue", *sales)
    skus = records("sku_key sku category shelf_life_days", *skus)
    star = make_star(request.getfixturevalue(session), facts, skus)
    slicers = Slicers(category=["Bakery", None], promotion_flag=True)
    click = Click("shelf_life_impact", Slicers(shelf_life_days=[6, None]))

    page = refresh_page(warehouse, star, NOW, "sku", slicers, click)

    assert collect_tuples(page["shelf_life_impact"]) == [(6, 1), (30, 8), (None, 32)]
    assert collect_tuples(page["units_vs_revenue"], "sku total_revenue") == [
        ("A", 1),
        (None, 32),
    ]
    assert collect_tuples(page["promotion_effectiveness"]) == [
        ("A", 1, 2),
        ("B", None, 4),
        (None, 32, None),
    ]


def test_cross_filter_intersects_with_slicer_on_same_column():
    page_slicers = Slicers(
        Period(MARCH, MAY), True, channel=["Online", None, "Vending"]
    )
    narrowed = page_slicers.narrowed(
        Slicers(Period(first=APRIL), channel=[None, "Kiosk"], brand="Alder")
    )
    assert narrowed == Slicers(
        Period(APRIL, MAY), True, channel=[None], brand=["Alder"]
    )
    assert page_slicers.narrowed(Slicers(promotion_flag=False)).demand_date == Period(
        date.max, date.min
    )
