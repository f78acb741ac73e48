"""Tests for physical plan properties that query results on small datasets cannot reveal."""

import re
from dataclasses import replace
from datetime import date

import pytest

from demandyard import Dashboard, Period, Slicers, evaluate_measures
from demandyard.analytics.reports import category_trends
from demandyard.operators.joins import SkewDetector, fits_broadcast
from demandyard.operators.quality import orphan_facts
from demandyard.plans import dashboards, facts, ingestion, measures, quality, reports
from demandyard.plans.defaults import NOW, TODAY, create_warehouse_copy
from demandyard.schemas import STAR_TABLES
from tests.comparing import collect_tuples
from tests.extracts import records, make_star, write_extract


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        reports.sales_summary_by_sku,
        reports.sales_cube,
        measures.evaluate_measures,
        measures.retailer_activity,
        measures.revenue_concentration,
        measures.yoy_revenue_growth,
        quality.quality_check_report,
        facts.rejected_facts,
        ingestion.ingest_customer_experience,
    ],
)
def test_plan_avoids_large_broadcasts_cross_joins_and_python_udfs(
    shuffling_spark, sample_dir, explain, query
):
    plan = explain(query(shuffling_spark, sample_dir), "simple")
    assert not re.search("NestedLoop|Cartesian|Python", plan)
    # Only the small lookup table of hot keys and their salts may be broadcast.
    for broadcast in re.findall(r"BroadcastExchange.*?Scan[^\n]*", plan, re.DOTALL):
        assert re.search(
            r"LocalTableScan \[_look_up_hash#\d+L, _look_up_salts#\d+\]$", broadcast
        )


@pytest.mark.parametrize(
    ("query", "table", "salted_joins"),
    [
        (reports.sales_cube, "fact_demand", 2),
        (facts.resolve_fact_keys, "stg_demand", 2),
        (quality.quality_check_report, "fact_demand", 1),
    ],
)
def test_salted_joins_share_one_scan_and_one_skew_probe(
    shuffling_spark, tmp_path, explain, monkeypatch, query, table, salted_joins
):
    row = {
        "demand_date": TODAY,
        "sku_key": 1,
        "sku": "A",
        "pack_type": "Each",
        "retailer_key": 1,
        "retailer_id": "R",
    }
    extract = write_extract(
        tmp_path, dim_sku=[row], dim_retailer=[row], **{table: [row] * 5000}
    )
    probes, original_search = [], SkewDetector._search
    monkeypatch.setattr(
        SkewDetector,
        "_search",
        lambda detector: probes.append(detector) or original_search(detector),
    )

    plan = explain(query(shuffling_spark, extract))

    assert len(re.findall(f"Location: .*{table}", plan)) == len(probes) == 1
    assert len(re.findall("Left keys .*_look_up_salt#", plan)) == salted_joins


def test_unused_columns_and_dimensions_are_pruned(spark, sample_dir, explain):
    schemas = set(
        re.findall(
            "ReadSchema: struct<(.*)>",
            explain(dashboards.revenue_by_region(spark, sample_dir)),
        )
    )
    assert schemas == {
        "retailer_key:bigint,revenue:decimal(18,4)",
        "retailer_key:bigint,us_region:string",
    }


def test_slicer_predicates_are_pushed_down(spark, sample_dir, explain):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", explain(measures.slice_star(spark, sample_dir)))
    )
    for predicate in (
        "GreaterThanOrEqual(demand_date",
        "EqualTo(promotion_flag",
        "In(category",
        "In(us_region",
    ):
        assert predicate in pushed_filters


def test_facts_are_aggregated_before_large_dimension_join(
    shuffling_spark, sample_dir, explain
):
    plan = explain(reports.sales_summary_by_sku(shuffling_spark, sample_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("SortMergeJoin")
    )


def test_orphan_check_against_large_dimension_does_not_shuffle_facts(spark, explain):
    sales = records("fact_key sku_key retailer_key", (1, 5, 1), (2, -1, 1), (3, 5, 2))
    base_star = make_star(spark, sales, retailers=records("retailer_key", (1,)))
    star = replace(base_star, dim_sku=spark.range(2_000_000).toDF("sku_key"))
    assert not fits_broadcast(star.dim_sku)

    orphans_df = orphan_facts(star)

    assert "hashpartitioning" not in explain(orphans_df)
    assert collect_tuples(orphans_df, "fact_key missing_sku missing_retailer") == [
        (2, True, False),
        (3, False, True),
    ]


def test_date_filters_prune_monthly_partitions(spark, awkward_dir, explain):
    star = create_warehouse_copy(spark, awkward_dir, *STAR_TABLES).star()
    sliced_df = evaluate_measures(
        star, ["total_revenue"], slicers=Slicers(Period(date(2025, 5, 17)))
    )
    for recent_df in (
        category_trends(star, TODAY),
        Dashboard(star, NOW).revenue_trend(),
        sliced_df,
    ):
        assert re.search(
            r"PartitionFilters: .*month_start#\d+ >= 2025-05-01", explain(recent_df)
        )
