"""Test queries on a small synthetic dataset against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from demandyard.plans import dimensions
from demandyard.plans.listing import discover_queries
from tests.comparing import collect_tuples
from tests.extracts import records, write_extract

APRIL = date(2025, 4, 10)
MAY = date(2025, 5, 20)
JUNE = date(2025, 6, 10)
ONE = datetime(2025, 6, 16, 1)
TWO = datetime(2025, 6, 16, 2)

ROWS = {
    "dim_sku": records(
        "sku_key sku pack_type brand category avg_price shelf_life_days load_date",
        (1, "A", "Each", "Alder", "Bakery", 2, 6, ONE),
        (2, "A", "Case", "Alder", "Bakery", 20, 6, TWO),
        (3, "B", "Jar", "Birch", "Coffee", 4, None, ONE),
    ),
    "dim_retailer": records(
        "retailer_key retailer_id customer_name us_region channel n_stores account_status",
        (1, "R1", "Acme", "Lakelands", "Online", 1, "Active"),
        (2, "R2", "Zed", "Pine Belt", "Vending", 7, "Active"),
        (3, "R3", "Idle", "Pine Belt", None, 2, "Inactive"),
    ),
    "fact_demand": records(
        """fact_key demand_date sku_key retailer_key units_sold avg_price revenue promotion_flag delivered_qty
        pallets_shipped stock_available avg_delivery_days load_date""",
        (1, APRIL, 1, 1, 50, 3, 150, True, 50, 1, 10, "1.5", None),
        (2, APRIL, 3, 2, 10, 1, 10, False, 10, 2, 0, 6, None),
        (3, MAY, 2, 1, 2, 20, 40, None, 2, None, 20, "1.9", None),
        (4, MAY, 3, 2, 5, 4, 20, False, 5, 1, 30, 2, None),
        (5, MAY, 3, 2, 5, 4, 20, False, 5, 1, 30, 2, ONE),
        (6, JUNE, 9, 1, -2, 1, -40, False, 138, None, None, None, ONE),
    ),
    "stg_skus": records(
        "sku pack_type brand category avg_price shelf_life_days",
        ("a ", "EACH", "Alder", "Bakery", 2, 6),
        ("A", "Each", None, "bakery", 2, 6),
        ("C", " cs", "x" * 201, None, None, None),
        (None, "Jar", None, None, None, None),
    ),
    "stg_demand": records(
        "demand_date sku pack_type retailer_id",
        (None, "A", "SLV ", "r1"),
        (MAY, "B", None, "R9"),
    ),
    "etl_jobs": records(
        "job_id job_name enabled",
        (1, "ETL_load", True),
        (2, "ETL-idle", False),
        (3, "etl_x", True),
    ),
    "job_history": records(
        "instance_id job_id step_id step_name run_status run_date run_time duration_seconds message",
        (1, 1, 1, "Copy", 0, 20250614, 235959, 4, "old"),
        (2, 1, 2, "Copy", 2, 20250615, 512, 5, None),
        (3, 1, 0, "(outcome)", 0, 20250616, 20000, 9, "new"),
        (4, 1, 0, "(outcome)", 3, 20250616, 20000, 9, None),
        (5, 1, 1, "Copy", 4, 0, 0, None, None),
        (6, 3, 0, "(outcome)", 0, 20250616, 25959, 1, None),
    ),
    "job_activity": records(
        "job_id session_id run_requested_date start_execution_date stop_execution_date",
        (1, 1, ONE, ONE, TWO),
        (1, 2, ONE, TWO, None),
        (2, 2, ONE, None, None),
        (2, 3, None, None, None),
        (3, 2, ONE, TWO, None),
    ),
}

# Maps each query name to an optional row filter, the columns to compare, and the expected rows.
CASES = {
    "decode_run_history": (
        "instance_id IN (2, 5, 6)",
        "instance_id status started_at",
        [(2, "Retry", datetime(2025, 6, 15, 0, 5, 12)), (5, "Unknown", None)],
    ),
    "job_last_status": (
        "job_name last_run_status last_run_time seconds_since_last_run",
        [("ETL-idle", "Never Run", None, None), ("ETL_load", "Cancelled", TWO, 3600)],
    ),
    "job_recent_history": (
        "instance_id step_id",
        [(1, 1), (2, 2), (3, 0), (4, 0), (5, 1)],
    ),
    "jobs_running": (
        "job_name session_id seconds_running",
        [("ETL-idle", 2, None), ("ETL_load", 2, 3600)],
    ),
    "job_recent_failures": ("instance_id error_message", [(1, "old"), (3, "new")]),
    "job_failures_last_day": ("instance_id started_at", [(3, TWO)]),
    "job_step_durations": ("*", [("ETL_load", "Copy", 3, 4, 4, 5)]),
    "dedupe_staged_skus": (
        "sku pack_type category copies",
        [("C", " cs", None, 1), ("a ", "EACH", "Bakery", 2)],
    ),
    "detect_dimension_changes": (
        "natural_id change_type changed_columns",
        [
            ("A", "changed", "brand,category"),
            ("C", "new", None),
            ("a ", "unchanged", None),
            (None, "invalid", None),
        ],
    ),
    "constraint_violations": (
        "violations > 0",
        "*",
        [
            ("stg_demand", "foreign_key", "retailer_id", 1),
            ("stg_demand", "foreign_key", "sku", 1),
            ("stg_demand", "not_null", "demand_date", 1),
            ("stg_skus", "max_length", "brand", 1),
            ("stg_skus", "not_null", "sku", 1),
            ("stg_skus", "unique", "sku", 1),
        ],
    ),
    "duplicate_fact_grain": ("*", [(MAY, 3, 2, 2, 1, 4, 20)]),
    "price_mismatch": ("*", [(2, 1, 4, 0.75)]),
    "key_influencers": (
        "factor = 'brand'",
        "member fact_rows mean_revenue lift",
        [
            ("Alder", 2, 95, pytest.approx(2.85)),
            ("Birch", 3, pytest.approx(50 / 3), pytest.approx(0.5)),
            (None, 1, -40, pytest.approx(-1.2)),
        ],
    ),
    "revenue_change_drivers": (
        "factor = 'pack_type'",
        "member revenue_before revenue_after change_share driver_rank",
        [
            ("Case", 0, 40, -0.5, 2),
            ("Each", 150, 0, 1.875, 1),
            ("Jar", 10, 40, -0.375, 3),
        ],
    ),
    "revenue_decomposition_tree": (
        "depth < 3",
        "depth factor member revenue_change",
        [(1, "pack_type", "Each", -150), (2, "brand", "Alder", -150)],
    ),
    "overview_cards": ("*", [(200, 70, 4)]),
    "revenue_trend": ("*", [(MAY, 80, 12), (JUNE, -40, -2)]),
    "top_skus": ("*", [(1, "Bakery", "A", 190), (2, "Coffee", "B", 50)]),
    "revenue_by_channel": ("*", [("Online", 150, 50, 75), ("Vending", 50, 20, 25)]),
    "sku_revenue_matrix": (
        "category each_revenue case_revenue other_revenue total_revenue",
        [
            ("Bakery", 150, 40, None, 190),
            ("Coffee", None, None, 50, 50),
            (None, None, None, -40, -40),
        ],
    ),
    "units_vs_revenue": (
        "*",
        [("A", 190, 52, 11.5), ("B", 50, 20, 3), (None, -40, -2, 1)],
    ),
    "top_performers": (
        "sku brand total_revenue",
        [("A", "Alder", 190), ("B", "Birch", 50), (None, None, -40)],
    ),
    "price_vs_demand": ("sku = 'B'", "avg_price total_units_sold", [(1, 10), (4, 10)]),
    "shelf_life_impact": ("*", [(6, 190), (None, 10)]),
    "promotion_effectiveness": (
        "*",
        [("A", 150, 40), ("B", None, 50), (None, None, -40)],
    ),
    "revenue_by_region": ("*", [("Lakelands", 150), ("Pine Belt", 50)]),
    "regional_trends": (
        "*",
        [(MAY, "Lakelands", 40), (MAY, "Pine Belt", 40), (JUNE, "Lakelands", -40)],
    ),
    "stores_vs_revenue": (
        "retailer_id n_stores total_revenue",
        [("R1", 1, 150), ("R2", 7, 50)],
    ),
    "account_status_mix": ("*", [("Active", 2, 2, 2), ("Inactive", 1, 1, 1)]),
    "top_retailers": ("customer_name total_revenue", [("Acme", 150), ("Zed", 50)]),
    "supply_chain_cards": ("*", [(pytest.approx(2.68), True, 75, False, 18)]),
    "pallets_trend": ("*", [(APRIL, 3), (MAY, 2), (JUNE, None)]),
    "delivery_histogram": ("*", [(1, 2), (2, 2), (6, 1)]),
    "stock_by_category": (
        "pack_type total_stock",
        [("Case", 20), ("Each", 10), ("Jar", 60), (None, None)],
    ),
    "quality_cards": ("*", [(TWO, 3600, 2, 1, 2, 1)]),
}


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("hand_worked"), **ROWS)


@pytest.fixture(scope="module")
def results(spark, extract):
    def run_query(name):
        *condition, columns, _ = CASES[name]
        return collect_tuples(
            discover_queries()[name](spark, extract).where(*condition or ["true"]),
            columns,
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][-1]


def test_normalized_pack_types_are_stored(spark, extract, warehouse, monkeypatch):
    monkeypatch.setattr(dimensions, "new_warehouse", lambda _: warehouse)
    dimensions.normalize_pack_types(spark, extract)
    sku_rows, demand_rows = (
        collect_tuples(warehouse.table(name).read(), "sku pack_type")
        for name in ("stg_skus", "stg_demand")
    )
    assert sku_rows == [("A", "Each"), ("C", "Case"), ("a ", "Each"), (None, "Jar")]
    assert demand_rows == [("A", "Sleeve"), ("B", None)]
