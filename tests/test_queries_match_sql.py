"""Compare every built-in query with its reference SQL on sample data, edge-case rows and empty tables.

The edge-case rows run with broadcasts disabled, so both broadcast and shuffle joins are covered. Queries on the
same extract run concurrently, since a single query leaves most cores idle.
"""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from demandyard.plans import (
    analysis_sql,
    facts_sql,
    loads_sql,
    reports_sql,
    streams_sql,
)
from demandyard.plans.listing import discover_queries
from demandyard.schemas import TABLES
from demandyard.status import OUTCOMES
from tests.comparing import assert_same_rows, connect, run_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, function in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{function.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(request, data_dir, awkward_dir, spark, shuffling_spark):
    """Yield a result lookup by query name. All queries are submitted up front unless ``-k`` filters the tests."""
    session = shuffling_spark if data_dir == awkward_dir else spark

    def run_query(query):
        return query(session, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        submit_query = cache(lambda name: pool.submit(run_query, QUERIES[name]))
        if not request.config.option.keyword:
            for name in QUERIES:
                submit_query(name)
        yield lambda name: submit_query(name).result()


def mask_new_keys(
    table: pa.Table, key: str, source_table: str, data_dir: str
) -> pa.Table:
    """Assert that keys are unique and non-null, then null out new keys above the stored maximum as they may vary."""
    assert table[key].null_count == 0 and len(pc.unique(table[key])) == table.num_rows
    max_key = run_sql(data_dir, f"SELECT coalesce(max({key}), 0) FROM {source_table}")[
        0
    ][0]
    return table.set_column(
        0, key, pc.if_else(pc.greater(table[key], max_key), None, table[key])
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, result, data_dir, sample_dir):
    assert_same_rows(result(name), run_sql(data_dir, STATEMENTS[name]))
    assert (
        result(name).num_rows or data_dir != sample_dir
    ), "an empty result on the sample would prove nothing"


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("load_facts", facts_sql.FACTS_AFTER_APPEND),
        ("load_facts_incremental", facts_sql.NEWER_FACTS),
        ("merge_changed_facts", facts_sql.FACTS_AFTER_MERGE),
    ],
    ids=["append", "incremental", "merge"],
)
def test_fact_load_preserves_existing_keys_and_assigns_higher_keys(
    name, statement, result, data_dir
):
    facts = mask_new_keys(result(name), "fact_key", "fact_demand", data_dir)
    assert_same_rows(facts, run_sql(data_dir, statement))


def test_initial_build(result, data_dir):
    facts = result("initial_warehouse_build")
    keys = facts["fact_key"].to_pylist()
    assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)
    assert_same_rows(
        facts.drop_columns("fact_key"), run_sql(data_dir, loads_sql.INITIAL_FACTS)
    )


def test_resumed_load(result, data_dir):
    steps = result("resume_interrupted_load")
    assert all(
        step["execution_start_time"] <= step["execution_end_time"]
        for step in steps.to_pylist()
    )
    without_timestamps = steps.drop_columns(
        ["execution_start_time", "execution_end_time"]
    )
    assert_same_rows(without_timestamps, run_sql(data_dir, loads_sql.RESUMED_STEPS))


def test_pending_deliveries_match_sequential_nightly_loads(result, data_dir):
    report = result("load_waiting_deliveries").to_pylist()
    with connect(data_dir) as conn:
        conn.execute("""
            CREATE TABLE landed AS SELECT *, regexp_extract(file_name, '[0-9]{6}') AS delivery
            FROM landing_lines WHERE feed IN ('skus', 'retailers', 'demand')""")
        pending_sql = """
            SELECT delivery, count(DISTINCT file_name), count(DISTINCT feed) = 3 FROM landed GROUP BY 1 ORDER BY 1"""
        assert [
            (row["delivery"], row["file_count"], row["loaded"]) for row in report
        ] == conn.sql(pending_sql).fetchall()

        for row in filter(lambda row: row["loaded"], report):
            month = row["delivery"]
            conn.execute(
                f"CREATE OR REPLACE VIEW landing_lines AS FROM landed WHERE delivery = '{month}'"
            )
            load_stats = {
                name: stats
                for name, *stats in conn.sql(
                    loads_sql.NIGHTLY_WAREHOUSE_LOAD
                ).fetchall()
            }
            row_counts = [
                load_stats[name][0]
                for name in ("dim_sku", "dim_retailer", "fact_demand")
            ]
            assert [
                row["dim_sku_rows"],
                row["dim_retailer_rows"],
                row["fact_rows"],
            ] == row_counts
            assert row["rejected_rows"] == sum(
                rejected for _, rejected, _, _ in load_stats.values()
            )
            assert row["revenue"] == load_stats["fact_demand"][2]
            assert row["gate_status"] == max(
                (status for *_, status in load_stats.values()), key=OUTCOMES.index
            )

            cte_by_table = {
                "dim_sku": "skus",
                "dim_retailer": "retailers",
                "fact_demand": "facts",
            }
            for name, cte in cte_by_table.items():
                select_sql = f"{loads_sql.STAR_AFTER_LOAD} SELECT {', '.join(TABLES[name])} FROM {cte}"
                conn.execute(f"CREATE TABLE {name}_{month} AS {select_sql}")
            for name in cte_by_table:
                conn.execute(f"CREATE OR REPLACE VIEW {name} AS FROM {name}_{month}")


def test_streamed_facts(result, data_dir):
    facts = result("stream_fact_load")
    assert (
        len(pc.unique(facts["fact_key"])) == facts.num_rows
        and facts["load_date"].null_count == 0
    )
    assert_same_rows(
        facts.drop_columns(["fact_key", "load_date"]),
        run_sql(data_dir, streams_sql.STREAMED_FACTS),
    )


def test_streamed_retailers(result, data_dir):
    retailers = mask_new_keys(
        result("stream_retailer_upsert"), "retailer_key", "dim_retailer", data_dir
    )
    assert_same_rows(retailers, run_sql(data_dir, streams_sql.STREAMED_RETAILERS))


@pytest.mark.parametrize(
    "name",
    ["sales_summary_by_sku", "regional_performance", "top_performers", "top_retailers"],
)
def test_report_is_sorted_by_revenue_desc_nulls_last(name, result):
    revenues = result(name)["total_revenue"].to_pylist()
    assert revenues == sorted(
        revenues, key=lambda revenue: (revenue is None, -(revenue or 0))
    )


def test_category_trends_are_sorted_by_date_and_category(result):
    keys = [
        (row["demand_date"], row["category"] or "")
        for row in result("category_trends").to_pylist()
    ]
    assert keys == sorted(keys)


def test_approx_distinct_counts_are_within_five_percent(result, data_dir):
    def index_by_period(table):
        return {
            (row["category"], row["period_level"], row["period_start"]): row
            for row in table.to_pylist()
        }

    estimates = index_by_period(result("approx_distinct_rollup"))
    exact_counts = index_by_period(run_sql(data_dir, reports_sql.EXACT_DISTINCT_ROLLUP))
    assert estimates.keys() == exact_counts.keys()
    for period, exact in exact_counts.items():
        assert estimates[period]["fact_rows"] == exact["fact_rows"]
        for name in ("retailers", "skus"):
            assert abs(estimates[period][f"approx_{name}"] - exact[name]) <= max(
                2, 0.05 * exact[name]
            )


def test_approx_threshold_is_an_observed_revenue_near_p90(result, data_dir):
    revenues_sql = """
        SELECT category, list(revenue) AS revenues
        FROM fact_demand LEFT JOIN dim_sku USING (sku_key) WHERE revenue IS NOT NULL GROUP BY ALL"""
    revenues = {
        row["category"]: row["revenues"]
        for row in run_sql(data_dir, revenues_sql).to_pylist()
    }
    thresholds = result("approx_revenue_threshold").to_pylist()
    assert len(thresholds) == len(revenues)
    for row in thresholds:
        values, threshold = revenues[row["category"]], row["approx_threshold"]
        assert row["valued_facts"] == len(values) and threshold in values
        assert sum(value < threshold for value in values) <= 0.905 * len(values)
        assert sum(value <= threshold for value in values) >= 0.895 * len(values)


def test_outlier_model_scores_every_retailer_day(result, data_dir):
    scored = result("revenue_outlier_model")
    days = scored.drop_columns(["anomaly_score", "is_anomaly"])
    assert_same_rows(days, run_sql(data_dir, analysis_sql.DAILY_RETAILER_REVENUE))
    rows = scored.to_pylist()
    assert all(
        0 < row["anomaly_score"] <= 1
        and row["is_anomaly"] == (row["anomaly_score"] > 0.5)
        for row in rows
    )
    assert len({(row["daily_revenue"], row["anomaly_score"]) for row in rows}) == len(
        pc.unique(days["daily_revenue"])
    )


def test_high_sales_model_labels_and_scores_every_holdout_fact(result, data_dir):
    scored = result("high_sales_model")
    assert_same_rows(
        scored.drop_columns("probability"),
        run_sql(data_dir, analysis_sql.HIGH_SALES_LABELS),
    )
    assert all(
        0 <= probability <= 1 for probability in scored["probability"].to_pylist()
    )
