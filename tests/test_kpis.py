"""Tests for KPI statuses and scores at threshold boundaries."""

from datetime import date, timedelta

from demandyard.analytics.anomalies import detect_revenue_anomalies
from demandyard.analytics.kpis import compute_percentile_bands, kpi_status
from demandyard.analytics.monitoring import compute_success_rates
from tests.comparing import collect_tuples
from tests.extracts import make_dataframe, records, make_star


def day(offset):
    return date(2025, 1, 1) + timedelta(days=offset)


def collect_kpi_statuses(spark, kpi, columns, *facts):
    status_df = kpi_status(
        make_star(spark, records(f"retailer_key demand_date {columns}", *facts)),
        ["retailer_key"],
    )
    return [
        status
        for *_, status in collect_tuples(
            status_df.where(f"kpi = '{kpi}'"), "retailer_key demand_date status"
        )
    ]


def test_revenue_status_thresholds_are_inclusive(spark):
    revenues = ["0.63", "0.665", "0.6651", "0.735"]
    facts = [
        (key, day(offset), value)
        for key, revenue in enumerate(revenues)
        for offset, value in enumerate(["0.7", revenue])
    ]
    assert collect_kpi_statuses(spark, "revenue", "revenue", *facts)[1::2] == [
        "critical",
        "warning",
        "watch",
        "target",
    ]


def test_baseline_lookback_is_30_calendar_days(spark):
    facts = [(1, day(0), 10), (1, day(30), 10), (1, day(61), 10)]
    assert collect_kpi_statuses(spark, "units", "units_sold", *facts) == [
        None,
        "target",
        None,
    ]


def test_fulfillment_status_handles_negative_and_null_units(spark):
    facts = [
        (1, day(0), 19, 1),
        (2, day(0), -96, -4),
        (3, day(0), 5, -5),
        (4, day(0), None, None),
    ]
    expected = ["warning", "target", "critical", "critical"]
    assert (
        collect_kpi_statuses(spark, "fulfillment", "delivered_qty units_sold", *facts)
        == expected
    )


def test_yellow_band_bounds_are_inclusive(spark):
    bands_df = compute_percentile_bands(
        make_star(
            spark, records("demand_date revenue", *((day(i), i) for i in range(11)))
        )
    )
    assert [band for _, band in collect_tuples(bands_df, "demand_date band")] == [
        "red"
    ] * 7 + ["yellow"] * 3 + ["green"]


def test_score_equal_to_threshold_is_not_an_anomaly(spark):
    # The median is 10 and the median absolute deviation (MAD) is 0.1349, so a deviation of 0.7 scores exactly 3.5.
    revenues = ["9.2999", "9.8651", "9.8651", "10", "10.1349", "10.1349", "10.7"]
    facts = records(
        "retailer_key demand_date revenue",
        *((1, day(offset), value) for offset, value in enumerate(revenues)),
    )
    assert collect_tuples(
        detect_revenue_anomalies(make_star(spark, facts)), "demand_date mad"
    ) == [(day(0), 0.1349)]


def test_success_rate_rounds_half_up_to_two_decimals(spark):
    jobs_df = make_dataframe(
        spark, "etl_jobs", records("job_id job_name", (1, "ETL_a"))
    )
    history_df = make_dataframe(
        spark,
        "job_history",
        records("job_id step_id run_status", (1, 0, 1), *[(1, 0, 0)] * 31),
    )
    assert (
        str(compute_success_rates(jobs_df, history_df).first().success_rate_percent)
        == "3.13"
    )
