"""Tests for every measure against hand-computed values on four fact rows, then with slicers and at other grains."""

from datetime import date, datetime

import pytest

from demandyard import MEASURES, Dashboard, Period, Slicers, evaluate_measures
from demandyard.functions.arithmetic import percent
from demandyard.measures.evaluation import roll_up
from demandyard.measures.kinds import Formula, Total
from demandyard.operators.aggregates import Sum
from tests.comparing import collect_tuples
from tests.extracts import records, make_star

TODAY = date(2024, 1, 15)

SKUS = records(
    "sku_key sku pack_type category load_date",
    (1, "A-1", "Carton", "Milk", datetime(2024, 1, 14, 2)),
    (2, "A-1", "Single", "Milk", datetime(2024, 1, 15, 2)),
    (3, "B-1", "Single", "Yogurt", None),
    (4, "C-1", "Single", "Juice", None),
)
RETAILERS = records(
    "retailer_key retailer_id customer_name us_region channel",
    (1, "R1", "Acme", "South", "Retail"),
    (2, "R2", "Acme", "Midwest", "Discount"),
    (3, "R3", "Zed", "South", None),
    (4, "R4", "Idle", "South", "Retail"),
)
FACTS = records(
    """fact_key demand_date sku_key retailer_key units_sold delivered_qty stock_available avg_price revenue
    promotion_flag avg_delivery_days pallets_shipped weight_lbs_shipped load_date""",
    (
        1,
        date(2023, 12, 31),
        1,
        1,
        10,
        10,
        5,
        10,
        100,
        True,
        2,
        1,
        10,
        datetime(2024, 1, 1),
    ),
    (
        2,
        date(2024, 1, 8),
        1,
        2,
        4,
        4,
        2,
        15,
        60,
        False,
        5,
        1,
        4,
        datetime(2024, 1, 13, 23, 59),
    ),
    (
        3,
        date(2024, 1, 15),
        2,
        3,
        -5,
        0,
        0,
        4,
        -20,
        False,
        6,
        0,
        None,
        datetime(2024, 1, 14),
    ),
    (4, date(2024, 1, 15), 3, 3, 20, 15, None, 7, 140, None, 3, 2, 30, None),
)

EXPECTED_OVERALL = {
    "total_revenue": 280,
    "total_units_sold": 29,
    "total_pallets_shipped": 4,
    "total_weight_shipped": 44,
    "transaction_count": 4,
    "unique_days": 3,
    "unique_skus": 3,
    "unique_retailers": 3,
    "days_with_revenue": 3,
    "price_sum": 36,
    "price_count": 4,
    "avg_price_per_unit": 9,
    "avg_daily_revenue": 280 / 3,
    "avg_revenue_per_day": 280 / 3,
    "revenue_per_sku": 280 / 3,
    "revenue_per_retailer": 280 / 3,
    "avg_revenue_per_transaction": 70,
    "avg_units_per_transaction": 7.25,
    "revenue_by_cat": 280,
    "promo_revenue": 100,
    "promo_units": 10,
    "non_promo_revenue": 180,
    "promo_revenue_percent": 10000 / 280,
    "promo_impact": 10000 / 180,
    "total_delivered": 29,
    "total_stock": 7,
    "stock_count": 3,
    "delivery_days_sum": 16,
    "delivery_days_count": 4,
    "max_stock_level": 5,
    "min_stock_level": 0,
    "fulfillment_rate": 50,
    "avg_stock_available": 7 / 3,
    "avg_delivery_days": 4,
    "days_inventory_outstanding": (7 / 3) / (29 / 3),
    "revenue_this_month": 180,
    "revenue_last_month": 100,
    "revenue_last_7_days": 180,
    "revenue_last_30_days": 280,
    "mom_growth_percent": 80,
    "revenue_last_year_same_period": None,
    "revenue_previous_month": None,
    "yoy_growth_percent": 0,
    "revenue_growth_pct_mom": 0,
    "negative_units_count": 1,
    "zero_stock_days_count": 2,
    "high_delivery_days_count": 1,
    "records_last_24h": 1,
    "data_quality_score": 25,
    "last_load_time": datetime(2024, 1, 15, 2),
    "retailer_count": 4,
    "channel_diversity": 3,
    "regional_diversity": 2,
    "active_retailers": 3,
    "inactive_retailers": 1,
    "revenue_concentration": 120,
    "top_category_name": "Yogurt",
    "top_category_revenue": 140,
    "top_sku_name": "B-1",
    "top_sku_revenue": 140,
    "top_retailer_name": "Acme",
    "top_retailer_revenue": 160,
    "last_category": "Yogurt",
    "revenue_by_category_top": 140,
    "last_channel": "Retail",
    "channel_revenue": 100,
    "last_region": "South",
    "region_revenue": 220,
    "top10_revenue_threshold": 128,
}
RANKS = ["revenue_rank", "sales_rank", "revenue_percentile"]


@pytest.fixture(params=["spark", "shuffling_spark"])
def star(request):
    return make_star(request.getfixturevalue(request.param), FACTS, SKUS, RETAILERS)


def collect_measures(star, measure_names, group_by="", **slicers):
    return collect_tuples(
        evaluate_measures(
            star, measure_names.split(), group_by.split(), Slicers(**slicers), TODAY
        )
    )


def test_all_measures_match_expected_overall_values(star):
    assert {*EXPECTED_OVERALL, *RANKS} == MEASURES.keys()
    assert (
        evaluate_measures(star, list(EXPECTED_OVERALL), today=TODAY).first().asDict()
        == EXPECTED_OVERALL
    )


def test_unsold_product_ranks_above_product_with_net_returns(star):
    ranks = collect_measures(star, " ".join(RANKS), "sku_key")
    assert ranks == [(1, 1, 2, 0), (2, 4, 4, 1), (3, 2, 1, 1 / 3), (4, 3, 3, 2 / 3)]


def test_product_slicers_apply_after_ranking_and_other_slicers_before(star):
    assert collect_measures(star, "revenue_rank", "sku_key", category="Yogurt") == [
        (3, 2)
    ]
    assert collect_measures(
        star, "revenue_rank", "sku_key", category="Yogurt", us_region="South"
    ) == [(3, 1)]


def test_ranks_are_partitioned_by_non_product_grouping_columns(star):
    expected = [("Midwest", 1, 1), ("South", 1, 2), ("South", 2, 4), ("South", 3, 1)]
    assert collect_measures(star, "revenue_rank", "us_region sku_key") == expected


def test_promotion_measures_override_promotion_slicer(star):
    measure_names = (
        "total_revenue promo_revenue non_promo_revenue promo_revenue_percent"
    )
    assert collect_measures(star, measure_names, promotion_flag=False) == [
        (40, 100, 180, 250)
    ]
    assert collect_measures(star, "promo_revenue", "promotion_flag") == [
        (False, 100),
        (True, 100),
        (None, 100),
    ]


def test_recent_revenue_overrides_date_filters_but_keeps_other_slicers(star):
    december = Period.month_of(date(2023, 12, 1))
    rows = collect_measures(
        star,
        "total_revenue revenue_this_month",
        "month_start",
        demand_date=december,
        category="Milk",
    )
    assert rows == [(december.first, 100, 40)]


def test_stock_range_and_threshold_ignore_slicers_and_groups(star):
    measure_names = "max_stock_level min_stock_level top10_revenue_threshold"
    assert collect_measures(star, measure_names, "channel", us_region="Midwest") == [
        ("Discount", 5, 0, 128)
    ]


def test_last_member_respects_dimension_slicers_but_its_total_ignores_them(star):
    measure_names = "total_revenue last_category revenue_by_category_top"
    assert collect_measures(star, measure_names, pack_type="Carton") == [
        (160, "Milk", 140)
    ]
    assert collect_measures(star, "region_revenue", "us_region") == [
        ("Midwest", 60),
        ("South", 220),
    ]


def test_dimension_measures_include_members_without_facts(star):
    assert collect_measures(
        star, "retailer_count regional_diversity", "customer_name", category="Milk"
    ) == [
        ("Acme", 2, 2),
        ("Idle", 1, 1),
        ("Zed", 1, 1),
    ]


def test_retailers_without_sales_count_as_zero_within_product_groups(star):
    measure_names = (
        "revenue_concentration active_retailers inactive_retailers top_retailer_revenue"
    )
    assert collect_measures(star, measure_names, "sku_key") == [
        (1, 100, 2, 2, 160),
        (2, 0, 0, 4, -20),
        (3, 140, 1, 3, 140),
    ]


def test_empty_slicer_filters_out_all_rows(star):
    assert collect_measures(
        star, "transaction_count total_revenue revenue_per_sku", channel=[]
    ) == [(0, None, 0)]


def test_catalog_supports_custom_measures(star):
    catalog = {
        **MEASURES,
        "returned": Total(Sum("-revenue", where="units_sold < 0")),
        "return_rate": Formula(percent, ("returned", "total_revenue")),
    }
    rates_df = evaluate_measures(
        star, ["return_rate"], ["customer_name"], catalog=catalog
    )
    assert collect_tuples(rates_df) == [("Acme", None), ("Zed", 2000 / 120)]


def test_dashboard_datasets_respect_slicers(star):
    dashboard = Dashboard(
        star.sliced(Slicers(promotion_flag=False, category="Milk")),
        datetime(2024, 1, 15, 3),
    )
    assert collect_tuples(dashboard.overview_cards()) == [(40, -1, 2)]
    assert collect_tuples(dashboard.revenue_by_channel()) == [
        ("Discount", 60, 4, 150),
        (None, -20, -5, -50),
    ]
    assert collect_tuples(dashboard.promotion_effectiveness()) == [("A-1", 100, 40)]
    assert collect_tuples(dashboard.delivery_histogram(width=2)) == [(4, 1), (6, 1)]


def test_star_schema_views_can_be_queried_with_sql(star):
    star.create_views()
    query = "SELECT sum(revenue) FROM fact_demand JOIN dim_sku USING (sku_key) WHERE category = 'Milk'"
    assert star.spark.sql(query).first() == (140,)


def test_errors_identify_unknown_measure_or_missing_grouping_column(spark):
    star = make_star(spark, FACTS)
    with pytest.raises(KeyError, match="total_revenu"):
        evaluate_measures(star, ["total_revenu"])
    with pytest.raises(ValueError, match="sku_key"):
        evaluate_measures(star, ["revenue_rank"], ["brand"])


@pytest.mark.parametrize("name", ["unique_days", "top_sku_name", "max_stock_level"])
def test_roll_up_rejects_non_additive_measures(spark, name):
    with pytest.raises(ValueError, match=name):
        roll_up(spark.range(1), [name], ["brand"], TODAY)


@pytest.fixture(scope="module")
def calendar_star(spark):
    days = [
        "2024-02-29",
        "2025-01-31",
        "2025-02-15",
        "2025-02-28",
        "2025-03-15",
        "2025-03-31",
        "2025-04-30",
    ]
    facts = [(date.fromisoformat(day), 1, 1, 2**i) for i, day in enumerate(days)]
    return make_star(spark, records("demand_date sku_key retailer_key revenue", *facts))


def test_previous_month_at_daily_grain_uses_same_day_clamped_to_month_end(
    calendar_star,
):
    prior_revenues = [
        revenue
        for _, revenue in collect_measures(
            calendar_star, "revenue_previous_month", "demand_date"
        )
    ]
    assert prior_revenues == [None, None, None, None, 4, 8, None]


def test_prior_period_extends_to_month_end_when_selection_ends_at_month_end(
    calendar_star,
):
    april = Period.month_of(date(2025, 4, 1))
    february = Period.month_of(date(2025, 2, 1))
    assert collect_measures(
        calendar_star, "revenue_previous_month", demand_date=april
    ) == [(48,)]
    assert collect_measures(
        calendar_star, "revenue_last_year_same_period", demand_date=february
    ) == [(1,)]
    half_of_march = Period(date(2025, 3, 1), date(2025, 3, 15))
    assert collect_measures(
        calendar_star, "revenue_previous_month", demand_date=half_of_march
    ) == [(4,)]


def test_period_ends_at_latest_fact_date_without_date_slicer(calendar_star):
    assert collect_measures(
        calendar_star, "revenue_previous_month revenue_last_year_same_period"
    ) == [(63, 1)]


def test_previous_month_at_quarterly_grain_shifts_by_one_month(calendar_star):
    prior_revenues = [
        revenue
        for _, revenue in collect_measures(
            calendar_star, "revenue_previous_month", "quarter_start"
        )
    ]
    assert prior_revenues == [1, 14, 112]
