"""Catalog of named measures available to reports and dashboards.

Sums ignore nulls and return null if there are no values. A ratio is 0 if its denominator is 0 or null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.functions.arithmetic import (
    growth_percent,
    mean,
    zero_if_null,
    percent,
    ratio,
)
from demandyard.functions.dates import add_months
from demandyard.measures import members
from demandyard.measures.kinds import Dataflow, Formula, Measure, Total
from demandyard.measures.periods import earlier_revenue
from demandyard.operators.aggregates import Count, Distinct, Max, Min, Sum
from demandyard.operators.joins import attach_totals
from demandyard.operators.ranking import exact_percentiles
from demandyard.operators.slicers import Period
from demandyard.operators.star import DATE_COLUMNS, Star, dimension_columns
from demandyard.schemas import PRODUCTS, RETAILERS, TABLES, Dimension

Dataflows = dict[str, Dataflow]

# A delivery is slow when it takes more than this many days.
SLOW_DELIVERY_DAYS = 5

_PROMOTION_COLUMNS = ("promotion_flag",)
_ALL_COLUMNS = (
    *TABLES["fact_demand"],
    *DATE_COLUMNS,
    *dimension_columns(PRODUCTS),
    *dimension_columns(RETAILERS),
)


def _revenue_during(period_fn: Callable[[date], Period]) -> Total:
    """Build a revenue measure for a period relative to today, overriding any date slicers."""
    return Total(
        Sum("revenue"), DATE_COLUMNS, lambda today: period_fn(today).condition()
    )


def _per_group_measures(
    totals_fn: Callable[[Star, Sequence[str]], DataFrame],
    *names: str,
    zero: bool = False,
) -> Dataflows:
    """Build measures from a table with at most one row per group. Unmatched groups get null, or 0 with ``zero``."""

    def add_measures(groups_df: DataFrame, star: Star, by: Sequence[str]) -> DataFrame:
        return attach_totals(
            groups_df, totals_fn(star, by).select(*by, *names), by
        ).fillna(0, list(names) if zero else [])

    return dict.fromkeys(names, Dataflow(add_measures))


def _prior_revenue_measures(name: str, months: int) -> Dataflows:
    return _per_group_measures(partial(earlier_revenue, months=months, name=name), name)


def _top_member_measures(column: str, label: str) -> Dataflows:
    top_member_fn = partial(members.top_member, column=column, label=label)
    return _per_group_measures(
        top_member_fn, f"top_{label}_name", f"top_{label}_revenue"
    )


def _last_member_measures(column: str) -> Dataflows:
    return dict.fromkeys(
        members.LAST_MEMBERS[column],
        Dataflow(partial(members.with_last_member, column=column)),
    )


def _dimension_measures(dimension: Dimension, **aggregates: str) -> Dataflows:
    """Build SQL aggregates over a dimension table, using only its slicers and grouping columns. Empty counts are 0."""

    def add_measures(groups_df: DataFrame, star: Star, by: Sequence[str]) -> DataFrame:
        group_cols = [column for column in by if column in dimension_columns(dimension)]
        agg_exprs = [F.expr(sql).alias(name) for name, sql in aggregates.items()]
        totals_df = star.members(dimension).groupBy(*group_cols).agg(*agg_exprs)
        return attach_totals(groups_df, totals_df, group_cols).fillna(
            0, list(aggregates)
        )

    return dict.fromkeys(aggregates, Dataflow(add_measures, dimension))


def _add_product_ranks(
    groups_df: DataFrame, star: Star, by: Sequence[str]
) -> DataFrame:
    if "sku_key" not in by:
        raise ValueError("product ranks need sku_key among the grouping columns")
    non_product_cols = [
        column for column in by if column not in dimension_columns(PRODUCTS)
    ]
    ranks_df = members.product_ranks(star, non_product_cols).drop(
        "total_revenue", "total_units_sold"
    )
    return attach_totals(groups_df, ranks_df, [*non_product_cols, "sku_key"])


def _add_revenue_threshold(
    groups_df: DataFrame, star: Star, _by: Sequence[str]
) -> DataFrame:
    threshold_df = exact_percentiles(star.fact_demand, "revenue", [0.9]).select(
        "interpolated"
    )
    return groups_df.withColumn("top10_revenue_threshold", threshold_df.scalar())


def _fulfillment_rate(delivered: Column, sold: Column) -> Column:
    """Return delivered units as a percentage of delivered plus sold units. Equal quantities score 50."""
    return percent(delivered, zero_if_null(delivered) + zero_if_null(sold))


def _days_of_inventory(stock: Column, units: Column, days: Column) -> Column:
    return ratio(stock, ratio(units, days))


def _quality_score(negative: Column, out_of_stock: Column, facts: Column) -> Column:
    """Return 100 minus the failed checks per 100 fact rows. A row can fail both, so the score can be negative."""
    return 100 - percent(negative + out_of_stock, facts)


_SALES_MEASURES = {
    "total_revenue": Total(Sum("revenue")),
    "total_units_sold": Total(Sum("units_sold")),
    "total_pallets_shipped": Total(Sum("pallets_shipped")),
    "total_weight_shipped": Total(Sum("weight_lbs_shipped")),
    "transaction_count": Total(Count()),
    "unique_days": Total(Distinct("demand_date")),
    "unique_skus": Total(Distinct("sku_key")),
    "unique_retailers": Total(Distinct("retailer_key")),
    "days_with_revenue": Total(Distinct("demand_date", where="revenue IS NOT NULL")),
    "price_sum": Total(Sum("avg_price")),
    "price_count": Total(Count("avg_price")),
    "avg_price_per_unit": Formula(mean, ("price_sum", "price_count")),
    "avg_daily_revenue": Formula(mean, ("total_revenue", "days_with_revenue")),
    "avg_revenue_per_day": Formula(ratio, ("total_revenue", "unique_days")),
    "revenue_per_sku": Formula(ratio, ("total_revenue", "unique_skus")),
    "revenue_per_retailer": Formula(ratio, ("total_revenue", "unique_retailers")),
    "avg_revenue_per_transaction": Formula(
        ratio, ("total_revenue", "transaction_count")
    ),
    "avg_units_per_transaction": Formula(
        ratio, ("total_units_sold", "transaction_count")
    ),
    "revenue_by_cat": Total(Sum("revenue")),
}

_PROMOTION_MEASURES = {
    "promo_revenue": Total(Sum("revenue", where="promotion_flag"), _PROMOTION_COLUMNS),
    "promo_units": Total(Sum("units_sold", where="promotion_flag"), _PROMOTION_COLUMNS),
    "non_promo_revenue": Total(
        Sum("revenue", where="promotion_flag IS NOT TRUE"), _PROMOTION_COLUMNS
    ),
    "promo_revenue_percent": Formula(percent, ("promo_revenue", "total_revenue")),
    "promo_impact": Formula(percent, ("promo_revenue", "non_promo_revenue")),
}

_SUPPLY_MEASURES = {
    "total_delivered": Total(Sum("delivered_qty")),
    "total_stock": Total(Sum("stock_available")),
    "stock_count": Total(Count("stock_available")),
    "delivery_days_sum": Total(Sum("avg_delivery_days")),
    "delivery_days_count": Total(Count("avg_delivery_days")),
    "max_stock_level": Total(Max("stock_available"), _ALL_COLUMNS),
    "min_stock_level": Total(Min("stock_available"), _ALL_COLUMNS),
    "fulfillment_rate": Formula(
        _fulfillment_rate, ("total_delivered", "total_units_sold")
    ),
    "avg_stock_available": Formula(mean, ("total_stock", "stock_count")),
    "avg_delivery_days": Formula(mean, ("delivery_days_sum", "delivery_days_count")),
    "days_inventory_outstanding": Formula(
        _days_of_inventory, ("avg_stock_available", "total_units_sold", "unique_days")
    ),
}

_GROWTH_MEASURES = {
    "revenue_this_month": _revenue_during(Period.month_of),
    "revenue_last_month": _revenue_during(
        lambda today: Period.month_of(add_months(today, -1))
    ),
    "revenue_last_7_days": _revenue_during(lambda today: Period.last_days(today, 7)),
    "revenue_last_30_days": _revenue_during(lambda today: Period.last_days(today, 30)),
    "mom_growth_percent": Formula(
        growth_percent, ("revenue_this_month", "revenue_last_month")
    ),
    **_prior_revenue_measures("revenue_last_year_same_period", 12),
    **_prior_revenue_measures("revenue_previous_month", 1),
    "yoy_growth_percent": Formula(
        growth_percent, ("total_revenue", "revenue_last_year_same_period")
    ),
    "revenue_growth_pct_mom": Formula(
        growth_percent, ("total_revenue", "revenue_previous_month")
    ),
}

_QUALITY_MEASURES = {
    "negative_units_count": Total(Count(where="units_sold < 0")),
    "zero_stock_days_count": Total(Count(where="coalesce(stock_available, 0) = 0")),
    "high_delivery_days_count": Total(
        Count(where=f"avg_delivery_days > {SLOW_DELIVERY_DAYS}")
    ),
    "records_last_24h": Total(
        Count(),
        relative_to_today=lambda today: f"load_date >= TIMESTAMP_NTZ '{today - timedelta(days=1)}'",
    ),
    "data_quality_score": Formula(
        _quality_score,
        ("negative_units_count", "zero_stock_days_count", "transaction_count"),
    ),
    **_dimension_measures(PRODUCTS, last_load_time="max(sku_load_date)"),
}

_RETAILER_MEASURES = {
    **_dimension_measures(
        RETAILERS,
        retailer_count="count(*)",
        channel_diversity="count(DISTINCT struct(channel))",
        regional_diversity="count(DISTINCT struct(us_region))",
    ),
    **_per_group_measures(
        members.revenue_concentration, "revenue_concentration", zero=True
    ),
    **_per_group_measures(members.active_retailers, "active_retailers", zero=True),
    "inactive_retailers": Formula(
        lambda total, active: total - active, ("retailer_count", "active_retailers")
    ),
}

_RANKING_MEASURES = {
    **_top_member_measures("category", "category"),
    **_top_member_measures("sku", "sku"),
    **_top_member_measures("customer_name", "retailer"),
    **_last_member_measures("category"),
    **_last_member_measures("channel"),
    **_last_member_measures("us_region"),
    **dict.fromkeys(
        ("revenue_rank", "sales_rank", "revenue_percentile"),
        Dataflow(_add_product_ranks, PRODUCTS),
    ),
    "top10_revenue_threshold": Dataflow(_add_revenue_threshold),
}

MEASURES: Mapping[str, Measure] = (
    _SALES_MEASURES
    | _PROMOTION_MEASURES
    | _SUPPLY_MEASURES
    | _GROWTH_MEASURES
    | _QUALITY_MEASURES
    | _RETAILER_MEASURES
    | _RANKING_MEASURES
)
