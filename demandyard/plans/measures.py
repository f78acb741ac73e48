"""Queries that evaluate the catalog's measures at their most commonly requested grains."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandyard.measures import evaluation, members
from demandyard.operators.ranking import exact_percentiles
from demandyard.operators.slicers import Period, Slicers
from demandyard.plans.defaults import TODAY
from demandyard.sources.extract import read_star, read_table

BULK_PROMOTIONS_OF_2024 = Slicers(
    demand_date=Period(date(2024, 1, 1), date(2024, 12, 31)),
    promotion_flag=True,
    us_region=["Lakelands", "Saltmarsh Coast", "High Prairie"],
    channel=["Supermarket", "Online"],
    account_status=["Active"],
    category=["Bakery", "Coffee", "Cheese"],
    pack_type=["Case", "Tray"],
)

REGULAR_SALES_OF_FIRST_QUARTER = Slicers(
    demand_date=Period(date(2025, 1, 1), date(2025, 3, 31)),
    promotion_flag=False,
    us_region=["Lakelands", "Saltmarsh Coast"],
)

QUARTER_REVIEW_MEASURES = (
    "total_revenue",
    "unique_skus",
    "promo_revenue",
    "revenue_last_30_days",
    "promo_revenue_percent",
    "max_stock_level",
    "regional_diversity",
)


def slice_star(
    spark: SparkSession, data_dir: str, slicers: Slicers = BULK_PROMOTIONS_OF_2024
) -> DataFrame:
    """Return the facts that match the slicers, with their product and retailer attributes."""
    attributes = [
        "sku",
        "pack_type",
        "brand",
        "category",
        "retailer_id",
        "us_region",
        "channel",
    ]
    filtered_star = read_star(spark, data_dir).sliced(slicers)
    return filtered_star.rows(
        "fact_key", "demand_date", *attributes, "units_sold", "revenue"
    )


def evaluate_measures(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = QUARTER_REVIEW_MEASURES,
    by: Sequence[str] = ("channel", "category"),
    slicers: Slicers = REGULAR_SALES_OF_FIRST_QUARTER,
    today: date = TODAY,
) -> DataFrame:
    """Evaluate the named measures for the given grain and slicers. A measure may override or ignore some slicers."""
    return evaluation.evaluate_measures(
        read_star(spark, data_dir), names, by, slicers, today
    )


def basic_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, average price and distinct day, product and retailer counts by month and category."""
    totals = [
        "total_revenue",
        "total_units_sold",
        "total_pallets_shipped",
        "total_weight_shipped",
    ]
    counts = ["transaction_count", "unique_days", "unique_skus", "unique_retailers"]
    return _evaluate_unfiltered(
        spark,
        data_dir,
        [*totals, "avg_price_per_unit", *counts],
        ["month_start", "category"],
    )


def sales_ratio_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product, retailer, day and transaction for each brand and region."""
    names = [
        "revenue_per_sku",
        "revenue_per_retailer",
        "avg_revenue_per_day",
        "avg_revenue_per_transaction",
        "avg_units_per_transaction",
        "avg_daily_revenue",
    ]
    return _evaluate_unfiltered(spark, data_dir, names, ["brand", "us_region"])


def promotion_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotional sales, their revenue share and their ratio to regular sales by brand and channel."""
    names = [
        "promo_revenue",
        "promo_units",
        "non_promo_revenue",
        "promo_revenue_percent",
        "promo_impact",
    ]
    return _evaluate_unfiltered(spark, data_dir, names, ["brand", "channel"])


def inventory_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fulfillment, stock, delivery time and days of inventory per product, plus the overall stock range."""
    sku_measures = [
        "total_delivered",
        "fulfillment_rate",
        "avg_stock_available",
        "avg_delivery_days",
    ]
    names = [
        *sku_measures,
        "days_inventory_outstanding",
        "max_stock_level",
        "min_stock_level",
    ]
    return _evaluate_unfiltered(spark, data_dir, names, ["sku_key"])


def data_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per retailer and score each retailer by its share of facts with negative units or no stock."""
    anomalies = [
        "negative_units_count",
        "zero_stock_days_count",
        "high_delivery_days_count",
    ]
    return _evaluate_unfiltered(
        spark,
        data_dir,
        ["transaction_count", *anomalies, "data_quality_score"],
        ["retailer_key"],
    )


def recent_revenue_measures(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each retailer's revenue for this month, last month and the last 7 and 30 days, plus MoM growth."""
    monthly_measures = [
        "revenue_this_month",
        "revenue_last_month",
        "mom_growth_percent",
    ]
    names = [*monthly_measures, "revenue_last_7_days", "revenue_last_30_days"]
    return _evaluate_unfiltered(spark, data_dir, names, ["retailer_key"], today)


def yoy_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth by retailer and month."""
    names = ["total_revenue", "revenue_last_year_same_period", "yoy_growth_percent"]
    growth_df = _evaluate_unfiltered(
        spark, data_dir, names, ["retailer_key", "month_start"]
    )
    return growth_df.withColumnRenamed(
        "revenue_last_year_same_period", "revenue_last_year"
    )


def mom_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth by category and month."""
    aliases = {
        "revenue_previous_month": "previous_revenue",
        "revenue_growth_pct_mom": "growth_percent",
    }
    growth_df = _evaluate_unfiltered(
        spark, data_dir, ["total_revenue", *aliases], ["category", "month_start"]
    )
    return growth_df.withColumnsRenamed(aliases)


def member_revenue_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alphabetically last category, channel and region and their revenue by brand and account status."""
    revenue_df = members.last_member_revenues(
        read_star(spark, data_dir), ["brand", "account_status"]
    )
    return revenue_df.withColumnsRenamed(
        {"revenue": "revenue_by_cat", "revenue_by_category_top": "category_revenue"}
    )


def top_category_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue category for each region and month."""
    return members.top_member(
        read_star(spark, data_dir), ["us_region", "month_start"], "category", "category"
    )


def top_sku_per_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue SKU for each retailer."""
    return members.top_member(
        read_star(spark, data_dir), ["retailer_key"], "sku", "sku"
    )


def top_retailer_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue customer for each SKU."""
    return members.top_member(
        read_star(spark, data_dir), ["sku"], "customer_name", "retailer"
    )


def retailer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retailers with and without sales by region and month."""
    return members.retailer_activity(read_star(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue of the top 10% of retailers in each region, along with the regional total."""
    return members.revenue_concentration(read_star(spark, data_dir), ["us_region"])


def sku_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every SKU and pack type by revenue and by units sold, including those with no sales."""
    star = read_star(spark, data_dir)
    return star.dim_sku.select("sku_key", "sku", "pack_type").join(
        members.product_ranks(star), "sku_key"
    )


def regional_sku_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the products sold in each region against all products, counting unsold products as 0."""
    return members.product_ranks(read_star(spark, data_dir), ["us_region"])


def top_decile_revenue_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 90th percentile of fact revenue."""
    percentile_df = exact_percentiles(
        read_table(spark, data_dir, "fact_demand"), "revenue", [0.9]
    )
    return percentile_df.selectExpr(
        "coalesce(max(values), 0) AS valued_facts",
        "max(interpolated) AS top10_revenue_threshold",
    )


def _evaluate_unfiltered(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    by: Sequence[str],
    today: date = TODAY,
) -> DataFrame:
    return evaluate_measures(spark, data_dir, names, by, Slicers(), today)
