"""The three standard reports. Each excludes facts with no matching dimension row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.functions.arithmetic import mean, truncated_mean
from demandyard.operators.aggregates import Count, Distinct, Sum
from demandyard.operators.slicers import Period
from demandyard.operators.star import Star
from demandyard.schemas import PRODUCTS, RETAILERS


def sales_summary_by_sku(star: Star) -> DataFrame:
    """Report trading days, sales, mean price, deliveries and truncated mean stock per product, highest revenue first."""
    group_by = ["sku", "pack_type", "brand", "category"]
    aggregates = {
        "trading_days": Distinct("demand_date"),
        "total_units": Sum("units_sold"),
        "total_revenue": Sum("revenue"),
        "price_sum": Sum("avg_price"),
        "price_count": Count("avg_price"),
        "total_delivered": Sum("delivered_qty"),
        "stock_sum": Sum("stock_available"),
        "stock_count": Count("stock_available"),
    }
    report = (
        star.requiring(PRODUCTS)
        .totals(group_by, aggregates)
        .select(
            *group_by,
            "trading_days",
            "total_units",
            "total_revenue",
            mean(F.col("price_sum"), F.col("price_count")).alias("avg_price_per_unit"),
            "total_delivered",
            truncated_mean(F.col("stock_sum"), F.col("stock_count")).alias("avg_stock"),
        )
    )
    return report.orderBy(F.desc("total_revenue"))


def regional_performance(star: Star) -> DataFrame:
    """Report retailer count, sales, delivery time and promotional revenue per region and channel, highest revenue first.

    Promotional revenue is 0 rather than null for a group without promotions.
    """
    group_by = ["us_region", "channel"]
    aggregates = {
        "retailer_count": Distinct("retailer_id"),
        "total_units": Sum("units_sold"),
        "total_revenue": Sum("revenue"),
        "days_sum": Sum("avg_delivery_days"),
        "days_count": Count("avg_delivery_days"),
        "promo_revenue": Sum("if(promotion_flag, revenue, 0)"),
        "trading_days": Distinct("demand_date"),
    }
    report = (
        star.requiring(RETAILERS)
        .totals(group_by, aggregates)
        .select(
            *group_by,
            "retailer_count",
            "total_units",
            "total_revenue",
            mean(F.col("days_sum"), F.col("days_count")).alias("avg_delivery_days"),
            "promo_revenue",
            "trading_days",
        )
    )
    return report.orderBy(F.desc("total_revenue"))


def category_trends(star: Star, today: date, days: int = 30) -> DataFrame:
    """Report units, revenue and distinct SKUs for the last ``days`` days, grouped and sorted by date and category."""
    group_by = ["demand_date", "category"]
    aggregates = {
        "units": Sum("units_sold"),
        "revenue": Sum("revenue"),
        "sku_count": Distinct("sku"),
    }
    return (
        star.requiring(PRODUCTS)
        .during(Period.last_days(today, days))
        .totals(group_by, aggregates)
        .orderBy(*group_by)
    )
