"""Queries for each dashboard visual's dataset (no slicers applied), and the refresh jobs that publish them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from demandyard.analytics.dashboard import Click, Dashboard
from demandyard.jobs.publishing import refresh_dashboards, refresh_page
from demandyard.operators.frames import labelled_union
from demandyard.operators.slicers import Slicers
from demandyard.plans.defaults import NOW, new_warehouse
from demandyard.sources.extract import read_star

# A category manager's filters for the product page: promoted multipacks in selected categories and shelf lives.
PROMOTED_MULTIPACKS = Slicers(
    category=["Bakery", "Coffee", "Soft Drinks", None],
    pack_type=["Sleeve", "Tray", "Case"],
    promotion_flag=True,
)
SHELF_LIVES = Click("shelf_life_impact", Slicers(shelf_life_days=[6, 365, 440, None]))
_LEADING_COLUMNS = """dataset category sku brand segment avg_price shelf_life_days
    total_revenue total_units_sold avg_price_per_unit""".split()


def dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Publish the datasets of all five pages as tables, and return the row count of each."""
    return refresh_dashboards(new_warehouse(spark), read_star(spark, data_dir), now)


def sliced_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    page: str = "sku",
    slicers: Slicers = PROMOTED_MULTIPACKS,
    cross_filter: Click | None = SHELF_LIVES,
    now: datetime = NOW,
) -> DataFrame:
    """Publish one page with slicers and a cross-filter, and return the union of its tables, labelled by ``dataset``."""
    datasets = refresh_page(
        new_warehouse(spark),
        read_star(spark, data_dir),
        now,
        page,
        slicers,
        cross_filter,
    )
    union_df = labelled_union("dataset", datasets)
    leading_columns = [name for name in _LEADING_COLUMNS if name in union_df.columns]
    return union_df.select(*dict.fromkeys([*leading_columns, *union_df.columns]))


def overview_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue, units sold and active product count."""
    return _build_dashboard(spark, data_dir).overview_cards()


def revenue_trend(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return daily revenue and units sold, starting 30 days before ``now``."""
    return _build_dashboard(spark, data_dir, now).revenue_trend()


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five SKUs by revenue."""
    return _build_dashboard(spark, data_dir).top_skus()


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold and revenue share per sales channel."""
    return _build_dashboard(spark, data_dir).revenue_by_channel()


def sku_revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category, pivoted by pack type."""
    return _build_dashboard(spark, data_dir).sku_revenue_matrix()


def units_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold and average price per SKU."""
    return _build_dashboard(spark, data_dir).units_vs_revenue()


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all SKUs with brand, segment, sales and average price, sorted by revenue descending."""
    return _build_dashboard(spark, data_dir).top_performers()


def price_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per SKU and price."""
    return _build_dashboard(spark, data_dir).price_vs_demand()


def shelf_life_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by product shelf life."""
    return _build_dashboard(spark, data_dir).shelf_life_impact()


def promotion_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotional and non-promotional revenue per SKU."""
    return _build_dashboard(spark, data_dir).promotion_effectiveness()


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region."""
    return _build_dashboard(spark, data_dir).revenue_by_region()


def regional_trends(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return daily revenue per region, starting 60 days before ``now``."""
    return _build_dashboard(spark, data_dir, now).regional_trends()


def channel_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per sales channel."""
    return _build_dashboard(spark, data_dir).channel_distribution()


def stores_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store count and revenue of each retailer with sales."""
    return _build_dashboard(spark, data_dir).stores_vs_revenue()


def account_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retailers, distinct channels and distinct regions per account status."""
    return _build_dashboard(spark, data_dir).account_status_mix()


def top_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with region, channel and account status, sorted by revenue descending."""
    return _build_dashboard(spark, data_dir).top_retailers()


def supply_chain_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average delivery days and fulfillment rate with on-target flags, plus average stock."""
    return _build_dashboard(spark, data_dir).supply_chain_cards()


def pallets_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pallets shipped per day."""
    return _build_dashboard(spark, data_dir).pallets_trend()


def delivery_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by delivery time, in one-day bins."""
    return _build_dashboard(spark, data_dir).delivery_histogram()


def stock_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total stock per category and pack type."""
    return _build_dashboard(spark, data_dir).stock_by_category()


def quality_cards(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the time and age of the last load, and counts of recently loaded and suspect fact rows."""
    return _build_dashboard(spark, data_dir, now).quality_cards()


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage of non-null values for each star schema table."""
    return _build_dashboard(spark, data_dir).data_completeness()


def _build_dashboard(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> Dashboard:
    return Dashboard(read_star(spark, data_dir), now)
