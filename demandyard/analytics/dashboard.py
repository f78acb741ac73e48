"""Datasets for the visuals on the five dashboard pages."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.analytics.summaries import REGIONAL_TREND_DAYS, REVENUE_TREND_DAYS
from demandyard.functions.arithmetic import percent
from demandyard.functions.dates import seconds_until
from demandyard.measures.evaluation import (
    required_aggregates,
    evaluate_measures,
    roll_up,
)
from demandyard.operators.aggregates import Count, Sum
from demandyard.operators.frames import combine_summaries
from demandyard.operators.quality import completeness
from demandyard.operators.slicers import Period, Slicers
from demandyard.operators.star import Star
from demandyard.schemas import DIMENSIONS
from demandyard.session import checkpoint, materialize, run_concurrently

PAGES = {
    "overview": ("overview_cards", "revenue_trend", "top_skus", "revenue_by_channel"),
    "sku": (
        "sku_revenue_matrix",
        "units_vs_revenue",
        "top_performers",
        "price_vs_demand",
        "shelf_life_impact",
        "promotion_effectiveness",
    ),
    "regional": (
        "revenue_by_region",
        "regional_trends",
        "stores_vs_revenue",
        "account_status_mix",
        "top_retailers",
    ),
    "supply": (
        "supply_chain_cards",
        "pallets_trend",
        "delivery_histogram",
        "stock_by_category",
    ),
    "quality": ("quality_cards", "data_completeness"),
}

PACK_TYPES = ("Each", "Sleeve", "Tray", "Case")

# The targets on the logistics page: mean delivery under 3 days, fulfillment rate over 95.
DELIVERY_DAYS_TARGET = 3
FULFILLMENT_TARGET = 95

_SALES_MEASURES = ("total_revenue", "total_units_sold")
_SALES_AND_PRICE_MEASURES = (*_SALES_MEASURES, "avg_price_per_unit")
_PROMOTION_MEASURES = ("promo_revenue", "non_promo_revenue")
_SUPPLY_MEASURES = ("avg_delivery_days", "fulfillment_rate", "avg_stock_available")
_DATA_QUALITY_MEASURES = (
    "records_last_24h",
    "negative_units_count",
    "zero_stock_days_count",
    "high_delivery_days_count",
)

# Measures that can be rolled up from fact aggregates at product, retailer and day grain.
_MEASURES_BY_GRAIN = {
    "sku_key": (*_SALES_AND_PRICE_MEASURES, *_PROMOTION_MEASURES, "total_stock"),
    "retailer_key": _SALES_MEASURES,
    "demand_date": (
        *_SALES_MEASURES,
        "total_pallets_shipped",
        *_SUPPLY_MEASURES,
        *_DATA_QUALITY_MEASURES,
    ),
}

# Datasets rolled up from each grain.
_DATASETS_BY_GRAIN = {
    "sku_key": (
        "overview_cards",
        "top_skus",
        "stock_by_category",
        *set(PAGES["sku"]) - {"price_vs_demand"},
    ),
    "retailer_key": (
        "revenue_by_channel",
        "revenue_by_region",
        "stores_vs_revenue",
        "top_retailers",
    ),
    "demand_date": (
        "revenue_trend",
        "supply_chain_cards",
        "pallets_trend",
        "quality_cards",
    ),
}


class Click(NamedTuple):
    """A user's selection in one visual. It cross-filters the other visuals on the page, but not the source visual."""

    visual: str
    members: Slicers


class Dashboard:
    """Dashboard datasets for a star schema, filtered by its slicers, as of ``now``.

    Most are rolled up from fact aggregates at product, retailer or day grain, so dimensions are joined to
    one row per key. A dataset requested on its own computes only the aggregates it needs; ``share_summaries``
    materializes all three grains once for a full refresh.
    """

    def __init__(self, star: Star, now: datetime) -> None:
        self.star = star
        self.now = now
        self.today = now.date()
        self._shared: dict[str, DataFrame] = {}

    def share_summaries(self, datasets: Collection[str] | None = None) -> None:
        """Materialize the summaries used by more than one of ``datasets`` (default: all) to avoid repeated fact scans."""
        keys = [
            key
            for key, consumers in _DATASETS_BY_GRAIN.items()
            if datasets is None or len(set(consumers) & set(datasets)) > 1
        ]
        self._shared = dict(
            zip(
                keys,
                run_concurrently(
                    self.star.spark, lambda key: materialize(self._totals(key)), keys
                ),
            )
        )

    def dataset(self, name: str) -> DataFrame:
        """Return the named dataset from ``PAGES`` with its default settings."""
        if not any(name in names for names in PAGES.values()):
            raise KeyError(f"there is no dataset named {name!r}")
        return getattr(self, name)()

    def overview_cards(self) -> DataFrame:
        """Return total revenue, units sold and the number of products with fact rows."""
        return self._totals("sku_key").agg(
            F.sum("total_revenue").cast("decimal(28,4)").alias("total_revenue"),
            F.sum("total_units_sold").alias("total_units_sold"),
            F.count("*").alias("active_skus"),
        )

    def revenue_trend(self, days: int = REVENUE_TREND_DAYS) -> DataFrame:
        """Return daily revenue and units over the lookback period."""
        is_recent = Period.last_days(self.today, days).condition()
        return (
            self._totals("demand_date")
            .where(is_recent)
            .select("demand_date", *_SALES_MEASURES)
        )

    def top_skus(self, limit: int = 5) -> DataFrame:
        """Return the top SKUs by revenue across all pack types, excluding those missing from the dimension."""
        matched_df = self._summary("sku_key").where("in_dim_sku")
        # Composite sort key: revenue descending, then category and SKU, with nulls last.
        sort_key = F.expr(
            "struct(total_revenue IS NULL, -total_revenue, category IS NULL, category, sku, total_revenue)"
        )
        top_df = (
            roll_up(matched_df, ["total_revenue"], ["category", "sku"], self.today)
            .orderBy(sort_key)
            .limit(limit)
        )
        ranked_df = top_df.select(
            F.posexplode(F.sort_array(F.collect_list(sort_key))).alias("index", "entry")
        )
        return ranked_df.selectExpr(
            "index + 1 AS place", "entry.category", "entry.sku", "entry.total_revenue"
        )

    def revenue_by_channel(self) -> DataFrame:
        """Return revenue, units and share of total revenue per channel."""
        channel_totals = checkpoint(
            self._rolled_up("retailer_key", _SALES_MEASURES, "channel")
        )
        grand_total = channel_totals.agg(F.sum("total_revenue")).scalar()
        return channel_totals.withColumn(
            "revenue_share_percent", percent(F.col("total_revenue"), grand_total)
        )

    def sku_revenue_matrix(self, pack_types: Sequence[str] = PACK_TYPES) -> DataFrame:
        """Pivot revenue per category into a column for each of ``pack_types``, one for all others and a total."""
        pack_type = F.col("pack_type")
        conditions = {name.lower(): pack_type == name for name in pack_types}
        conditions |= {
            "other": pack_type.isNull() | ~pack_type.isin(*pack_types),
            "total": F.lit(True),
        }
        agg_exprs = [
            F.sum(F.when(condition, F.col("total_revenue")))
            .cast("decimal(28,4)")
            .alias(f"{name}_revenue")
            for name, condition in conditions.items()
        ]
        return self._summary("sku_key").groupBy("category").agg(*agg_exprs)

    def units_vs_revenue(self) -> DataFrame:
        """Return revenue, units and mean price per SKU."""
        return self._rolled_up("sku_key", _SALES_AND_PRICE_MEASURES, "sku")

    def top_performers(self) -> DataFrame:
        """Return all SKUs with brand and segment, sorted by revenue descending."""
        totals = self._rolled_up(
            "sku_key", _SALES_AND_PRICE_MEASURES, "sku", "brand", "segment"
        )
        return totals.orderBy(F.desc("total_revenue"))

    def price_vs_demand(self) -> DataFrame:
        """Return units sold per SKU and price paid."""
        return self.star.totals(
            ["sku", "avg_price"], {"total_units_sold": Sum("units_sold")}
        )

    def shelf_life_impact(self) -> DataFrame:
        """Return revenue grouped by shelf life."""
        return self._rolled_up("sku_key", ["total_revenue"], "shelf_life_days")

    def promotion_effectiveness(self) -> DataFrame:
        """Return promotional and non-promotional revenue per SKU, ignoring any promotion slicer."""
        if self.star.slicers.promotion_flag is not None:
            return Dashboard(
                self.star.ignoring(["promotion_flag"]), self.now
            ).promotion_effectiveness()
        return self._rolled_up("sku_key", _PROMOTION_MEASURES, "sku")

    def revenue_by_region(self) -> DataFrame:
        """Return revenue per region."""
        return self._rolled_up("retailer_key", ["total_revenue"], "us_region")

    def regional_trends(self, days: int = REGIONAL_TREND_DAYS) -> DataFrame:
        """Return daily revenue per region over the lookback period."""
        recent_star = self.star.during(Period.last_days(self.today, days))
        return recent_star.totals(
            ["demand_date", "us_region"], {"total_revenue": Sum("revenue")}
        )

    def channel_distribution(self) -> DataFrame:
        """Return units and revenue per channel. A refresh publishes both as part of ``revenue_by_channel``."""
        return self._rolled_up(
            "retailer_key", ["total_units_sold", "total_revenue"], "channel"
        )

    def stores_vs_revenue(self) -> DataFrame:
        """Return the store count and revenue of each retailer present in both the dimension and the fact table."""
        matched_df = self._summary("retailer_key").where("in_dim_retailer")
        return matched_df.select(
            "retailer_key", "retailer_id", "customer_name", "n_stores", "total_revenue"
        )

    def account_status_mix(self) -> DataFrame:
        """Count retailers, channels and regions per account status, including retailers without sales."""
        measures = ["retailer_count", "channel_diversity", "regional_diversity"]
        status_counts = evaluate_measures(self.star, measures, ["account_status"])
        return status_counts.withColumnRenamed("retailer_count", "retailers")

    def top_retailers(self) -> DataFrame:
        """Return all customers with region, channel and status, sorted by revenue descending."""
        by = ["customer_name", "us_region", "channel", "account_status"]
        return self._rolled_up("retailer_key", ["total_revenue"], *by).orderBy(
            F.desc("total_revenue")
        )

    def supply_chain_cards(self) -> DataFrame:
        """Return mean delivery days and fulfillment rate with on-target flags, plus mean stock."""
        return self._rolled_up("demand_date", _SUPPLY_MEASURES).select(
            "avg_delivery_days",
            (F.col("avg_delivery_days") < DELIVERY_DAYS_TARGET).alias(
                "delivery_on_target"
            ),
            "fulfillment_rate",
            (F.col("fulfillment_rate") > FULFILLMENT_TARGET).alias(
                "fulfillment_on_target"
            ),
            "avg_stock_available",
        )

    def pallets_trend(self) -> DataFrame:
        """Return pallets shipped per day."""
        return self._totals("demand_date").select(
            "demand_date", "total_pallets_shipped"
        )

    def delivery_histogram(self, width: int = 1) -> DataFrame:
        """Count fact rows per bin of ``width`` delivery days."""
        counts = self.star.totals(
            ["avg_delivery_days"], {"fact_rows": Count()}
        ).dropna()
        bin_start = (F.floor(F.col("avg_delivery_days") / width) * width).cast("int")
        return counts.groupBy(bin_start.alias("bin_start")).agg(
            F.sum("fact_rows").alias("fact_rows")
        )

    def stock_by_category(self) -> DataFrame:
        """Sum stock across all days and retailers, per category and pack type."""
        return self._rolled_up("sku_key", ["total_stock"], "category", "pack_type")

    def quality_cards(self) -> DataFrame:
        """Return the latest product load's time and age, and counts of suspect facts and facts loaded since the start of yesterday."""
        last_load = self.star.dim_sku.agg(F.max("load_date").alias("last_load_time"))
        return combine_summaries(
            [last_load, self._rolled_up("demand_date", _DATA_QUALITY_MEASURES)]
        ).select(
            "last_load_time",
            seconds_until("last_load_time", self.now).alias("seconds_since_load"),
            *_DATA_QUALITY_MEASURES,
        )

    def data_completeness(self) -> DataFrame:
        """Return the row count and share of populated cells for each unfiltered table."""
        return completeness(self.star.tables())

    def _rolled_up(self, key: str, measures: Sequence[str], *by: str) -> DataFrame:
        return roll_up(self._summary(key), measures, by, self.today)

    def _totals(self, key: str) -> DataFrame:
        if key in self._shared:
            return self._shared[key]
        by = [key, "month_start"] if key == "demand_date" else [key]
        return self.star.totals(
            by, required_aggregates(_MEASURES_BY_GRAIN[key], self.today)
        )

    def _summary(self, key: str) -> DataFrame:
        """Return the aggregates per ``key``, left-joined to that key's dimension if it has one."""
        for dimension in DIMENSIONS:
            if dimension.key == key:
                return self._totals(key).join(self.star.members(dimension), key, "left")
        return self._totals(key)


def build_page_datasets(
    star: Star, now: datetime, page: str, click: Click | None = None
) -> dict[str, DataFrame]:
    """Build the datasets for a page in ``PAGES``, applying the star's slicers and any cross-filter from ``click``."""
    if click and click.visual not in PAGES[page]:
        raise KeyError(f"page {page!r} has no visual named {click.visual!r}")
    names_by_slicers = defaultdict(list)
    for name in PAGES[page]:
        is_cross_filtered = click and name != click.visual
        names_by_slicers[
            star.slicers.narrowed(click.members) if is_cross_filtered else star.slicers
        ].append(name)

    datasets = {}
    for slicers, names in names_by_slicers.items():
        dashboard = Dashboard(star.sliced(slicers), now)
        dashboard.share_summaries(names)
        datasets |= {name: dashboard.dataset(name) for name in names}
    return datasets
