"""Measures that compare dimension members: top performers, ranks, concentration and activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.functions.arithmetic import zero_if_null, ratio
from demandyard.operators.aggregates import Aggregates, Distinct, Sum, merge_partials
from demandyard.operators.frames import union_all
from demandyard.operators.joins import attach_totals
from demandyard.operators.ranking import compute_rank_counts, with_ranks
from demandyard.operators.star import Star, dimension_columns, dimension_for_column
from demandyard.schemas import PRODUCTS, RETAILERS, Dimension
from demandyard.session import materialize

_REVENUE = {"revenue": Sum("revenue")}

# Maps each attribute to two measures: its alphabetically last value after filtering, and that value's revenue.
LAST_MEMBERS = {
    "category": ("last_category", "revenue_by_category_top"),
    "channel": ("last_channel", "channel_revenue"),
    "us_region": ("last_region", "region_revenue"),
}


def top_member(star: Star, by: Sequence[str], column: str, label: str) -> DataFrame:
    """Return each group's top ``column`` value by revenue, as ``top_<label>_name`` and ``top_<label>_revenue``.

    Null names and null revenues are excluded. Ties resolve to the alphabetically last name.
    """
    totals = star.requiring(dimension_for_column(column)).totals(
        list(dict.fromkeys([*by, column])), _REVENUE
    )
    top_by_revenue = F.max(F.struct("revenue", F.col(column).alias("name"))).alias(
        "best"
    )
    return (
        totals.where(F.isnotnull(column) & F.isnotnull("revenue"))
        .groupBy(*by)
        .agg(top_by_revenue)
        .selectExpr(
            *by,
            f"best.name AS top_{label}_name",
            f"best.revenue AS top_{label}_revenue",
        )
    )


def with_last_member(
    groups: DataFrame,
    star: Star,
    by: Sequence[str],
    column: str,
    partials: DataFrame | None = None,
) -> DataFrame:
    """Add each group's alphabetically last value of ``column`` and that value's revenue.

    The value comes from the group's dimension rows, including those without sales. Its revenue ignores the
    slicers and grouping columns of that dimension; all others still apply. Pass ``partials`` to use
    finer-grained revenue totals instead of the fact table.
    """
    name_col, revenue_col = LAST_MEMBERS[column]
    dimension = dimension_for_column(column)
    dim_cols, other_cols = _split_grouping_columns(by, dimension)
    if partials is None:
        totals = star.ignoring(dimension_columns(dimension)).totals(
            [*other_cols, column], _REVENUE
        )
    else:
        totals = merge_partials(partials, [*other_cols, column], _REVENUE)
    last_members = (
        star.members(dimension).groupBy(*dim_cols).agg(F.max(column).alias(name_col))
    )
    revenues = totals.where(F.isnotnull(column)).withColumnsRenamed(
        {column: name_col, "revenue": revenue_col}
    )
    return attach_totals(
        attach_totals(groups, last_members, dim_cols), revenues, [*other_cols, name_col]
    )


def last_member_revenues(star: Star, by: Sequence[str]) -> DataFrame:
    """Compute ``revenue`` and all ``LAST_MEMBERS`` measures per group in a single fact table scan.

    Dimension slicers are not supported: the measures ignore different ones, so they could not share the scan.
    """
    if any(dimension_for_column(column) for column in star.slicers.chosen()):
        raise ValueError(
            "use evaluate_measures for these measures under product or retailer slicers"
        )
    partials = materialize(
        star.totals(list(dict.fromkeys([*by, *LAST_MEMBERS])), _REVENUE)
    )
    groups = merge_partials(partials, by, _REVENUE)
    for column in LAST_MEMBERS:
        groups = with_last_member(groups, star, by, column, partials)
    return groups


def product_ranks(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Rank every ``sku_key`` by revenue and by units, within each group of the non-product columns ``by``.

    Product slicers are ignored, and products without sales are ranked with totals of 0.
    ``revenue_percentile`` ranges from 0 (highest revenue) to 1.
    """
    all_products_star = star.ignoring(dimension_columns(PRODUCTS))
    sums = {"total_revenue": Sum("revenue"), "total_units_sold": Sum("units_sold")}
    totals = materialize(_member_totals(all_products_star, PRODUCTS, by, sums))
    ranked = with_ranks(
        totals,
        by,
        {"revenue_rank": "total_revenue", "sales_rank": "total_units_sold"},
        "members",
    )
    other_product_count = star.dim_sku.agg(F.count("*") - 1).scalar()
    return (
        ranked.where(F.isnotnull("sku_key"))
        .withColumn(
            "revenue_percentile", ratio(F.col("revenue_rank") - 1, other_product_count)
        )
        .drop("members")
    )


def revenue_concentration(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Compute the revenue of the top 10% of retailers in each group (at least one retailer, including ties)."""
    rank_counts = compute_rank_counts(
        _member_totals(star, RETAILERS, by, _REVENUE), by, "revenue", "members"
    )
    is_top_decile = F.expr("ahead < greatest(1, peers div 10)")
    revenue = F.col("revenue") * F.col("ties")
    return rank_counts.groupBy(*by).agg(
        F.max("peers").alias("retailers"),
        F.sum(F.when(is_top_decile, F.col("ties"))).alias("top_retailers"),
        F.sum(F.when(is_top_decile, revenue))
        .cast("decimal(28,4)")
        .alias("revenue_concentration"),
        F.sum(revenue).cast("decimal(28,4)").alias("total_revenue"),
    )


def active_retailers(star: Star, by: Sequence[str]) -> DataFrame:
    """Count distinct known retailers with a fact where ``units_sold > 0``. Groups with none are omitted."""
    positive_sales = star.requiring(RETAILERS).where("units_sold > 0")
    return positive_sales.totals(by, {"active_retailers": Distinct("retailer_key")})


def retailer_activity(star: Star, by: Sequence[str] = ("us_region",)) -> DataFrame:
    """Count active and inactive retailers for each month with facts, grouped by the retailer columns ``by``.

    The months are collected into a single array, whose size is bounded by the number of calendar months.
    """
    months = (
        star.rows("month_start").distinct().agg(F.collect_list("month_start")).scalar()
    )
    retailer_counts = (
        star.members(RETAILERS).groupBy(*by).count().withColumn("months", months)
    )
    keys = ["month_start", *by]
    month_spine = retailer_counts.select(
        F.explode("months").alias("month_start"), *by, "count"
    )
    active_count = zero_if_null("active_retailers")
    return attach_totals(month_spine, active_retailers(star, keys), keys).select(
        *keys,
        active_count.alias("active_retailers"),
        (F.col("count") - active_count).alias("inactive_retailers"),
    )


def _split_grouping_columns(
    by: Sequence[str], dimension: Dimension
) -> tuple[list[str], list[str]]:
    """Split the grouping columns into those that belong to ``dimension`` and the rest."""
    dim_cols = [column for column in by if column in dimension_columns(dimension)]
    return dim_cols, [column for column in by if column not in dim_cols]


def _member_totals(
    star: Star, dimension: Dimension, by: Sequence[str], sums: Aggregates
) -> DataFrame:
    """Compute ``sums`` per group and sliced member, defaulting to 0, with a ``members`` weight column.

    If ``by`` includes columns outside the dimension, listing every member in every group would need a cross join.
    Instead, one null-key row per group represents all members without sales, and ``members`` holds their count.
    """
    dim_cols, other_cols = _split_grouping_columns(by, dimension)
    members = star.members(dimension)
    grain = list(dict.fromkeys([*by, dimension.key]))
    if other_cols:
        sales = materialize(star.requiring(dimension).totals(grain, sums))
        counts = attach_totals(
            sales.groupBy(*by).count(),
            members.groupBy(*dim_cols).agg(F.count("*").alias("size")),
            dim_cols,
        )
        without_sales = counts.selectExpr(*by, "size - count AS members").where(
            "members > 0"
        )
        totals = union_all([sales.withColumn("members", F.lit(1)), without_sales])
    else:
        sales = star.ignoring(dimension_columns(dimension)).totals(
            [dimension.key], sums
        )
        totals = (
            members.select(*grain)
            .join(sales, dimension.key, "left")
            .withColumn("members", F.lit(1))
        )
    return totals.withColumns({name: zero_if_null(name) for name in sums})
