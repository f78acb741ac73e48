"""Revenue driver analysis: attributes associated with high revenue and with changes in revenue.

A factor is an attribute such as ``brand``, and a member is one of its values.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.functions.arithmetic import mean, zero_if_null, ratio
from demandyard.operators.aggregates import Aggregates, Count, Sum, merge_partials
from demandyard.operators.frames import literal_dataframe, union_all
from demandyard.operators.ranking import with_ranks
from demandyard.operators.slicers import Period
from demandyard.operators.star import Star, dimension_for_column
from demandyard.session import checkpoint

FACTORS = ("brand", "category", "pack_type", "channel", "us_region")


def key_influencers(
    star: Star, factors: Sequence[str] = (*FACTORS, "promotion_flag")
) -> DataFrame:
    """Return each member's mean revenue per fact row and its ``lift`` over the overall mean, excluding null revenue."""
    aggregates = {"fact_rows": Count(), "revenue": Sum("revenue")}
    members = checkpoint(
        _aggregate_by_factor(star.where("revenue IS NOT NULL"), factors, aggregates)
    )
    overall_mean = members.where(F.col("factor") == factors[0]).agg(
        mean(F.sum("revenue"), F.sum("fact_rows"))
    )
    member_mean = mean(F.col("revenue"), F.col("fact_rows"))
    lift = ratio(member_mean, overall_mean.scalar())
    return members.select(
        "factor",
        "member",
        "fact_rows",
        member_mean.alias("mean_revenue"),
        lift.alias("lift"),
    )


def revenue_change_drivers(
    star: Star, before: Period, after: Period, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Return each member's revenue change between two periods, its share of the total change and its rank by magnitude."""
    filtered_star, aggregates = _prepare_period_comparison(star, before, after)
    changes = _with_revenue_change(
        _aggregate_by_factor(filtered_star, factors, aggregates)
    )
    members = checkpoint(changes.withColumn("size", F.abs("revenue_change")))
    total_change = members.where(F.col("factor") == factors[0]).agg(
        F.sum("revenue_change")
    )
    share = ratio(F.col("revenue_change"), total_change.scalar())
    ranked_df = with_ranks(members, ["factor"], {"driver_rank": "size"})
    return ranked_df.select(
        *changes.columns, share.alias("change_share"), "driver_rank"
    )


def revenue_decomposition_tree(
    star: Star, before: Period, after: Period, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Return a greedy drill-down path, choosing the member with the lowest revenue change among the remaining factors.

    The fact table is scanned once and aggregated per combination of members. Each step queries those aggregates and
    collects a single row. Ties are broken by factor name, then by member, with nulls last.
    """
    filtered_star, aggregates = _prepare_period_comparison(star, before, after)
    totals = checkpoint(
        _cast_factors_to_string(filtered_star.totals(factors, aggregates), factors)
    )
    schema = (
        _with_revenue_change(_aggregate_by_member(totals, factors, aggregates))
        .select(F.lit(0).alias("depth"), "*")
        .schema
    )

    path, remaining_factors = [], list(factors)
    while remaining_factors:
        candidates = _with_revenue_change(
            _aggregate_by_member(totals, remaining_factors, aggregates)
        )
        worst_row = candidates.orderBy(
            "revenue_change", "factor", F.asc_nulls_last("member")
        ).first()
        if worst_row is None:
            break
        path.append((len(path) + 1, *worst_row))
        remaining_factors.remove(worst_row.factor)
        totals = totals.where(F.col(worst_row.factor).eqNullSafe(worst_row.member))
    return literal_dataframe(star.spark, path, schema)


def _prepare_period_comparison(
    star: Star, before: Period, after: Period
) -> tuple[Star, Aggregates]:
    aggregates = {
        "revenue_before": Sum("revenue", where=before.condition()),
        "revenue_after": Sum("revenue", where=after.condition()),
    }
    return (
        star.during(before.spanning(after)).where(
            f"({before.condition()}) OR ({after.condition()})"
        ),
        aggregates,
    )


def _with_revenue_change(totals: DataFrame) -> DataFrame:
    before = zero_if_null("revenue_before")
    after = zero_if_null("revenue_after")
    change = (after - before).cast("decimal(28,4)")
    return totals.withColumns(
        {"revenue_before": before, "revenue_after": after, "revenue_change": change}
    )


def _aggregate_by_factor(
    star: Star, factors: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Totals per factor and member. Each table's factors are totalled apart, so no step joins both dimensions."""
    factors_by_table = defaultdict(list)
    for factor in factors:
        factors_by_table[dimension_for_column(factor)].append(factor)
    return union_all(
        _aggregate_by_member(
            _cast_factors_to_string(star.totals(columns, aggregates), columns),
            columns,
            aggregates,
        )
        for columns in factors_by_table.values()
    )


def _cast_factors_to_string(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    return df.withColumns({factor: F.col(factor).cast("string") for factor in factors})


def _aggregate_by_member(
    totals: DataFrame, factors: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    unpivoted_df = totals.unpivot(list(aggregates), list(factors), "factor", "member")
    return merge_partials(unpivoted_df, ["factor", "member"], aggregates)
