"""Approximate non-additive metrics, such as distinct counts and quantiles, with mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.functions.dates import explode_periods
from demandyard.operators.star import Star
from demandyard.schemas import MEASURE_COLUMNS, REVENUE_UNITS

# 2^14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL quantile sketch of this size has a normalized rank error below 0.1%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096

_SKETCHED_KEYS = {"retailers": "retailer_key", "skus": "sku_key"}


def daily_distinct_sketches(
    star: Star, group_by: Sequence[str] = ("category",)
) -> DataFrame:
    """Compute the fact count and HyperLogLog sketches of ``retailers`` and ``skus`` per day and group."""
    sketches = [
        F.hll_sketch_agg(key, HLL_PRECISION).alias(name)
        for name, key in _SKETCHED_KEYS.items()
    ]
    facts = star.rows("demand_date", *group_by, *_SKETCHED_KEYS.values())
    return facts.groupBy("demand_date", *group_by).agg(
        F.count("*").alias("fact_rows"), *sketches
    )


def roll_up_sketches(
    sketches: DataFrame, group_by: Sequence[str] = ("category",)
) -> DataFrame:
    """Merge the daily sketches to estimate distinct retailers and products per month, quarter and year."""

    def build_merge_exprs() -> list[Column]:
        return [
            F.sum("fact_rows").alias("fact_rows"),
            *(F.hll_union_agg(name).alias(name) for name in _SKETCHED_KEYS),
        ]

    monthly_sketches = sketches.groupBy(
        *group_by, F.trunc("demand_date", "month").alias("month_start")
    ).agg(*build_merge_exprs())
    keys = [*group_by, "period_level", "period_start"]
    periods = monthly_sketches.select(
        "*", explode_periods("month_start", ("month", "quarter", "year"))
    )
    estimates = [
        F.hll_sketch_estimate(name).alias(f"approx_{name}") for name in _SKETCHED_KEYS
    ]
    return (
        periods.groupBy(*keys)
        .agg(*build_merge_exprs())
        .select(*keys, "fact_rows", *estimates)
    )


def approximate_revenue_threshold(
    star: Star, group_by: Sequence[str] = ("category",), quantile: float = 0.9
) -> DataFrame:
    """Estimate the given ``quantile`` of fact revenue per group in a single pass.

    Revenue is scaled to integers of its smallest unit, so the sketch returns a stored value with no loss of precision.
    """
    sketch = F.kll_sketch_agg_bigint(
        (F.col("revenue") * REVENUE_UNITS).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    scaled_threshold = F.kll_sketch_get_quantile_bigint(sketch, F.lit(float(quantile)))
    threshold = (scaled_threshold.cast("decimal(18,0)") / REVENUE_UNITS).cast(
        MEASURE_COLUMNS["revenue"]
    )
    facts_with_revenue = star.where("revenue IS NOT NULL").rows(*group_by, "revenue")
    return facts_with_revenue.groupBy(*group_by).agg(
        F.count("*").alias("valued_facts"), threshold.alias("approx_threshold")
    )
