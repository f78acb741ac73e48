"""Daily revenue anomaly detection using robust z-scores (Iglewicz and Hoaglin, 1993)."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandyard.functions.arithmetic import ratio
from demandyard.operators.aggregates import Sum
from demandyard.operators.star import Star
from demandyard.schemas import REVENUE_UNITS

# The median absolute deviation of a standard normal distribution, and the conventional outlier threshold.
MAD_SCALE_FACTOR = Decimal("0.6745")
Z_SCORE_THRESHOLD = Decimal("3.5")


def daily_revenue(star: Star, by: Sequence[str] = ("retailer_key",)) -> DataFrame:
    """Sum revenue per group and day, excluding facts with null revenue."""
    return star.where("revenue IS NOT NULL").totals(
        [*by, "demand_date"], {"daily_revenue": Sum("revenue")}
    )


def detect_revenue_anomalies(
    star: Star,
    by: Sequence[str] = ("retailer_key",),
    cutoff: Decimal = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Return the days whose revenue has an absolute robust z-score above ``cutoff`` within their group.

    ``mad`` is the median absolute deviation; a group with a MAD of 0 has no anomalies. Medians and the threshold
    comparison are exact. Each group has one row per day, so the date range bounds the window partition size.
    """
    window = Window.partitionBy(*by)
    # Scale revenue to whole numbers of its smallest unit, which a double can represent and halve exactly.
    daily_df = daily_revenue(star, by).withColumn(
        "amount", (F.col("daily_revenue") * REVENUE_UNITS).cast("double")
    )
    deviation = F.col("amount") - F.col("centre")
    mad = F.col("spread")
    with_median = daily_df.withColumn("centre", F.median("amount").over(window))
    with_mad = with_median.withColumn("spread", F.median(F.abs(deviation)).over(window))

    threshold = Fraction(cutoff) / Fraction(MAD_SCALE_FACTOR)
    return with_mad.where(
        (mad > 0)
        & (F.abs(deviation) * threshold.denominator > mad * threshold.numerator)
    ).select(
        *by,
        "demand_date",
        "daily_revenue",
        (F.col("centre") / REVENUE_UNITS).alias("median_revenue"),
        (mad / REVENUE_UNITS).alias("mad"),
        (float(MAD_SCALE_FACTOR) * ratio(deviation, mad)).alias("score"),
    )
