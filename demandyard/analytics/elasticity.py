"""Price elasticity of demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.operators.star import Star


def estimate_price_elasticity(
    star: Star, by: Sequence[str] = ("sku_key",)
) -> DataFrame:
    """Fit a least-squares regression of log units on log price per group, using facts with positive units and price.

    A group needs at least two distinct prices and two distinct unit counts. The fit uses built-in aggregates, so it
    is partially aggregated before the shuffle.
    """
    valid_df = star.where("units_sold > 0 AND avg_price > 0").rows(
        *by, "units_sold", "avg_price"
    )
    slope = F.regr_slope("log_units", "log_price")
    has_variance = (F.min("avg_price") < F.max("avg_price")) & (
        F.min("units_sold") < F.max("units_sold")
    )
    return (
        valid_df.selectExpr(
            "*", "ln(units_sold) AS log_units", "ln(avg_price) AS log_price"
        )
        .groupBy(*by)
        .agg(
            F.count("*").alias("observations"),
            slope.alias("elasticity"),
            (F.avg("log_units") - slope * F.avg("log_price")).alias("intercept"),
            has_variance.alias("varies"),
        )
        .where("varies")
        .drop("varies")
    )
