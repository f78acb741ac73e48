"""Data quality checks for the star schema. Parquet has no key constraints, so these keep bad loads out of reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.functions.arithmetic import mean, zero_if_null, ratio
from demandyard.functions.keys import is_blank, normalize_key
from demandyard.operators.frames import labelled_union, combine_summaries
from demandyard.operators.joins import (
    SkewDetector,
    broadcast_limit,
    fits_broadcast,
    lookup_join,
)
from demandyard.operators.star import Star
from demandyard.schemas import (
    FACT_GRAIN,
    MEASURE_COLUMNS,
    PRODUCTS,
    RETAILERS,
    Dimension,
)
from demandyard.session import materialize
from demandyard.status import FAILED, SUCCESS, WARNING

# A price is a mismatch when it deviates from the list price by more than this fraction.
PRICE_TOLERANCE = Decimal("0.5")

_MISSING_FLAGS = {PRODUCTS: "missing_sku", RETAILERS: "missing_retailer"}
_IS_ORPHAN = "missing_sku OR missing_retailer"

STAR_SIZE = ("dim_sku_rows", "dim_retailer_rows", "fact_rows", "revenue")


class QualityCheck(NamedTuple):
    """A check on one ``quality_counts`` metric, with its target table and severity."""

    name: str
    table: str
    critical: bool
    fires_at_zero: bool = False

    def fires(self) -> Column:
        """Return a condition that is true when the count violates this check."""
        return F.col(self.name) == 0 if self.fires_at_zero else F.col(self.name) > 0

    def status(self, count: int) -> str:
        """Return the quality gate status for the observed ``count``."""
        if (count == 0) != self.fires_at_zero:
            return SUCCESS
        return FAILED if self.critical else WARNING


# Quality gates that determine whether a load passes.
GATES = (
    QualityCheck("dim_sku_rows", "dim_sku", critical=True, fires_at_zero=True),
    QualityCheck(
        "dim_retailer_rows", "dim_retailer", critical=True, fires_at_zero=True
    ),
    QualityCheck("fact_rows", "fact_demand", critical=True, fires_at_zero=True),
    QualityCheck("orphan_facts", "fact_demand", critical=True),
    QualityCheck("negative_units", "fact_demand", critical=False),
)

# Checks that raise an alert.
ALERTS = (
    *GATES,
    QualityCheck("price_mismatches", "fact_demand", critical=False),
    QualityCheck("missing_sku", "dim_sku", critical=False),
    QualityCheck("missing_retailer_id", "dim_retailer", critical=False),
)


def star_size(star: Star) -> DataFrame:
    """Return one row with each table's row count and the total revenue."""
    fact_stats_df = star.fact_demand.agg(
        F.count("*").alias("fact_rows"), F.sum("revenue").alias("revenue")
    )
    return combine_summaries([*_dimension_counts(star), fact_stats_df]).select(
        *STAR_SIZE
    )


def gate_counts(star: Star) -> DataFrame:
    """Return one row of quality gate metrics: row counts, blank keys, orphan facts and negative units."""
    fact_stats_df = _with_orphan_flags(star).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(F.expr(_IS_ORPHAN)).alias("orphan_facts"),
        F.count_if(F.col("units_sold") < 0).alias("negative_units"),
    )
    return combine_summaries([*_dimension_counts(star), fact_stats_df])


def quality_counts(star: Star) -> DataFrame:
    """Compute ``gate_counts`` plus duplicate product keys, price mismatches, latest date and revenue in one pass.

    A single lookup join adds the product's list price to each fact. Facts are then aggregated by retailer, so only
    those aggregates are joined to the retailer dimension.
    """
    unfiltered = Star(star.fact_demand, star.dim_sku, star.dim_retailer)
    priced_df = unfiltered.rows(
        "retailer_key",
        "demand_date",
        "units_sold",
        "avg_price",
        "revenue",
        "list_price",
        "in_dim_sku",
    )
    retailer_stats_df = priced_df.groupBy("retailer_key").agg(
        F.count("*").alias("fact_rows"),
        F.count_if(F.isnull("in_dim_sku")).alias("orphan_facts"),
        F.count_if(F.col("units_sold") < 0).alias("negative_units"),
        F.count_if(_is_mispriced(PRICE_TOLERANCE)).alias("price_mismatches"),
        F.max("demand_date").alias("max_fact_date"),
        F.sum("revenue").alias("revenue"),
    )
    count_cols = ["fact_rows", "orphan_facts", "negative_units", "price_mismatches"]
    fact_stats_df = (
        retailer_stats_df.join(unfiltered.members(RETAILERS), "retailer_key", "left")
        .withColumn(
            "orphan_facts", F.expr("if(in_dim_retailer, orphan_facts, fact_rows)")
        )
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in count_cols),
            F.max("max_fact_date").alias("max_fact_date"),
            F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
        )
    )
    duplicates_df = duplicate_natural_keys(star.dim_sku, PRODUCTS).agg(
        F.count("*").alias("duplicate_sku_keys")
    )
    size_cols = ["dim_sku_rows", "dim_retailer_rows", "fact_rows"]
    integrity_cols = [
        "missing_sku",
        "missing_retailer_id",
        "duplicate_sku_keys",
        "orphan_facts",
    ]
    value_cols = ["negative_units", "price_mismatches", "max_fact_date", "revenue"]
    return combine_summaries(
        [*_dimension_counts(star), duplicates_df, fact_stats_df]
    ).select(*size_cols, *integrity_cols, *value_cols)


def evaluate_gates(counts_df: DataFrame) -> DataFrame:
    """Return each quality gate's count and status. ``run_succeeded`` is false only if a critical gate failed."""
    checks = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.col(check.name).alias("observed"),
            F.when(check.fires(), FAILED if check.critical else WARNING)
            .otherwise(SUCCESS)
            .alias("status"),
        )
        for check in GATES
    ]
    has_critical_failure = F.greatest(
        *(check.fires() for check in GATES if check.critical)
    )
    return counts_df.select(
        F.inline(F.array(*checks)), (~has_critical_failure).alias("run_succeeded")
    )


def compose_alerts(counts_df: DataFrame, now: datetime) -> DataFrame:
    """Build one alert message per triggered check. Delivery is left to the caller."""
    checks = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.col(check.name).alias("observed"),
            F.when(check.fires(), "Critical" if check.critical else "Warning").alias(
                "severity"
            ),
        )
        for check in ALERTS
    ]
    body_template = f"Data Quality Alert\nTime: {now:%Y-%m-%d %H:%M:%S}\nSeverity: %s\nIssue: %s is %d"
    return (
        counts_df.select(F.inline(F.array(*checks)))
        .where(F.isnotnull("severity"))
        .withColumn("subject", F.format_string("DW Alert: %s", "severity"))
        .withColumn(
            "body", F.format_string(body_template, "severity", "check_name", "observed")
        )
    )


def orphan_facts(star: Star) -> DataFrame:
    """Return one row per fact whose product or retailer is missing, with a flag for each dimension."""
    orphans_df = _with_orphan_flags(star).where(_IS_ORPHAN)
    return orphans_df.select(
        "fact_key", *FACT_GRAIN, "revenue", *_MISSING_FLAGS.values()
    )


def price_mismatches(star: Star, tolerance: Decimal = PRICE_TOLERANCE) -> DataFrame:
    """Return facts that deviate from a positive list price by more than ``tolerance``; ``pct_diff`` is a fraction."""
    prices_df = star.requiring(PRODUCTS).rows("fact_key", "avg_price", "list_price")
    return prices_df.where(_is_mispriced(tolerance)).select(
        "fact_key",
        F.col("avg_price").alias("fact_price"),
        F.col("list_price").alias("dim_price"),
        ratio(_price_difference(), F.col("list_price")).alias("pct_diff"),
    )


def duplicate_natural_keys(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the normalized natural keys that occur more than once, with their row count in ``cnt``."""
    normalized_keys = [
        normalize_key(name).alias(name) for name in dimension.natural_key
    ]
    return df.groupBy(*normalized_keys).agg(F.count("*").alias("cnt")).where("cnt > 1")


def duplicate_fact_grain(facts_df: DataFrame) -> DataFrame:
    """Return the date, product and retailer combinations that have more than one fact.

    ``versions`` counts distinct sets of measures, so 1 means exact duplicates. ``surplus_revenue`` is the revenue of
    all facts except the first. Duplicates are found on the three grain columns before any measures are compared.
    """
    duplicate_keys_df = materialize(
        facts_df.groupBy(*FACT_GRAIN).count().where("count > 1").drop("count")
    )
    versions_df = (
        lookup_join(facts_df, duplicate_keys_df, FACT_GRAIN, "left_semi")
        .groupBy(*FACT_GRAIN, *MEASURE_COLUMNS)
        .agg(F.count("*").alias("copies"), F.min("fact_key").alias("first_fact_key"))
    )
    revenue = zero_if_null("revenue")
    surplus_revenue = F.sum(revenue * F.col("copies")) - F.min_by(
        revenue, "first_fact_key"
    )
    return versions_df.groupBy(*FACT_GRAIN).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_fact_key").alias("first_fact_key"),
        surplus_revenue.cast("decimal(28,4)").alias("surplus_revenue"),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    counts_by_table = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return labelled_union("table_name", counts_by_table)


def completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row and cell counts and its percentage of non-null cells."""

    def count_cells(df: DataFrame) -> DataFrame:
        non_null_expr = " + ".join(f"count({name})" for name in df.columns)
        return df.selectExpr(
            "count(*) AS row_count",
            f"count(*) * {len(df.columns)} AS total_cells",
            f"{non_null_expr} AS filled_cells",
        )

    counts_df = labelled_union(
        "table_name", {name: count_cells(df) for name, df in tables.items()}
    )
    return counts_df.withColumn(
        "percent_non_null", mean(100 * F.col("filled_cells"), F.col("total_cells"))
    )


def _dimension_counts(star: Star) -> tuple[DataFrame, DataFrame]:
    sku_stats_df = star.dim_sku.agg(
        F.count("*").alias("dim_sku_rows"),
        F.count_if(is_blank("sku")).alias("missing_sku"),
    )
    retailer_stats_df = star.dim_retailer.agg(
        F.count("*").alias("dim_retailer_rows"),
        F.count_if(is_blank("retailer_id")).alias("missing_retailer_id"),
    )
    return sku_stats_df, retailer_stats_df


def _with_orphan_flags(star: Star) -> DataFrame:
    """Return the facts with one flag per dimension, set when the foreign key has no match.

    For a dimension above the broadcast threshold, the facts' distinct keys are anti-joined to it first. Only the
    unmatched keys are then looked up; a consistent warehouse has none, so the facts are not shuffled. With
    broadcasting disabled the facts would be shuffled anyway, so the extra pass is skipped.
    """
    facts_df = flagged_df = star.fact_demand
    detector = SkewDetector(facts_df, [PRODUCTS.key], [RETAILERS.key])
    for dimension, flag in _MISSING_FLAGS.items():
        keys_df = getattr(star, dimension.table).select(dimension.key)
        use_dimension_keys = fits_broadcast(keys_df) or broadcast_limit(star.spark) < 0
        if not use_dimension_keys:
            keys_df = materialize(
                facts_df.select(dimension.key)
                .distinct()
                .join(keys_df, dimension.key, "left_anti")
            )
        flagged_df = lookup_join(
            flagged_df,
            keys_df.withColumn(flag, F.lit(True)),
            [dimension.key],
            probe=detector,
        )
        flagged_df = flagged_df.withColumn(
            flag, F.isnull(flag) if use_dimension_keys else F.isnotnull(flag)
        )
    return flagged_df


def _price_difference() -> Column:
    return F.abs(F.col("avg_price") - F.col("list_price"))


def _is_mispriced(tolerance: Decimal) -> Column:
    return (F.col("list_price") > 0) & (
        _price_difference() > F.col("list_price") * F.lit(tolerance)
    )
