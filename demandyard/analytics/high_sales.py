"""Logistic regression that predicts high-revenue facts from product, retailer and promotion attributes.

Categorical attributes are target-encoded as the difference in log-odds between a value's positive (high-revenue) rate
and the overall rate. Encodings are joined from a lookup table, so there is no limit on cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.operators.aggregates import Count
from demandyard.operators.joins import SkewDetector, lookup_join
from demandyard.operators.ranking import exact_percentiles
from demandyard.operators.star import Star
from demandyard.session import materialize

CATEGORICAL_ATTRIBUTES = (
    "promotion_flag",
    "category",
    "pack_type",
    "us_region",
    "channel",
)
NUMERIC_ATTRIBUTES = ("list_price", "n_stores")
ATTRIBUTES = (*CATEGORICAL_ATTRIBUTES, *NUMERIC_ATTRIBUTES)

# The attribute whose unsmoothed positive rate is the baseline the model must outperform.
BASELINE_ATTRIBUTE = "pack_type"
# Each value's positive rate is smoothed with this many pseudo-observations at the overall rate.
PRIOR_WEIGHT = 2
REGULARIZATION = 1e-4
NUM_FOLDS = 3
_SCORE_DECIMALS = 4


class Feature(NamedTuple):
    """A model input: a categorical weight of ``evidence``, or a numeric attribute's ``log`` or ``missing`` indicator."""

    attribute: str
    term: str

    def value(self) -> Column:
        """Return the feature as a non-null numeric column."""
        if self.attribute in CATEGORICAL_ATTRIBUTES:
            return F.col(f"{self.attribute}_evidence")
        log_value = F.log(F.col(self.attribute).cast("double"))
        return (
            log_value.isNull().cast("double")
            if self.term == "missing"
            else F.coalesce(log_value, F.lit(0.0))
        )


_FEATURES = (
    *(Feature(name, "evidence") for name in CATEGORICAL_ATTRIBUTES),
    *(
        Feature(name, term)
        for name in NUMERIC_ATTRIBUTES
        for term in ("log", "missing")
    ),
)


@dataclass(frozen=True)
class ValueCounts:
    """Per-fold total (``facts``) and positive (``high``) training counts for each ``attribute`` and ``value``."""

    table: DataFrame
    overall_share: float

    @classmethod
    def of(cls, examples: DataFrame, overall_share: float) -> ValueCounts:
        """Build the counts from weighted examples."""
        keyed_df = examples.select(
            "fold",
            "is_high",
            "facts",
            *(_null_safe_join_key(name).alias(name) for name in CATEGORICAL_ATTRIBUTES),
        )

        def count_per_fold(condition: str) -> Column:
            return F.array(
                *(
                    F.expr(f"sum(if(fold = {fold} AND {condition}, facts, 0))")
                    for fold in range(NUM_FOLDS)
                )
            )

        counts = F.struct(
            count_per_fold("is_high").alias("high"),
            count_per_fold("true").alias("facts"),
        ).alias("counts")
        unpivoted_df = keyed_df.unpivot(
            ["fold", "is_high", "facts"],
            list(CATEGORICAL_ATTRIBUTES),
            "attribute",
            "value",
        )
        return cls(
            materialize(unpivoted_df.groupBy("attribute", "value").agg(counts)),
            overall_share,
        )

    def attach(self, df: DataFrame, holdout_fold: Column | None = None) -> DataFrame:
        """Add ``_share`` (positive rate) and ``_evidence`` columns per categorical attribute, both 0 for unseen values.

        For training examples, ``holdout_fold`` excludes the row's own fold to prevent target leakage on rare values.
        """
        df = df.withColumns(
            {
                f"{name}_value": _null_safe_join_key(name)
                for name in CATEGORICAL_ATTRIBUTES
            }
        )
        skew_detector = SkewDetector(
            df, *([f"{name}_value"] for name in CATEGORICAL_ATTRIBUTES)
        )
        for name in CATEGORICAL_ATTRIBUTES:
            lookup_df = self.table.where(F.col("attribute") == name).selectExpr(
                f"value AS {name}_value", "counts"
            )
            positive_count, total_count = (
                _sum_out_of_fold(F.col("counts")[field], holdout_fold)
                for field in ("high", "facts")
            )
            smoothed_rate = (positive_count + PRIOR_WEIGHT * self.overall_share) / (
                total_count + PRIOR_WEIGHT
            )
            encoded_cols = {
                f"{name}_share": positive_count / F.greatest(total_count, F.lit(1)),
                f"{name}_evidence": _logit(smoothed_rate)
                - _logit(F.lit(self.overall_share)),
            }
            df = (
                lookup_join(df, lookup_df, [f"{name}_value"], probe=skew_detector)
                .withColumns(encoded_cols)
                .drop("counts")
            )
        return df


@dataclass(frozen=True)
class HighSalesModel:
    """A fitted model with its high-revenue threshold, target-encoding counts, coefficients and training examples.

    Without ``weights``, the predicted probability is the positive rate for the row's ``BASELINE_ATTRIBUTE`` value.
    """

    threshold: Decimal
    counts: ValueCounts
    examples: DataFrame
    intercept: float = 0.0
    weights: Mapping[Feature, float] | None = None

    def score(self, star: Star) -> DataFrame:
        """Return the actual label and the probability predicted from attributes for each fact with non-null revenue."""
        facts = self.counts.attach(
            star.where("revenue IS NOT NULL").rows("fact_key", "revenue", *ATTRIBUTES)
        )
        is_high = F.col("revenue") > F.lit(self.threshold)
        return facts.select(
            "fact_key",
            is_high.alias("is_high"),
            self._probability().alias("probability"),
        )

    def influences(self) -> DataFrame:
        """Return each attribute's importance: the standard deviation of its log-odds contribution over the training facts."""
        contributions = self.examples.select(
            "facts", *(self._contribution(name).alias(name) for name in ATTRIBUTES)
        )
        variance = "sum(facts * part * part) / sum(facts) - pow(sum(facts * part) / sum(facts), 2)"
        influence = F.expr(f"sqrt(greatest({variance}, 0))").alias("influence")
        return (
            contributions.unpivot("facts", list(ATTRIBUTES), "attribute", "part")
            .groupBy("attribute")
            .agg(influence)
        )

    def area_under_curve(self) -> float:
        """Compute ROC AUC on the training examples using out-of-fold encodings."""
        bins = self.examples.groupBy(F.round(self._probability(), _SCORE_DECIMALS))
        counts = bins.agg(
            F.expr("sum(if(is_high, facts, 0))"), F.expr("sum(if(is_high, 0, facts))")
        ).collect()
        u_statistic = total_positives = total_negatives = 0
        for _, positives, negatives in sorted(counts):
            u_statistic += positives * (total_negatives + negatives / 2)
            total_positives = total_positives + positives
            total_negatives = total_negatives + negatives
        return u_statistic / (total_positives * total_negatives)

    def _probability(self) -> Column:
        if not self.weights:
            return F.col(f"{BASELINE_ATTRIBUTE}_share")
        return 1 / (
            1 + F.exp(-sum(map(self._contribution, ATTRIBUTES), F.lit(self.intercept)))
        )

    def _contribution(self, attribute: str) -> Column:
        weights = (
            {Feature(BASELINE_ATTRIBUTE, "evidence"): 1.0}
            if self.weights is None
            else self.weights
        )
        terms = (
            feature.value() * weight
            for feature, weight in weights.items()
            if feature.attribute == attribute
        )
        return sum(terms, F.lit(0.0))


def fit_high_sales_model(
    training_star: Star, quantile: float = 0.9
) -> HighSalesModel | None:
    """Fit the model on facts with non-null revenue, or return ``None`` if there are none.

    A fact is positive if its revenue exceeds the nearest-rank ``quantile``. Facts with the same attributes, fold and
    label are aggregated into one weighted example, so iterations do not rescan the fact table. If the full model does
    not clearly outperform ``BASELINE_ATTRIBUTE`` alone, the other attributes are treated as noise and dropped.
    """
    filtered_star = training_star.where("revenue IS NOT NULL")
    percentile = exact_percentiles(
        filtered_star.rows("revenue"), "revenue", [quantile]
    ).first()
    if percentile is None:
        return None

    examples = materialize(_build_weighted_examples(filtered_star, percentile.nearest))
    positive_count = examples.where("is_high").agg(F.sum("facts")).first()[0] or 0
    counts = ValueCounts.of(
        examples, (positive_count + 0.5) / (percentile["values"] + 1)
    )
    baseline = HighSalesModel(
        percentile.nearest, counts, materialize(counts.attach(examples, F.col("fold")))
    )
    if not positive_count:
        return replace(baseline, weights={})

    training_df = baseline.examples.select(
        array_to_vector(F.array(*(feature.value() for feature in _FEATURES))).alias(
            "features"
        ),
        F.col("is_high").cast("double").alias("label"),
        "facts",
    )
    regression = LogisticRegression(
        weightCol="facts", regParam=REGULARIZATION, standardization=False, tol=1e-4
    )
    lr_model = regression.fit(training_df)
    weights = dict(zip(_FEATURES, lr_model.coefficients.toArray().tolist()))
    model = replace(baseline, intercept=lr_model.intercept, weights=weights)
    # Upper bound on the standard error of the AUC.
    min_auc_gain = 0.5 / math.sqrt(positive_count)
    return (
        model
        if model.area_under_curve() > baseline.area_under_curve() + min_auc_gain
        else baseline
    )


def _build_weighted_examples(star: Star, threshold: Decimal) -> DataFrame:
    fold_labels = {
        f"facts_{fold}_{is_high}": (fold, is_high)
        for fold in range(NUM_FOLDS)
        for is_high in (True, False)
    }
    counts = {
        name: Count(
            where=f"pmod(xxhash64(fact_key), {NUM_FOLDS}) = {fold} AND (revenue > {threshold:f}) = {is_high}"
        )
        for name, (fold, is_high) in fold_labels.items()
    }
    stack_args = ", ".join(
        f"{fold}, {is_high}, {name}" for name, (fold, is_high) in fold_labels.items()
    )
    stack_expr = f"stack({len(fold_labels)}, {stack_args}) AS (fold, is_high, facts)"
    return (
        star.totals(ATTRIBUTES, counts)
        .selectExpr(*ATTRIBUTES, stack_expr)
        .where("facts > 0")
    )


def _null_safe_join_key(attribute: str) -> Column:
    """Wrap an attribute in a struct so that null values match when it is used as a join key."""
    return F.struct(F.col(attribute).cast("string").alias("text"))


def _sum_out_of_fold(counts: Column, holdout_fold: Column | None) -> Column:
    total = sum(counts[i] for i in range(NUM_FOLDS))
    return F.coalesce(
        total if holdout_fold is None else total - counts[holdout_fold], F.lit(0)
    )


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
