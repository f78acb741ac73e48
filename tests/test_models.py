"""Tests for fitted models on synthetic data with known results and on holdout data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from demandyard import Period, read_star
from demandyard.analytics.elasticity import estimate_price_elasticity
from demandyard.analytics.high_sales import ATTRIBUTES, fit_high_sales_model
from demandyard.analytics.isolation_forest import fit_isolation_forest
from demandyard.operators.frames import literal_dataframe
from demandyard.plans import analysis
from tests.comparing import collect_tuples
from tests.extracts import records, make_star


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def compute_anomaly_scores(spark, values, partitions=1):
    df = literal_dataframe(
        spark, enumerate(values), "id int, amount double"
    ).repartition(partitions)
    scored_df = fit_isolation_forest(df, "amount", ["id"]).score(df, "amount")
    return np.array(
        [score for _, score in collect_tuples(scored_df, "id anomaly_score")]
    )


def test_high_sales_model_outperforms_pack_type_baseline_on_holdout(spark, sample_dir):
    star = read_star(spark, sample_dir).where("revenue IS NOT NULL")
    train = star.during(Period(last=date(2024, 12, 31)))
    holdout = star.during(Period(first=date(2025, 1, 1)))
    model = fit_high_sales_model(train)

    train_pdf = train.rows("pack_type", "revenue").toPandas().fillna("")
    positive_rates = (
        (train_pdf.revenue > model.threshold).groupby(train_pdf.pack_type).mean()
    )
    scored_pdf = (
        model.score(holdout)
        .join(holdout.rows("fact_key", *ATTRIBUTES), "fact_key")
        .toPandas()
    )
    baseline_scores = scored_pdf.pack_type.fillna("").map(positive_rates).fillna(0)

    assert area_under_curve(
        scored_pdf.probability, scored_pdf.is_high
    ) > area_under_curve(baseline_scores, scored_pdf.is_high)
    assert (
        scored_pdf.groupby(list(ATTRIBUTES), dropna=False).probability.nunique().max()
        == 1
    )
    importances = dict(model.influences().collect())
    assert importances.keys() == set(ATTRIBUTES) and all(
        importance >= 0 for importance in importances.values()
    )


@pytest.mark.parametrize(
    "promotion_matters", [False, True], ids=["only the pack type", "also the promotion"]
)
def test_high_sales_model_handles_high_cardinality_pack_type(spark, promotion_matters):
    rng, row_count = np.random.default_rng(0), 12_000
    sales = pd.DataFrame(
        {
            "sku_key": rng.integers(300, size=row_count),
            "promotion_flag": rng.random(row_count) < 0.5,
        }
    )
    is_likely_high = (sales.sku_key % 12 == 0) & (
        sales.promotion_flag | (not promotion_matters)
    )
    is_high = rng.random(row_count) < np.where(is_likely_high, 0.9, 0.01)
    sales = sales.assign(fact_key=range(row_count), revenue=np.where(is_high, 100, 1))
    sales["retailer_key"] = rng.integers(5, size=row_count)
    skus = records(
        "sku_key pack_type category",
        *((key, f"pack {key}", f"kind {key % 7}") for key in range(300)),
    )
    retailers = records(
        "retailer_key channel n_stores",
        *((key, f"channel {key}", key) for key in range(5)),
    )
    train, holdout = (
        make_star(spark, split.to_dict("records"), skus, retailers)
        for split in (sales[::2], sales[1::2])
    )

    scored_pdf = (
        fit_high_sales_model(train)
        .score(holdout)
        .toPandas()
        .sort_values("fact_key", ignore_index=True)
    )

    positive_rates = (sales[::2].revenue > 1).groupby(sales.sku_key).mean()
    baseline_auc = area_under_curve(
        sales[1::2].sku_key.map(positive_rates).fillna(0).reset_index(drop=True),
        scored_pdf.is_high,
    )
    assert (
        area_under_curve(scored_pdf.probability, scored_pdf.is_high)
        >= baseline_auc
        > 0.85
    )


def test_feature_importances_are_published(spark, sample_dir, warehouse, monkeypatch):
    monkeypatch.setattr(analysis, "new_warehouse", lambda _: warehouse)
    analysis.high_sales_model(spark, sample_dir)
    importances = dict(warehouse.published("high_sales_influences").read().collect())
    assert (
        importances.keys() == set(ATTRIBUTES)
        and importances["list_price"] > importances["us_region"] > 0
    )


def test_probability_is_zero_without_positive_labels(spark):
    star = make_star(spark, records("fact_key revenue", (1, 5), (2, 5)))
    model = fit_high_sales_model(star)
    assert collect_tuples(model.score(star)) == [(1, False, 0), (2, False, 0)]
    assert {importance for _, importance in model.influences().collect()} == {0}


def test_isolation_forest_scores_outliers_higher_regardless_of_partitioning(spark):
    values = np.random.default_rng(1).lognormal(5, 1, 30_000)
    scores = compute_anomaly_scores(spark, values)
    scores_by_deviation = scores[np.argsort(abs(values - np.median(values)))]
    assert (
        scores_by_deviation[-300:].min()
        > 0.6
        > 0.5
        > scores_by_deviation[:15_000].mean()
    )
    assert (scores == compute_anomaly_scores(spark, values, partitions=5)).all()


def test_isolation_forest_scores_match_expected_path_lengths(spark):
    # The first split isolates 100 in 99% of trees and 0 in the rest; the middle value always needs two splits.
    path_lengths = np.array([1.99, 2, 1.01])
    expected = 2 ** (-path_lengths / (2 * (math.log(2) + np.euler_gamma) - 4 / 3))
    assert compute_anomaly_scores(spark, [0.0, 1.0, 100.0]) == pytest.approx(
        expected, abs=0.02
    )


@pytest.mark.parametrize(
    "values", [[7.0], [7.0] * 300], ids=["one value", "equal values"]
)
def test_isolation_forest_returns_neutral_scores_for_constant_input(spark, values):
    assert set(compute_anomaly_scores(spark, values)) == {0.5}


def test_elasticity_recovers_a_power_law_at_any_price_level(spark):
    sales = [
        (level, level * price, 3600 // price**2)
        for level in (1, 1000)
        for price in (1, 2, 3, 5)
    ]
    elasticity_df = estimate_price_elasticity(
        make_star(
            spark,
            records("sku_key avg_price units_sold", *sales, (1, 0, 5), (1, 4, -1)),
        )
    )
    assert collect_tuples(elasticity_df) == [
        (level, 4, pytest.approx(-2), pytest.approx(math.log(3600 * level**2)))
        for level in (1, 1000)
    ]
