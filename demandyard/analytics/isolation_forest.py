"""An isolation forest over one numeric column (Liu, Ting and Zhou, 2008).

Each tree is built on a fixed-size sample, so the number of values needed for fitting is independent of table
size. With a single feature, the forest reduces to a step function that Spark evaluates for each row with a
binary search, without a Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.operators.frames import literal_dataframe

ANOMALY_THRESHOLD = 0.5


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest that assigns ``scores[i]`` to values in the half-open interval ``[edges[i], edges[i + 1])``."""

    edges: list[float]
    scores: list[float]

    def score(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add an ``anomaly_score`` in (0, 1] and an ``is_anomaly`` flag to every row."""
        bucketizer = Bucketizer(splits=self.edges, inputCol="feature", outputCol="step")
        # Safe to broadcast: there is at most one bucket per sampled value, regardless of table size.
        bucket_scores = literal_dataframe(
            df.sparkSession, enumerate(self.scores), "step double, anomaly_score double"
        )
        return (
            bucketizer.transform(
                df.withColumn("feature", F.col(value_col).cast("double"))
            )
            .join(F.broadcast(bucket_scores), "step", "left")
            .select(
                *df.columns,
                "anomaly_score",
                (F.col("anomaly_score") > ANOMALY_THRESHOLD).alias("is_anomaly"),
            )
        )


def fit_isolation_forest(
    df: DataFrame,
    value_col: str,
    row_key: Sequence[str],
    num_trees: int = 100,
    sample_size: int = 256,
    seed: int = 0,
) -> IsolationForest:
    """Fit ``num_trees`` trees, each on ``sample_size`` values from ``value_col``. ``row_key`` identifies a row."""
    pool = _sample_values(
        df.where(F.isnotnull(value_col)),
        value_col,
        row_key,
        num_trees * sample_size,
        seed,
    )
    subsample_size = min(sample_size, len(pool))
    if subsample_size < 2:
        return IsolationForest(
            [-math.inf, 0.0, math.inf], [ANOMALY_THRESHOLD, ANOMALY_THRESHOLD]
        )

    rng = np.random.default_rng(seed)
    max_depth = math.ceil(math.log2(subsample_size))
    forest = [
        _build_tree(
            np.sort(rng.choice(pool, subsample_size, replace=False)), 0, max_depth, rng
        )
        for _ in range(num_trees)
    ]

    # Bucketizer requires at least two buckets; the edge at 0 guarantees this even if no tree has a split.
    lower_bounds = np.unique(
        np.concatenate([[-math.inf, 0.0], *(splits for splits, _ in forest)])
    )
    mean_path_lengths = np.mean(
        [
            np.take(lengths, np.searchsorted(splits, lower_bounds, side="right"))
            for splits, lengths in forest
        ],
        axis=0,
    )
    scores = np.round(
        2 ** (-mean_path_lengths / _average_path_length(subsample_size)), 12
    )
    return IsolationForest([*lower_bounds.tolist(), math.inf], scores.tolist())


def _sample_values(
    df: DataFrame, value_col: str, row_key: Sequence[str], size: int, seed: int
) -> np.ndarray:
    """Return the sorted values of the ``size`` lowest-hash rows, a uniform sample independent of partitioning.

    A hash threshold prefilters to about twice that many rows, so that tasks do not each return ``size`` rows.
    """
    normalized_hash = F.xxhash64(F.lit(seed), *row_key) / 2.0**64 + 0.5
    candidates = df.where(normalized_hash * df.count() <= 2 * size + 100)
    sample_df = (
        candidates.orderBy(normalized_hash, *row_key)
        .limit(size)
        .select(F.col(value_col).cast("double"))
    )
    return np.sort(sample_df.toArrow()[0].to_numpy())


def _build_tree(
    values: np.ndarray, depth: int, max_depth: int, rng: np.random.Generator
) -> tuple[list, list]:
    """Build an isolation tree over sorted values and return its split points and leaf path lengths, left to right."""
    if depth == max_depth or len(values) < 2 or values[0] == values[-1]:
        return [], [depth + _average_path_length(len(values))]
    split_value = rng.uniform(values[0], values[-1])
    split_index = np.searchsorted(values, split_value)
    left_splits, left_lengths = _build_tree(
        values[:split_index], depth + 1, max_depth, rng
    )
    right_splits, right_lengths = _build_tree(
        values[split_index:], depth + 1, max_depth, rng
    )
    return [*left_splits, split_value, *right_splits], left_lengths + right_lengths


def _average_path_length(size: int) -> float:
    """Return the expected depth at which a random tree isolates one of ``size`` values."""
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
