"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.llm.columns import sanitize_text
from demandyard.operators.frames import literal_dataframe
from demandyard.session import materialize


class LabelledSample(NamedTuple):
    """Full texts with ids and labels. Each weight is the number of distinct labelled texts the example represents."""

    ids: pa.Array
    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> LabelledSample:
    """Sample up to ``max_examples`` distinct texts within ``max_bytes`` in total, with half of each limit per label.

    Labels other than 0 and 1, and labels without a document, are ignored. Texts are deduplicated and assigned their
    majority label, or 1 on a tie. Selection and ordering depend only on the texts, not on their ids.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.withColumn("draw", F.xxhash64("text"))
    numeric_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("double").alias("label")
    )
    deduplicated = materialize(
        texts.select("id", "draw", F.octet_length("text").alias("size"))
        .join(numeric_labels.where("label IN (0, 1)").distinct(), "id")
        .groupBy("draw", "size")
        .agg(
            F.min("id").alias("id"), F.round(F.avg("label")).cast("int").alias("label")
        )
    )

    sampled_rows = []
    for label, label_count in deduplicated.groupBy("label").count().collect():
        eligible = deduplicated.where(
            (F.col("label") == label) & (F.col("size") <= max_bytes // 2)
        )
        candidates = eligible.orderBy("draw").head(max_examples // 2)
        within_budget = [
            row
            for row, total_bytes in zip(
                candidates, accumulate(row.size for row in candidates)
            )
            if total_bytes <= max_bytes // 2
        ]
        sampled_rows += [
            (row.id, row.draw, label, label_count / len(within_budget))
            for row in within_budget
        ]

    schema = f"id {texts.schema['id'].dataType.simpleString()}, draw long, label int, weight double"
    sample = (
        texts.join(
            F.broadcast(literal_dataframe(docs.sparkSession, sampled_rows, schema)),
            ["id", "draw"],
        )
        .dropDuplicates(["draw"])
        .withColumn("place", F.xxhash64("draw"))
        .toArrow()
        .sort_by("place")
    )
    ids, sampled_texts = (sample[name].combine_chunks() for name in ("id", "text"))
    return LabelledSample(
        ids, sampled_texts, sample["label"].to_numpy(), sample["weight"].to_numpy()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
