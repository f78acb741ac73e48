"""Score document quality with a byte-level convolutional network."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.llm.byte_network import ByteNetwork
from demandyard.llm.columns import sanitize_text
from demandyard.llm.labelled import sample_labelled_docs
from demandyard.llm.workers import prepare_workers


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 6000,
    max_bytes: int = 32 << 20,
    n_filters: int = 32,
    steps: int = 600,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ByteNetwork:
    """Train a classifier on the documents labelled 1 (high quality) or 0 (low quality) in ``labels``.

    The training set comes from ``sample_labelled_docs`` and has at most ``max_examples`` texts and ``max_bytes`` bytes.
    If either class is missing from it, the model always predicts the smoothed positive rate (0.5 with no labels).
    """
    sample = sample_labelled_docs(
        docs, labels, label_col, max_examples, max_bytes, id_col, text_col
    )
    return ByteNetwork.fit(
        sample.texts, sample.labels, sample.weights, n_filters, steps, seed
    )


def score_quality(
    docs: DataFrame, model: ByteNetwork, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, computed solely from its full text.

    Identical texts get identical scores. Null text is scored as an empty string, which is one chunk of padding. Empty
    input returns an empty result. All rows and columns are preserved, except that an existing ``score`` column is
    overwritten. No shuffle is required.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts).round(12))

    return docs.withColumn("score", predict_quality(sanitize_text(text_col)))
