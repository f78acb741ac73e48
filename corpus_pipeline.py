"""Training corpus pipeline: toxicity and quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the directory
containing ``documents.parquet`` and ``labels.parquet``, used to train the two classifiers. All stages except the last
preserve their input columns, regardless of column names. Null text is treated as an empty string, text is never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandyard.llm import bpe, queries
from demandyard.llm.columns import sanitize_text
from demandyard.llm.mixing import mix_sources
from demandyard.llm.quality_classifier import score_quality
from demandyard.llm.simhash import drop_near_duplicates
from demandyard.llm.toxicity import score_toxicity
from demandyard.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below the toxicity threshold. Duplicate rows are all kept or all dropped."""
    scored = score_toxicity(
        _wrap_document(docs, "text"), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored.where(F.col("score") < queries.DECISION_THRESHOLD).select(
        "document.*"
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at or above the quality threshold. Duplicate rows are all kept or all dropped."""
    scored = score_quality(
        _wrap_document(docs, "text"), queries.train_quality_model(spark, sf_dir)
    )
    return scored.where(F.col("score") >= queries.DECISION_THRESHOLD).select(
        "document.*"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, ordering null ids last."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources to their target weights, preserving the row count, and sort by mixture position.

    Sources above their target are downsampled and those below are upsampled. Null is treated as its own source.
    """
    mixture = mix_sources(
        _wrap_document(docs, "doc_id", "source"), queries.SOURCE_WEIGHTS
    )
    return mixture.orderBy("position").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, source, token ids, token count and whether the ids decode back to its text."""
    return bpe.round_trip(docs, queries.vocabulary(), with_offsets=False).select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_bytes") == sanitize_text("text").cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and nest the full row in a ``document`` struct so added columns cannot overwrite its fields."""
    return docs.select(F.struct("*").alias("document"), *input_cols)
