"""Queries that apply each operator to a full table of a dataset. All take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as ``<table>.parquet``.
"""

from __future__ import annotations

import math
import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandyard.llm import bpe
from demandyard.llm.byte_network import ByteNetwork
from demandyard.llm.html_extraction import extract_main_text
from demandyard.llm.license_rules import FAMILY_RULES, RULES
from demandyard.llm.licenses import scan_licenses
from demandyard.llm.mixing import mix_sources
from demandyard.llm.quality_classifier import fit_quality_model, score_quality
from demandyard.llm.quality_rules import apply_quality_rules
from demandyard.llm.simhash import find_near_duplicate_groups
from demandyard.llm.top_k import top_k
from demandyard.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from demandyard.llm.warc import fetch_captures, write_archive
from demandyard.session import new_scratch_path

# Sources that are upweighted in the mixture. All others have weight 1.
SOURCE_WEIGHTS = {"src0": 4, "src1": 2, "src2": 2, "src3": 1.5, "src4": 1.5}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3
# Holdout folds as (remainder, divisor) of the hashed document id. Used for evaluation and excluded from training.
QUALITY_HOLDOUT_FOLD = (0, 5)
TOXICITY_HOLDOUT_FOLD = (2, 4)
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
QUANTIZATION_SCALE = 64


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training order: a corpus-sized mixture in which each source has its target weight."""
    return mix_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "source"),
        SOURCE_WEIGHTS,
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.coalesce(F.array_max("token_ends"), F.lit(0))
        .cast("long")
        .alias("n_chars_covered"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, after quantizing to steps of 1/64."""
    quantized = F.transform(
        "embedding",
        lambda value: F.when(
            F.abs(value) < math.inf, F.floor(QUANTIZATION_SCALE * value.cast("double"))
        ),
    )
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    neighbours_df = top_k(
        vectors_df.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors_df,
        NUM_NEIGHBOURS,
    )
    return neighbours_df.withColumnRenamed("candidate_id", "vec_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored_df.select(*_build_prediction_columns(QUALITY_HOLDOUT_FOLD))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the match count and positions for the three most common families."""
    family_rule_ids = [RULES.index(rule) for rule in FAMILY_RULES]
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    family_matches = F.col("base")
    return scanned_df.withColumn(
        "base", F.filter("matches", lambda match: match["rule"].isin(family_rule_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["first_word"]).cast("long").alias("first_word"),
        F.array_max(family_matches["first_word"]).cast("long").alias("last_word"),
        _format_labels(family_matches["label"]).alias("base_labels"),
        _format_labels(F.concat(family_matches["label"], "licenses")).alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in shared storage, fetch each through the capture index, and return its record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(pages, archive_dir, captured_at=datetime.now(UTC))
    payload_size = F.length("payload").cast("long").alias("payload_bytes")
    return fetch_captures(pages, archive_dir).select(
        "page_id", payload_size, "payload_digest", "record_type", "refers_to"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, counts of removed boilerplate, and whether it passes the rules."""
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    evaluated_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id", *base_cols, "kept", "n_removed_lines", "n_removed_words", "depleted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, predicted label, evidence and holdout flag."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        *_build_prediction_columns(TOXICITY_HOLDOUT_FOLD), "evidence", "matched_words"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(tokenizer_dir: str | None = None) -> bpe.ByteBpe:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the dataset's labels, excluding its holdout fold."""
    labels = read_table(spark, data_dir, "labels").where(
        ~_in_fold(QUALITY_HOLDOUT_FOLD)
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the dataset's labels, excluding its holdout fold."""
    labels = read_table(spark, data_dir, "labels").where(
        ~_in_fold(TOXICITY_HOLDOUT_FOLD)
    )
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def _in_fold(fold: tuple[int, int]) -> Column:
    remainder, divisor = fold
    return (F.crc32(F.col("doc_id").cast("string")) % divisor).eqNullSafe(remainder)


def _build_prediction_columns(fold: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return [
        "doc_id",
        _in_fold(fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
