"""Cross-document quality rules that treat lines repeated within a host as boilerplate.

Lines are normalised and hashed, and their document frequency is counted per host. Lines above the threshold are
removed, and documents with too little remaining text are rejected. Only built-in Spark functions are used, and only
hashes, line numbers and counts are shuffled to evaluate the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.llm.columns import (
    alias_input_columns,
    let,
    prevent_inlining,
    restore_input_columns,
    sanitize_text,
)
from demandyard.llm.text_statistics import compute_text_statistics
from demandyard.operators.joins import SkewDetector, lookup_join
from demandyard.session import materialize


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-document checks, boilerplate detection and the text remaining after boilerplate removal."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Remove lines that appear in more than this many documents of a host, regardless of the host's size.
    max_line_documents: int = 5
    # Reject a document if boilerplate removal leaves less than this number or percentage of its words.
    min_left_words: int = 20
    min_left_percent: int = 25


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's ``compute_text_statistics`` counts, its text without boilerplate, and quality flags.

    Besides the counts, adds ``base_failed`` (the original text is too short or too repetitive), ``clean_text``,
    ``n_removed_lines``, ``n_removed_words``, ``depleted`` (too little text remains after boilerplate removal), and
    ``kept``, which is true if neither ``base_failed`` nor ``depleted`` is.

    Lines are compared by their lowercased letters only, so a line without letters is never removed. Identical texts
    on a host, including duplicate rows, count as one document: they are left for deduplication, which keeps one. Null
    is treated as a regular host. Null text is treated as empty, so it has no words and fails. A count exactly at a
    threshold passes. Ids are not used, and empty input returns an empty result. All rows and columns are preserved,
    except that input columns with the same names as the added ones are overwritten.
    """
    keyed_df = docs.select(
        *alias_input_columns(docs),
        F.xxhash64(host_col).alias("host"),
        sanitize_text(text_col).alias("text"),
    )
    keyed_df = keyed_df.withColumn(
        "document", F.unhex(F.md5(F.concat_ws(" ", "host", "text")))
    )
    hashed_df = materialize(
        keyed_df.select("host", "document", _hash_lines(F.col("text")).alias("lines"))
    )
    boilerplate_df = materialize(_find_boilerplate_lines(hashed_df, thresholds))

    stats_df = keyed_df.withColumn(
        "own", prevent_inlining(compute_text_statistics(F.col("text")))
    )
    n_removed_words = F.aggregate(
        "removed", F.lit(0), lambda acc, index: acc + F.col("own.line_words")[index]
    )
    annotated_df = (
        lookup_join(
            stats_df,
            boilerplate_df,
            ["document"],
            probe=SkewDetector(hashed_df, ["document"]),
        )
        .withColumn("removed", F.coalesce("removed", F.array()))
        .withColumn("n_removed_words", n_removed_words.cast("long"))
    )

    n_words = F.col("own.counts.n_words")
    n_repeat_words = F.col("own.counts.n_repeat_words")
    n_remaining = n_words - F.col("n_removed_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    too_few_remaining = (n_remaining < n_words) & (
        (n_remaining < thresholds.min_left_words)
        | (100 * n_remaining < thresholds.min_left_percent * n_words)
    )
    output_cols = (
        "own.counts.*",
        base_failed.alias("base_failed"),
        _remove_boilerplate_lines(F.col("text")).alias("clean_text"),
        F.size("removed").cast("long").alias("n_removed_lines"),
        "n_removed_words",
        too_few_remaining.alias("depleted"),
        (~base_failed & ~too_few_remaining).alias("kept"),
    )
    return restore_input_columns(annotated_df, docs, output_cols)


def _hash_lines(text: Column) -> Column:
    normalised_lines = F.split(
        F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\n]+", ""), "\n"
    )
    return F.transform(
        normalised_lines, lambda line: F.when(line != "", F.xxhash64(line))
    )


def _find_boilerplate_lines(
    hashed_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return ``removed``, the sorted zero-based boilerplate line indices, for each distinct document that has any."""
    distinct_df = materialize(hashed_df.dropDuplicates(["document"]))
    frequent_lines_df = materialize(
        distinct_df.select(
            "host", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > thresholds.max_line_documents)
        .select("host", "line")
    )
    lines_df = distinct_df.select(
        "host", "document", F.posexplode("lines").alias("number", "line")
    )
    matched_df = lookup_join(lines_df, frequent_lines_df, ["host", "line"], "left_semi")
    return matched_df.groupBy("document").agg(
        F.sort_array(F.collect_list("number")).alias("removed")
    )


def _remove_boilerplate_lines(text: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        F.size("removed") > 0, let(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
