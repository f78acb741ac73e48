"""Near-duplicate detection using SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within a Hamming radius only if some variant is within half that radius of both. Each distinct
fingerprint therefore emits all variants in its Hamming ball, the variants are shuffled, and fingerprints that share
a variant are verified.

A ball of radius 2 has 2,081 variants, so one row per variant would be larger than the corpus itself. Variants are
instead shuffled by bucket. A variant's bucket is the XOR-fold of its bits, so a ball spans only a few dozen buckets.
One row per fingerprint and bucket represents all its variants in that bucket, and the receiving task enumerates them.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demandyard.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    split_words,
)
from demandyard.llm.columns import sanitize_text
from demandyard.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_edges,
)
from demandyard.llm.workers import prepare_workers
from demandyard.operators.joins import lookup_join
from demandyard.session import materialize, shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Target number of variants per bucket. There are always at least 2 ** 10 buckets.
VARIANTS_PER_BUCKET = 1 << 19
_MIN_BUCKET_BITS = 10
_SHINGLES_PER_BATCH = 1 << 16
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
# 2 ** 64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and links are transitive.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` words forms a single
    shingle. Null or blank text has fingerprint 0, which is matched like any other. Duplicate rows are preserved. Rows
    with null ids are linked too, but ``component_id`` is null only if every id in the component is null. Other columns
    are ignored, and empty input returns an empty result.
    """
    members_df = _assign_components(
        docs, F.col(id_col), text_col, shingle_words, max_distance
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("id").alias("first_id"), F.count("*").alias("size")
    )
    joined_df = lookup_join(
        members_df, materialize(groups_df.where("size > 1").drop("size")), ["root"]
    )
    return joined_df.select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("first_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group, as defined by ``find_near_duplicate_groups``.

    Exactly one row per group is returned, even with duplicate rows or ids. A row with a null id is kept only if its
    group has no non-null id. All columns are preserved, and empty input returns an empty result.
    """
    row_key = F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("name"),
        F.xxhash64(sanitize_text(text_col)).alias("text"),
    )
    members_df = _assign_components(
        docs, row_key, text_col, shingle_words, max_distance
    )
    canonical_keys_df = members_df.groupBy("root").agg(F.min("id").alias("id"))
    # Cast to the exact materialized key type so the window and the join share a single shuffle of the texts.
    return (
        docs.select(
            F.struct("*").alias("row"),
            row_key.cast(canonical_keys_df.schema["id"].dataType).alias("id"),
        )
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("id").orderBy(F.lit(0)))
        )
        .where("copy = 1")
        .join(canonical_keys_df, "id", "left_semi")
        .select("row.*")
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's 64-bit SimHash: the bits set in the XXH64 of over half its shingles, including duplicates."""
    data, text_offsets = flatten_bytes(texts)
    words, word_offsets = split_words(
        _LOWERCASE_TABLE[data], text_offsets, _IS_WORD_BYTE[data]
    )
    empty, space = (pa.scalar(value, words.type) for value in (b"", b" "))
    word_buffer, word_starts = flatten_bytes(
        pc.binary_join_element_wise(words, empty, space)
    )
    word_buffer = word_buffer.tobytes()

    word_counts = np.diff(word_offsets)
    shingle_lengths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.minimum(word_counts, word_counts - shingle_lengths + 1)
    shingle_starts = concat_ranges(word_offsets[:-1], shingle_counts)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(shingle_counts))

    bit_counts = np.zeros((64, len(texts)), np.int64)
    for i in range(0, len(doc_indices), _SHINGLES_PER_BATCH):
        batch_starts = shingle_starts[i : i + _SHINGLES_PER_BATCH]
        batch_docs = doc_indices[i : i + _SHINGLES_PER_BATCH]
        spans = zip(
            word_starts[batch_starts].tolist(),
            (word_starts[batch_starts + shingle_lengths[batch_docs]] - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(word_buffer[start:end], SEED) for start, end in spans],
            np.uint64,
        ).view(np.int64)
        doc_starts = find_run_offsets(batch_docs)[:-1]
        bit_counts[:, batch_docs[doc_starts]] += [
            np.add.reduceat((hashes >> bit) & 1, doc_starts) for bit in range(64)
        ]
    return np.bitwise_or.reduce(
        (2 * bit_counts > shingle_counts).astype(np.int64) << np.arange(64)[:, None],
        axis=0,
    )


def link_fingerprints(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect exactly those ``fingerprint`` values transitively linked within ``max_distance``."""
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6; beyond that a ball has over half a million variants"
        )
    prepare_workers(distinct_df.sparkSession)
    ball = _HammingBall(max_distance, distinct_df.count())

    def find_bucket_edges(key: tuple, bucket_rows: pa.Table) -> pa.Table:
        return ball.links(key[0].as_py(), bucket_rows["fingerprint"].to_numpy())

    return (
        distinct_df.repartition(
            shuffle_partitions(distinct_df.sparkSession), "fingerprint"
        )
        .select("fingerprint", ball.home_bucket("fingerprint").alias("home"))
        .select(
            "*",
            F.explode(F.from_json(F.lit(str(ball.steps())), "array<long>")).alias(
                "step"
            ),
        )
        .selectExpr("fingerprint", "home ^ step AS bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_edges, EDGE_SCHEMA)
    )


class _HammingBall:
    """All masks that flip up to ``ceil(max_distance / 2)`` bits, sorted by the XOR delta they apply to a bucket id."""

    def __init__(self, max_distance: int, n_fingerprints: int) -> None:
        bit_combinations = (
            bits
            for count in range((max_distance + 1) // 2 + 1)
            for bits in combinations(range(64), count)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        ).view(np.int64)
        self._max_distance = max_distance
        self._bits = max(
            _MIN_BUCKET_BITS,
            (n_fingerprints * len(flip_masks) // VARIANTS_PER_BUCKET).bit_length(),
        )
        self._flips = flip_masks[np.argsort(self._fold(flip_masks))]
        self._steps = self._fold(self._flips)

    def steps(self) -> list[int]:
        """Return the distinct XOR deltas that map a fingerprint's bucket to the buckets of its variants."""
        return np.unique(self._steps).tolist()

    def home_bucket(self, column: str) -> Column:
        """Return the bucket of the unmodified fingerprint."""
        parts = [
            F.shiftrightunsigned(column, shift) for shift in range(0, 64, self._bits)
        ]
        return reduce(lambda left, right: left.bitwiseXOR(right), parts).bitwiseAND(
            (1 << self._bits) - 1
        )

    def links(self, bucket: int, fingerprints: np.ndarray) -> pa.Table:
        """Return edges that connect fingerprints sharing a variant in ``bucket``.

        Each fingerprint is paired only with the one closest to the shared variant. If two fingerprints are within the
        radius and the variant is their midpoint, both are also within the radius of the closest one. This preserves
        connectivity and avoids a quadratic number of pairs when many fingerprints share a variant.
        """
        bucket_deltas = self._fold(fingerprints) ^ bucket
        mask_starts = np.searchsorted(self._steps, bucket_deltas)
        mask_counts = np.searchsorted(self._steps, bucket_deltas, "right") - mask_starts
        sources = np.repeat(fingerprints, mask_counts)
        variants = sources ^ self._flips[concat_ranges(mask_starts, mask_counts)]
        for _ in range(2):
            candidate_indices = _find_duplicate_candidates(variants)
            sources = sources[candidate_indices]
            variants = variants[candidate_indices]

        order = np.lexsort((sources, _hamming_distance(sources, variants), variants))
        sources = sources[order]
        group_offsets = find_run_offsets(variants[order])
        closest = np.repeat(sources[group_offsets[:-1]], np.diff(group_offsets))
        is_match = (sources != closest) & (
            _hamming_distance(sources, closest) <= self._max_distance
        )
        return build_star_edges(sources[is_match], closest[is_match])

    def _fold(self, values: np.ndarray) -> np.ndarray:
        parts = [values.view(np.uint64) >> shift for shift in range(0, 64, self._bits)]
        return np.bitwise_xor.reduce(parts).view(np.int64) & ((1 << self._bits) - 1)


def _assign_components(
    docs: DataFrame,
    row_key: Column,
    text_col: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``id``, ``fingerprint`` and ``root``, the smallest fingerprint in its connected component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(compute_fingerprints(texts, shingle_words))

    fingerprints_df = materialize(
        docs.select(
            row_key.alias("id"),
            fingerprint(sanitize_text(text_col)).alias("fingerprint"),
        )
    )
    edges_df = link_fingerprints(
        materialize(fingerprints_df.select("fingerprint").distinct()), max_distance
    )
    roots_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    return materialize(
        lookup_join(fingerprints_df, roots_df, ["fingerprint"]).withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate values without sorting, with a false positive rate of about 10%."""
    bits = math.ceil(math.log2(8 * len(values) + 2))
    slots = ((values.view(np.uint64) * _HASH_MULTIPLIER) >> (64 - bits)).view(np.int64)
    indices = np.arange(len(values), dtype=np.int32)
    last_in_slot = np.empty(1 << bits, np.int32)
    has_collision = np.zeros(1 << bits, bool)
    last_in_slot[slots] = indices
    has_collision[slots[last_in_slot[slots] != indices]] = True
    return np.flatnonzero(has_collision[slots])
