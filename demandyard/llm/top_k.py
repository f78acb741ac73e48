"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards, both of bounded size. Each (block, shard) pair is one
unit of work, which runs a tiled matrix multiplication and keeps each query's top k per tile by partial selection. The
per-shard results for each query are then merged with a tree aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from demandyard.llm.arrays import lists, lengths_to_offsets
from demandyard.llm.workers import prepare_workers

# One below the maximum long, which is reserved as the sentinel loss for self-matches.
_MAX_SCORE = 2**63 - 2
# Doubles represent every integer below this value exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_bytes: int = 32 << 20,
    tile: tuple[int, int] = (256, 4096),
    fan_in: int = 16,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``candidate_id`` and ``score``.

    Ties are broken by ascending id, and ``exclude_own`` skips candidates with the query's own id. Ids are integers. If
    both sides have integer vectors, the score is exact within the range of a long; otherwise it is a double.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded,
    so an empty vector scores 0. Duplicate candidates are listed once per occurrence; queries are deduplicated by id,
    keeping the smallest vector. A query without candidates produces no rows. Other columns are ignored.

    ``block_bytes``, ``tile`` (queries by candidates) and ``fan_in`` bound task memory and do not affect the result.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    spark = queries.sparkSession
    prepare_workers(spark)
    queries = (
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _filter_valid_vectors(candidates, id_col, vector_col)
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )

    (n_queries, query_dim), (n_candidates, candidate_dim) = _get_matrix_shape(
        queries
    ), _get_matrix_shape(candidates)
    dim = max(query_dim, candidate_dim)
    rows_per_block = max(1, block_bytes // (8 * dim))
    n_blocks = max(1, math.ceil(n_queries / rows_per_block))
    n_shards = max(
        math.ceil(n_candidates / rows_per_block),
        math.ceil(spark.sparkContext.defaultParallelism / n_blocks),
    )

    def search(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        top_candidates = _search_shard(
            block, shard.sort_by("id"), k, exclude_own, dim, is_integral, tile
        )
        return pa.table(
            {
                "query_id": block["id"],
                "shard": pa.repeat(key[1], len(block)),
                "best": top_candidates,
            }
        )

    results_df = (
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                candidates, "shard", n_shards, "block", n_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            search,
            f"query_id long, shard int, best array<struct<loss: {'long' if is_integral else 'double'}, id: long>>",
        )
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / fan_in)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        results_df = results_df.groupBy(
            "query_id", (F.col("shard") % n_shards).alias("shard")
        ).agg(merged.alias("best"))
    return results_df.select("query_id", F.posexplode("best")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.id AS candidate_id", "0 - col.loss AS score"
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    return vectors_df.where(
        F.isnotnull("id")
        & F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def _get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    n_rows, dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, dim or 1


def _partition_and_replicate(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each row into one bucket and replicate it for every bucket on the other side of the cogroup.

    The hash includes the source partition id, so even duplicate rows are spread across buckets.
    """
    bucket = F.pmod(F.xxhash64("id", F.spark_partition_id()), F.lit(n_buckets)).cast(
        "int"
    )
    # The aliases avoid ambiguous column references when both sides come from the same table.
    bucketed_df = df.select(
        F.col("id").alias("id"),
        F.col("vector").alias("vector"),
        bucket.alias(bucket_col),
    )
    return bucketed_df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    k: int,
    exclude_own: bool,
    dim: int,
    is_integral: bool,
    tile: tuple[int, int],
) -> pa.Array:
    """Return each query's top candidates ordered by ``loss``, the negated score. ``shard`` must be sorted by id."""
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    dtype = np.int64 if is_integral else np.float64
    queries = _to_matrix(block, dim, dtype)
    candidates = _to_matrix(shard, dim, dtype)
    shard_k = min(len(shard), k)
    sentinel_loss = _MAX_SCORE + 1 if is_integral else np.inf

    def iter_loss_tiles(rows: slice) -> Iterator[np.ndarray]:
        for start in range(0, len(shard), tile[1]):
            columns = slice(start, start + tile[1])
            tile_losses = -_compute_inner_products(queries[rows], candidates[columns])
            if exclude_own:
                tile_losses[query_ids[rows, None] == candidate_ids[columns]] = (
                    sentinel_loss
                )
            yield tile_losses

    losses = np.empty((len(block), shard_k), dtype)
    indices = np.empty((len(block), shard_k), np.int64)
    for start in range(0, len(block) if shard_k else 0, tile[0]):
        rows = slice(start, start + tile[0])
        losses[rows], indices[rows] = _merge_tile_top_k(iter_loss_tiles(rows), shard_k)

    ids = candidate_ids[indices]
    keep_mask = (ids != query_ids[:, None]) | (not exclude_own)
    entries = pa.StructArray.from_arrays(
        [losses[keep_mask], ids[keep_mask]], ["loss", "id"]
    )
    return lists(lengths_to_offsets(keep_mask.sum(axis=1)), entries)


def _to_matrix(table: pa.Table, dim: int, dtype: type) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _merge_tile_top_k(
    tiles: Iterator[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` lowest losses across consecutive column tiles, ascending, with their column indices."""
    tile_results, offset = [], 0
    for tile in tiles:
        tile_indices = _find_k_smallest(tile, min(k, tile.shape[1]))
        tile_results.append(
            (np.take_along_axis(tile, tile_indices, axis=1), tile_indices + offset)
        )
        offset += tile.shape[1]
    losses, indices = map(np.hstack, zip(*tile_results))
    order = np.argsort(losses, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(losses, order, axis=1), np.take_along_axis(
        indices, order, axis=1
    )


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products. Integer inputs use the much faster float64 path whenever it is exact."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    if queries.dtype == np.float64:
        return np.nan_to_num(left @ right.T, copy=False)
    upper_bound = np.abs(left).sum(axis=1).max() * np.abs(right).max()
    if upper_bound < _MAX_EXACT_DOUBLE_INT:
        return (left @ right.T).astype(np.int64)
    if upper_bound < _MAX_SCORE / 2:
        return queries @ candidates.T
    exact_products = queries.astype(object) @ candidates.astype(object).T
    return exact_products.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _find_k_smallest(losses: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values without sorting. Ties go to the lowest index."""
    threshold = np.partition(losses, k - 1, axis=1)[:, k - 1, None]
    below = losses < threshold
    tied = losses == threshold
    n_remaining = k - below.sum(axis=1, keepdims=True)
    return np.nonzero(
        below | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))
    )[1].reshape(-1, k)
