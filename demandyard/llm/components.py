"""Connected components of a large graph, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from demandyard.llm.workers import prepare_workers
from demandyard.operators.joins import lookup_join
from demandyard.session import materialize

EDGE_SCHEMA = "node long, parent long"


def find_connected_components(
    edges_df: DataFrame, edges_per_batch: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each edge points from a ``node`` to a smaller ``parent``; duplicates are allowed. Each iteration redirects edges to
    their grandparents, then merges components within each partition, ``edges_per_batch`` edges at a time. Partitioning
    by the larger endpoint avoids skew at a large component's root. Each iteration is materialized to shared storage.
    """
    prepare_workers(edges_df.sparkSession)

    def merge_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, edges_per_batch):
            yield from build_star_edges(
                table["node"].to_numpy(), table["parent"].to_numpy()
            ).to_batches()

    while True:
        edges_df = materialize(
            edges_df.repartition("node").mapInArrow(merge_local_components, EDGE_SCHEMA)
        )
        parents_df, converged = _find_min_parents(edges_df)
        if converged:
            return parents_df
        joined_df = lookup_join(
            edges_df, parents_df.withColumnRenamed("node", "parent"), ["parent"]
        )
        edges_df = joined_df.select(
            "node", F.coalesce("root", "parent").alias("parent")
        )


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return one edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[non_roots], "parent": nodes[roots[non_roots]]})


def _find_min_parents(edges_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's smallest parent and a convergence flag: no node has two parents, or a parent and a child."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("parent").alias("root"),
        ((F.min("parent") != F.max("parent")) | F.bool_or(F.isnull("parent"))).alias(
            "unsettled"
        ),
    )
    observation = Observation()
    children_df = nodes_df.where(F.isnotnull("root")).observe(
        observation, F.count_if("unsettled").alias("unsettled")
    )
    return materialize(children_df.drop("unsettled")), not observation.get["unsettled"]


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
