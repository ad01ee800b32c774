"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from echofall.storage.scratch import materialize

LINKS_PER_CHUNK = 1_000_000


def lowest_connected(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of ``0..num_nodes-1``, given 2 x N ``edges``."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _label_chunk(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(edges.columns)
    ranks = np.column_stack(
        [pc.rank(field, tiebreaker="dense") for field in endpoints.flatten()]
    )
    _, first_indices, node_ids = np.unique(
        ranks, axis=0, return_index=True, return_inverse=True
    )
    nodes = endpoints.take(first_indices)
    roots = lowest_connected(len(nodes), node_ids.reshape(2, -1))
    return pa.record_batch([nodes, nodes.take(roots)], ["node", "root"])


def _label_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= chunk_size:
            yield _label_chunk(pa.concat_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _label_chunk(pa.concat_batches(buffer))


def connected_components(
    edges: DataFrame, chunk_size: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` in edges (``a``, ``b``) to its ``component``, the smallest reachable node.

    Nodes are structs without nulls. Edges are range-partitioned to co-locate nodes that are close
    in sort order, and each bounded chunk is contracted to its smallest nodes within a task. When
    two chunks label a node differently, an edge connects those labels, and that smaller graph is
    solved recursively until no conflicts remain. No task needs to hold an entire component.
    """
    normalized_edges = edges.select(
        least("a", "b").alias("node"), greatest("a", "b").alias("root")
    )
    normalized_edges = materialize(normalized_edges, "links")
    # Each partition boundary may cost another iteration, so coalesce the ranges into full chunks.
    labelled = normalized_edges.orderBy("node", "root").coalesce(
        normalized_edges.count() // chunk_size + 1
    )
    labelled = materialize(
        labelled.mapInArrow(
            partial(_label_chunks, chunk_size=chunk_size), normalized_edges.schema
        ),
        "components",
    )
    min_labels = labelled.groupBy("node").agg(F.min("root").alias("component"))
    label_conflicts = (
        labelled.withColumn("component", F.min("root").over(Window.partitionBy("node")))
        .filter(col("root") != col("component"))
        .select(col("component").alias("a"), col("root").alias("b"))
    )
    if label_conflicts.isEmpty():
        return min_labels
    merged_labels = connected_components(label_conflicts.distinct(), chunk_size).toDF(
        "component", "merged"
    )
    return min_labels.join(merged_labels, "component", "left").select(
        "node", coalesce("merged", "component").alias("component")
    )
