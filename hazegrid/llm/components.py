"""Connected components of a graph with 64-bit node IDs, computed by iterative contraction."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from hazegrid.storage.scratch import materialize

EDGE_SCHEMA = "high long, low long"
EDGES_PER_TASK = 500_000


def contract_to_stars(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a stream of 2 x n edge arrays into star graphs with the same connectivity.

    Each output batch has at most one outgoing edge per node.
    """
    buffer, n_buffered = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= EDGES_PER_TASK:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch({"high": nodes[leaves], "low": nodes[parent[leaves]]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the ``(high, low)`` edge list to its ``root``, the smallest node in its component.

    Each iteration contracts the edges in each partition into star graphs and relabels every node with its smallest
    neighbour. Edges between different labels carry over to the next iteration. A node's neighbours are only
    aggregated, never collected, and each iteration is materialized. Converges quickly when node IDs are hashes.
    """
    edges = materialize(edges.select("high", "low"))
    label_history = []
    while n_edges := edges.count():
        partitioned = edges.repartition(math.ceil(n_edges / links_per_task), "high")
        star_edges = materialize(partitioned.mapInArrow(_contract_batches, EDGE_SCHEMA))
        endpoints = star_edges.select(
            explode(array("high", "low")).alias("node"), "low"
        )
        labels = materialize(endpoints.groupBy("node").agg(F.min("low").alias("root")))
        label_history.append(labels)
        relabelled = star_edges.join(labels.toDF("high", "one"), "high").join(
            labels.toDF("low", "other"), "low"
        )
        remaining = relabelled.filter(col("one") != col("other"))
        edges = materialize(
            remaining.select(
                greatest("one", "other").alias("high"),
                least("one", "other").alias("low"),
            ).distinct()
        )

    roots = label_history.pop() if label_history else edges.toDF("node", "root")
    for labels in reversed(label_history):
        joined = labels.toDF("node", "name").join(
            roots.toDF("name", "root"), "name", "left"
        )
        roots = materialize(
            joined.select("node", coalesce("root", "name").alias("root"))
        )
    return roots
