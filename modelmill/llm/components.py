"""Distributed connected components, each labeled with its smallest node id."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from modelmill.operators.joins import lookup_join
from modelmill.runtime import materialize

EDGES_SCHEMA = "node long, root long"
EDGE_BYTES = 32
MAX_PENDING_EDGES = 1 << 20


def contract_edges(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Contract each component to a star, with one edge from every other node to its smallest node.

    Edges are contracted incrementally, so memory scales with the node count even for dense graphs.
    """
    buffer = [np.zeros((2, 0), np.int64)]
    buffered_edges = 0
    limit = MAX_PENDING_EDGES
    for endpoints in edge_batches:
        buffer.append(np.stack(endpoints))
        buffered_edges += len(endpoints[0])
        if buffered_edges > limit:
            buffer = [_compute_roots(np.hstack(buffer))]
            buffered_edges = 0
            limit = max(limit, buffer[0].shape[1])
    return pa.record_batch(list(_compute_roots(np.hstack(buffer))), ["node", "root"])


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label every node in the (`node`, `root`) edge list with its smallest reachable node as `root`.

    Each iteration redirects every edge to its root's own minimum root, then contracts the edges
    within each partition (based on Kiveris et al. 2014). Edges pointing to a high-degree root are
    only aggregated or used in lookup joins, so a giant component never ends up in a single task.
    """
    while True:
        edges_df = materialize(edges_df)
        self_loops_df = edges_df.select(col("root").alias("node"), "root")
        roots_df = materialize(
            edges_df.unionByName(self_loops_df)
            .groupBy("node")
            .agg(
                F.min("root").alias("best"),
                (F.min("root") < F.max("root")).alias("torn"),
            )
        )
        is_unconverged = col("torn") | (col("best") > col("node"))
        num_nodes, num_unconverged = roots_df.agg(
            count("*"), count_if(is_unconverged)
        ).first()
        if not num_unconverged:
            return roots_df.select("node", col("best").alias("root"))
        root_lookup_df = roots_df.select(col("node").alias("root"), "best")
        edges_df = (
            lookup_join(edges_df, root_lookup_df, ["root"], num_nodes * EDGE_BYTES)
            .select("node", "best")
            .repartition("node")
            .mapInArrow(_contract_partition, EDGES_SCHEMA)
        )


def _contract_partition(batches):
    yield contract_edges(
        (batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches
    )


def _compute_roots(edges: np.ndarray) -> np.ndarray:
    """Run union-find with path compression, attaching each edge's larger root to the smaller."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]
