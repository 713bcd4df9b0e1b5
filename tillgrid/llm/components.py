"""Connected components for large, skewed graphs where one component may contain most nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.tasks import Columns, map_groups
from tillgrid.operators.joins import salted_join
from tillgrid.workspace import checkpoint

EDGE_SCHEMA = "node bigint, root bigint"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Every edge must point from a ``node`` to a smaller ``root``. Out-degree must not be very high;
    in-degree is unbounded. Two steps alternate until the graph is a star forest: in-memory
    contraction of edge batches, then pointer jumping to each root's root. They make at least as
    much progress as small-star and large-star (Kiveris et al., 2014), so long chains converge fast.
    """
    while True:
        edges = checkpoint(map_groups(edges, "node", _contract_edges, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges
        next_roots = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("onward")
        )
        joined = salted_join(edges, next_roots, ["root"], row_id=["node"])
        edges = joined.select(
            "node", F.coalesce("onward", "root").alias("root")
        ).distinct()


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, len(src))
    parents = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    is_non_root = nodes[parents] != nodes
    return nodes[is_non_root], nodes[parents[is_non_root]]


def _contract_edges(edges: pa.RecordBatch) -> Iterator[Columns]:
    yield compute_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("root", "node")).alias("out", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("out").alias("out"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("out") == 1) & (F.col("edges") > 1)).count() == 0
