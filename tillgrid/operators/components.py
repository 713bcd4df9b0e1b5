"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.workspace import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``pairs`` has two id columns. Nodes absent from the result are their own roots. Uses the
    large-star/small-star algorithm of Kiveris et al. (2014): edges are redirected to smaller
    neighbours until they form stars, which takes few iterations even for long paths.
    """
    edges = checkpoint(_orient_edges(pairs))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _orient_edges(pairs: DataFrame) -> DataFrame:
    id_columns = pairs.columns
    edges = pairs.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
    )
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges)
    return _orient_edges(
        edges.join(min_neighbours, "node").select("root", "least").union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
