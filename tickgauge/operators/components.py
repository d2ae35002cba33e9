"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
a polylogarithmic number of iterations even for long chains, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    oriented_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    with Scratch() as scratch:
        current = scratch.materialize(
            oriented_edges.filter(F.col("node") != F.col("other")).distinct(), "edges"
        )
        while not _is_star_forest(current):
            previous, current = current, scratch.materialize(
                _small_star(_large_star(current)), "edges"
            )
            scratch.drop(previous)
        return scratch.keep(current).withColumnRenamed("other", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    # A derived join key forces a separate shuffle on this side, which AQE needs to split skew from high-degree nodes.
    min_neighbours = min_neighbours.select(
        F.greatest("node", "least").alias("other"), "least"
    )
    return (
        edges.join(min_neighbours, "other", "left")
        .select("node", F.coalesce("least", "other").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))
