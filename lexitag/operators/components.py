"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.sources.shared_folder import shared_folder


def keep(frame: DataFrame) -> DataFrame:
    """Compute a result once and read it from the shared folder from then on."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has the columns ``a`` and ``b`` of any type with an order; the
    result has ``node`` and ``component``.  Rounds alternate between two steps that hang
    nodes onto smaller neighbours, first the larger and then the smaller
    neighbours of each node, until every component is a star around its
    smallest node.  The number of rounds grows with the logarithm of the graph.
    """
    edges = keep(_ordered(edges))
    state = None
    while True:
        edges = keep(_hang_smaller(_hang_larger(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from its smaller node ``a`` to its larger node ``b``."""
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _ordered(edges.join(smallest, "a").select(F.col("least").alias("a"), "b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("least"))
    joined = edges.join(smallest, "b")
    return _ordered(
        joined.select(F.col("least").alias("a"), F.col("a").alias("b")).unionByName(
            smallest.select(F.col("least").alias("a"), "b")
        )
    )
