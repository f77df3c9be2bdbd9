"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.runtime import measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``root``, the minimum node of its component.

    Roots themselves have no output row. Nodes may be of any orderable type.

    Edges are redirected towards smaller nodes until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", SoCC 2014). The edge count never grows, a chain
    converges in a logarithmic number of iterations, and adjacency lists are never collected.
    """
    ordered_edges = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    current_edges = measured(ordered_edges.where(F.col("a") != F.col("b")))
    while not _is_star_forest(current_edges):
        current_edges = measured(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Edges point from the larger node to the smaller.
    """
    min_neighbours = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
    return edges.join(min_neighbours, "b", "left").select(
        "a", F.coalesce("least", "b").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("least"))
    source = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    return (
        edges.join(min_neighbours, "a")
        .select(source.alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(F.posexplode(F.array("a", "b")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.where((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()
