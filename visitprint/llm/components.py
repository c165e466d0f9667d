"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, and the number of steps is logarithmic in component size. Minima are computed with
partial aggregation and joined back with hot keys salted, so a single giant component does not cause data skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitprint.operators.lookups import lookup_join
from visitprint.operators.workspace import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own.
    """
    edges = _canonical_edges(raw_edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _canonical_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger node to the smaller, dropping self-loops and duplicates."""
    directed_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return materialize(directed_edges.filter("node != root").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (member, points)")
    nodes = endpoints.groupBy("member").agg(
        F.expr("max(points) = 1 AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("node").alias("end")).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(
        edges.withColumn("end", F.col(endpoint_col)), min_neighbours, "end"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _canonical_edges(
        _with_min_neighbour(edges, "root").select(
            "node", F.coalesce("lowest", "root").alias("lowest")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_node = (
        F.when(F.col("root") == F.col("lowest"), F.col("node"))
        .otherwise(F.col("root"))
        .alias("moved")
    )
    return _canonical_edges(
        _with_min_neighbour(edges, "node").select(relinked_node, "lowest")
    )
