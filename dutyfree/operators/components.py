"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.operators.reuse import prepare_join_lookup, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with the smallest node in its `component`.

    The iteration count grows with the logarithm of the component size rather than with its diameter.
    Neighbours are aggregated without being collected into lists, so high-degree nodes are safe.
    """
    directed_edges = materialize(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    nodes = directed_edges.selectExpr("explode(array(high, low)) AS node").distinct()
    directed_edges = directed_edges.filter("high > low")
    while not _is_forest_of_stars(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    labelled = nodes.join(
        directed_edges.withColumnRenamed("high", "node"), "node", "left"
    )
    return labelled.select("node", F.coalesce("low", "node").alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_join_lookup(
        edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_leaf) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
