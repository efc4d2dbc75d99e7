"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
needs a logarithmic number of iterations even on long chains, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.columns import aliased_columns
from spendloom.operators.common.joins import lookup
from spendloom.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the minimum node in its component.

    Root nodes have no row of their own in the result.
    """
    edges = materialize(
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        *aliased_columns(lowest="least(node, min(other))")
    )
    return lookup(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("other > node")
        .selectExpr("other AS node", "lowest AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr("if(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one neighbour."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*aliased_columns(unsettled="min(other) < node AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )
