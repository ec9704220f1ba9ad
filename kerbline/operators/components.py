"""Connected components by alternating large-star and small-star passes (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.columns import allow_skew_join, summarize, with_group_aggregates
from kerbline.runtime import materialize_as_parquet


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``smallest`` node in its component, given undirected edges with ``high`` > ``low``.

    The smallest node itself has no output row. Each pass shortens all paths by a constant factor, and
    neighbours are only ever aggregated, so this scales to long chains and large components.
    """
    edges = materialize_as_parquet(edges)
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS smallest")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    min_neighbours = summarize(
        _symmetrize_edges(edges), ["node"], least="min(least(node, other))"
    ).withColumnRenamed("node", "low")
    return edges.join(allow_skew_join(min_neighbours), "low").selectExpr(
        "high", "least AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges = with_group_aggregates(edges, ["high"], least="min(low)")
    return edges.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = summarize(
        _symmetrize_edges(edges),
        ["node"],
        degree="count(*)",
        lesser="count_if(other < node)",
    )
    return degrees.where("lesser > 0 AND degree > 1").isEmpty()
