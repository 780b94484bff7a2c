"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join
from adtally.llm.steps import SaveFn


def connected_components(edge_list: DataFrame, save: SaveFn) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes have no output row. The edge count never grows, and no step collects a node's full adjacency list.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = save(edges.filter("node != root"))
    while not _has_converged(edges):
        edges = save(_small_star(_large_star(edges)))
    return edges


def _min_root_per_node(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_col)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    return lookup_join(edges, _min_root_per_node(edges, "root"), ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_root_per_node(edges, "node"), ["node"], "inner")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, true AS upper), struct(root AS id, false AS upper)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(upper) AND count(*) > 1 AS inner"))
        .filter(F.col("inner"))
        .count()
        == 0
    )
