"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from yieldmill.operators.joins import join_summary
from yieldmill.session import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `root`, the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count and need about log n iterations. Neighbourhoods are only
    aggregated and joined, never collected, so there is no limit on node degree.
    """
    edges = checkpoint(
        input_edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node points to a single root that has no outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_stats = endpoints.groupBy("id").agg(
        bool_or("points").alias("points"), count("*").alias("n_edges")
    )
    return node_stats.where("points AND n_edges > 1").isEmpty()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    joined_df = join_summary(
        edges, _get_min_roots(edges).withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    joined_df = join_summary(edges, _get_min_roots(edges), ["node"])
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
