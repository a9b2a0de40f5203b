"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.frames import checkpoint_and_clean_shuffles, with_group_totals


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component. ``edges`` has two node columns.

    The number of iterations is logarithmic in the longest path, and high-degree nodes are salted across all tasks.
    """
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    edges = checkpoint_and_clean_shuffles(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_clean_shuffles(
            _small_star(_large_star(edges)).distinct()
        )
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return node_stats.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges),
        "node",
        "neighbour",
        lowest=(F.min, F.col("neighbour")),
    )
    return edges_with_min.filter("neighbour > node").selectExpr(
        "neighbour AS node", "least(node, lowest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_totals(
        edges, "node", "root", lowest=(F.min, F.col("root"))
    )
    return edges_with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
