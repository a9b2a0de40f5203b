"""Graph algorithms implemented as iterative joins.

Nodes have a ``node`` column; edges have ``src`` and ``dst``. A reliable checkpoint truncates the lineage
after each iteration, so losing an executor recomputes only that iteration rather than the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.combine import get_shuffle_partitions
from fareline.sources.scratch import reliable_checkpoint

_STEPS_PER_CHECKPOINT = 6


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each node.

    Edges must be unique, connect nodes in ``nodes`` and have a positive ``weight``.

    Dangling nodes distribute their score evenly to all nodes. Dangling and teleport mass is routed through
    a virtual null node, so each step is a single join and sum that does not wait on a global total.
    Iteration stops once the L1 change in scores between two checkpoints is within ``tolerance``.
    """
    num_nodes = nodes.count()
    if not num_nodes:
        return nodes.withColumn("score", F.lit(0.0))
    transitions = reliable_checkpoint(
        _build_transition_matrix(nodes, reliable_checkpoint(edges), damping, num_nodes)
    )
    scores = nodes.selectExpr("node", f"1D / {num_nodes} AS score")
    prev_total = 1.0
    while True:
        prev_scores = scores.selectExpr("node", "0D AS score", "score AS earlier")
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = transitions.join(scores, F.expr("src <=> node"))
            scores = contributions.groupBy(F.col("dst").alias("node")).agg(
                F.expr("sum(score * share) AS score")
            )
        by_node = (
            scores.withColumn("earlier", F.lit(0.0)).union(prev_scores).groupBy("node")
        )
        scores = reliable_checkpoint(
            by_node.agg(
                F.sum("score").alias("score"), F.sum("earlier").alias("earlier")
            )
        )
        node_scores = scores.filter("node IS NOT NULL")
        (total,) = node_scores.agg(F.sum("score")).first()
        (delta,) = node_scores.agg(
            F.sum(F.abs(F.col("score") / total - F.col("earlier") / prev_total))
        ).first()
        if delta <= tolerance:
            return node_scores.select("node", (F.col("score") / total).alias("score"))
        prev_total = total


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` for each reachable pair of distinct nodes, breaking ties by fewest ``hops``.

    Edges must be unique and have a positive integer ``cost``. Each iteration doubles the maximum hop
    count: a shortest path of more than k hops starts with a shortest path of exactly k hops, so only
    those are extended with the best paths found so far.
    """
    paths = reliable_checkpoint(
        edges.filter("src != dst").selectExpr("src", "dst", "cost", "1 AS hops")
    )
    max_hops = 1
    num_partitions = get_shuffle_partitions(edges)
    while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
        max_hops *= 2
        # Pack cost and hops into one integer so the minimum uses a hash aggregate and avoids a sort.
        scale = max_hops + 1
        packed_expr = f"cost * {scale} + hops"
        # The join has a high fan-out, so repartition both sides to parallelize whichever one is streamed.
        prefixes = frontier.selectExpr(
            "src", "dst AS via", f"{packed_expr} AS head"
        ).repartition(num_partitions, "src")
        suffixes = paths.selectExpr(
            "src AS via", "dst", f"{packed_expr} AS tail"
        ).repartition(num_partitions, "dst")
        extended = (
            prefixes.join(suffixes, "via")
            .filter("src != dst")
            .selectExpr("src", "dst", "head + tail AS packed")
        )
        paths = reliable_checkpoint(
            extended.union(paths.selectExpr("src", "dst", packed_expr))
            .groupBy("src", "dst")
            .agg(F.min("packed").alias("packed"))
            .selectExpr(
                "src",
                "dst",
                f"packed div {scale} AS cost",
                f"int(packed % {scale}) AS hops",
            )
        )
    return paths


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component`` (the smallest node ID in it) and the component ``size``.

    ``links`` must have one row per node, with ``dst`` set to another listed node or null (a self-loop).
    Every walk therefore ends in a cycle, and two nodes are connected if and only if they reach the same one.

    Uses pointer jumping: each node tracks the node one stride ``ahead`` and the ``lowest`` node visited,
    and each iteration triples the stride. Once every walk has the same minimum in its second and third
    strides, that minimum identifies its cycle.
    """
    pointers = links.selectExpr(
        "node", "coalesce(dst, node) AS ahead", "node AS lowest"
    )
    while True:
        jumps = reliable_checkpoint(
            pointers.join(
                pointers.toDF("ahead", "second_end", "second_lowest"), "ahead"
            ).join(pointers.toDF("second_end", "third_end", "loop"), "second_end")
        )
        if jumps.filter("second_lowest != loop").isEmpty():
            break
        pointers = jumps.selectExpr(
            "node", "third_end AS ahead", "least(lowest, second_lowest, loop) AS lowest"
        )
    components = jumps.groupBy("loop").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return jumps.join(components, "loop").select("node", "component", "size")


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, damping: float, num_nodes: int
) -> DataFrame:
    """Build the transition probabilities (``share``). The virtual null node has a self-loop to prevent oscillation."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("sent"))
    edge_transitions = edges.join(out_weights, "src").selectExpr(
        "src", "dst", f"{damping}D * weight / sent AS share"
    )
    node_weights = nodes.selectExpr("node AS src").join(out_weights, "src", "left")
    to_virtual = node_weights.selectExpr(
        "src", "NULL", f"if(sent IS NULL, 1D, 1 - {damping}D)"
    )
    from_virtual = nodes.selectExpr("NULL", "node", f"{damping}D / {num_nodes}")
    virtual_self_loop = nodes.limit(1).selectExpr("NULL", "NULL", f"1 - {damping}D")
    return (
        edge_transitions.union(to_virtual)
        .union(from_virtual)
        .union(virtual_self_loop)
        .hint("rebalance")
    )
