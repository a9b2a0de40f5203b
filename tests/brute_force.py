"""Brute-force reference implementations of the iterative operators."""

from __future__ import annotations

from fractions import Fraction

import numpy as np


def clipped(values: list[int]) -> tuple:
    """Return the input count, then the count, mean, min and max after iterative three-sigma clipping."""
    retained = values
    while True:
        mean = Fraction(sum(retained), len(retained))
        variance = (
            Fraction(sum(value * value for value in retained), len(retained))
            - mean * mean
        )
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return len(values), len(retained), float(mean), min(retained), max(retained)
        retained = inliers


def page_rank(nodes: list[int], edges: list[tuple]) -> dict[int, float]:
    """Compute PageRank scores by power iteration."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transition_matrix
    return dict(zip(nodes, scores, strict=True))


def shortest_paths(edges: list[tuple]) -> list[tuple]:
    """Return all-pairs shortest paths as (source, target, cost, hops), using Floyd-Warshall."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    cost, hops = np.full((len(nodes), len(nodes)), np.inf), np.ones(
        (len(nodes), len(nodes)), dtype=int
    )
    for source, target, weight in edges:
        cost[nodes.index(source), nodes.index(target)] = weight
    for via in range(len(nodes)):
        candidate_cost = cost[:, [via]] + cost[[via]]
        candidate_hops = hops[:, [via]] + hops[[via]]
        is_shorter = (candidate_cost < cost) | (
            (candidate_cost == cost) & (candidate_hops < hops)
        )
        cost, hops = np.where(is_shorter, candidate_cost, cost), np.where(
            is_shorter, candidate_hops, hops
        )
    pairs = np.argwhere(np.isfinite(cost))
    return [
        (nodes[a], nodes[b], int(cost[a, b]), int(hops[a, b]))
        for a, b in pairs
        if a != b
    ]


def sessionize(timestamps: list, gap) -> list[tuple]:
    """Group timestamps at most ``gap`` apart into sessions and return (start, end, event count) for each."""
    sessions: list[list] = []
    for timestamp in sorted(timestamps):
        if not sessions or timestamp - sessions[-1][-1] > gap:
            sessions.append([])
        sessions[-1].append(timestamp)
    return [(session[0], session[-1], len(session)) for session in sessions]
