"""Tests for the graph algorithms and zone network queries against dense-matrix reference implementations."""

from random import Random

import pytest

from fareline.network.queries import zone_fastest_paths, zone_flow_rank
from fareline.operators.graph import connected_components, page_rank, shortest_paths
from fareline.sources.scratch import create_small_df
from tests import brute_force
from tests.comparing import collect_sorted, select


def test_page_rank_with_sinks_and_an_isolated_node(spark):
    rng, nodes = Random(6), list(range(12))
    edges = [
        (src, dst, rng.randint(1, 9))
        for src in range(9)
        for dst in range(11)
        if src != dst and rng.random() < 0.8
    ]
    scores_df = page_rank(
        create_small_df(spark, [(node,) for node in nodes], "node bigint"),
        create_small_df(spark, edges, "src bigint, dst bigint, weight bigint"),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.page_rank(nodes, edges), abs=1e-11
    )


def test_page_rank_without_edges_is_uniform(spark):
    scores_df = page_rank(
        spark.range(4).toDF("node"),
        create_small_df(spark, [], "src bigint, dst bigint, weight bigint"),
    )
    assert dict(scores_df.collect()) == pytest.approx(dict.fromkeys(range(4), 0.25))


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    edges = [(node, node + 1, 1) for node in range(18)] + [
        (0, 2, 2),
        (0, 18, 50),
        (18, 9, 3),
        (40, 41, 7),
    ]
    paths_df = shortest_paths(
        create_small_df(spark, edges, "src bigint, dst bigint, cost bigint")
    )
    assert collect_sorted(paths_df) == brute_force.shortest_paths(edges)


def test_connected_components_with_long_chains_cycles_and_isolated_nodes(spark):
    chain_edges = [(node, node + 1) for node in range(30)] + [(30, 29)]
    cycle_edges = [(100 + step, 100 + (step + 1) % 27) for step in range(27)] + [
        (50, 110)
    ]
    sink_edges = [(-5, 60), (61, 60), (60, None)]
    components = [chain_edges, cycle_edges, sink_edges, [(70, None)]]
    edges_df = create_small_df(
        spark,
        [edge for component in components for edge in component],
        "node bigint, dst bigint",
    )
    expected = sorted(
        (node, min(component)[0], len(component))
        for component in components
        for node, _ in component
    )
    assert collect_sorted(connected_components(edges_df)) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_zone_flow_rank(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    nodes = select("locationid", "known_zones", data_dir).locationid.tolist()
    edge_columns = "pickup_locationid AS a, dropoff_locationid AS b, count(*)"
    edges = (
        select(edge_columns, "all_trips", data_dir, "WHERE a <> b GROUP BY ALL")
        .to_numpy()
        .tolist()
    )
    scores = dict(
        collect_sorted(zone_flow_rank(spark, data_dir), "locationid", "score")
    )
    assert scores == pytest.approx(brute_force.page_rank(nodes, edges), abs=1e-12)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_zone_fastest_paths(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    edge_columns = "pulocationid AS a, dolocationid AS b, list_sort(list(duration_seconds))[(count(*) + 1) // 2]"
    route_clauses = (
        "WHERE a <> b AND duration_seconds > 0 GROUP BY a, b HAVING count(*) >= 3"
    )
    edges = (
        select(edge_columns, "fhv_durations", data_dir, route_clauses)
        .to_numpy()
        .tolist()
    )
    direct_seconds = {(src, dst): seconds for src, dst, seconds in edges}
    expected = [
        (*path, direct_seconds.get(path[:2]))
        for path in brute_force.shortest_paths(edges)
    ]
    assert collect_sorted(zone_fastest_paths(spark, data_dir)) == expected
