"""Test the exact top-k join and the graph index against brute-force pairwise scoring."""

from math import inf, nan

import numpy as np
import pytest

from fareline.llm import voronoi
from fareline.llm.neighbours import build_index, search_index
from fareline.llm.voronoi import quantize_vectors, top_inner_products
from fareline.sources.scratch import stored
from tests.comparing import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import generate_clustered_vectors, create_embeddings_df

INVALID_VECTORS = [
    (90, None),
    (91, []),
    (92, [1.0, None]),
    (93, [nan, 1.0]),
    (94, [1.0, -inf]),
    (95, [9.0]),
    (None, [9, 9]),
]


def test_exact_join_handles_ties_unequal_norms_and_many_duplicates(spark):
    vectors = generate_clustered_vectors(400, 4, 12, 0.3) * np.random.default_rng(
        2
    ).choice([0.1, 3, 10], (400, 1))
    data = list(
        enumerate([*vectors.astype(int).tolist(), *[[9, -9, 9, 9]] * 200], -100)
    )
    join_inputs = create_embeddings_df(spark, data[::3], "int"), create_embeddings_df(
        spark, data, "int"
    )
    matches_df = top_inner_products(
        *join_inputs, 7, pivots=24, tile_queries=16, tile_rows=150
    )
    assert collect_sorted(matches_df) == brute_force.top_k_matches(data[::3], data, 7)


def test_clustered_vectors_are_replicated_only_to_relevant_tiles(spark, monkeypatch):
    vectors = generate_clustered_vectors(1500, 8, 20, 0.03)
    data = list(
        enumerate(
            (1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            .astype(int)
            .tolist()
        )
    )
    captured_dfs = []
    map_batches = voronoi.map_batches
    monkeypatch.setattr(
        voronoi,
        "map_batches",
        lambda *args: captured_dfs.append(map_batches(*args)) or captured_dfs[-1],
    )
    embeddings_df = create_embeddings_df(spark, data, "long")
    matches_df = top_inner_products(
        embeddings_df.filter("vec_id % 10 = 0"),
        embeddings_df,
        5,
        pivots=100,
        tile_queries=10,
    )
    monkeypatch.undo()
    assert collect_sorted(matches_df) == brute_force.top_k_matches(data[::10], data, 5)
    num_replicas, num_tiles = (
        captured_dfs[-1].selectExpr("count(*)", "count(DISTINCT tile)").first()
    )
    assert num_tiles >= 8 and num_replicas < 1.5 * len(data)


def test_exact_join_skips_invalid_vectors_and_computes_large_scores_exactly(spark):
    large_value = 2.0**22 + 1 / 256
    rows = [
        (0, [0.0, 0.0]),
        (1, [large_value, -0.001]),
        (2, [large_value, 0.5]),
        (2, [0.0, 0.5]),
        (96, [1e30, 1.0]),
        *INVALID_VECTORS,
    ]
    quantized_df = quantize_vectors(
        create_embeddings_df(spark, rows).selectExpr("*", "'x' AS cell", "0 AS score")
    )
    expected_vectors = [(0, [0, 0]), (1, [2**30 + 1, -1]), (2, [2**30 + 1, 128])]
    assert collect_sorted(
        top_inner_products(quantized_df, quantized_df, 5)
    ) == brute_force.top_k_matches(expected_vectors, expected_vectors, 5)
    with pytest.raises(TypeError, match="integer"):
        top_inner_products(quantized_df, create_embeddings_df(spark, rows), 5)


@pytest.mark.parametrize("shape", ["even", "clustered", "unequal norms"])
def test_stored_index_has_at_least_90_percent_recall(spark, tmp_path, shape):
    vectors = generate_clustered_vectors(
        3000, 48, 30, 0.05 if shape == "clustered" else 50
    )
    if shape == "unequal norms":
        vectors *= np.random.default_rng(3).lognormal(size=(3000, 1))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index_df = stored(
        build_index(embeddings_df, shard_rows=1500), str(tmp_path / "index")
    )
    assert sorted(
        vec_id
        for (vec_ids,) in collect_sorted(index_df, "vec_ids")
        for vec_id in vec_ids
    ) == list(range(3000))
    actual = collect_sorted(
        search_index(
            index_df, embeddings_df.filter("vec_id % 20 = 0"), 20, block_queries=100
        ),
        "query_id",
        "vec_id",
    )
    scores = vectors @ vectors.T - np.diag(np.full(3000, inf))
    ground_truth = {
        (query, match)
        for query in range(0, 3000, 20)
        for match in np.argsort(-scores[query])[:20]
    }
    assert len(set(actual)) == len(ground_truth) and len(
        ground_truth & set(actual)
    ) >= 0.9 * len(ground_truth)


def test_index_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    valid_rows = [
        (0, [1e150, 1.0]),
        (1, [-1.0, 2.0]),
        *[(vec_id, [0.5, 0.5]) for vec_id in range(2, 40)],
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, valid_rows[1], (96, [0.0, -0.0]), *INVALID_VECTORS]
    ).selectExpr("*", "'x' AS shard")
    index_df = build_index(embeddings_df, shard_rows=16)
    for k in (3, 200):
        assert collect_sorted(
            search_index(index_df, embeddings_df, k)
        ) == brute_force.top_k_matches(valid_rows, valid_rows, k)
