"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from collections import Counter

import pytest

from fareline.llm import jaccard
from fareline.llm.components import find_connected_components
from fareline.llm.jaccard import JaccardJoin
from fareline.sources.scratch import create_small_df
from tests.comparing import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df


@pytest.mark.parametrize(("width", "threshold", "orders"), [(5, 0.8, 3), (2, 0.55, 1)])
def test_components_and_links_match_brute_force(
    spark, corpus, monkeypatch, width, threshold, orders
):
    monkeypatch.setattr(jaccard, "_HOLDERS_PER_TASK", 4)
    join = JaccardJoin(
        create_documents_df(spark, corpus), width, threshold, orders, block_bytes=20_000
    )
    pairs = brute_force.find_similar_pairs(corpus, width, threshold)
    roots = brute_force.components(list(dict(corpus)), list(pairs))
    shingle_sets = {
        doc_id: brute_force.get_shingles(text, width) for doc_id, text in sorted(corpus)
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    expected = [
        (doc_id, len(shingles), roots[doc_id], canonical_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    assert max(Counter(roots.values()).values()) > 10
    assert collect_sorted(join.components()) == expected

    canonical_pairs = {
        pair: similarity
        for pair, similarity in pairs.items()
        if set(pair) <= set(canonical_ids.values())
    }
    assert {
        (left, right): similarity for left, right, similarity in join.links().collect()
    } == pytest.approx(canonical_pairs)

    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    assert collect_sorted(join.link_counts(), "doc_id", "n_links") == [
        (doc_id, degrees[doc_id]) for doc_id in shingle_sets
    ]


def test_join_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    def make_text(start, stop):
        return " ".join(f"w{i}" for i in range(start, stop))

    rows = [
        (1, make_text(0, 13)),
        (2, make_text(1, 14)),
        (3, make_text(20, 32)),
        (4, make_text(21, 33)),
    ]
    rows += [(5, "same row"), (5, "same row"), (None, "same row"), (6, "SAME\trow")]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "'x' AS component_id", "0 AS block"
    )
    expected = [
        (1, 9, 1),
        (2, 9, 1),
        (3, 8, 3),
        (4, 8, 4),
        (5, 1, 5),
        (5, 1, 5),
        (6, 1, 5),
    ]
    join = JaccardJoin(docs)
    assert (
        collect_sorted(join.components(), "doc_id", "n_shingles", "component_id")
        == expected
    )
    assert collect_sorted(join.link_counts(), "doc_id", "n_links") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, 2),
        (5, 2),
        (6, 2),
    ]


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path = [i * 7 % 23 for i in range(23)]
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(100, 1000)],
        (2000, 2000),
    ]
    roots = dict(
        find_connected_components(
            create_small_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 23), 0) | dict.fromkeys(
        range(101, 1000), 100
    )
