"""Tests for boosted trees, their text features and the quality classifier's handling of edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fareline.llm.boosting import fit_boosted_trees
from fareline.llm.quality import fit_quality_model, filter_by_quality, score_quality
from fareline.llm.text_statistics import STATISTICS, text_statistics
from fareline.sources.scratch import create_small_df
from tests.comparing import get_physical_plan, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_words


def test_trees_learn_feature_interaction_and_match_recursive_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (rows[:, 0] * rows[:, 1] > 0.1).astype(float)
    model = fit_boosted_trees(rows[:2000], labels[:2000])
    probabilities = model.probabilities(rows[2000:])
    assert np.mean((probabilities >= 0.5) == labels[2000:]) > 0.96

    def get_leaf_value(tree, row, node=0):
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    log_odds = [
        model.prior_log_odds + sum(get_leaf_value(tree, row) for tree in range(60))
        for row in rows[2000:2020]
    ]
    assert probabilities[:20] == pytest.approx(1 / (1 + np.exp(-np.array(log_odds))))


def test_batch_statistics_match_per_text_statistics():
    texts = ["GO go go go go!", *EDGE_CASE_TEXTS]
    batch_stats = text_statistics(pa.array(texts))
    assert np.array_equal(
        batch_stats,
        np.vstack([text_statistics(pa.array([text], pa.string())) for text in texts]),
    )
    assert np.isfinite(batch_stats).all() and not batch_stats[1:3].any()
    expected = {
        "words": 5,
        "upper_word_share": 0.2,
        "top_word_share": 0.6,
        "stutter_share": 0.4,
        "bytes": 15,
    }
    assert (
        expected.items() <= dict(zip(STATISTICS, batch_stats[0], strict=True)).items()
    )


def test_invalid_labels_are_ignored_and_every_row_is_scored(spark):
    rng = random.Random(2)
    # Documents with odd-numbered IDs repeat a single word to simulate low-quality text.
    rows = [
        (n, " ".join(generate_words(rng, 1) * 50 if n % 2 else generate_words(rng, 50)))
        for n in range(80)
    ]
    labels = [(n, 1 - n % 2) for n in range(80)] + [
        (None, 1),
        (0, None),
        (1, 7),
        (2, 0),
        (999, 0),
    ]
    docs = create_documents_df(
        spark, [*rows, rows[0], *[(None, text) for text in EDGE_CASE_TEXTS]]
    ).selectExpr("*", "'own' AS score")
    model = fit_quality_model(
        docs,
        create_small_df(spark, labels, "doc_id long, quality int"),
        max_examples=40,
    )
    scored = score_quality(docs, model)
    scores = dict(collect_sorted(scored, "text", "score"))
    assert scored.count() == docs.count() and "Exchange" not in get_physical_plan(
        scored
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    retained_rows = collect_sorted(
        filter_by_quality(docs.filter("doc_id IS NOT NULL"), model)
    )
    assert retained_rows == [(*row, "own") for row in (rows[0], *rows[::2])]


def test_all_documents_get_neutral_score_without_labels(spark):
    docs = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_quality_model(
        docs, create_small_df(spark, [], "doc_id long, quality int")
    )
    assert set(collect_sorted(score_quality(docs, model), "score")) == {(0.5,)}
