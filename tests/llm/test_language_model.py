"""Tests for the log-bilinear model's gradient, normalization and scoring of edge cases."""

from dataclasses import replace

import numpy as np
import pytest

from fareline.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from fareline.llm.log_bilinear import LogBilinear, Trainer
from tests.comparing import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df

FREQUENCIES = np.array([0.4, 0.3, 0.2, 0.1])


@pytest.fixture
def network():
    untrained = LogBilinear.untrained(FREQUENCIES, context=2, dimension=3)
    return replace(
        untrained, weights=np.random.default_rng(0).normal(size=len(untrained.weights))
    )


def test_probabilities_sum_to_one_in_every_context(network):
    sequences = np.array(
        [(a, b, c) for a in range(4) for b in range(4) for c in range(4)]
    )
    probabilities = np.exp(
        network.log_probabilities(
            sequences.ravel(), np.arange(0, sequences.size + 1, 3)
        )
    ).reshape(4, 4, 4, 3)
    for position in range(3):
        assert probabilities[..., position].sum(axis=position) == pytest.approx(
            np.ones((4, 4)), rel=1e-5
        )


def test_noise_contrastive_gradient_matches_finite_differences(network):
    contexts = np.array([(4, 4), (0, 4), (1, 0)])
    targets = np.array([0, 1, 1])
    noise = np.array([(2, 2, 0), (3, 1, 0)])

    def nce_loss(weights):
        embeddings, context_weights, biases = network.parts(weights)
        total = 0
        for context, target, noise_samples in zip(
            contexts, targets, noise[[0, 0, 1]], strict=True
        ):
            log_odds = (
                embeddings[:-1] @ (embeddings[context].ravel() @ context_weights)
                + biases
                - np.log(3)
            )
            total += (
                np.logaddexp(0, -log_odds[target])
                + np.logaddexp(0, log_odds[noise_samples]).sum()
            )
        return total / len(targets)

    steps = np.eye(len(network.weights)) * 1e-6
    expected = [
        (nce_loss(network.weights + step) - nce_loss(network.weights - step)) / 2e-6
        for step in steps
    ]
    assert Trainer(network, 0.1, (0,)).gradient(
        contexts, targets, noise
    ) == pytest.approx(expected, abs=1e-5)


def test_distributed_training_learns_word_order(spark):
    ordered_text = "red green blue cyan " * 50
    model = train_language_model(
        create_documents_df(
            spark, [(n, f"{ordered_text} {n}") for n in range(3000)]
        ).repartition(3)
    )
    scored = score_texts(
        create_documents_df(
            spark, enumerate([ordered_text, "red blue green cyan " * 50])
        ),
        model,
    )
    (_, base_score, ordered_score), (_, reordered_base_score, reordered_score) = (
        collect_sorted(scored, "doc_id", "base_score", "score")
    )
    assert base_score == pytest.approx(reordered_base_score)
    assert reordered_score < base_score < 2 * ordered_score < 0


def test_counts_are_exact_for_merged_tokens_and_edge_cases(spark, corpus):
    rows = [*corpus, corpus[0], (None, "never seen before")]
    training_texts = [text for _, text in corpus[::2]]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "1 AS token", "2 AS row_no", "3 AS score"
    )
    model = train_language_model(
        create_documents_df(spark, enumerate(training_texts)),
        TrainingConfig(passes_per_epoch=1, common_one_in=500),
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = brute_force.score_with_add_one_smoothing(
        training_texts, [text for _, text in rows]
    )
    for (doc_id, *unigram_stats, score), row, expected_stats in zip(
        collect_sorted(score_texts(docs, model)), rows, expected, strict=True
    ):
        assert (
            doc_id == row[0]
            and unigram_stats == pytest.approx(expected_stats)
            and -np.inf < score < 0
        )
