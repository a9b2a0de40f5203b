"""Log-bilinear language model (Mnih and Hinton, 2007), trained with noise-contrastive estimation (NCE).

The context symbols' embeddings are linearly projected to a predicted embedding. A symbol's score is the dot product of
its embedding with that prediction, plus a bias and its log frequency. Training only has to distinguish the target from
a few noise samples drawn from the unigram distribution. Scoring normalises over all symbols.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

_BATCH_SIZE = 2048
_NOISE_SETS = 64
_NOISE_SYMBOLS = 16
_NORMALIZATION_BATCH_SIZE = 128


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model over ``len(frequencies)`` symbols, plus a beginning-of-sequence (BOS) symbol."""

    frequencies: np.ndarray
    context: int
    dimension: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, dimension: int
    ) -> LogBilinear:
        """Create an initial model that predicts the unigram frequencies regardless of context."""
        embeddings = np.random.default_rng(0).normal(
            0, 0.1, (len(frequencies) + 1) * dimension
        )
        weights = np.concatenate(
            (embeddings, np.zeros(context * dimension**2 + len(frequencies)))
        )
        return cls(frequencies, context, dimension, weights.astype(np.float32))

    def parts(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split flat weights into views of the embeddings, the stacked per-position projections, and the biases."""
        num_symbols = len(self.frequencies)
        embeddings, projections, biases = np.split(
            weights, [(num_symbols + 1) * self.dimension, -num_symbols]
        )
        return (
            embeddings.reshape(-1, self.dimension),
            projections.reshape(-1, self.dimension),
            biases,
        )

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the symbols preceding each position in the concatenated texts, nearest first."""
        columns = [symbols]
        for _ in range(self.context):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][offsets[:-1]] = len(self.frequencies)
        return np.column_stack(columns[1:])

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's normalised natural log probability. Each distinct context is normalised only once."""
        embeddings, projections, biases = self.parts(self.weights)
        contexts = self.contexts(symbols, offsets)
        context_ids = np.zeros(len(symbols), np.int64)
        for column in contexts.T:
            context_ids, _ = pd.factorize(context_ids * len(embeddings) + column)
        unique_contexts = np.empty((context_ids.max() + 1, self.context), np.int64)
        unique_contexts[context_ids] = contexts

        # Append a constant 1 so the same matrix multiplication also adds the biases.
        predicted = (
            embeddings.take(unique_contexts, axis=0).reshape(len(unique_contexts), -1)
            @ projections
        )
        predicted = np.pad(predicted, ((0, 0), (0, 1)), constant_values=1)
        output_weights = np.column_stack(
            (embeddings[:-1], biases + np.log(self.frequencies))
        ).astype(np.float32)
        batches = np.split(
            predicted,
            range(_NORMALIZATION_BATCH_SIZE, len(predicted), _NORMALIZATION_BATCH_SIZE),
        )
        log_normalisers = np.concatenate(
            [_log_sum_exp(output_weights @ batch.T) for batch in batches]
        )
        scores = np.einsum(
            "ij,ij->i",
            predicted.take(context_ids, axis=0),
            output_weights.take(symbols, axis=0),
        )
        return scores.astype(np.float64) - log_normalisers[context_ids]


def _log_sum_exp(scores: np.ndarray) -> np.ndarray:
    max_scores = scores.max(axis=0)
    scores -= max_scores
    return max_scores + np.log(
        np.ones(len(scores), np.float32) @ np.exp(scores, out=scores)
    )


class Trainer:
    """Trains a task-local copy of a model with Adam."""

    def __init__(
        self, model: LogBilinear, learning_rate: float, seed: tuple[int, ...]
    ) -> None:
        # An unpickled array has its own copy of the dtype, which makes ``np.add.at`` many times slower.
        self.model = replace(
            model, weights=model.weights.view(model.weights.dtype.type).copy()
        )
        self.symbols_seen = 0
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._momentum = np.zeros_like(model.weights)
        self._scale = np.zeros_like(model.weights)
        self._steps = 0

    def learn(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one pass over the concatenated texts. Mini-batches are strided to sample the input evenly."""
        contexts = self.model.contexts(symbols, offsets)
        frequencies = self.model.frequencies
        num_batches = -(-len(symbols) // _BATCH_SIZE)
        noise = self._random.choice(
            len(frequencies), (num_batches, _NOISE_SETS, _NOISE_SYMBOLS), p=frequencies
        )
        for i in range(num_batches):
            self._step(
                self.gradient(
                    contexts[i::num_batches], symbols[i::num_batches], noise[i]
                )
            )
        self.symbols_seen += len(symbols)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean NCE loss. Each row of ``noise`` is shared by a group of examples."""
        model = self.model
        embeddings, projections, biases = model.parts(model.weights)
        num_sets, num_samples = noise.shape
        log_num_samples = np.float32(np.log(num_samples))
        padding = -len(targets) % num_sets
        inputs = embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = inputs @ projections
        target_embeddings = embeddings.take(targets, axis=0)
        noise_embeddings = embeddings[noise]
        target_errors = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_embeddings)
                + biases[targets]
                - log_num_samples
            )
            - 1
        )
        predicted_by_set = np.pad(predicted, ((0, padding), (0, 0))).reshape(
            num_sets, -1, model.dimension
        )
        noise_errors = _sigmoid(
            predicted_by_set @ noise_embeddings.transpose(0, 2, 1)
            + (biases[noise] - log_num_samples)[:, None, :]
        )
        noise_errors.reshape(-1, num_samples)[len(targets) :] = 0
        grad_from_noise = (noise_errors @ noise_embeddings).reshape(
            -1, model.dimension
        )[: len(targets)]
        grad_predicted = target_errors[:, None] * target_embeddings + grad_from_noise

        gradient = np.zeros_like(model.weights)
        grad_embeddings, grad_projections, grad_biases = model.parts(gradient)
        grad_projections += inputs.T @ grad_predicted
        _scatter_add_rows(grad_embeddings, contexts, grad_predicted @ projections.T)
        _scatter_add_rows(grad_embeddings, targets, target_errors[:, None] * predicted)
        _scatter_add_rows(
            grad_embeddings, noise, noise_errors.transpose(0, 2, 1) @ predicted_by_set
        )
        np.add.at(grad_biases, targets, target_errors)
        np.add.at(grad_biases, noise.ravel(), noise_errors.sum(axis=1).ravel())
        return gradient / len(targets)

    def _step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._momentum += 0.1 * (gradient - self._momentum)
        self._scale += 0.01 * (gradient**2 - self._scale)
        step_size = (
            self._learning_rate
            * (1 - 0.99**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        self.model.weights[:] -= (
            step_size * self._momentum / (np.sqrt(self._scale) + 1e-5)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` to possibly repeated rows in place. NumPy does this much faster per element than per row."""
    flat_indices = (
        np.arange(matrix.size).reshape(matrix.shape).take(row_indices, axis=0)
    )
    np.add.at(matrix.ravel(), flat_indices.ravel(), updates.ravel())
