"""A log-bilinear language model over a few hundred units (Mnih and Hinton, 2007).

The embeddings of the context units are multiplied by per-position matrices and summed into a
predicted vector. A unit's logit is the dot product of its output embedding with that vector, plus
a bias. Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012), which only has to
distinguish the target from a few noise samples. Scoring uses a full softmax over all units.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

_TOKEN_BATCH_SIZE = 4096

# Decay rates of Adam's moment estimates, beta1 and beta2 (Kingma and Ba, 2015).
_MOMENTUM, _SMOOTHING = 0.9, 0.99


@dataclass(frozen=True)
class LogBilinear:
    """Model parameters. ``noise`` is the unigram distribution; ``len(noise)`` is the start unit."""

    noise: np.ndarray
    context: int
    dimensions: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, noise: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialise a model that predicts roughly the ``noise`` distribution for any context."""
        n_weights = (2 * len(noise) + 1 + context * dimensions) * dimensions + len(
            noise
        )
        weights = (
            np.random.default_rng(seed).normal(0, 0.05, n_weights).astype(np.float32)
        )
        model = cls(noise, context, dimensions, weights)
        _, positions, _, biases = model._parts(weights)
        positions[:] = np.tile(np.eye(dimensions), (context, 1))
        biases[:] = 0
        return model

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices, output embeddings and biases."""
        n_units = len(self.noise)
        vectors = flat[:-n_units].reshape(-1, self.dimensions)
        return [*np.split(vectors, [n_units + 1, -n_units]), flat[-n_units:]]

    def contexts(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each unit's context window within its text, padded with the start unit.

        Text ``i`` is ``units[offsets[i]:offsets[i+1]]``.
        """
        contexts = np.empty((len(units), self.context), units.dtype)
        for lag in range(self.context):
            units = np.roll(units, 1)
            units[offsets[:-1]] = len(self.noise)
            contexts[:, lag] = units
        return contexts

    def log_distributions(self, contexts: np.ndarray) -> np.ndarray:
        """Return the natural log probability of every unit for each context."""
        inputs, positions, outputs, biases = self._parts(self.weights)
        logits = inputs[contexts].reshape(len(contexts), -1) @ positions @ outputs.T
        logits += biases + np.log(self.noise, dtype=np.float32)
        logits -= logits.max(axis=1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return logits

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability. Duplicate contexts share one softmax."""
        log_probs = np.empty(len(targets))
        order = np.lexsort(contexts.T)
        for start in range(0, len(order), _TOKEN_BATCH_SIZE):
            indices = order[start : start + _TOKEN_BATCH_SIZE]
            batch = contexts[indices]
            is_new = np.concatenate([[True], (batch[1:] != batch[:-1]).any(axis=1)])
            distributions = self.log_distributions(batch[is_new])
            log_probs[indices] = distributions[np.cumsum(is_new) - 1, targets[indices]]
        return log_probs

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise_samples: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean NCE loss of ``targets`` against ``noise_samples``."""
        inputs, positions, outputs, biases = self._parts(self.weights)
        context_vectors = inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = context_vectors @ positions
        target_vectors = outputs.take(targets, axis=0)
        noise_vectors = outputs[noise_samples]
        # Logits are relative to the noise distribution, so its probabilities cancel out here.
        nce_biases = biases - float(np.log(len(noise_samples)))
        target_errors = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_vectors) + nce_biases[targets]
            )
            - 1
        )
        noise_errors = _sigmoid(predicted @ noise_vectors.T + nce_biases[noise_samples])
        grad_predicted = (
            target_errors[:, None] * target_vectors + noise_errors @ noise_vectors
        )

        gradient = np.zeros_like(self.weights)
        grad_inputs, grad_positions, grad_outputs, grad_biases = self._parts(gradient)
        grad_positions[:] = context_vectors.T @ grad_predicted
        _scatter_add_rows(grad_inputs, contexts, grad_predicted @ positions.T)
        _scatter_add_rows(grad_outputs, targets, target_errors[:, None] * predicted)
        _scatter_add_rows(grad_outputs, noise_samples, noise_errors.T @ predicted)
        np.add.at(grad_biases, targets, target_errors)
        np.add.at(grad_biases, noise_samples, noise_errors.sum(axis=0))
        return gradient / len(targets)

    def trained(
        self,
        minibatches: Iterable[tuple[np.ndarray, ...]],
        learning_rate: float,
        decay: float,
    ) -> tuple[LogBilinear, int]:
        """Return a trained copy of the model and the number of tokens seen.

        Takes one Adam step per ``(contexts, targets, noise_samples)`` minibatch.
        """
        # An unpickled array has its own copy of its dtype, which makes np.add.at 30 times slower.
        weights = self.weights.astype(np.float32)
        model = replace(self, weights=weights)
        tokens_seen = 0
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step, (contexts, targets, noise_samples) in enumerate(minibatches, 1):
            gradient = (
                model.gradient(contexts, targets, noise_samples) + decay * weights
            )
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient * gradient - second_moment)
            step_size = (
                learning_rate * (1 - _SMOOTHING**step) ** 0.5 / (1 - _MOMENTUM**step)
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
            tokens_seen += len(targets)
        return model, tokens_seen


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(values, -30)))


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values`` in place, accumulating over duplicate row indices.

    The arrays are flattened because ``np.add.at`` is only fast on 1-D arrays.
    """
    flat_indices = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    np.add.at(table.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))
