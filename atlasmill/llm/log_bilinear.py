"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (NCE).

The context embeddings are mapped linearly to a predicted vector, whose dot product with a symbol's
output embedding is that symbol's score (Mnih and Teh, "A fast and simple algorithm for
training neural probabilistic language models", 2012). Training only discriminates target symbols
from unigram noise; scoring normalises over all symbols.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from atlasmill.llm.arrays import RaggedArray, segment_positions, run_start_mask

# Tokens in a group share their noise samples, so noise scores reduce to a matrix multiplication.
_GROUP, _GROUPS_PER_STEP, _NOISE = 64, 32, 16
_LEARNING_RATE, _INITIAL_SQUARES = 0.2, 10.0
_MATMUL_BATCH_SIZE = 256


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model with all ``weights`` in one flat array, so replicas are easy to average."""

    noise: np.ndarray
    context: int
    dim: int
    weights: np.ndarray

    @classmethod
    def initial(cls, unigram: np.ndarray, context: int, dim: int) -> LogBilinear:
        """Create a model that predicts ``unigram``, also the noise distribution, in any context."""
        n_weights = (len(unigram) + 1 + context * dim) * dim + len(unigram) * (dim + 1)
        model = cls(unigram, context, dim, np.zeros(n_weights, np.float32))
        inputs, projections, outputs = model.tables(model.weights)
        inputs[:] = np.random.default_rng(0).normal(0, 0.1, inputs.shape)
        projections[:] = np.concatenate([np.eye(dim) / (i + 1) for i in range(context)])
        outputs[:, -1] = np.log(unigram)
        return model

    def tables(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the input embeddings, stacked position projections and output embeddings.

        The last input embedding is start-of-text padding. Each output embedding ends with its bias.
        """
        n_symbols = len(self.noise)
        context_params, outputs = np.split(
            params, [len(params) - n_symbols * (self.dim + 1)]
        )
        inputs, projections = np.split(
            context_params.reshape(-1, self.dim), [n_symbols + 1]
        )
        return inputs, projections, outputs.reshape(n_symbols, -1)

    def contexts(self, texts: RaggedArray) -> np.ndarray:
        """Return the preceding symbols of each symbol within the same text, nearest first."""
        positions = segment_positions(texts.lengths)
        windows = np.full(
            (len(positions), self.context), len(self.noise), texts.values.dtype
        )
        for lag in range(1, self.context + 1):
            np.copyto(
                windows[lag:, lag - 1],
                texts.values[:-lag],
                where=positions[lag:] >= lag,
            )
        return windows

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated input embeddings, and predictions ending in 1 for the bias."""
        inputs, projections, _ = self.tables(self.weights)
        context_emb = inputs.take(contexts, axis=0).reshape(
            len(contexts), len(projections)
        )
        predicted = np.ones((len(contexts), self.dim + 1), self.weights.dtype)
        predicted[:, :-1] = context_emb @ projections
        return context_emb, predicted

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each symbol's exact softmax probability given its context."""
        outputs = np.ascontiguousarray(self.tables(self.weights)[2].T)
        ones = np.ones(len(self.noise), outputs.dtype)
        log_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), _MATMUL_BATCH_SIZE):
            batch = slice(start, start + _MATMUL_BATCH_SIZE)
            logits = self.predict(contexts[batch])[1] @ outputs
            logits -= logits.max(axis=1, keepdims=True)
            log_probs[batch] = logits[np.arange(len(logits)), symbols[batch]]
            log_probs[batch] -= np.log(np.exp(logits, out=logits) @ ones)
        return log_probs

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE loss gradient. Each row of ``symbols`` shares one row of ``noise``."""
        _, projections, outputs = self.tables(self.weights)
        log_noise = np.log(noise.shape[1] * self.noise).astype(outputs.dtype)
        context_emb, predicted = self.predict(contexts)
        predicted = predicted.reshape(*symbols.shape, -1)
        target_emb = outputs.take(symbols, axis=0)
        noise_emb = outputs.take(noise, axis=0)
        target_logits = np.einsum(
            "gtd,gtd->gt", predicted, target_emb
        ) - log_noise.take(symbols)
        noise_logits = predicted @ noise_emb.mT - log_noise.take(noise)[:, None]
        d_target = -_sigmoid(-target_logits)[..., None]
        d_noise = _sigmoid(noise_logits)

        gradient = np.zeros_like(self.weights)
        d_inputs, d_projections, d_outputs = self.tables(gradient)
        _scatter_add(d_outputs, symbols, d_target * predicted)
        _scatter_add(d_outputs, noise, d_noise.mT @ predicted)
        d_predicted = (d_target * target_emb + d_noise @ noise_emb).reshape(
            len(context_emb), -1
        )[:, :-1]
        d_projections[:] = context_emb.T @ d_predicted
        _scatter_add(d_inputs, contexts, d_predicted @ projections.T)
        return gradient


class AdaGradTrainer:
    """Trains a copy of a model with AdaGrad, scaling the base learning rate by ``lr_scale``."""

    def __init__(
        self, model: LogBilinear, seed: list[int], lr_scale: float = 1.0
    ) -> None:
        self.model = replace(model, weights=model.weights.copy())
        self.tokens_seen = 0
        self._rate = _LEARNING_RATE * lr_scale
        self._random = np.random.default_rng(seed)
        self._squares = np.full_like(model.weights, _INITIAL_SQUARES)

    def learn(self, texts: RaggedArray) -> None:
        """Train on every token once, in random order."""
        contexts = self.model.contexts(texts)
        order = self._random.permutation(len(texts.values))
        grouped, remainder = np.split(order, [len(order) // _GROUP * _GROUP])
        groups = grouped.reshape(-1, _GROUP)
        batches = np.split(
            groups, range(_GROUPS_PER_STEP, len(groups), _GROUPS_PER_STEP)
        )
        for indices in [*batches, remainder[None]]:
            if indices.size:
                self._step(
                    contexts.take(indices.ravel(), axis=0), texts.values[indices]
                )
        self.tokens_seen += len(order)

    def _step(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        unigram = self.model.noise
        weights = self.model.weights
        noise = self._random.choice(len(unigram), (len(symbols), _NOISE), p=unigram)
        gradient = self.model.gradient(contexts, symbols, noise.astype(symbols.dtype))
        self._squares += gradient * gradient
        weights -= self._rate * gradient / np.sqrt(self._squares)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _scatter_add(table: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Apply ``table[indices] += updates`` in place, accumulating over duplicate indices."""
    order = np.argsort(indices, axis=None, kind="stable")
    sorted_indices = indices.take(order)
    starts = np.flatnonzero(run_start_mask(sorted_indices))
    updates = updates.reshape(len(order), -1).take(order, axis=0)
    table[sorted_indices[starts]] += np.add.reduceat(updates, starts)
