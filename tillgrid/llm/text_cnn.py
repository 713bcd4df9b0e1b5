"""A convolutional text classifier in NumPy, based on Kim (2014).

A word's embedding is the sum of three rows of a hashed embedding table: two for the word, to limit
the impact of hash collisions, and one for its stem, shared across inflections. The embeddings pass
through convolution filters of several widths, global max pooling and a logistic output layer.
Training initializes one embedding dimension with the rows' log-count ratios (Wang and Manning,
2012), since max pooling alone is slow to learn rare features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillgrid.llm.words import TokenizedTexts

STEM_BYTES = 5

# Each word code packs the hashes for its three embedding rows into adjacent bit fields.
_FIELD_BITS = 21
_FIELDS = 3
_WORDS_PER_BATCH = 1 << 14
_PRIOR_TEXTS = 5
_ADAM_BETAS = (0.9, 0.999)


@dataclass(frozen=True)
class CnnSettings:
    """Model and training hyperparameters. The embedding table has 2^``table_power`` rows."""

    table_power: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.02
    seed: int = 0


def encode_words(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Encode each UTF-8 text as model input, with one integer code per word."""
    words = TokenizedTexts(texts)
    field_bits = np.uint64(_FIELD_BITS)
    codes = (words.hashes() << field_bits) | (
        words.stem_hashes(STEM_BYTES) >> (np.uint64(64) - field_bits)
    )
    return np.split(codes.view(np.int64), words.bounds[1:-1])


class TextCnn:
    """Binary classifier that scores texts from 0 to 1. An unfitted model scores every text low."""

    def __init__(self, settings: CnnSettings = CnnSettings()) -> None:
        self.settings = settings
        self._random = np.random.default_rng(settings.seed)
        self._table = np.zeros(
            (1 << settings.table_power, settings.dimensions), np.float32
        )
        # Pad all filters to the maximum kernel width. A mask keeps the padding weights at zero.
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._mask = (np.arange(widths.max())[:, None, None] < widths).astype(
            np.float32
        )
        shape = (widths.max(), settings.dimensions, len(widths))
        self._taps = self._random.normal(0, 0.2, shape).astype(np.float32)
        self._taps[:, 0] += 1 / widths
        self._taps *= self._mask
        self._biases = -self._random.uniform(0, 2, len(widths)).astype(np.float32)
        self._weights = np.full(len(widths), 0.1, np.float32)
        self._intercept = np.full(1, -2, np.float32)

    def score(self, codes: np.ndarray) -> float:
        """Score an entire encoded text. Memory use is bounded regardless of its length."""
        return self._output(self._pool(codes)[0])

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> TextCnn:
        """Train the model by minimizing log loss on class-balanced mini-batches."""
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            return self
        self._table[:, 0] = self._log_count_ratios(texts, class_indices) / _FIELDS
        dense_params = (self._taps, self._biases, self._weights, self._intercept)
        optimizers = [
            _Adam(params, self.settings.learning_rate) for params in dense_params
        ]
        for _ in range(self.settings.steps):
            samples_per_class = self.settings.batch_texts // 2
            batch = np.column_stack(
                [
                    self._random.choice(indices, samples_per_class)
                    for indices in class_indices
                ]
            )
            gradients = [self._learn(texts[i], labels[i]) for i in batch.ravel()]
            for optimizer, param_grads in zip(optimizers, zip(*gradients)):
                optimizer.step(np.mean(param_grads, axis=0))
        return self

    def _rows(self, codes: np.ndarray) -> list[np.ndarray]:
        return [
            (codes >> _FIELD_BITS * field) & (len(self._table) - 1)
            for field in range(_FIELDS)
        ]

    def _embed(self, codes: np.ndarray) -> np.ndarray:
        return sum(self._table.take(rows, axis=0) for rows in self._rows(codes))

    def _pool(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation and the word index where its window starts."""
        filter_indices = np.arange(len(self._biases))
        pooled = np.zeros(len(filter_indices), np.float32)
        max_positions = np.zeros(len(filter_indices), np.int64)
        for start in range(0, len(codes), _WORDS_PER_BATCH):
            embeddings = self._embed(
                codes[start : start + _WORDS_PER_BATCH + len(self._taps) - 1]
            )
            feature_maps = self._taps[0].T @ embeddings.T
            for offset in range(1, min(len(self._taps), len(embeddings))):
                feature_maps[:, :-offset] += (
                    self._taps[offset].T @ embeddings[offset:].T
                )
            batch_argmax = feature_maps[:, :_WORDS_PER_BATCH].argmax(axis=1)
            batch_max = feature_maps[filter_indices, batch_argmax] + self._biases
            max_positions = np.where(
                batch_max > pooled, start + batch_argmax, max_positions
            )
            pooled = np.maximum(batch_max, pooled)
        return pooled, max_positions

    def _output(self, pooled: np.ndarray) -> float:
        return float(
            0.5 + 0.5 * np.tanh(float(pooled @ self._weights + self._intercept[0]) / 2)
        )

    def _learn(self, codes: np.ndarray, label: int) -> tuple[np.ndarray, ...]:
        """Update the embeddings selected by max pooling and return the dense parameter gradients."""
        pooled, max_positions = self._pool(codes)
        error = np.float32(self._output(pooled) - label)
        conv_grad = error * self._weights * (pooled > 0)
        kernel_grad = np.zeros_like(self._taps)
        for offset, kernel_weights in enumerate(self._taps):
            in_bounds = max_positions + offset < len(codes)
            selected_codes = codes[max_positions[in_bounds] + offset]
            kernel_grad[offset][:, in_bounds] = (
                self._embed(selected_codes).T * conv_grad[in_bounds]
            )
            embedding_update = (
                self.settings.embedding_rate * (kernel_weights * conv_grad).T[in_bounds]
            )
            for rows in self._rows(selected_codes):
                np.subtract.at(self._table, rows, embedding_update)
        return kernel_grad * self._mask, conv_grad, error * pooled, np.array([error])

    def _log_count_ratios(
        self, texts: Sequence[np.ndarray], class_indices: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return each embedding row's log ratio of document frequency in class 1 to class 0.

        Additive smoothing shrinks the values of rare rows toward zero.
        """
        doc_freqs = np.zeros((2, len(self._table)), np.float32)
        for class_freqs, indices in zip(doc_freqs, class_indices):
            for i in indices:
                class_freqs[np.concatenate(self._rows(texts[i]))] += 1 / len(indices)
        doc_freqs += _PRIOR_TEXTS / min(map(len, class_indices))
        return np.log(doc_freqs[1] / doc_freqs[0])


class _Adam:
    """Adam optimizer that updates a single parameter array in place."""

    def __init__(self, params: np.ndarray, learning_rate: float) -> None:
        self._values = params
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(self, gradient: np.ndarray) -> None:
        beta1, beta2 = _ADAM_BETAS
        self._steps += 1
        self._mean += (1 - beta1) * (gradient - self._mean)
        self._square += (1 - beta2) * (gradient**2 - self._square)
        denominator = np.sqrt(self._square / (1 - beta2**self._steps)) + 1e-8
        self._values -= self._rate * self._mean / (1 - beta1**self._steps) / denominator
