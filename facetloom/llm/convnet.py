"""A convolutional text classifier in NumPy (Kim, 2014), over hashed word embeddings.

Each word vector is the sum of two embedding rows, indexed by the hashes of the word and its stem.
Convolution filters of several widths are applied to the vectors and max-pooled over the text, and a linear
layer maps the pooled features to logits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from facetloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from facetloom.llm.words import tokenize_alphanumeric

_STEM_BYTES = 6
_WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class NetSettings:
    """Network architecture and training hyperparameters.

    ``label_noise`` is the assumed fraction of incorrect labels. Together with the lower embedding learning rate,
    it keeps the network from overfitting to rare words in mislabeled texts.
    """

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    least_steps: int = 300
    batch_texts: int = 32
    learning_rate: float = 0.1
    embedding_learning_rate: float = 0.05
    label_noise: float = 0.02
    word_dropout: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as two embedding indices per word (``rows``) and a word count per text (``counts``)."""

    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> EncodedTexts:
        """Tokenize texts and hash the words to embedding indices. Index 0 is reserved for padding."""
        words = tokenize_alphanumeric(texts)
        hashes = np.stack([words.hashes(), words.hashes(_STEM_BYTES) >> 32], axis=1)
        return cls(
            (hashes % np.uint64(n_buckets - 1)).astype(np.int32) + 1, words.counts
        )

    def take(self, indices: np.ndarray) -> EncodedTexts:
        return EncodedTexts(
            self.rows[
                concat_ranges(
                    lengths_to_offsets(self.counts)[indices], self.counts[indices]
                )
            ],
            self.counts[indices],
        )

    def padded(self, pad_width: int) -> EncodedTexts:
        """Append padding to each text so that no filter window spans two texts."""
        rows = np.zeros((len(self.rows) + pad_width * len(self.counts), 2), np.int32)
        rows[
            concat_ranges(lengths_to_offsets(self.counts + pad_width)[:-1], self.counts)
        ] = self.rows
        return EncodedTexts(rows, self.counts + pad_width)


class ConvNet:
    """Text CNN. ``filters[k]`` holds the weights for window position ``k``, which stay zero beyond a filter's width."""

    def __init__(self, settings: NetSettings):
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.settings = settings
        self.reach = max(settings.widths)
        self.in_width = (np.arange(self.reach)[:, None] < widths)[:, :, None]
        shape = self.reach, len(widths), settings.dimensions
        self.embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        self.filters = (rng.normal(0, 0.05, shape) * self.in_width).astype(np.float32)
        self.biases = np.zeros(len(widths), np.float32)
        self.weights = np.full(len(widths), 0.1, np.float32)
        self.intercept = np.zeros(1, np.float32)

    def log_odds(self, texts: pa.Array) -> pa.Array:
        """Return the logit of each full text, processing words in blocks."""
        padded = EncodedTexts.of(texts, self.settings.buckets).padded(self.reach)
        text_indices = segment_ids(padded.counts)
        pooled = np.zeros((len(self.biases), len(texts)), np.float32)
        for offset, activations in self._responses(padded):
            block_texts = text_indices[offset : offset + activations.shape[1]]
            starts = np.flatnonzero(np.diff(block_texts, prepend=-1))
            text_slice = slice(block_texts[0], block_texts[-1] + 1)
            pooled[:, text_slice] = np.maximum(
                pooled[:, text_slice], np.maximum.reduceat(activations, starts, axis=1)
            )
        return pa.array(
            np.maximum(pooled.T + self.biases, 0).astype(float) @ self.weights
            + self.intercept
        )

    def gradients(
        self, texts: EncodedTexts, labels: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray | slice, np.ndarray]]:
        """Yield each parameter's name, affected rows, and their gradient of the noise-adjusted log loss."""
        padded = texts.padded(self.reach)
        offsets = lengths_to_offsets(padded.counts)
        activations = np.concatenate(
            [block for _, block in self._responses(padded)], axis=1
        )
        pool_ranges = zip(offsets, offsets[1:] - self.reach + 1)
        max_positions = np.array(
            [
                start + activations[:, start:stop].argmax(axis=1)
                for start, stop in pool_ranges
            ]
        )
        pooled = np.maximum(
            activations[np.arange(len(self.biases)), max_positions] + self.biases, 0
        )

        probs = sigmoid(pooled @ self.weights + self.intercept)
        noise = self.settings.label_noise
        likelihood = np.where(labels, 1 - noise, noise)
        grad_logits = (
            probs
            - probs * likelihood / (probs * likelihood + (1 - probs) * (1 - likelihood))
        ) / len(labels)
        grad_activations = grad_logits[:, None] * self.weights * (pooled > 0)
        rows = padded.rows[max_positions + np.arange(self.reach)[:, None, None]]
        grad_filters = (
            np.einsum(
                "tf,ktfd->kfd", grad_activations, self.embeddings[rows].sum(axis=3)
            )
            * self.in_width
        )
        grad_vectors = np.einsum("tf,kfd->ktfd", grad_activations, self.filters)
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        grad_embeddings = np.zeros((len(unique_rows), self.settings.dimensions))
        np.add.at(grad_embeddings, inverse, grad_vectors[:, :, :, None])
        yield "embeddings", unique_rows[unique_rows > 0], grad_embeddings[
            unique_rows > 0
        ]
        yield "filters", slice(None), grad_filters
        yield "biases", slice(None), grad_activations.sum(axis=0)
        yield "weights", slice(None), grad_logits @ pooled
        yield "intercept", slice(None), grad_logits.sum(keepdims=True)

    def _responses(self, padded: EncodedTexts) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block's offset and activations, shaped (filters, windows). Windows starting in padding are zero."""
        n_windows = len(padded.rows) - self.reach + 1
        for offset in range(0, n_windows, _WORDS_PER_BATCH):
            size = min(_WORDS_PER_BATCH, n_windows - offset)
            rows = padded.rows[offset : offset + size + self.reach - 1]
            vectors = self.embeddings.take(rows[:, 0], axis=0) + self.embeddings.take(
                rows[:, 1], axis=0
            )
            activations = sum(
                weights @ vectors[k : k + size].T
                for k, weights in enumerate(self.filters)
            )
            activations[:, rows[:size, 0] == 0] = 0
            yield offset, activations


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def train(texts: EncodedTexts, labels: np.ndarray, settings: NetSettings) -> ConvNet:
    """Train a network with AdaGrad. If either class is missing, it predicts the class prior for every text."""
    net = ConvNet(settings)
    rng = np.random.default_rng(settings.seed)
    net.intercept += np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    if labels.all() or not labels.any():
        return net
    # Max pooling backpropagates only to the top-activating words, so predictive words need large initial values.
    # Words and filters are assigned to dimensions round-robin so that the contributions of several words add up.
    rows = np.arange(settings.buckets)
    filter_indices = np.arange(len(net.biases))
    net.embeddings[rows, rows % settings.dimensions] = _positive_label_evidence(
        texts, labels, settings.buckets
    )
    net.filters[0, filter_indices, filter_indices % settings.dimensions] += 1

    squared_grad_sums = {}
    for _ in range(
        max(settings.least_steps, settings.epochs * len(labels) // settings.batch_texts)
    ):
        batch_indices = rng.integers(len(labels), size=settings.batch_texts)
        batch = texts.take(batch_indices)
        batch.rows[rng.random(len(batch.rows)) < settings.word_dropout] = 0
        for name, rows, gradient in list(net.gradients(batch, labels[batch_indices])):
            parameter = getattr(net, name)
            if name not in squared_grad_sums:
                squared_grad_sums[name] = np.full_like(parameter, 0.01)
            squared_grad_sums[name][rows] += gradient**2
            learning_rate = (
                settings.embedding_learning_rate
                if name == "embeddings"
                else settings.learning_rate
            )
            parameter[rows] -= (
                learning_rate * gradient / np.sqrt(squared_grad_sums[name][rows])
            )
        # Keep the output weights non-negative so that adding benign text cannot mask a filter's detection.
        net.weights.clip(min=0, out=net.weights)
    return net


def _positive_label_evidence(
    texts: EncodedTexts, labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Score each embedding row by the log ratio of its observed to expected count under label 1, floored at 0.

    Each distinct word counts once per text, so multiple word forms raise a stem's count but repeated lines do not.
    """
    counts = np.zeros((2, n_buckets))
    for label, rows in zip(
        labels, np.split(texts.rows, lengths_to_offsets(texts.counts)[1:-1])
    ):
        np.add.at(counts[label], rows[np.unique(rows[:, 0], return_index=True)[1]], 1)
    expected = counts[0] * labels.sum() / (len(labels) - labels.sum())
    # Smooth and discount the ratio: with this many rows, some occur twice, or several times more than expected, by chance.
    return 2 * np.maximum(np.log((counts[1] + 2) / (6 * expected + 4)), 0)
