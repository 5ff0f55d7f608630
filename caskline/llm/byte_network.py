"""A small byte-level convolutional text classifier with backpropagation, in NumPy.

Each text is split into overlapping chunks that cover all of it. Each chunk passes through a 1D convolution, global
max pooling and a hidden layer to produce a logit. The text's probability is the sigmoid of the mean logit over its
chunks. Averaging prevents a single outlier passage from dominating the score of a long text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from caskline.llm.batches import sizes_to_offsets, segment_positions

CHUNK_BYTES = 128
_STRIDE = 120
# Pads texts that are shorter than one chunk. This byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"
# Small enough for the feature maps to fit in the CPU cache.
_CHUNK_BATCH_SIZE = 16


class ByteNetwork(NamedTuple):
    """Model weights. ``filters[position, byte]`` holds each filter's weight for a byte at that kernel position."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_filters: int,
        kernel_size: int,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> ByteNetwork:
        """Initialize a network that predicts a probability of 0.5 for every text."""
        weights = (
            rng.normal(size=(kernel_size, 256, num_filters)),
            rng.normal(scale=num_filters**-0.5, size=(num_filters, hidden_size)),
            np.zeros(hidden_size),
            np.zeros(hidden_size),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def centred_on(self, chunks: np.ndarray) -> ByteNetwork:
        """Return a copy whose hidden pre-activations have zero mean over ``chunks``, where tanh is most sensitive."""
        return self._replace(
            hidden_bias=-self._responses(chunks).max(axis=0).mean(axis=0) @ self.hidden
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks, counts = chunk_texts(texts)
        batch_starts = range(0, len(chunks), _CHUNK_BATCH_SIZE)
        pooled = np.concatenate(
            [
                self._responses(chunks[i : i + _CHUNK_BATCH_SIZE]).max(axis=0)
                for i in batch_starts
            ]
        )
        # Unlike matmul, these sums reduce every row in the same order, so identical texts get identical scores.
        hidden_inputs = (
            np.einsum("cf,fh->ch", pooled, self.hidden, dtype=np.float64)
            + self.hidden_bias
        )
        logits = (np.tanh(hidden_inputs) * self.output).sum(axis=1) + self.output_bias
        return _sigmoid(np.add.reduceat(logits, sizes_to_offsets(counts)[:-1]) / counts)

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> ByteNetwork:
        """Compute gradients of the weighted sum of log losses. ``chunks[i]`` is a fixed number of chunks of text ``i``."""
        num_texts, chunks_per_text = chunks.shape[:2]
        chunks = chunks.reshape(num_texts * chunks_per_text, CHUNK_BYTES)
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(axis=0)
        max_positions = feature_maps.argmax(axis=0)
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        logits = (activations @ self.output).reshape(num_texts, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(
            (_sigmoid(logits) - labels) * sample_weights / chunks_per_text,
            chunks_per_text,
        )
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_filters = np.zeros_like(self.filters)
        for position, grad in enumerate(grad_filters):
            input_bytes = np.take_along_axis(chunks, max_positions + position, axis=1)
            flat_indices = input_bytes.astype(np.int64) * pooled.shape[1] + np.arange(
                pooled.shape[1]
            )
            grad[:] = np.bincount(
                flat_indices.ravel(), grad_pooled.ravel(), grad.size
            ).reshape(grad.shape)
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute feature maps of shape (window, chunk, filter). Convolving one-hot bytes is a sum of row lookups."""
        bytes_by_position = chunks.T.astype(np.intp, order="C")
        num_windows = CHUNK_BYTES - len(self.filters) + 1
        feature_maps = self.filters[0].take(bytes_by_position[:num_windows], axis=0)
        for position in range(1, len(self.filters)):
            feature_maps += self.filters[position].take(
                bytes_by_position[position : position + num_windows], axis=0
            )
        return feature_maps


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks, one per row, and the chunk count per text. Each text's last chunk is aligned to its end."""
    texts = [text.ljust(CHUNK_BYTES, _PAD_BYTE) for text in texts]
    sizes = np.array(list(map(len, texts)))
    counts = -(-(sizes - CHUNK_BYTES) // _STRIDE) + 1
    starts = np.minimum(
        segment_positions(counts) * _STRIDE, np.repeat(sizes - CHUNK_BYTES, counts)
    )
    windows = sliding_window_view(np.frombuffer(b"".join(texts), np.uint8), CHUNK_BYTES)
    return windows[np.repeat(sizes_to_offsets(sizes)[:-1], counts) + starts], counts


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
