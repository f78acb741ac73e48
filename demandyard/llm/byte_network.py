"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into chunks with 50% overlap. Convolution, max pooling and a hidden layer produce one logit per
chunk, and the sigmoid of the mean logit gives the text's probability.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from demandyard.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from demandyard.llm.labelled import sigmoid

FILTER_BYTES = 4
CHUNK_BYTES = 64
# Distance between chunk starts. A cell is a segment of this length, so each chunk spans two cells.
_STRIDE = CHUNK_BYTES // 2
# Pads the last chunk. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_CELLS_PER_BATCH = 1024
_TEXTS_PER_LABEL = 32
_CHUNKS_PER_TEXT = 4


class Weights(NamedTuple):
    """Trainable parameters. ``filters`` is indexed by kernel position, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, n_filters: int, rng: np.random.Generator) -> Weights:
        """Initialize random weights with a zero output layer, so every text starts at probability 0.5."""
        filters = rng.normal(0, 0.3, (FILTER_BYTES, 256, n_filters))
        hidden = rng.normal(0, n_filters**-0.5, (n_filters, n_filters))
        layers = filters, hidden, -hidden.sum(axis=0), np.zeros(n_filters), np.zeros(1)
        return cls(*(layer.astype(np.float32) for layer in layers))

    def activations(self, pooled: np.ndarray) -> np.ndarray:
        """Compute the hidden ReLU activations from each chunk's pooled filter outputs."""
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


class ByteNetwork:
    """A trained byte-level CNN classifier."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights

    def __reduce__(self) -> tuple:
        return ByteNetwork, (self.weights,)

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        counts: np.ndarray,
        n_filters: int,
        steps: int,
        seed: int,
    ) -> ByteNetwork:
        """Train on labelled texts, where ``counts`` gives the number of corpus texts that each represents.

        Each Adam step uses a class-balanced batch of randomly sampled chunks. The prior log-odds are added to the
        output bias afterwards. If either class is missing, the model predicts the prior for every text.
        """
        rng = np.random.default_rng(seed)
        weights = Weights.initial(n_filters, rng)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if all(map(len, class_indices)):
            packed = _PackedTexts.of(texts)
            optimizer = _AdamOptimizer(weights)
            for step in range(steps):
                batch = np.concatenate(
                    [rng.choice(indices, _TEXTS_PER_LABEL) for indices in class_indices]
                )
                chunk_indices = rng.integers(
                    packed.chunk_counts[batch, None],
                    size=(len(batch), _CHUNKS_PER_TEXT),
                )
                chunks = packed.windows(CHUNK_BYTES)[
                    packed.cell_offsets[batch, None] + chunk_indices
                ]
                optimizer.step(
                    compute_loss_and_gradient(weights, chunks, labels[batch])[1],
                    rate=0.02 * (1 - step / steps),
                )
        weights.output_bias[:] += np.log(
            (counts[class_indices[1]].sum() + 0.5)
            / (counts[class_indices[0]].sum() + 0.5)
        )
        return cls(weights)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        packed = _PackedTexts.of(texts)
        cells = packed.windows(_STRIDE)
        cell_text_ids = offsets_to_segment_ids(packed.cell_offsets)
        logits = np.zeros(len(cell_text_ids))
        for start in range(0, len(logits), _CELLS_PER_BATCH):
            end = min(start + _CELLS_PER_BATCH, len(logits))
            pooled = self._pool(cells[start : end + 1])
            hidden = self.weights.activations(
                np.maximum(pooled[:-1], pooled[1:]).astype(np.float64)
            )
            logits[start:end] = hidden @ self.weights.output
        is_chunk_start = (
            np.arange(len(logits))
            < (packed.cell_offsets[:-1] + packed.chunk_counts)[cell_text_ids]
        )
        logit_sums = np.bincount(cell_text_ids, logits * is_chunk_start, len(texts))
        return sigmoid(logit_sums / packed.chunk_counts + self.weights.output_bias)

    @cached_property
    def _pair_filters(self) -> np.ndarray:
        """Precomputed filter sums for each pair of adjacent bytes, which halve the number of lookups."""
        filters = self.weights.filters
        return (filters[0::2, :, None] + filters[1::2, None, :]).reshape(
            FILTER_BYTES // 2, 256 * 256, -1
        )

    def _pool(self, cells: np.ndarray) -> np.ndarray:
        """Max-pool the filter outputs per cell, so overlapping chunks can reuse the result."""
        columns = cells.T.astype(np.intp, order="C")
        pairs = columns[:-1] << 8 | columns[1:]
        pooled = np.full((len(cells), self._pair_filters.shape[2]), -np.inf, np.float32)
        for position in range(_STRIDE):
            conv_out = self._pair_filters[0].take(pairs[position], axis=0)
            for pair in range(1, FILTER_BYTES // 2):
                conv_out += self._pair_filters[pair].take(
                    pairs[position + 2 * pair], axis=0
                )
            np.maximum(pooled, conv_out, out=pooled)
        return pooled


def compute_loss_and_gradient(
    weights: Weights, chunks: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss and its gradient for a batch with the same number of chunks per text."""
    n_texts, n_chunks, _ = chunks.shape
    n_filters = weights.filters.shape[2]
    chunks = chunks.reshape(n_texts * n_chunks, -1).astype(np.intp)
    conv_out = sum(
        table.take(chunks[:, i : i + CHUNK_BYTES], axis=0)
        for i, table in enumerate(weights.filters)
    )
    max_indices = conv_out.argmax(axis=1)
    pooled = np.take_along_axis(conv_out, max_indices[:, None], axis=1)[:, 0]
    hidden = weights.activations(pooled)
    logits = (hidden @ weights.output).reshape(n_texts, n_chunks).mean(
        axis=1
    ) + weights.output_bias

    d_logits = np.repeat((sigmoid(logits) - labels) / len(chunks), n_chunks)
    d_hidden = np.outer(d_logits, weights.output) * (hidden > 0)
    d_pooled = (d_hidden @ weights.hidden.T).ravel()
    d_filters = np.empty_like(weights.filters)
    for i in range(FILTER_BYTES):
        weight_indices = np.take_along_axis(
            chunks, max_indices + i, axis=1
        ) * n_filters + np.arange(n_filters)
        d_filters[i] = np.bincount(
            weight_indices.ravel(), d_pooled, 256 * n_filters
        ).reshape(256, n_filters)
    gradient = Weights(
        d_filters,
        pooled.T @ d_hidden,
        d_hidden.sum(axis=0),
        hidden.T @ d_logits,
        d_logits.sum(keepdims=True),
    )
    return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradient


class _PackedTexts(NamedTuple):
    """Concatenated texts, each padded to whole chunks plus one cell so that no filter spans two texts."""

    data: np.ndarray
    cell_offsets: np.ndarray
    chunk_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _PackedTexts:
        data, offsets = flatten_bytes(texts)
        lengths = np.diff(offsets)
        chunk_counts = np.maximum(1, (lengths - 1) // _STRIDE)
        cell_offsets = lengths_to_offsets(chunk_counts + 2)
        padded = np.full((cell_offsets[-1] + 3) * _STRIDE, _PADDING_BYTE, np.uint8)
        for target, source, length in zip(cell_offsets * _STRIDE, offsets, lengths):
            padded[target : target + length] = data[source : source + length]
        return cls(padded, cell_offsets, chunk_counts)

    def windows(self, n_positions: int) -> np.ndarray:
        """Return a byte window starting at each cell, wide enough to apply a filter at ``n_positions`` positions."""
        return sliding_window_view(self.data, n_positions + FILTER_BYTES - 1)[::_STRIDE]


class _AdamOptimizer:
    """Adam optimizer that updates weights in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: Weights) -> None:
        self._layers = [
            (layer, np.zeros_like(layer), np.zeros_like(layer)) for layer in weights
        ]
        self._steps = 0

    def step(self, gradient: Weights, rate: float) -> None:
        self._steps += 1
        for (layer, exp_avg, exp_avg_sq), grad in zip(self._layers, gradient):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            layer -= (
                rate
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-5)
            )
