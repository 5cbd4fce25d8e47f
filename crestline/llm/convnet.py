"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Learned filters are convolved over each chunk's byte
embeddings and max-pooled. A hidden layer processes the pooled features of each chunk, which also
lets it detect chunks that are more repetitive than prose. The hidden activations are then max- and
mean-pooled across chunks to produce one probability per text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from crestline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    slice_by_cost,
    concat_ranges,
)

CHUNK_BYTES, CHUNK_OVERLAP = 384, 16

_PADDING = 0xFF  # UTF-8 never uses this byte.
_EMBEDDING = 8
_FILTER_BYTES = 4
_FILTERS = 32
_HIDDEN = 24
_CHUNK_BATCH_SIZE = 16
_SLOPES_AT_ONCE = 4096


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into fixed-size byte chunks, returning the chunks and each text's chunk offsets.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    offsets = lengths_to_offsets(-(-last_start // stride) + 1)
    text_idx = parent_indices(offsets)
    starts = np.minimum(
        concat_ranges(0, np.diff(offsets)) * stride, last_start[text_idx]
    )

    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    padded = b"".join(text.ljust(CHUNK_BYTES, bytes([_PADDING])) for text in encoded)
    windows = sliding_window_view(np.frombuffer(padded, np.uint8), CHUNK_BYTES)
    return (
        windows[lengths_to_offsets(last_start + CHUNK_BYTES)[text_idx] + starts],
        offsets,
    )


class _Activations(NamedTuple):
    places: np.ndarray
    maxima: np.ndarray
    hidden: np.ndarray
    pooled: np.ndarray
    probabilities: np.ndarray


class ByteNet(NamedTuple):
    """The network's weights, about 4,000 parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, prior: float = 0.5) -> ByteNet:
        """Initialize random weights, with an output layer that predicts ``prior`` for any text."""

        def init_weights(n_rows: int, n_cols: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (n_rows, n_cols)).astype(np.float32)

        fan_in = _FILTER_BYTES * _EMBEDDING
        return cls(
            init_weights(256, _EMBEDDING, 1),
            init_weights(_FILTERS, fan_in, fan_in**-0.5),
            # This bias centres the maximum of a few hundred standard normal responses.
            np.full(_FILTERS, -2.5, np.float32),
            init_weights(_FILTERS, _HIDDEN, _FILTERS**-0.5),
            np.zeros(_HIDDEN, np.float32),
            np.zeros(2 * _HIDDEN, np.float32),
            np.log([prior / (1 - prior)]).astype(np.float32),
        )

    def probabilities(self, chunks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self._forward(chunks, offsets).probabilities

    def gradient(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> ByteNet:
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        activations = self._forward(chunks, offsets)
        text_idx = parent_indices(offsets)
        grad_logits = ((activations.probabilities - labels) / len(labels)).astype(
            np.float32
        )
        grad_max, grad_mean = np.split(
            np.outer(grad_logits, self.output)[text_idx], 2, axis=1
        )
        is_max = (activations.hidden == activations.pooled[text_idx, :_HIDDEN]).astype(
            np.float32
        )
        n_ties = np.add.reduceat(is_max, offsets[:-1])[text_idx]
        grad_hidden = (
            grad_max * is_max / n_ties + grad_mean / np.diff(offsets)[text_idx, None]
        )
        grad_hidden = (grad_hidden * (activations.hidden > 0)).astype(np.float32)
        grad_conv = grad_hidden @ self.hidden.T

        # Max pooling passes gradients only to the bytes in each filter's argmax window per chunk.
        taps = np.arange(_FILTERS * _FILTER_BYTES).reshape(_FILTERS, _FILTER_BYTES)
        grad_by_byte_and_tap = np.zeros(256 * taps.size)
        grad_filters = np.zeros_like(self.filters)
        for start in range(0, len(chunks), _SLOPES_AT_ONCE):
            chunk_idx = np.arange(start, min(start + _SLOPES_AT_ONCE, len(chunks)))
            byte_positions = activations.places[chunk_idx, :, None] + np.arange(
                _FILTER_BYTES
            )
            argmax_bytes = chunks[chunk_idx[:, None, None], byte_positions]
            inputs = self.embedding[argmax_bytes].reshape(len(chunk_idx), _FILTERS, -1)
            grad_filters += np.einsum("cf,cfw->fw", grad_conv[chunk_idx], inputs)
            grad_by_byte_and_tap += np.bincount(
                (argmax_bytes.astype(np.int64) * taps.size + taps).ravel(),
                np.repeat(grad_conv[chunk_idx].ravel(), _FILTER_BYTES),
                256 * taps.size,
            )
        return ByteNet(
            grad_by_byte_and_tap.reshape(256, -1)
            @ self.filters.reshape(-1, _EMBEDDING),
            grad_filters,
            grad_conv.sum(axis=0),
            activations.maxima.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations.pooled,
            grad_logits.sum(keepdims=True),
        )

    def _forward(self, chunks: np.ndarray, offsets: np.ndarray) -> _Activations:
        starts = range(0, len(chunks), _CHUNK_BATCH_SIZE)
        outputs = (
            self._convolve(chunks[start : start + _CHUNK_BATCH_SIZE])
            for start in starts
        )
        argmax, maxima = map(np.concatenate, zip(*outputs))
        hidden = np.maximum(maxima @ self.hidden + self.hidden_bias, 0)
        means = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
        pooled = np.hstack([np.maximum.reduceat(hidden, offsets[:-1]), means])
        probabilities = 0.5 + 0.5 * np.tanh(
            (pooled @ self.output + self.output_bias) / 2
        )
        return _Activations(argmax, maxima, hidden, pooled, probabilities)

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and value of each filter's maximum response in each chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, self.filters.shape[1], axis=1)[
            :, ::_EMBEDDING
        ]
        responses = self.filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)
        argmax = responses.argmax(axis=2, keepdims=True)
        return (
            argmax[..., 0],
            np.take_along_axis(responses, argmax, 2)[..., 0] + self.filter_bias,
        )


def fit(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch: int = 32,
) -> ByteNet:
    """Train on chunked examples with Adam, using class-balanced mini-batches.

    If either class has no examples, return a network that predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return ByteNet.untrained(rng, (labels.sum() + 1) / (len(labels) + 2))

    net = ByteNet.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in net] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = np.concatenate(
            [rng.choice(indices, batch // 2) for indices in class_indices]
        )
        grads = _batch_gradient(
            net, [examples[i] for i in batch_idx], labels[batch_idx]
        )
        step_size = (
            0.02 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(net, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    # Correct for balanced sampling, so probabilities reflect the original class distribution.
    prior_log_odds = np.float32(np.log(len(class_indices[1]) / len(class_indices[0])))
    return net._replace(output_bias=net.output_bias + prior_log_odds)


def _batch_gradient(
    net: ByteNet, examples: list[np.ndarray], labels: np.ndarray
) -> ByteNet:
    """Accumulate the gradient over micro-batches, so that long examples fit in memory."""
    lengths = np.array([len(chunks) for chunks in examples])
    weighted_grads = []
    for micro_batch in slice_by_cost(lengths, _SLOPES_AT_ONCE):
        chunks, micro_labels = (
            np.concatenate(examples[micro_batch]),
            labels[micro_batch],
        )
        grads = net.gradient(
            chunks, lengths_to_offsets(lengths[micro_batch]), micro_labels
        )
        weighted_grads.append(
            [grad * (len(micro_labels) / len(labels)) for grad in grads]
        )
    return ByteNet(*map(sum, zip(*weighted_grads)))
