"""A byte-level CNN classifier: embeddings, filters of several widths, max pooling and a softmax (Kim, 2014)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW = 128
WIDTHS = (1, 2, 3, 5)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(WIDTHS)
_PADDING_ID = 256
_WINDOWS_PER_MATMUL = 32


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a fixed-length, right-padded row of token ids per range, with enough overlap for the widest filter."""
    length = WINDOW + _MAX_FILTER_WIDTH - 1
    padded = np.concatenate(
        [data.astype(np.uint16), np.full(length, _PADDING_ID, np.uint16)]
    )
    windows = sliding_window_view(padded, length)[starts]
    windows[np.arange(length) >= (ends - starts)[:, None]] = _PADDING_ID
    return windows


@dataclass(frozen=True)
class ByteNetwork:
    """Model weights. Narrow filters are zero-padded so a single matrix multiplication applies all filters."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities per window, in batches whose activations fit in the CPU cache."""
        pooled = np.empty((len(windows), self.filters.shape[1]), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_MATMUL):
            batch = slice(start, start + _WINDOWS_PER_MATMUL)
            self._activations(windows[batch]).max(axis=0, out=pooled[batch])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array, in field order."""
        activations = self._activations(windows)
        features, grad_logits = self._classify(activations.max(axis=0))
        rows = np.arange(len(windows))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_features = grad_logits @ self.output.T * (features > 0)
        # Max pooling backpropagates only to the bytes covered by each filter at its argmax position.
        token_ids = windows[
            rows[:, None, None],
            activations.argmax(axis=0)[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ]
        patches = self.embedding[token_ids].reshape(*grad_features.shape, -1)
        grad_embeddings = (grad_features[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        return [
            np.column_stack(
                [
                    np.bincount(token_ids.ravel(), grad, _PADDING_ID + 1)
                    for grad in grad_embeddings.T
                ]
            ),
            np.einsum("wfk,wf->kf", patches, grad_features) * _filter_width_mask(),
            grad_features.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _activations(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape (positions, windows, filters)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, axis=1
        )[:, ::_EMBEDDING_DIM].swapaxes(0, 1)
        return (
            np.ascontiguousarray(patches).reshape(-1, len(self.filters)) @ self.filters
        ).reshape(WINDOW, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def init_network(num_classes: int, rng: np.random.Generator) -> ByteNetwork:
    mask = _filter_width_mask()
    num_filters = mask.shape[1]
    weights = (
        rng.normal(size=(_PADDING_ID + 1, _EMBEDDING_DIM)),
        rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(num_filters),
        rng.normal(size=(num_filters, num_classes)) / num_filters,
        np.zeros(num_classes),
    )
    return ByteNetwork(*(array.astype(np.float32) for array in weights))


def train(
    texts: list[bytes], labels: np.ndarray, steps: int, seed: int, batch_size: int = 64
) -> ByteNetwork:
    """Train with Adam on random windows of non-empty texts, with balanced sampling of classes ``0..labels.max()``.

    A third of the windows are truncated so the network also learns from short texts and partial final windows.
    """
    rng = np.random.default_rng(seed)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    ends = np.cumsum(lengths)
    class_sizes = np.bincount(labels)
    batches = rng.choice(
        len(texts), (steps, batch_size), p=1 / (class_sizes[labels] * len(class_sizes))
    )
    network = init_network(len(class_sizes), rng)
    weights = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros_like(array) for array in weights] for _ in range(2)
    )
    for step, indices in enumerate(batches, start=1):
        sizes = np.where(
            rng.random(batch_size) < 1 / 3,
            rng.integers(4, WINDOW, batch_size),
            WINDOW + _MAX_FILTER_WIDTH - 1,
        )
        sizes = np.minimum(sizes, lengths[indices])
        starts = rng.integers(
            ends[indices] - lengths[indices], ends[indices] - sizes + 1
        )
        gradients = network.gradients(
            extract_windows(*_gather_ranges(data, starts, sizes)), labels[indices]
        )
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _gather_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Copy the given ranges into a contiguous array and return it with their new start and end offsets."""
    ends = np.cumsum(sizes)
    return (
        np.concatenate(
            [data[start : start + size] for start, size in zip(starts, sizes)]
        ),
        ends - sizes,
        ends,
    )


def _filter_width_mask() -> np.ndarray:
    """Return a mask of the inputs in each filter's receptive field."""
    return np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[
        :, None
    ] < _EMBEDDING_DIM * np.repeat(WIDTHS, _FILTERS_PER_WIDTH)
