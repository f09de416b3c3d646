"""A convolutional classifier over windows of bytes: embedding, filters of several widths, max pooling, softmax."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from seedline.llm.arrays import get_string_buffers, expand_run_lengths

# Short windows are padded with a byte that never occurs in UTF-8.
PADDING = 0xFF

# Inference batch size, small enough for the activations to fit in the CPU cache.
_BATCH_WINDOWS = 16


class CnnConfig(NamedTuple):
    """Model and training hyperparameters. ``filters`` is the count per width; ``steps`` is the number of batches."""

    window: int = 128
    embedding: int = 8
    widths: Sequence[int] = (2, 3, 5)
    filters: int = 16
    steps: int = 600
    batch: int = 48
    learning_rate: float = 0.01
    seed: int = 0

    @property
    def window_bytes(self) -> int:
        """Window length, including the overlap needed for the widest filter to cover every position of a text."""
        return self.window + max(self.widths) - 1


class Weights(NamedTuple):
    """Model parameters. All filters share one matrix, with narrower filters zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray


def split_into_windows(
    texts: pa.StringArray | pa.BinaryArray, config: CnnConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return windows covering each text, plus each window's text index and number of newly covered bytes."""
    data, offsets = get_string_buffers(texts)
    lengths = np.diff(offsets)
    text_idx, window_idx = expand_run_lengths(-(-lengths // config.window))
    # Shift the last window back so that it is full, if the text is long enough.
    start = np.minimum(
        window_idx * config.window, np.maximum(lengths[text_idx] - config.window, 0)
    )
    windows = sliding_window_view(
        np.pad(data, (0, config.window_bytes)), config.window_bytes
    )[offsets[text_idx] + start]
    windows[np.arange(config.window_bytes) >= (lengths[text_idx] - start)[:, None]] = (
        PADDING
    )
    return (
        windows,
        text_idx,
        np.minimum(lengths[text_idx] - window_idx * config.window, config.window),
    )


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the input patches and filter activations, both indexed by position and then window."""
    embedded = weights.embedding.take(windows, axis=0).reshape(len(windows), -1)
    patches = sliding_window_view(embedded, len(weights.filters), axis=1)[
        :, :: weights.embedding.shape[1]
    ]
    patches = np.ascontiguousarray(patches.swapaxes(0, 1))
    return patches, (patches.reshape(-1, patches.shape[2]) @ weights.filters).reshape(
        *patches.shape[:2], -1
    )


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + weights.filter_bias, 0)
    logits = features @ weights.head + weights.head_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_proba(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each window."""
    pooled = np.empty((len(windows), len(weights.filter_bias)), weights.filters.dtype)
    for start in range(0, len(windows), _BATCH_WINDOWS):
        _, activations = _convolve(weights, windows[start : start + _BATCH_WINDOWS])
        pooled[start : start + _BATCH_WINDOWS] = activations.max(axis=0)
    return _classify(weights, pooled)[1]


def compute_gradient(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
    patches, activations = _convolve(weights, windows)
    max_positions = activations.argmax(axis=0)
    rows = np.arange(len(windows))[:, None]
    features, logit_grad = _classify(weights, activations.max(axis=0))
    logit_grad[rows[:, 0], labels] -= 1
    logit_grad /= len(windows)
    pooled_grad = (logit_grad @ weights.head.T) * (features > 0)

    embed_dim = weights.embedding.shape[1]
    patch_bytes = sliding_window_view(
        windows, len(weights.filters) // embed_dim, axis=1
    )[rows, max_positions].astype(np.int64)
    flat_indices = (patch_bytes[..., None] * embed_dim + np.arange(embed_dim)).ravel()
    embed_grad = np.bincount(
        flat_indices,
        (pooled_grad[..., None] * weights.filters.T).ravel(),
        weights.embedding.size,
    )
    filter_grad = np.einsum("wfp,wf->pf", patches[max_positions, rows], pooled_grad)
    head_grad = features.T @ logit_grad
    return Weights(
        embed_grad.reshape(-1, embed_dim),
        filter_grad,
        pooled_grad.sum(axis=0),
        head_grad,
        logit_grad.sum(axis=0),
    )


def train(
    windows: np.ndarray, labels: np.ndarray, num_classes: int, config: CnnConfig
) -> Weights:
    """Train the network with RMSprop, truncating about a third of each batch so that it generalizes to short texts."""
    rng = np.random.default_rng(config.seed)
    fan_in = np.repeat(config.widths, config.filters) * config.embedding
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    initial_params = (
        rng.normal(size=(256, config.embedding)),
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        np.zeros((len(fan_in), num_classes)),
        np.zeros(num_classes),
    )
    weights = Weights(*(param.astype(np.float32) for param in initial_params))
    mean_squares = [np.zeros_like(param) for param in weights]
    for step in range(config.steps):
        batch_indices = rng.integers(len(windows), size=config.batch)
        is_truncated = rng.random(config.batch) < 1 / 3
        lengths = np.where(
            is_truncated,
            4 + rng.exponential(config.window / 5, config.batch),
            config.window_bytes,
        )
        inputs = np.where(
            np.arange(config.window_bytes) < lengths[:, None],
            windows[batch_indices],
            PADDING,
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        decay = min(step / (step + 1), 0.99)
        grads = compute_gradient(weights, inputs, labels[batch_indices])
        for param, mean_square, grad in zip(weights, mean_squares, grads, strict=True):
            mean_square += (1 - decay) * (grad**2 - mean_square)
            param -= learning_rate * grad / (np.sqrt(mean_square) + 1e-7)
        weights.filters[~filter_mask] = 0
    return weights
