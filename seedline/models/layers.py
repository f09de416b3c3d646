"""Forward pass and backpropagation for dense ReLU layers with a sigmoid output, on one block of rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np


def unpack_parameters(
    parameters: np.ndarray, widths: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weights and biases as views into the flat vector. ``widths`` runs from input to output."""
    layers, offset = [], 0
    for fan_in, fan_out in pairwise(widths):
        block = parameters[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((block[:-1], block[-1]))
        offset += block.size
    return layers


def init_parameters(widths: Sequence[int], seed: int) -> np.ndarray:
    """Return a flat parameter vector with He-initialized weights and zero biases."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros(
        sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths)), np.float32
    )
    for weights, _ in unpack_parameters(parameters, widths):
        weights[:] = rng.normal(0, (2 / len(weights)) ** 0.5, weights.shape)
    return parameters


def forward(
    parameters: np.ndarray, widths: Sequence[int], x: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each layer's input activations and the probability of label 1 for each row of ``x``."""
    *hidden_layers, (weights, bias) = unpack_parameters(parameters, widths)
    activations = [x]
    for hidden_weights, hidden_bias in hidden_layers:
        pre_activation = activations[-1] @ hidden_weights
        pre_activation += hidden_bias
        activations.append(
            np.maximum(pre_activation, np.zeros_like(hidden_bias), out=pre_activation)
        )
    return activations, 0.5 + 0.5 * np.tanh(
        0.5 * (activations[-1] @ weights + bias)[:, 0]
    )


def compute_gradient(
    parameters: np.ndarray,
    widths: Sequence[int],
    activations: list[np.ndarray],
    error: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the summed cross-entropy from a ``forward`` pass and each row's probability minus label.

    Each hidden layer's error overwrites its ``activations`` in place, which keeps a block within the CPU cache.
    """
    gradient = np.empty_like(parameters)
    error = error[:, None]
    layers = zip(
        unpack_parameters(parameters, widths),
        unpack_parameters(gradient, widths),
        activations,
        strict=True,
    )
    for (weights, _), (weight_grad, bias_grad), activation in reversed(list(layers)):
        np.matmul(activation.T, error, out=weight_grad)
        error.sum(axis=0, out=bias_grad)
        if activation is not activations[0]:
            relu_mask = activation > 0
            error = np.dot(error, weights.T, out=activation)
            error *= relu_mask
    return gradient
