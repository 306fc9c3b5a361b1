"""A small convolutional classifier over windows of bytes, trained in numpy.

The network consists of a byte embedding, convolution filters of several widths, global max pooling and
a softmax output layer (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 5)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8

_LEARNING_RATE = 0.01
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999

# All filters share one matrix of the maximum width; this mask keeps the padding of narrower filters at zero.
_FILTER_MASK = np.arange(MAX_FILTER_WIDTH * _EMBEDDING_DIM)[
    :, None
] < _EMBEDDING_DIM * np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)


class ConvNet(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of class probabilities for each byte window."""
        return self._classify(self._convolve(windows)[-1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ConvNet:
        """Return the gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        grams, patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        window_indices = np.arange(len(windows))
        hidden, logits_grad = self._classify(activations.max(axis=0))
        logits_grad[window_indices, labels] -= 1
        logits_grad /= len(windows)
        pooled_grad = logits_grad @ self.output.T * (hidden > 0)
        embedding_grad = np.zeros_like(self.embedding)
        flat_indices = grams[max_positions, window_indices[:, None]].astype(np.intp)[
            ..., None
        ] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        np.add.at(
            embedding_grad.ravel(),
            flat_indices.ravel(),
            (pooled_grad[:, :, None] * self.filters.T).ravel(),
        )
        filters_grad = (
            np.einsum(
                "wfp,wf->pf",
                patches[max_positions, window_indices[:, None]],
                pooled_grad,
            )
            * _FILTER_MASK
        )
        return ConvNet(
            embedding_grad,
            filters_grad,
            pooled_grad.sum(axis=0),
            hidden.T @ logits_grad,
            logits_grad.sum(axis=0),
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the filter activations, indexed by position and window."""
        grams = sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(grams, axis=0).reshape(*grams.shape[:2], -1)
        return (
            grams,
            patches,
            (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
                *grams.shape[:2], -1
            ),
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def init_network(num_classes: int, rng: np.random.Generator) -> ConvNet:
    num_filters = _FILTER_MASK.shape[1]
    params = (
        rng.normal(0, 0.3, (256, _EMBEDDING_DIM)),
        rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK,
        np.zeros(num_filters),
        rng.normal(0, 0.1, (num_filters, num_classes)),
        np.zeros(num_classes),
    )
    return ConvNet(*(param.astype(np.float32) for param in params))


def train(
    network: ConvNet, batches: Iterable[tuple[np.ndarray, np.ndarray]], num_steps: int
) -> ConvNet:
    """Train the network in place with Adam, on one batch of windows and labels per step."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, batch in zip(range(1, num_steps + 1), batches):
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / num_steps))
        learning_rate *= (1 - _SCALE_MEMORY**step) ** 0.5 / (1 - _MOMENTUM**step)
        for param, gradient, first_moment, second_moment in zip(
            network, network.gradients(*batch), first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
