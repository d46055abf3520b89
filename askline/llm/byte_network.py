"""A small convolutional classifier for fixed-length byte windows.

The network embeds the bytes, convolves them with filters of several widths, max-pools each filter's
output, and applies a softmax layer to get class probabilities (Kim, "Convolutional Neural
Networks for Sentence Classification", 2014). Narrow filters are zero-padded to the maximum width,
so one matrix multiplication applies them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF
_WINDOWS_PER_STEP = 64


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN. ``taps`` is a mask that is 1 for entries of ``filters`` within their filter's width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    taps: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        embed_dim: int,
        rng: np.random.Generator,
    ) -> ByteNetwork:
        tap_mask = (
            np.arange(max(widths) * embed_dim)[:, None]
            < np.repeat(widths, filters_per_width) * embed_dim
        )
        num_filters = tap_mask.shape[1]
        arrays = (
            rng.normal(size=(256, embed_dim)),
            rng.normal(size=tap_mask.shape) * tap_mask / np.sqrt(tap_mask.sum(axis=0)),
            np.zeros(num_filters),
            rng.normal(size=(num_filters, num_classes)) / num_filters,
            np.zeros(num_classes),
            tap_mask,
        )
        return cls(*(array.astype(np.float32) for array in arrays))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.filter_bias, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            rows = slice(start, start + _WINDOWS_PER_STEP)
            pooled[rows] = self._responses(self._patches(windows[rows])).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each of ``parameters``."""
        rows = np.arange(len(windows))
        patches = self._patches(windows)
        feature_maps = self._responses(patches)
        hidden, d_logits = self._classify(feature_maps.max(axis=0))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.weights.T * (hidden > 0)
        # Max pooling backpropagates only to the argmax patch of each window and filter.
        max_patches = patches[feature_maps.argmax(axis=0), rows[:, None]]
        d_filters = (
            np.einsum(
                "nfk,nf->kf",
                self.embedding[max_patches].reshape(*d_pooled.shape, -1),
                d_pooled,
            )
            * self.taps
        )
        d_per_byte = (d_pooled[:, :, None] * self.filters.T).reshape(
            max_patches.size, -1
        )
        d_embedding = np.stack(
            [np.bincount(max_patches.ravel(), column, 256) for column in d_per_byte.T],
            axis=1,
        )
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per (windows, labels) batch, using the corresponding learning rate."""
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters
        ]
        for step, (lr, (windows, labels)) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            for param, grad, (exp_avg, exp_avg_sq) in zip(
                self.parameters, self.gradients(windows, labels), moments
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                param -= (
                    lr
                    * exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
                )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract sliding byte patches of the maximum filter width, indexed by (position, window, tap)."""
        width = len(self.filters) // self.embedding.shape[1]
        padded = np.concatenate(
            [windows.T, np.full((width - 1, len(windows)), PADDING, windows.dtype)]
        )
        return sliding_window_view(padded, width, axis=0)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        """Convolve with one small matmul per position; BLAS would multithread a large one, slowing other tasks."""
        return (
            self.embedding.take(patches, axis=0).reshape(*patches.shape[:2], -1)
            @ self.filters
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = np.einsum("nf,fc->nc", hidden, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
