"""A byte-level convolutional network in numpy (based on Kim, "Convolutional Neural Networks for Sentence
Classification", 2014): embeddings, filters of several widths, max pooling, ReLU and softmax.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads short windows. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
WINDOW_BATCH_SIZE = 32


class ByteConvNet:
    """Classifies byte windows, given as an array with one window per row.

    All filters are stored as columns of one matrix, with narrower filters zero-padded to the
    maximum width, so a single matrix multiplication applies them all.
    """

    def __init__(
        self,
        n_classes: int,
        rng: np.random.Generator,
        widths: Sequence[int] = (2, 3, 4),
        filters_per_width: int = 16,
        embedding_size: int = 8,
    ):
        self.span = max(widths)
        taps = np.repeat(np.arange(self.span), embedding_size)
        self._within_width = (
            taps[:, None] < np.repeat(widths, filters_per_width)
        ).astype(np.float32)
        n_inputs, n_filters = self._within_width.shape
        self.weights = {
            "embeddings": rng.standard_normal((256, embedding_size), np.float32) / 4,
            "filters": rng.standard_normal((n_inputs, n_filters), np.float32)
            * self._within_width
            / n_inputs**0.5,
            "filter_biases": np.zeros(n_filters, np.float32),
            "output": rng.standard_normal((n_filters, n_classes), np.float32)
            / n_filters**0.5,
            "output_biases": np.zeros(n_classes, np.float32),
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.empty(
            (len(windows), len(self.weights["filter_biases"])), np.float32
        )
        for start in range(0, len(windows), WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + WINDOW_BATCH_SIZE)
            pooled[batch_slice] = self._responses(
                self._patches(windows[batch_slice])
            ).max(axis=0)
        return self._classify(pooled)[1]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
        steps: int,
        batch_size: int = 48,
        learning_rate: float = 0.02,
    ) -> None:
        """Minimise the cross-entropy with Adam. About half the windows are truncated to simulate short texts."""
        first_moments = {
            name: np.zeros_like(weights) for name, weights in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(weights) for name, weights in self.weights.items()
        }
        window_size = windows.shape[1]
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(windows), size=batch_size)
            lengths = rng.integers(self.span, 2 * window_size, size=(batch_size, 1))
            batch = np.where(
                np.arange(window_size) < lengths, windows[batch_indices], PADDING_BYTE
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch, labels[batch_indices]).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy. They flow only through each filter's argmax position."""
        weights = self.weights
        rows = np.arange(len(windows))[:, None]
        patches = self._patches(windows)
        responses = self._responses(patches)
        max_positions = responses.argmax(axis=0)
        hidden, output_grad = self._classify(responses.max(axis=0))
        output_grad[rows[:, 0], labels] -= 1
        output_grad /= len(windows)
        pooled_grad = output_grad @ weights["output"].T * (hidden > 0)

        input_bytes = windows[
            rows[..., None], max_positions[..., None] + np.arange(self.span)
        ].ravel()
        byte_grads = (pooled_grad[..., None] * weights["filters"].T).reshape(
            len(input_bytes), -1
        )
        return {
            "embeddings": np.column_stack(
                [np.bincount(input_bytes, grads, 256) for grads in byte_grads.T]
            ),
            "filters": np.einsum(
                "wfi,wf->if", patches[max_positions, rows], pooled_grad
            )
            * self._within_width,
            "filter_biases": pooled_grad.sum(axis=0),
            "output": hidden.T @ output_grad,
            "output_biases": output_grad.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract the byte embeddings covered by the widest filter, indexed by position and window."""
        embeddings = self.weights["embeddings"]
        embedded = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        embedding_size = embeddings.shape[1]
        patches = sliding_window_view(embedded, self.span * embedding_size, axis=1)[
            :, ::embedding_size
        ]
        return np.ascontiguousarray(patches.transpose(1, 0, 2))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        n_positions, n_windows, n_inputs = patches.shape
        return (patches.reshape(-1, n_inputs) @ self.weights["filters"]).reshape(
            n_positions, n_windows, -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_biases"], 0)
        logits = hidden @ self.weights["output"] + self.weights["output_biases"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
