"""Small helpers for the models that are trained in numpy."""

from __future__ import annotations

import numpy as np


class Adam:
    """Gradient steps with per-weight rates."""

    BLOCK = 2048

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]]) -> None:
        """One step; a pair holds the numbers of the rows that have gradients, and these."""
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for name, g in gradients.items():
            if isinstance(g, tuple):
                rows, own = g
                mean, square = self.mean[name][rows], self.square[name][rows]
                mean += np.float32(0.1) * (own - mean)
                square += np.float32(0.001) * (own * own - square)
                self.mean[name][rows], self.square[name][rows] = mean, square
                self.weights[name][rows] -= (scale * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
                continue
            parts = self.weights[name], self.mean[name], self.square[name], g
            # Small blocks stay in the processor's cache.
            for at in range(0, len(g), self.BLOCK):
                weight, mean, square, own = (x[at:at + self.BLOCK] for x in parts)
                mean += 0.1 * (own - mean)
                square += 0.001 * (own * own - square)
                weight -= (scale * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)
