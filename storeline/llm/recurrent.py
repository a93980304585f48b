"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of word features and gives each window the probability of label 1. Positions beyond the end
of a text are marked by NaN features; they leave the recurrent state as it is and get no attention.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8
HOLD = 30.0  # an update gate that keeps the old state


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedNetwork:
    """Parameters by name: ``x0``/``x1`` (features and a constant to gates) and ``h0``/``h1`` (state to gates) of
    the forward and backward direction, ``look`` (attention) and ``out`` (pooled state and a constant to the logit)."""

    def __init__(self, features: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        shapes = {"look": (2 * HIDDEN,), "out": (2 * HIDDEN + 1,)}
        for d in "01":
            shapes |= {f"x{d}": (features + 1, 3 * HIDDEN), f"h{d}": (HIDDEN, 3 * HIDDEN)}
        self.weights = {k: (rng.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}

    def inputs(self, features: np.ndarray) -> list[np.ndarray]:
        """The gates' share that comes from the features (rows of words), for both directions."""
        gone = np.isnan(features[:, :1])
        x = np.concatenate([np.nan_to_num(features), ~gone], axis=1).astype(np.float32)
        hold = np.repeat([0.0, HOLD, 0.0], HIDDEN).astype(np.float32)
        return [np.where(gone, hold, x @ self.weights[f"x{d}"]) for d in "01"]

    def run(self, gates: list[np.ndarray], at: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (step, window, direction and unit) for windows ``at`` (window, step) into rows of ``gates``."""
        n, steps = at.shape
        states = np.zeros((steps, n, 2 * HIDDEN), np.float32)
        for d in (0, 1):
            recur, h = self.weights[f"h{d}"], np.zeros((n, HIDDEN), np.float32)
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                x, a = gates[d][at[:, t]], h @ recur
                switch = sigmoid(x[:, : 2 * HIDDEN] + a[:, : 2 * HIDDEN])
                reset, keep = switch[:, :HIDDEN], switch[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN :] + reset * a[:, 2 * HIDDEN :])
                if trace is not None:
                    trace.append((d, t, h, a, reset, keep, new))
                h = new + keep * (h - new)
                states[t, :, d * HIDDEN : (d + 1) * HIDDEN] = h
        return states

    def pool(self, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention (step, window), pooled states and the logit of each window."""
        look = np.where(inside.T, states @ self.weights["look"], -np.inf)
        look = np.exp(look - look.max(axis=0))
        look /= look.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", look, states)
        return look, pooled, pooled @ self.weights["out"][:-1] + self.weights["out"][-1]

    def probabilities(self, gates: list[np.ndarray], at: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return sigmoid(self.pool(self.run(gates, at), inside)[2])

    def gradients(self, features: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows (window, step, feature)."""
        n, steps, width = features.shape
        flat = features.reshape(-1, width)
        at, inside = np.arange(n * steps).reshape(n, steps), ~np.isnan(features[:, :, 0])
        x = np.concatenate([np.nan_to_num(flat), np.ones((len(flat), 1))], axis=1).astype(np.float32)
        x *= inside.reshape(-1, 1)
        trace: list = []
        states = self.run(self.inputs(flat), at, trace)
        look, pooled, logit = self.pool(states, inside)
        error = ((sigmoid(logit) - label) / n).astype(np.float32)
        grad = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grad["out"] = np.append(error @ pooled, error.sum())
        to_pooled = error[:, None] * self.weights["out"][:-1]
        by_step = np.einsum("nh,tnh->tn", to_pooled, states)
        to_look = look * (by_step - (look * by_step).sum(axis=0))
        grad["look"] = np.einsum("tn,tnh->h", to_look, states)
        to_states = look[:, :, None] * to_pooled + to_look[:, :, None] * self.weights["look"]
        to_h = np.zeros((n, HIDDEN), np.float32)
        for k in range(len(trace) - 1, -1, -1):
            d, t, h, a, reset, keep, new = trace[k]
            if k == steps - 1:  # the other direction begins
                to_h = np.zeros_like(to_h)
            to_h = to_h + to_states[t, :, d * HIDDEN : (d + 1) * HIDDEN]
            to_new = to_h * (1 - keep) * (1 - new * new)
            to_reset = to_new * a[:, 2 * HIDDEN :] * reset * (1 - reset)
            to_keep = to_h * (h - new) * keep * (1 - keep)
            to_a = np.concatenate([to_reset, to_keep, to_new * reset], axis=1)
            grad[f"h{d}"] += h.T @ to_a
            grad[f"x{d}"] += x[at[:, t]].T @ np.concatenate([to_reset, to_keep, to_new], axis=1)
            to_h = to_h * keep + to_a @ self.weights[f"h{d}"].T
        return grad

    def fit(self, features: np.ndarray, label: np.ndarray, steps: int = 2000, batch: int = 128, rate: float = 0.02) -> None:
        """Minimise the log loss with Adam."""
        rng = np.random.default_rng(7)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        while step < steps:
            order = rng.permutation(len(label))
            for a in range(0, len(order), batch):
                step += 1
                rows = order[a : a + batch]
                for k, g in self.gradients(features[rows], label[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                    self.weights[k] -= (rate * (1 - 0.95 * min(step / steps, 1)) * change).astype(np.float32)
