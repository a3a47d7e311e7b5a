"""A bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(inputs: int, hidden: int, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    sizes = {"attention": (2 * hidden,), "out": (2 * hidden,), "bias": (1,)}
    for side in ("forward", "backward"):
        sizes |= {
            f"{side}_in": (inputs, 3 * hidden),
            f"{side}_state": (hidden, 3 * hidden),
            f"{side}_bias": (3 * hidden,),
        }
    return {
        name: np.zeros(size, np.float32) if name.endswith("bias") else rng.normal(0, 0.3, size).astype(np.float32)
        for name, size in sizes.items()
    }


def _run(x: np.ndarray, mask: np.ndarray, w: Weights, side: str) -> tuple[np.ndarray, list]:
    """States after each step, steps first, and what the gradient needs. Masked steps keep the state."""
    w_state, hidden = w[f"{side}_state"], w[f"{side}_state"].shape[0]
    given = x @ w[f"{side}_in"] + w[f"{side}_bias"]
    state = np.zeros((x.shape[1], hidden), dtype=x.dtype)
    states, kept = np.empty((*x.shape[:2], hidden), dtype=x.dtype), []
    for t in range(len(x)):
        own = state @ w_state
        gates = sigmoid(given[t, :, : 2 * hidden] + own[:, : 2 * hidden])
        reset, keep = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(given[t, :, 2 * hidden :] + reset * own[:, 2 * hidden :])
        kept.append((state, own[:, 2 * hidden :], reset, keep, new))
        state = state + mask[t, :, None] * (1 - keep) * (new - state)
        states[t] = state
    return states, kept


def _run_back(x: np.ndarray, mask: np.ndarray, w: Weights, side: str, kept: list, d_states: np.ndarray) -> Weights:
    w_state, hidden = w[f"{side}_state"], w[f"{side}_state"].shape[0]
    d_given, d_w_state = np.zeros((*x.shape[:2], 3 * hidden), dtype=x.dtype), np.zeros_like(w_state)
    d_state = np.zeros_like(d_states[0])
    for t in reversed(range(len(x))):
        state, own, reset, keep, new = kept[t]
        d = d_states[t] + d_state
        m = mask[t, :, None]
        d_new = d * m * (1 - keep) * (1 - new**2)
        d_keep = -d * m * (new - state) * keep * (1 - keep)
        d_reset = d_new * own * reset * (1 - reset)
        d_own = np.concatenate([d_reset, d_keep, d_new * reset], axis=1)
        d_given[t] = np.concatenate([d_reset, d_keep, d_new], axis=1)
        d_w_state += state.T @ d_own
        d_state = d * (1 - m * (1 - keep)) + d_own @ w_state.T
    flat = d_given.reshape(-1, 3 * hidden)
    return {f"{side}_in": x.reshape(len(flat), -1).T @ flat, f"{side}_state": d_w_state, f"{side}_bias": flat.sum(axis=0)}


def _forward(x: np.ndarray, mask: np.ndarray, w: Weights) -> tuple:
    ahead, kept_ahead = _run(x, mask, w, "forward")
    behind, kept_behind = _run(x[::-1], mask[::-1], w, "backward")
    states = np.concatenate([ahead, behind[::-1]], axis=2)
    weight = np.exp(np.clip(states @ w["attention"], -30, 30)) * mask
    weight = weight / np.maximum(weight.sum(axis=0), 1e-9)
    pooled = (weight[:, :, None] * states).sum(axis=0)
    return pooled @ w["out"] + w["bias"][0], pooled, weight, states, kept_ahead, kept_behind


def logits(x: np.ndarray, mask: np.ndarray, w: Weights) -> np.ndarray:
    """The log-odds of each window. ``x`` is steps x windows x inputs; ``mask`` has 1 where there is a word."""
    return _forward(x, mask, w)[0]


def loss_and_gradient(x: np.ndarray, mask: np.ndarray, y: np.ndarray, w: Weights) -> tuple[float, Weights]:
    """Mean cross entropy of the windows' labels, and its gradient."""
    score, pooled, weight, states, kept_ahead, kept_behind = _forward(x, mask, w)
    loss = np.mean(np.logaddexp(0, score) - y * score)
    d_score = ((sigmoid(score) - y) / len(y)).astype(x.dtype)
    d_pooled = d_score[:, None] * w["out"]
    d_weight = (states * d_pooled).sum(axis=2)
    d_energy = weight * (d_weight - (weight * d_weight).sum(axis=0))
    d_states = weight[:, :, None] * d_pooled + d_energy[:, :, None] * w["attention"]
    hidden = states.shape[2] // 2
    gradient = {
        "out": pooled.T @ d_score,
        "bias": d_score.sum(keepdims=True),
        "attention": np.tensordot(d_energy, states, axes=([0, 1], [0, 1])),
    }
    gradient |= _run_back(x, mask, w, "forward", kept_ahead, d_states[:, :, :hidden])
    gradient |= _run_back(x[::-1], mask[::-1], w, "backward", kept_behind, d_states[::-1, :, hidden:])
    return float(loss), gradient


class Adam:
    """Stochastic gradient steps with a running mean and scale for each weight."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradient: Weights) -> None:
        self.steps += 1
        for k, g in gradient.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g**2 - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.99**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
