"""Gated recurrent units in numpy, feature-major so that every operation runs over the batch."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def forward(weights: np.ndarray, inputs: np.ndarray, state: np.ndarray, keep: bool = False, goes_on: np.ndarray | None = None) -> tuple[np.ndarray, list]:
    """States (time, hidden, batch) for ``inputs`` (time, 3 * hidden, batch) from a first ``state``.

    ``keep`` returns what ``backward`` needs for each step. ``goes_on`` (time, batch) is 0 where a new
    sequence begins and the state before it is forgotten, else 1.
    """
    hidden = len(state)
    states, steps = np.empty((len(inputs), hidden, state.shape[1]), np.float32), []
    for t, x in enumerate(inputs):
        if goes_on is not None:
            state = state * goes_on[t]
        fed = weights @ state
        gates = sigmoid(x[:2 * hidden] + fed[:2 * hidden])
        update, reset = gates[:hidden], gates[hidden:]
        new = np.tanh(x[2 * hidden:] + reset * fed[2 * hidden:])
        np.subtract(state, new, out=states[t])
        states[t] *= update
        states[t] += new
        if keep:
            steps.append((state, update, reset, new, fed[2 * hidden:]))
        state = states[t]
    return states, steps


def backward(weights: np.ndarray, slopes: np.ndarray, steps: list, goes_on: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Back through time from ``slopes`` of the states: slopes of the inputs and of the weights."""
    of_inputs = np.empty((len(slopes), len(weights), slopes.shape[2]), np.float32)
    of_weights, carried = np.zeros_like(weights), np.zeros_like(slopes[0])
    for t in range(len(slopes) - 1, -1, -1):
        state, update, reset, new, fed = steps[t]
        slope = slopes[t] + carried
        of_new = slope * (1 - update) * (1 - new * new)
        of_update = slope * (state - new) * update * (1 - update)
        of_reset = of_new * fed * reset * (1 - reset)
        of_inputs[t] = np.concatenate([of_update, of_reset, of_new])
        of_fed = np.concatenate([of_update, of_reset, of_new * reset])
        of_weights += of_fed @ state.T
        carried = slope * update + weights.T @ of_fed
        if goes_on is not None:
            carried *= goes_on[t]
    return of_inputs, of_weights


class Adam:
    """Adam over a dictionary of float32 arrays, changed in place; long slopes are shortened."""

    def __init__(self, values: dict[str, np.ndarray], rate: float) -> None:
        self.values, self.rate, self.step = values, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in values.items()}
        self.square = {k: np.zeros_like(v) for k, v in values.items()}

    def update(self, slopes: dict[str, np.ndarray], rate: float = 1.0) -> None:
        self.step += 1
        size = np.sqrt(sum(float((g * g).sum()) for g in slopes.values()))
        scale = np.float32(min(1.0, 5.0 / (size + 1e-9)))
        rate *= self.rate * np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step)
        for name, slope in slopes.items():
            slope = slope * scale
            self.mean[name] += np.float32(0.1) * (slope - self.mean[name])
            self.square[name] += np.float32(0.01) * (slope * slope - self.square[name])
            self.values[name] -= np.float32(rate) * self.mean[name] / (np.sqrt(self.square[name]) + np.float32(1e-8))
