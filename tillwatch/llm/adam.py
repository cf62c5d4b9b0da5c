"""The Adam optimiser (Kingma and Ba, 2015), for models whose parameters are one flat array."""

from __future__ import annotations

from copy import copy

import numpy as np


class Adam:
    def __init__(self, parameters: np.ndarray, beta1: float = 0.9, beta2: float = 0.99):
        self.parameters = parameters
        self.momentum = beta1
        self.memory = beta2
        self.mean = np.zeros_like(parameters)
        self.square = np.zeros_like(parameters)
        self.steps = 0

    def step(
        self, gradient: np.ndarray, learning_rate: float, damping: float = 1e-8
    ) -> np.ndarray:
        """Update the parameters in place and return the per-parameter step sizes."""
        self.steps += 1
        self.mean += (1 - self.momentum) * (gradient - self.mean)
        self.square += (1 - self.memory) * (gradient * gradient - self.square)
        step_sizes = learning_rate / (
            np.sqrt(self.square / (1 - self.memory**self.steps)) + damping
        )
        self.parameters -= step_sizes * self.mean / (1 - self.momentum**self.steps)
        return step_sizes

    def step_at(
        self, indices: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Apply a sparse update at unique indices. Other parameters and moments are unchanged."""
        sub_optimiser = copy(self)
        full_arrays = self.parameters, self.mean, self.square
        sub_optimiser.parameters, sub_optimiser.mean, sub_optimiser.square = subsets = [
            array.take(indices) for array in full_arrays
        ]
        sub_optimiser.step(gradient, learning_rate)
        for full_array, updated in zip(full_arrays, subsets):
            full_array[indices] = updated
        self.steps = sub_optimiser.steps
