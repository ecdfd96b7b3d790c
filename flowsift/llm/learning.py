"""Optimiser and weight serialisation shared by the two small neural networks."""

import io

import numpy as np
from pyspark.sql import SparkSession

from flowsift.errors import MissingInputError
from flowsift.sources import files

Weights = dict[str, np.ndarray]


def save_weights(spark: SparkSession, path: str, weights: Weights) -> None:
    """Save model weights as a NumPy archive in the directory ``path``."""
    np.savez(buffer := io.BytesIO(), **weights)
    files.write_bytes(spark, f"{path}/weights.npz", buffer.getvalue())


def load_weights(spark: SparkSession, path: str) -> Weights:
    """Load model weights written by :func:`save_weights`."""
    if not files.exists(spark, f"{path}/weights.npz"):
        raise MissingInputError(f"No network has been saved in {path}")
    return dict(np.load(io.BytesIO(files.read_bytes(spark, f"{path}/weights.npz"))))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser with decoupled weight decay (AdamW). Updates ``weights`` in place."""

    _MOMENTUM, _SMOOTHING = 0.9, 0.99

    def __init__(
        self, weights: Weights, weight_decay: float = 0.0, epsilon: float = 1e-6
    ):
        self.weights = weights
        self.decay = weight_decay
        self.epsilon = epsilon
        self.n_steps = 0
        self.means = {name: np.zeros_like(weight) for name, weight in weights.items()}
        self.squares = {name: np.zeros_like(weight) for name, weight in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step using ``gradients``."""
        self.n_steps += 1
        step_size = (
            learning_rate
            * (1 - self._SMOOTHING**self.n_steps) ** 0.5
            / (1 - self._MOMENTUM**self.n_steps)
        )
        for name, gradient in gradients.items():
            weight = self.weights[name]
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += (1 - self._MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - self._SMOOTHING) * (
                gradient * gradient - second_moment
            )
            weight *= 1 - learning_rate * self.decay
            weight -= step_size * first_moment / (np.sqrt(second_moment) + self.epsilon)
