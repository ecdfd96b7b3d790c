"""A multiple-instance classifier with gated attention (Ilse, Tomczak and Welling, 2018).

Each instance is encoded, the encodings are pooled with attention weights learned from bag-level labels only, and a
logistic unit scores the result. Bags are ragged: they are stored as an instance matrix plus each bag's positive size.
"""

import math

import numpy as np

from flowsift.llm.arrays import offsets, concat_ranges
from flowsift.llm.learning import Adam, Weights, sigmoid

_BAGS_PER_STEP, _MIN_STEPS = 64, 300
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


class ForwardPass:
    """A forward pass that computes per-instance ``attention`` and per-bag ``probabilities`` of label 1."""

    def __init__(self, weights: Weights, instances: np.ndarray, sizes: np.ndarray):
        self.weights = weights
        self.instances = instances
        self.sizes = sizes
        starts = offsets(sizes)[:-1]
        self.encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        logits = (self.content * self.gate) @ weights["salience"]
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), sizes)
        )
        self.attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, starts), sizes
        )
        self.pooled = np.add.reduceat(self.attention[:, None] * self.encoded, starts)
        self.probabilities = sigmoid(
            self.pooled @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss with respect to the weights."""
        weights = self.weights
        errors = (self.probabilities - labels) / len(labels)
        weighted_errors = np.repeat(errors, self.sizes) * self.attention
        d_logits = weighted_errors * (
            (self.encoded - np.repeat(self.pooled, self.sizes, axis=0))
            @ weights["output"]
        )
        gated_grad = np.outer(d_logits, weights["salience"]) * self.gate
        d_content = gated_grad * (1 - self.content**2)
        d_gate = gated_grad * self.content * (1 - self.gate)
        d_encoded = (
            np.outer(weighted_errors, weights["output"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded *= 1 - self.encoded**2
        return {
            "encoder": self.instances.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": self.encoded.T @ d_content,
            "gate": self.encoded.T @ d_gate,
            "salience": d_logits @ (self.content * self.gate),
            "output": errors @ self.pooled,
            "output_bias": errors.sum(keepdims=True),
        }


def init_weights(
    n_features: int, n_hidden: int, labels: np.ndarray, rng: np.random.Generator
) -> Weights:
    """Initialise the network to predict the smoothed positive-class prior for every bag."""
    n_attention = max(1, n_hidden // 2)
    weights = {
        "encoder": rng.normal(0, 0.1, (n_features, n_hidden)),
        "encoder_bias": np.zeros(n_hidden),
        "content": rng.normal(0, n_hidden**-0.5, (n_hidden, n_attention)),
        "gate": rng.normal(0, n_hidden**-0.5, (n_hidden, n_attention)),
        "salience": rng.normal(0, n_attention**-0.5, n_attention),
        "output": np.zeros(n_hidden),
        "output_bias": np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    }
    return {name: weight.astype(np.float32) for name, weight in weights.items()}


def fit_attention(
    instances: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    n_hidden: int,
    n_epochs: int,
    seed: int,
) -> Weights:
    """Train on shuffled mini-batches of bags, with the learning rate decaying linearly to zero."""
    rng = np.random.default_rng(seed)
    starts = offsets(sizes)
    optimiser = Adam(
        init_weights(instances.shape[1], n_hidden, labels, rng), _WEIGHT_DECAY
    )
    if n_batches := math.ceil(len(sizes) / _BAGS_PER_STEP):
        epochs = range(max(n_epochs, _MIN_STEPS // n_batches))
        batches = [
            batch
            for _ in epochs
            for batch in np.array_split(rng.permutation(len(sizes)), n_batches)
        ]
        for step, batch in enumerate(batches):
            batch_instances = instances[
                concat_ranges(starts[batch], sizes[batch])
            ].astype(np.float32)
            gradients = ForwardPass(
                optimiser.weights, batch_instances, sizes[batch]
            ).gradients(labels[batch])
            optimiser.step(gradients, _LEARNING_RATE * (1 - step / len(batches)))
    return optimiser.weights
