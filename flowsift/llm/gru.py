"""A gated recurrent unit (GRU) network for next-symbol prediction with a class-factored softmax.

Each symbol is factored into a class and a member of that class, so a prediction costs two small softmaxes instead of
one large one. Sequences are processed in parallel, and each position in the batch is called a lane. Per-step arrays
have shape (features, lanes), which keeps each gate contiguous.
"""

from collections.abc import Iterator

import numpy as np

from flowsift.llm.arrays import offsets
from flowsift.llm.learning import Adam, Weights

MAX_LANES = 384
_SCORED_AT_ONCE = 2**13


def init_weights(
    shares: np.ndarray, n_embedding: int, n_hidden: int, seed: int
) -> Weights:
    """Initialise the network to predict the prior ``shares``, of shape (classes, members), for any input.

    The last embedding row is the start symbol.
    """
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.3, (shares.size + 1, n_embedding)),
        "input": rng.normal(0, n_embedding**-0.5, (3 * n_hidden, n_embedding)),
        "recurrent": rng.normal(0, 0.3 * n_hidden**-0.5, (3 * n_hidden, n_hidden)),
        # Bias the update gates towards memory timescales of a few to a few dozen steps.
        "gate_bias": np.concatenate(
            (np.linspace(0.5, 4, n_hidden), np.zeros(2 * n_hidden))
        )[:, None],
        "class": np.zeros((len(shares), n_hidden)),
        "class_bias": np.log(shares.sum(axis=1, keepdims=True)),
        "member": np.zeros((*shares.shape, n_hidden)),
        "member_bias": np.log(shares)[:, :, None],
    }
    return {name: weight.astype(np.float32) for name, weight in weights.items()}


def _softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place and return the log-probability of its target row."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    np.exp(logits, out=logits)
    totals = logits.sum(axis=0)
    logits *= 1 / totals
    return target_logits - np.log(totals)


class WindowPass:
    """Forward and backward pass over one window, starting from the previous window's final ``state``.

    ``inputs`` and ``targets`` have shape (steps, lanes). A lane's hidden state is reset at each start symbol.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        self.weights, self.inputs = weights, inputs
        self._read(state)
        self._predict(targets.ravel())

    def _read(self, state: np.ndarray) -> None:
        weights, n = self.weights, len(state)
        self.goes_on = self.inputs != len(weights["embedding"]) - 1
        self.has_start = ~self.goes_on.all(axis=1)
        self.embedded = weights["embedding"].take(self.inputs, axis=0)
        self.hidden = np.empty((*self.inputs.shape, n), state.dtype)
        self.steps = []
        for step, embedded in enumerate(self.embedded):
            prev_state = state * self.goes_on[step] if self.has_start[step] else state
            preactivations = weights["input"] @ embedded.T
            recurrent = weights["recurrent"] @ prev_state
            preactivations += weights["gate_bias"]
            gates = preactivations[: 2 * n]
            candidate = preactivations[2 * n :]
            gates += recurrent[: 2 * n]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:n], gates[n:]
            gated_recurrent = reset * recurrent[2 * n :]
            candidate += gated_recurrent
            np.tanh(candidate, out=candidate)
            gated_delta = update * (prev_state - candidate)
            state = candidate + gated_delta
            self.hidden[step] = state.T
            self.steps.append(
                (prev_state, update, reset, gated_recurrent, candidate, gated_delta)
            )
        self.state = state

    def _predict(self, targets: np.ndarray) -> None:
        weights = self.weights
        hidden = self.hidden.reshape(len(targets), -1)
        n_classes, n_members, _ = weights["member"].shape
        self.classes = targets // n_members
        self.class_shares = weights["class"] @ hidden.T
        self.class_shares += weights["class_bias"]
        log_probabilities = _softmax(self.class_shares, self.classes)

        self.by_class = np.argsort(self.classes, kind="stable")
        self.bounds = offsets(np.bincount(self.classes, minlength=n_classes)).tolist()
        self.members, self.sorted_hidden = (targets % n_members)[
            self.by_class
        ], hidden.take(self.by_class, axis=0)
        self.member_shares = np.empty((n_members, len(targets)), hidden.dtype)
        for class_id, class_slice in self._class_parts():
            logits = weights["member"][class_id] @ self.sorted_hidden[class_slice].T
            np.add(
                logits,
                weights["member_bias"][class_id],
                out=self.member_shares[:, class_slice],
            )
        log_probabilities[self.by_class] += _softmax(self.member_shares, self.members)
        self.log_probabilities = log_probabilities.reshape(self.inputs.shape)

    def _class_parts(self) -> Iterator[tuple[int, slice]]:
        for class_id, (start, end) in enumerate(zip(self.bounds, self.bounds[1:])):
            if end > start:
                yield class_id, slice(start, end)

    def gradients(self, loss_weights: np.ndarray) -> Weights:
        """Return the gradients of ``sum(-loss_weights * log_probabilities)``, truncated at the window's first step.

        Call this only once, because it overwrites the cached softmax outputs.
        """
        gradients = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        self._back_through_time(
            self._back_through_softmaxes(loss_weights.ravel(), gradients), gradients
        )
        return gradients

    def _back_through_softmaxes(
        self, loss_weights: np.ndarray, gradients: Weights
    ) -> np.ndarray:
        weights = self.weights
        token_idx = np.arange(len(loss_weights))
        class_grad = self.class_shares
        member_grad = self.member_shares
        class_grad[self.classes, token_idx] -= 1
        member_grad[self.members, token_idx] -= 1
        class_grad *= loss_weights
        member_grad *= loss_weights[self.by_class]
        gradients["class"] = class_grad @ self.hidden.reshape(len(loss_weights), -1)
        gradients["class_bias"] = class_grad.sum(axis=1, keepdims=True)
        sorted_grad = np.empty_like(self.sorted_hidden)
        inverse_order = np.empty_like(token_idx)
        for class_id, class_slice in self._class_parts():
            gradients["member"][class_id] = (
                member_grad[:, class_slice] @ self.sorted_hidden[class_slice]
            )
            gradients["member_bias"][class_id, :, 0] = member_grad[:, class_slice].sum(
                axis=1
            )
            np.matmul(
                member_grad[:, class_slice].T,
                weights["member"][class_id],
                out=sorted_grad[class_slice],
            )
        inverse_order[self.by_class] = token_idx
        hidden_grad = class_grad.T @ weights["class"]
        hidden_grad += sorted_grad.take(inverse_order, axis=0)
        return hidden_grad.reshape(self.hidden.shape)

    def _back_through_time(self, hidden_grad: np.ndarray, gradients: Weights) -> None:
        weights, (n, n_lanes) = self.weights, self.state.shape
        state_grad = np.zeros_like(self.state)
        gate_grad = np.empty((3 * n, n_lanes), self.state.dtype)
        embedded_grad = np.empty_like(self.embedded)
        ones = np.ones((n_lanes, 1), gate_grad.dtype)
        for step in reversed(range(len(self.steps))):
            prev_state, update, reset, gated_recurrent, candidate, gated_delta = (
                self.steps[step]
            )
            state_grad += hidden_grad[step].T
            carry_grad = state_grad * update
            state_grad -= carry_grad
            np.multiply(state_grad, gated_delta, out=gate_grad[:n])
            np.multiply(state_grad, 1 - candidate * candidate, out=gate_grad[2 * n :])
            recurrent_grad = gate_grad[2 * n :] * reset
            np.multiply(
                gate_grad[2 * n :] - recurrent_grad,
                gated_recurrent,
                out=gate_grad[n : 2 * n],
            )
            gradients["input"] += gate_grad @ self.embedded[step]
            gradients["gate_bias"] += gate_grad @ ones
            np.matmul(gate_grad.T, weights["input"], out=embedded_grad[step])
            gate_grad[2 * n :] = recurrent_grad
            gradients["recurrent"] += gate_grad @ prev_state.T
            state_grad = carry_grad + weights["recurrent"].T @ gate_grad
            if self.has_start[step]:
                state_grad *= self.goes_on[step]
        inputs = self.inputs.ravel().astype(np.intp)
        for feature, feature_grad in enumerate(
            embedded_grad.reshape(len(inputs), -1).T
        ):
            gradients["embedding"][:, feature] = np.bincount(
                inputs, feature_grad, len(weights["embedding"])
            )


def _shift_inputs(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Shift each sequence right by one, filling in the start symbol. All ``lengths`` must be positive."""
    inputs = np.roll(symbols, 1)
    inputs[offsets(lengths)[:-1]] = len(weights["embedding"]) - 1
    return inputs


def _zero_state(weights: Weights, n_lanes: int) -> np.ndarray:
    return np.zeros(
        (weights["recurrent"].shape[1], n_lanes), weights["recurrent"].dtype
    )


def train(
    optimiser: Adam,
    symbols: np.ndarray,
    lengths: np.ndarray,
    n_lanes: int,
    n_steps: int,
    rate: float,
) -> None:
    """Train for one pass over ``symbols``, with backpropagation through time truncated to windows of ``n_steps``."""
    weights = optimiser.weights
    lane_length = -(-len(symbols) // n_lanes)
    inputs = _shift_inputs(weights, symbols, lengths)
    state = _zero_state(weights, n_lanes)
    for start in range(0, lane_length, n_steps):
        indices = np.arange(start, min(start + n_steps, lane_length))[
            :, None
        ] + lane_length * np.arange(n_lanes)
        window = WindowPass(
            weights,
            inputs.take(indices, mode="clip"),
            symbols.take(indices, mode="clip"),
            state,
        )
        optimiser.step(
            window.gradients((indices < len(symbols)) / np.float32(n_steps * n_lanes)),
            rate,
        )
        state = window.state


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each sequence's natural log-probability, using one lane per sequence and carrying state across windows."""
    inputs = _shift_inputs(weights, symbols, lengths)
    starts = offsets(lengths)
    totals = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths, kind="stable")
    for first_lane in range(0, len(lengths), MAX_LANES):
        lanes = longest_first[first_lane : first_lane + MAX_LANES]
        state = _zero_state(weights, len(lanes))
        offset = 0
        while len(lanes := lanes[lengths[lanes] > offset]):
            steps = np.arange(
                offset, min(offset + _SCORED_AT_ONCE // len(lanes), lengths[lanes[0]])
            )[:, None]
            indices = starts[lanes] + steps
            window_inputs = inputs.take(indices, mode="clip")
            window_targets = symbols.take(indices, mode="clip")
            window = WindowPass(
                weights, window_inputs, window_targets, state[:, : len(lanes)]
            )
            totals[lanes] += window.log_probabilities.sum(
                axis=0, where=steps < lengths[lanes], dtype=np.float64
            )
            state, offset = window.state, offset + len(steps)
    return totals
