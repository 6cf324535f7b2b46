"""A small bidirectional LSTM in NumPy that predicts a probability for each timestep of a sequence.

Sequences are concatenated into one matrix with a row per timestep. Each step is vectorized over all sequences and
both directions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_DIRECTION = np.array([[0], [1]])


@dataclass(frozen=True)
class BiLstm:
    """Model weights: input-to-gate, hidden-to-gate, hidden-to-output and an input-to-output skip connection."""

    from_input: np.ndarray
    from_state: np.ndarray
    to_output: np.ndarray
    direct: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, seed: int = 0, dtype: type = np.float32
    ) -> "BiLstm":
        rng = np.random.default_rng(seed)
        shapes = [
            (2, input_size, 4 * hidden_size),
            (2, hidden_size, 4 * hidden_size),
            (2, hidden_size),
            (input_size,),
        ]
        return cls(*(rng.normal(0, 0.1, shape).astype(dtype) for shape in shapes))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.from_input, self.from_state, self.to_output, self.direct]

    def predict(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._output(inputs, self._states(inputs, lengths))

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the summed cross-entropy's gradient for each of `weights`, using backpropagation through time."""
        tape = []
        states = self._states(inputs, lengths, tape)
        d_logits = self._output(inputs, states) - labels
        d_preacts = np.zeros((2, len(inputs), self.from_state.shape[2]), inputs.dtype)
        d_from_state = np.zeros_like(self.from_state)
        d_states, d_cells = np.zeros(
            (2, 2, len(lengths), states.shape[2]), inputs.dtype
        )
        for rows, prev_state, prev_cell, gates, candidate, cell_tanh in reversed(tape):
            num_active = rows.shape[1]
            input_gate, forget_gate, output_gate = _split_gates(gates)
            d_state = (
                d_states[:, :num_active]
                + d_logits[rows, None] * self.to_output[:, None]
            )
            d_cell = d_cells[:, :num_active] + d_state * output_gate * (
                1 - cell_tanh**2
            )
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_state * cell_tanh], axis=2
            )
            d_preact = np.concatenate(
                [
                    d_gates * gates * (1 - gates),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_preacts[_DIRECTION, rows] = d_preact
            d_from_state += prev_state.swapaxes(1, 2) @ d_preact
            d_states[:, :num_active], d_cells[:, :num_active] = (
                d_preact @ self.from_state.swapaxes(1, 2),
                d_cell * forget_gate,
            )
        return [
            inputs.T @ d_preacts,
            d_from_state,
            d_logits @ states,
            d_logits @ inputs,
        ]

    def _states(
        self, inputs: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        hidden_size = self.to_output.shape[1]
        states = np.empty((2, len(inputs), hidden_size), inputs.dtype)
        state = cell = np.zeros((2, len(lengths), hidden_size), inputs.dtype)
        for rows in _iter_timestep_indices(lengths):
            prev_state = state[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            preact = inputs[rows] @ self.from_input + prev_state @ self.from_state
            gates = _sigmoid(preact[..., : 3 * hidden_size])
            candidate = np.tanh(preact[..., 3 * hidden_size :])
            input_gate, forget_gate, output_gate = _split_gates(gates)
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            states[_DIRECTION, rows] = state = output_gate * cell_tanh
            if tape is not None:
                tape.append((rows, prev_state, prev_cell, gates, candidate, cell_tanh))
        return states

    def _output(self, inputs: np.ndarray, states: np.ndarray) -> np.ndarray:
        return _sigmoid(
            np.einsum("dnh,dh->n", states, self.to_output) + inputs @ self.direct
        )


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden_size: int,
    epochs: int,
    batch_size: int = 32,
    learning_rate: float = 0.03,
) -> BiLstm:
    """Train on (inputs, labels) pairs with Adam, batching sequences of similar length together."""
    model = BiLstm.untrained(examples[0][0].shape[1], hidden_size)
    sorted_examples = sorted(examples, key=lambda example: len(example[1]))
    batches = []
    for start in range(0, len(sorted_examples), batch_size):
        inputs, labels = zip(*sorted_examples[start : start + batch_size])
        batches.append(
            (
                np.vstack(inputs),
                np.array([len(seq_labels) for seq_labels in labels]),
                np.concatenate(labels),
            )
        )
    rng = np.random.default_rng(0)
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model.weights] for _ in range(2)
    )
    for step, batch_index in enumerate(batch_order, 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / len(batch_order))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            model.weights,
            model.gradients(*batches[batch_index]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return model


def _iter_timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each timestep, the forward and backward row indices of the sequences that are still active."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    rows = np.stack([ends - lengths[order], ends - 1])
    strides = np.array([[1], [-1]])
    for num_active in np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ):
        yield rows[:, :num_active]
        rows = rows[:, :num_active] + strides


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hidden_size = gates.shape[2] // 3
    return (
        gates[..., :hidden_size],
        gates[..., hidden_size : 2 * hidden_size],
        gates[..., 2 * hidden_size :],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
