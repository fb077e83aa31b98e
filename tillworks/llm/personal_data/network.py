"""A character-level bidirectional LSTM, trained with backpropagation through time.

Inputs are character codes of shape (positions, sequences). The batch axis is always last, so that each
time step takes only a few large vectorized operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillworks.llm.personal_data import crf

# ASCII characters map to their own codes. OTHER represents any non-ASCII character, and BEYOND is padding.
OTHER, BEYOND = 128, 129

_DIRECTIONS = (slice(None), slice(None, None, -1))


def character_codes(text: str) -> np.ndarray:
    """Encode text as one code per code point, mapping non-ASCII characters to ``OTHER``."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), OTHER).astype(
        np.uint8
    )


class BidirectionalRNN(NamedTuple):
    """The BiLSTM-CRF weights.

    ``gates`` and ``readout`` have one matrix per direction. A gate's input is the character embedding, the hidden
    state and a constant 1 for the bias.
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, num_kinds: int, hidden_size: int, rng: np.random.Generator
    ) -> BidirectionalRNN:
        """Initialize random weights with ``hidden_size`` units per direction. An untrained network tags nothing."""
        transitions = crf.initial_transitions(num_kinds)
        gates = rng.normal(
            0, (2 * hidden_size) ** -0.5, (2, 4 * hidden_size, 2 * hidden_size + 1)
        )
        gates[:, :, -1] = np.repeat([0, 1, 0, 0], hidden_size)
        bias = np.where(np.arange(len(transitions)) == crf.OUTSIDE_TAG, 3, 0)[:, None]
        weights = (
            rng.normal(0, 0.5, (hidden_size, BEYOND + 1)),
            gates,
            np.zeros((2, len(transitions), hidden_size)),
            bias,
        )
        return cls(*(array.astype(np.float32) for array in weights), transitions)

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Compute the emission scores, with shape (positions, tags, sequences)."""
        scores = np.tile(self.bias, (len(codes), 1, codes.shape[1]))
        for direction, order in enumerate(_DIRECTIONS):
            for score, (*_, hidden) in zip(
                scores[order], self._steps(direction, codes[order]), strict=True
            ):
                score += self.readout[direction] @ hidden
        return scores

    def loss_and_gradients(
        self, codes: np.ndarray, tags: np.ndarray
    ) -> tuple[float, BidirectionalRNN]:
        """Return the negative log-likelihood of ``tags`` and its gradient with respect to each weight."""
        activations = [
            [
                np.stack(values)
                for values in zip(*self._steps(direction, codes[order]), strict=True)
            ]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        scores = self.bias + sum(
            (self.readout[direction] @ activations[direction][-1])[order]
            for direction, order in enumerate(_DIRECTIONS)
        )
        loss, grad_scores, grad_transitions = crf.loss_and_gradients(
            scores, self.transitions, tags
        )
        gradient = BidirectionalRNN(
            *map(np.zeros_like, self[:3]),
            grad_scores.sum(axis=(0, 2))[:, None],
            grad_transitions,
        )
        for direction, order in enumerate(_DIRECTIONS):
            inputs, gates, cells, hidden_states = activations[direction]
            grad_gates = self._back_through_time(
                direction, gates, cells, self.readout[direction].T @ grad_scores[order]
            )
            gradient.readout[direction] = (grad_scores[order] @ hidden_states.mT).sum(
                axis=0
            )
            gradient.gates[direction] = (grad_gates @ inputs.mT).sum(axis=0)
            grad_embeddings = (
                self.gates[direction, :, : len(self.embedding)].T @ grad_gates
            )
            for row, values in zip(
                gradient.embedding, grad_embeddings.swapaxes(0, 1), strict=True
            ):
                row += np.bincount(codes[order].ravel(), values.ravel(), len(row))
        return loss, gradient

    def _steps(
        self, direction: int, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's inputs, gates (input, forget, output, candidate), cell state and hidden state."""
        hidden_size = len(self.embedding)
        batch_size = codes.shape[1]
        hidden = cell = np.zeros((hidden_size, batch_size), self.gates.dtype)
        embedding_table = np.ascontiguousarray(self.embedding.T)
        for characters in codes:
            inputs = np.empty((2 * hidden_size + 1, batch_size), self.gates.dtype)
            inputs[:hidden_size], inputs[hidden_size:-1], inputs[-1] = (
                embedding_table.take(characters, axis=0).T,
                hidden,
                1,
            )
            gates = self.gates[direction] @ inputs
            # A single tanh call activates all gates, since (1 + tanh(x)) / 2 = sigmoid(2x).
            np.tanh(gates, out=gates)
            gates = gates.reshape(4, hidden_size, batch_size)
            gates[:3] += 1
            gates[:3] *= 0.5
            cell = gates[1] * cell + gates[0] * gates[3]
            hidden = gates[2] * np.tanh(cell)
            yield inputs, gates, cell, hidden

    def _back_through_time(
        self,
        direction: int,
        gates: np.ndarray,
        cells: np.ndarray,
        grad_outputs: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate through time and return the gradient with respect to the gate pre-activations."""
        (seq_len, hidden_size, batch_size), tanh_cells = cells.shape, np.tanh(cells)
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        derivatives = 2 * gates * (1 - gates)
        derivatives[:, 3] = 1 - candidate**2
        grad_gates = derivatives * np.stack(
            [
                candidate,
                np.concatenate([0 * cells[:1], cells[:-1]]),
                tanh_cells,
                input_gate,
            ],
            axis=1,
        )
        dh_dc = output_gate * (1 - tanh_cells**2)
        recurrent_weights = self.gates[direction, :, hidden_size:-1].T
        grad_hidden = grad_cell = 0
        for t in reversed(range(seq_len)):
            grad_hidden = grad_hidden + grad_outputs[t]
            grad_cell = grad_cell + grad_hidden * dh_dc[t]
            grad_gates[t] *= (grad_cell, grad_cell, grad_hidden, grad_cell)
            grad_hidden = recurrent_weights @ grad_gates[t].reshape(-1, batch_size)
            grad_cell = grad_cell * forget_gate[t]
        return grad_gates.reshape(seq_len, -1, batch_size)


def train(
    network: BidirectionalRNN,
    codes: np.ndarray,
    tags: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place using Adam with gradient clipping and learning rate decay, on batches of 64 sequences."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(codes.shape[1], size=64)
        gradients = network.loss_and_gradients(codes[:, batch], tags[:, batch])[1]
        norm = max(
            sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5, len(batch)
        )
        learning_rate = (
            0.04
            * min(1, 2.05 - 2 * step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * ((gradient / norm) ** 2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
