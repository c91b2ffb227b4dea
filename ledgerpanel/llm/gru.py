"""A bidirectional GRU for per-byte classification, and its training loop.

Arrays have shape (time, direction, feature, batch), where each batch element is one window. Each time step then takes
one matrix multiplication and a few passes over contiguous memory, for all windows and both directions at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ledgerpanel.llm.ragged import concat_ranges

# Padding token for short windows: the first id after the 256 byte values.
PAD = 256


@dataclass(frozen=True)
class ByteGru:
    """GRU parameters, or their gradients, which have the same shapes.

    Each direction of ``cell`` maps (hidden state, byte embedding, 1) to four row blocks: the update gate, the reset
    gate, and the candidate's recurrent and input terms. ``readout`` maps each direction's hidden state to logits.
    """

    embedding: np.ndarray
    cell: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @staticmethod
    def random(
        n_classes: int, hidden_dim: int, embed_dim: int, rng: np.random.Generator
    ) -> ByteGru:
        cell = rng.normal(
            0,
            0.5 / np.sqrt(hidden_dim + embed_dim),
            (2, 4 * hidden_dim, hidden_dim + embed_dim + 1),
        )
        # Vary the update gate bias so units start with different time scales, retaining half to nearly all their state.
        cell[:, :hidden_dim, -1] = np.linspace(0, 1.5, hidden_dim)
        params = (
            rng.normal(0, 1, (PAD + 1, embed_dim)),
            _mask_cross_terms(cell, hidden_dim),
            rng.normal(0, 1 / np.sqrt(2 * hidden_dim), (2, n_classes, hidden_dim)),
            np.zeros((n_classes, 1)),
        )
        return ByteGru(*[param.astype(np.float32) for param in params])

    @property
    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.embedding, self.cell, self.readout, self.bias

    @property
    def hidden(self) -> int:
        return self.readout.shape[-1]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (time, class, batch) for tokens of shape (time, batch)."""
        return self._classify(self._unroll(tokens, keep_gates=False)[0])

    def gradient(self, tokens: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Backpropagate the mean per-byte cross-entropy through time. Each byte takes the label of its window."""
        inputs, gates = self._unroll(tokens, keep_gates=True)
        hidden_dim, is_byte = self.hidden, tokens != PAD
        d_logits = self._classify(inputs)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= is_byte[:, None] / is_byte.sum()
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_outputs = self.readout.mT @ d_direction_logits

        d_cell = np.zeros_like(self.cell)
        d_inputs = np.empty_like(inputs[:-1])
        d_state_next = 0
        for step in reversed(range(len(tokens))):
            update, reset, recurrent, candidate = _split_gates(gates[step])
            d_state = d_outputs[step] + d_state_next
            d_mixed = d_state * (1 - update)
            d_candidate = d_mixed * (1 - candidate * candidate)
            d_recurrent = d_candidate * reset
            d_update = 2 * d_mixed * update * (inputs[step, :, :hidden_dim] - candidate)
            d_reset = 2 * d_recurrent * (1 - reset) * recurrent
            d_gates = np.concatenate(
                [d_update, d_reset, d_recurrent, d_candidate], axis=1
            )
            d_cell += d_gates @ inputs[step].mT
            d_inputs[step] = self.cell.mT @ d_gates
            d_state_next = d_state * update + d_inputs[step, :, :hidden_dim]

        d_embedded = (
            d_inputs[:, 0, hidden_dim:-1] + d_inputs[::-1, 1, hidden_dim:-1]
        ).swapaxes(0, 1)
        d_embedding = np.stack(
            [np.bincount(tokens.ravel(), row.ravel(), PAD + 1) for row in d_embedded],
            axis=1,
        )
        d_readout = (d_direction_logits @ inputs[1:, :, :hidden_dim].mT).sum(axis=0)
        return ByteGru(
            d_embedding,
            _mask_cross_terms(d_cell, hidden_dim),
            d_readout,
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _unroll(
        self, tokens: np.ndarray, keep_gates: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass. Return each step's cell input (hidden state rows first) and the gate activations."""
        (n_steps, batch_size), hidden_dim = tokens.shape, self.hidden
        inputs = np.empty(
            (n_steps + 1, 2, self.cell.shape[-1], batch_size), self.cell.dtype
        )
        inputs[0, :, :hidden_dim], inputs[:, :, -1] = 0, 1
        inputs[:-1, 0, hidden_dim:-1] = self.embedding.take(tokens, axis=0).mT
        inputs[:-1, 1, hidden_dim:-1] = inputs[-2::-1, 0, hidden_dim:-1]
        gates = np.empty(
            (n_steps if keep_gates else 1, 2, 4 * hidden_dim, batch_size),
            self.cell.dtype,
        )
        scratch = np.empty((2, hidden_dim, batch_size), self.cell.dtype)

        for step in range(n_steps):
            step_gates = np.matmul(
                self.cell, inputs[step], out=gates[step % len(gates)]
            )
            # Compute sigmoid(2x) using tanh, which is faster.
            sigmoid_gates = np.tanh(
                step_gates[:, : 2 * hidden_dim], out=step_gates[:, : 2 * hidden_dim]
            )
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            update, reset, recurrent, candidate = _split_gates(step_gates)
            candidate += np.multiply(reset, recurrent, out=scratch)
            np.tanh(candidate, out=candidate)
            np.subtract(inputs[step, :, :hidden_dim], candidate, out=scratch)
            scratch *= update
            np.add(candidate, scratch, out=inputs[step + 1, :, :hidden_dim])
        return inputs, gates

    def _classify(self, inputs: np.ndarray) -> np.ndarray:
        direction_logits = self.readout @ inputs[1:, :, : self.hidden]
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        exp_logits = np.exp(logits, out=logits)
        return np.divide(
            exp_logits, exp_logits.sum(axis=1, keepdims=True), out=exp_logits
        )


def to_padded_batch(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Stack byte spans into a token array of shape (time, batch), padding each span to ``width``."""
    tokens = np.full((len(starts), width), PAD, np.int16)
    tokens[np.arange(width) < lengths[:, None]] = data[concat_ranges(starts, lengths)]
    return np.ascontiguousarray(tokens.T)


def train(
    network: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    lr: float,
) -> None:
    """Train in place for ``n_steps`` using Adam, gradient clipping and linear learning rate decay to zero."""
    first_moments = [np.zeros_like(param) for param in network.arrays]
    second_moments = [np.zeros_like(param) for param in network.arrays]
    for step, (tokens, labels) in zip(range(1, n_steps + 1), batches):
        gradients = network.gradient(tokens, labels).arrays
        norm = max(
            1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        step_size = (
            lr * (1 - (step - 1) / n_steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            network.arrays, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * (np.square(gradient / norm) - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, 4, -1, gates.shape[-1]).swapaxes(0, 1)


def _mask_cross_terms(cell: np.ndarray, hidden_dim: int) -> np.ndarray:
    """Zero weights in place so the candidate's recurrent term ignores the byte and its input term ignores the state."""
    cell[:, 2 * hidden_dim : 3 * hidden_dim, hidden_dim:-1] = 0
    cell[:, 3 * hidden_dim :, :hidden_dim] = 0
    return cell
