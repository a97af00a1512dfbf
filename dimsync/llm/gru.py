"""Bidirectional gated recurrent unit (GRU) network for per-byte text classification."""

from dataclasses import dataclass, fields

import numpy as np

# Padding symbol for short windows. It leaves the hidden state unchanged.
PAD_ID = 256

_VOCAB_SIZE = 257


@dataclass
class BiGru:
    """GRU weights. Gate order is update, reset, candidate; direction order is forward, backward.

    Windows are passed as a time-major matrix of symbols (one row per position, one column per
    window), so each time step is vectorized across the batch.
    """

    inputs: np.ndarray  # (gates, directions * vocab size, units)
    recurrent: np.ndarray  # (gates, directions, units, units)
    output: np.ndarray  # (directions, classes, units)
    bias: np.ndarray  # (classes,)

    @classmethod
    def random(cls, num_classes: int, units: int, rng: np.random.Generator) -> "BiGru":
        """Initialize random weights, with update gates biased towards keeping the hidden state."""
        inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, units))
        inputs[0] += np.linspace(-1, 3, units)
        inputs[0, [PAD_ID, _VOCAB_SIZE + PAD_ID]] = 1e4
        recurrent = rng.normal(0, units**-0.5, (3, 2, units, units))
        output = rng.normal(0, units**-0.5, (2, num_classes, units))
        weights = inputs, recurrent, output, np.zeros(num_classes)
        return cls(*(weight.astype(np.float32) for weight in weights))

    def weights(self) -> list[np.ndarray]:
        """Return all weight arrays in field order."""
        return [getattr(self, field.name) for field in fields(self)]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each position of each window."""
        return self._classify(self._run(_bidirectional_indices(windows)))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients by backpropagation through time, ignoring padding."""
        symbols = _bidirectional_indices(windows)
        cache = []
        states = self._run(symbols, cache)
        units = states.shape[-1]
        d_logits = self._classify(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= (windows != PAD_ID) / np.count_nonzero(windows != PAD_ID)
        d_direction_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(d_logits), -1
        )
        d_output = d_direction_logits @ states.reshape(2, -1, units)
        d_states = (d_direction_logits.swapaxes(1, 2) @ self.output).reshape(
            states.shape
        )

        d_gates = np.empty((3, *symbols.shape, units), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_next = 0
        for step in reversed(range(len(symbols))):
            prev_state, update, reset, candidate_h_proj, candidate = cache[step]
            d_state = d_states[:, step] + d_next
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
            d_gates[:, step] = d_update, d_reset, d_candidate
            d_h_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_state.swapaxes(1, 2) @ d_h_proj
            d_next = d_state * update + (d_h_proj @ self.recurrent.swapaxes(2, 3)).sum(
                axis=0
            )

        d_inputs = np.empty_like(self.inputs)
        for gate, unit in np.ndindex(3, units):
            position_grads = d_gates[gate, ..., unit].ravel()
            d_inputs[gate, :, unit] = np.bincount(
                symbols.ravel(), position_grads, 2 * _VOCAB_SIZE
            )
        return [d_inputs, d_recurrent, d_output, d_logits.sum(axis=(1, 2))]

    def _run(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return hidden states indexed by direction, step, window and unit.

        If ``cache`` is given, the activations needed for backpropagation are appended to it.
        """
        seq_len, _, batch_size = symbols.shape
        states = np.empty(
            (2, seq_len, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        for step in range(seq_len):
            gate_inputs = self.inputs.take(symbols[step], axis=1)
            h_proj = state @ self.recurrent
            gate_inputs[:2] += h_proj[:2]
            update, reset = _sigmoid_inplace(gate_inputs[:2])
            candidate = np.tanh(gate_inputs[2] + reset * h_proj[2])
            if cache is not None:
                cache.append((state, update, reset, h_proj[2], candidate))
            states[:, step] = state = candidate + update * (state - candidate)
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, seq_len, batch_size, units = states.shape
        direction_logits = self.output @ states.reshape(2, -1, units).swapaxes(1, 2)
        forward, backward = direction_logits.reshape(2, -1, seq_len, batch_size)
        logits = forward + backward[:, ::-1] + self.bias[:, None, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights for each step, direction and window."""
    windows = windows.astype(np.intp)
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1)


def _sigmoid_inplace(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values
