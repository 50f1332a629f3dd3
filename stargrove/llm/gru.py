"""A bidirectional gated recurrent unit (GRU) network that classifies each byte in a window.

Window arrays have shape (position, window). The first axis of the weights is the direction. The
second axis of the recurrent weights is the gate: reset, update, candidate.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Padding symbol for window positions past the end of a text.
PAD = 256
_SYMBOLS = PAD + 1
_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """Bidirectional GRU weights, stored as float32 arrays."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize small random weights, biasing the update gates to retain the hidden state."""
        inputs = rng.normal(0, 0.1, (2, 3, _SYMBOLS, hidden_size))
        inputs[:, _UPDATE] += 1
        # A saturated update gate carries the state across padding and receives no gradient.
        inputs[:, _UPDATE, PAD] = 1000
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, n_classes, hidden_size))
        weights = (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (position, class, window), zeroed for padding."""
        logits = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for direction, order in enumerate(_DIRECTION_SLICES):
            for step_logits, step in zip(
                logits[order], self._steps(direction, windows[order])
            ):
                step_logits += self.outputs[direction] @ step.state.T
        return _softmax(logits, windows)

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean per-byte cross-entropy against the window labels, and its gradient."""
        steps = [
            list(self._steps(direction, windows[order]))
            for direction, order in enumerate(_DIRECTION_SLICES)
        ]
        states = [
            np.stack([step.state for step in sequence])[order]
            for sequence, order in zip(steps, _DIRECTION_SLICES)
        ]
        logits = self.bias + sum(
            w @ h.transpose(0, 2, 1) for w, h in zip(self.outputs, states)
        )

        valid_mask = windows != PAD
        target_indices = (slice(None), labels, np.arange(len(labels)))
        errors = _softmax(logits, windows)
        loss = -np.log(np.maximum(errors[target_indices][valid_mask], 1e-30)).mean()
        errors[target_indices] -= valid_mask
        errors /= valid_mask.sum()

        gradient = Network(*map(np.zeros_like, self))
        gradient.bias[:, 0] = errors.sum(axis=(0, 2))
        for direction, order in enumerate(_DIRECTION_SLICES):
            gradient.outputs[direction] = (errors @ states[direction]).sum(axis=0)
            grad_outputs = errors.transpose(0, 2, 1) @ self.outputs[direction]
            gradient.inputs[direction], gradient.recurrent[direction] = (
                self._back_through_time(
                    direction, windows[order], steps[direction], grad_outputs[order]
                )
            )
        return float(loss), gradient

    def _steps(self, direction: int, windows: np.ndarray) -> Iterator["_Step"]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((windows.shape[1], inputs.shape[-1]), inputs.dtype)
        for symbols in windows:
            gates = inputs.take(symbols, axis=1)
            state_proj = state @ recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += state_proj[:_CANDIDATE]
            _sigmoid_in_place(sigmoid_gates)
            gated_proj = np.multiply(
                gates[_RESET], state_proj[_CANDIDATE], out=state_proj[_CANDIDATE]
            )
            candidate += gated_proj
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= gates[_UPDATE]
            state += candidate
            yield _Step(prev_state, gates, gated_proj, state)

    def _back_through_time(
        self,
        direction: int,
        windows: np.ndarray,
        steps: list["_Step"],
        grad_outputs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time for one direction's input and recurrent weight gradients."""
        recurrent_transposed = np.ascontiguousarray(
            self.recurrent[direction].transpose(0, 2, 1)
        )
        grad_gates = np.empty((3, *grad_outputs.shape), grad_outputs.dtype)
        grad_recurrent = np.zeros_like(recurrent_transposed)
        grad_state = 0
        for position in reversed(range(len(steps))):
            prev_state, (reset, update, candidate), gated_proj, _ = steps[position]
            grad_state = grad_state + grad_outputs[position]
            grad_step = grad_gates[:, position]
            grad_candidate = grad_state * (1 - update)
            grad_step[_CANDIDATE] = grad_candidate * (1 - candidate * candidate)
            grad_step[_UPDATE] = grad_candidate * (prev_state - candidate) * update
            grad_step[_RESET] = grad_step[_CANDIDATE] * gated_proj * (1 - reset)
            grad_state_proj = grad_step.copy()
            grad_state_proj[_CANDIDATE] *= reset
            grad_recurrent += prev_state.T @ grad_state_proj
            grad_state = grad_state * update + (
                grad_state_proj @ recurrent_transposed
            ).sum(axis=0)

        hidden_size = grad_gates.shape[-1]
        flat_indices = (
            windows.astype(np.intp)[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        grad_inputs = [
            np.bincount(flat_indices, grad.ravel(), _SYMBOLS * hidden_size)
            for grad in grad_gates
        ]
        return np.reshape(grad_inputs, (3, _SYMBOLS, hidden_size)), grad_recurrent


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    admitted: np.ndarray
    state: np.ndarray


def split_into_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows and return them with each window's source text index."""
    lengths = np.array([len(text) for text in texts], np.int64)
    window_counts = -(-lengths // width)
    symbols = np.full(window_counts.sum() * width, PAD, np.int16)
    start = 0
    for text, n_windows in zip(texts, window_counts.tolist()):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
        start += n_windows * width
    return symbols.reshape(-1, width).T, np.repeat(np.arange(len(texts)), window_counts)


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> Network:
    """Train on batches of windows and labels using Adam with linear learning rate decay."""
    weights = Network(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, n_steps + 1), batches):
        _, gradient = weights.loss_and_gradient(windows, labels)
        clip_divisor = max(
            float(np.sqrt(sum(np.square(grad).sum() for grad in gradient))), 1.0
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(weights, gradient, first_moments, second_moments):
            grad /= clip_divisor
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= ((windows != PAD) / probs.sum(axis=1))[:, None]
    return probs
