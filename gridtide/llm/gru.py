"""A GRU language model in NumPy, with a class-factored softmax (Goodman, 2001).

P(word | state) = P(class | state) * P(word | class, state), so a prediction scores only the classes
and the words of one class instead of the whole vocabulary. Texts are packed into batched sequences.
Arrays use the last axis as the batch dimension, which keeps each gate contiguous in memory.
"""

from dataclasses import dataclass

import numpy as np

from gridtide.llm.arrays import parent_indices, iter_batch_ranges, sums
from gridtide.llm.learning import Adam, Weights, sigmoid

# End-of-text token id. As an input, it resets the hidden state and starts the next text.
END = 0

_MAX_BATCH_SEQUENCES = 512
_MIN_STEPS = 64
_SCORING_BATCH_SIZE = 1 << 14


@dataclass
class Gru:
    """GRU weights and word class boundaries. Each class is a contiguous range of word ids."""

    weights: Weights
    class_bounds: np.ndarray

    @classmethod
    def untrained(
        cls, word_counts: np.ndarray, n_classes: int, hidden_size: int, seed: int
    ) -> "Gru":
        """Initialize a model that predicts the unigram distribution of ``word_counts``, which must be positive.

        Classes are balanced by the sum of square-root counts, so frequent words get small classes.
        """
        cumulative_mass = np.cumsum(np.sqrt(word_counts))
        class_bounds = np.unique(
            [
                *np.searchsorted(
                    cumulative_mass,
                    cumulative_mass[-1] * np.arange(n_classes) / n_classes,
                ),
                len(word_counts),
            ]
        )
        class_counts = sums(word_counts, class_bounds)
        rng = np.random.default_rng(seed)
        weights = {
            "embeddings": rng.normal(0, 0.1, (len(word_counts), hidden_size)),
            "from_input": rng.normal(
                0, hidden_size**-0.5, (3 * hidden_size, hidden_size)
            ),
            "from_state": rng.normal(
                0, hidden_size**-0.5, (3 * hidden_size, hidden_size)
            ),
            # Initialize the update gates from nearly closed to open to cover a range of memory timescales.
            "gate_bias": np.append(
                np.linspace(-3, 1, hidden_size), np.zeros(2 * hidden_size)
            )[:, None],
            "classes": np.zeros((len(class_counts), hidden_size)),
            "class_bias": np.log(class_counts / word_counts.sum())[:, None],
            "words": np.zeros((len(word_counts), hidden_size)),
            "word_bias": np.log(
                word_counts / class_counts[parent_indices(class_bounds)]
            )[:, None],
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()},
            class_bounds,
        )

    def train(
        self, token_ids: np.ndarray, optimizer: Adam, window: int, learning_rate: float
    ) -> None:
        """Run one epoch of truncated backpropagation through time over complete, concatenated texts.

        Gradients flow back at most ``window`` tokens; the hidden state carries over between windows.
        """
        batch_size = int(
            np.clip(len(token_ids) // (window * _MIN_STEPS), 1, _MAX_BATCH_SEQUENCES)
        )
        inputs, targets = _batch_sequences(
            token_ids, np.arange(batch_size + 1) * len(token_ids) // batch_size
        )
        state = self._cleared(batch_size)
        for start in range(0, len(inputs), window):
            gradients, state = self.gradients(
                inputs[start : start + window], targets[start : start + window], state
            )
            optimizer.step(gradients, learning_rate)

    def log_likelihoods(self, token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each text's natural log-probability. Texts are never split across sequences, preserving their state."""
        sequence_length = max(
            np.diff(bounds).max(), len(token_ids) // _MAX_BATCH_SEQUENCES
        )
        inputs, targets = _batch_sequences(
            token_ids,
            bounds[
                [0, *(stop for _, stop in iter_batch_ranges(bounds, sequence_length))]
            ],
        )
        state = self._cleared(inputs.shape[1])
        window = -(-_SCORING_BATCH_SIZE // inputs.shape[1])
        log_probs = np.empty(inputs.shape, state.dtype)
        for start in range(0, len(inputs), window):
            states = self._run(inputs[start : start + window], state)
            log_probs[start : start + window], state = (
                self._predict(states, targets[start : start + window])[0],
                states[-1],
            )
        return sums(log_probs.T[targets.T >= 0].astype(np.float64), bounds)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of one window's summed log loss and the final state. Targets of -1 are padding."""
        weights = self.weights
        hidden_size = len(state)
        tape = []
        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        states = self._run(inputs, state, tape)
        grad_states = self._predict(states, targets, gradients)[1]

        grad_input_proj = np.empty(
            (len(inputs), 3 * hidden_size, inputs.shape[1]), state.dtype
        )
        grad_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            prev_state, gates, recurrent_candidate, candidate = tape[step]
            update = gates[:hidden_size]
            reset = gates[hidden_size:]
            grad_step_proj = grad_input_proj[step]
            grad_state += grad_states[step]
            grad_candidate = grad_state * update
            np.multiply(
                grad_candidate,
                1 - candidate * candidate,
                out=grad_step_proj[2 * hidden_size :],
            )
            np.multiply(
                grad_state, candidate - prev_state, out=grad_step_proj[:hidden_size]
            )
            np.multiply(
                grad_step_proj[2 * hidden_size :],
                recurrent_candidate,
                out=grad_step_proj[hidden_size : 2 * hidden_size],
            )
            grad_step_proj[: 2 * hidden_size] *= gates - gates * gates
            grad_recurrent_proj = grad_step_proj.copy()
            grad_recurrent_proj[2 * hidden_size :] *= reset
            gradients["from_state"] += grad_recurrent_proj @ prev_state.T
            grad_state += weights["from_state"].T @ grad_recurrent_proj - grad_candidate
            grad_state[:, inputs[step] == END] = 0

        gradients["from_input"] = (
            grad_input_proj @ weights["embeddings"].take(inputs, axis=0)
        ).sum(axis=0)
        gradients["gate_bias"] = grad_input_proj.sum(axis=0).sum(axis=1, keepdims=True)
        grad_embedded = weights["from_input"].T @ grad_input_proj
        flat_indices = (
            inputs[:, None, :] * hidden_size + np.arange(hidden_size)[:, None]
        )
        np.add.at(
            gradients["embeddings"].reshape(-1),
            flat_indices.ravel(),
            grad_embedded.ravel(),
        )
        return gradients, states[-1]

    def _cleared(self, batch_size: int) -> np.ndarray:
        embeddings = self.weights["embeddings"]
        return np.zeros((embeddings.shape[1], batch_size), embeddings.dtype)

    def _run(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the hidden state after each step, saving activations for the backward pass to ``tape`` if given."""
        weights, hidden_size = self.weights, len(state)
        input_proj = weights["from_input"] @ weights["embeddings"].take(
            inputs, axis=0
        ).transpose(0, 2, 1)
        input_proj += weights["gate_bias"]
        carry_mask = (inputs != END).astype(state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for step in range(len(inputs)):
            prev_state = state * carry_mask[step]
            recurrent_proj = weights["from_state"] @ prev_state
            gates = sigmoid(
                input_proj[step, : 2 * hidden_size] + recurrent_proj[: 2 * hidden_size]
            )
            recurrent_candidate = recurrent_proj[2 * hidden_size :]
            candidate = np.tanh(
                input_proj[step, 2 * hidden_size :]
                + gates[hidden_size:] * recurrent_candidate
            )
            state = np.add(
                prev_state,
                gates[:hidden_size] * (candidate - prev_state),
                out=states[step],
            )
            if tape is not None:
                tape.append((prev_state, gates, recurrent_candidate, candidate))
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradients: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the targets' log-probabilities and, if ``gradients`` is given, the hidden state gradients.

        Output layer gradients are accumulated into ``gradients`` in place.
        """
        word_to_class = parent_indices(self.class_bounds).astype(np.int16)
        flat_indices = np.flatnonzero(targets >= 0)
        flat_indices = flat_indices[
            np.argsort(word_to_class[targets.take(flat_indices)], kind="stable")
        ]
        word_ids = targets.take(flat_indices)
        hidden_size = states.shape[1]
        hidden = (
            states.transpose(0, 2, 1)
            .reshape(-1, hidden_size)
            .take(flat_indices, axis=0)
        )
        class_ids = word_to_class[word_ids]
        log_probs = np.zeros(len(flat_indices), hidden.dtype)
        grad_hidden = np.zeros_like(hidden) if gradients else None

        def apply_softmax(
            layer: str,
            bias: str,
            output_slice: slice,
            row_slice: slice,
            labels: np.ndarray,
        ) -> None:
            scores = self.weights[layer][output_slice] @ hidden[row_slice].T
            scores += self.weights[bias][output_slice]
            scores -= scores.max(axis=0)
            label_indices = labels * np.int64(len(labels)) + np.arange(len(labels))
            log_probs[row_slice] += scores.take(label_indices)
            sum_exp = np.exp(scores, out=scores).sum(axis=0)
            log_probs[row_slice] -= np.log(sum_exp)
            if gradients:
                scores *= 1 / sum_exp
                scores.reshape(-1)[label_indices] -= 1
                gradients[layer][output_slice] += scores @ hidden[row_slice]
                gradients[bias][output_slice] += scores.sum(axis=1, keepdims=True)
                grad_hidden[row_slice] += scores.T @ self.weights[layer][output_slice]

        apply_softmax("classes", "class_bias", slice(None), slice(None), class_ids)
        row_bounds = np.searchsorted(
            class_ids, np.arange(len(self.class_bounds))
        ).tolist()
        for word_start, word_stop, row_start, row_stop in zip(
            self.class_bounds, self.class_bounds[1:], row_bounds, row_bounds[1:]
        ):
            if row_start < row_stop and word_stop - word_start > 1:
                apply_softmax(
                    "words",
                    "word_bias",
                    slice(word_start, word_stop),
                    slice(row_start, row_stop),
                    word_ids[row_start:row_stop] - word_start,
                )

        flat_log_probs = np.zeros(targets.size, hidden.dtype)
        flat_log_probs[flat_indices] = log_probs
        if not gradients:
            return flat_log_probs.reshape(targets.shape), None
        flat_grad_states = np.zeros((targets.size, hidden_size), hidden.dtype)
        flat_grad_states[flat_indices] = grad_hidden
        return flat_log_probs.reshape(targets.shape), flat_grad_states.reshape(
            *targets.shape, hidden_size
        ).transpose(0, 2, 1)


def _batch_sequences(
    token_ids: np.ndarray, sequence_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return inputs and targets of shape (steps, batch size). Targets of shorter sequences are padded with -1."""
    lengths = np.diff(sequence_bounds)
    targets = np.full((lengths.max(), len(lengths)), -1, np.int32)
    targets.T[np.arange(lengths.max()) < lengths[:, None]] = token_ids
    inputs = np.full_like(targets, END)
    np.maximum(targets[:-1], END, out=inputs[1:])
    return inputs, targets
