"""A GRU network (Cho et al., 2014) that predicts the next symbol of a document.

The output layer is a class-based hierarchical softmax (Goodman, 2001): symbol s is member ``s % members`` of
class ``s // members``, so a prediction costs two small softmaxes instead of one over all symbols. Symbol 0 marks
the end of a document; as an input it resets the hidden state for the next one.

Arrays have shape (time, feature, batch), so that each time step operates on long, contiguous rows.
"""

from itertools import pairwise

import numpy as np

from caremart.llm.adam import Adam, Weights
from caremart.llm.batches import sizes_to_offsets

END_SYMBOL = 0
_SCORING_BATCH_SIZE = 512
_SCORING_BATCH_TOKENS = 4096
_PREDICTION_CHUNK_SIZE = 512
# Each step computes four terms: the reset gate, the update gate, and the candidate's recurrent and input projections.
_RECURRENT, _DRIVEN = [0, 1, 2], [0, 1, 3]


def init_weights(
    symbol_counts: np.ndarray, embedding: int, hidden: int, seed: int
) -> Weights:
    """Initialize a network to predict the unigram distribution of ``symbol_counts``, shaped (classes, members)."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.1, (symbol_counts.size, embedding)),
        "input": rng.normal(0, embedding**-0.5, (3 * hidden, embedding)),
        "recurrent": rng.normal(0, 0.3 * hidden**-0.5, (3 * hidden, hidden)),
        "bias": np.zeros((3 * hidden, 1)),
        "classes": np.zeros((len(symbol_counts), hidden + 1)),
        "members": np.zeros((*symbol_counts.shape, hidden + 1)),
    }
    # Spread the update gate biases so that initial memory timescales range from one token to a few dozen.
    weights["bias"][hidden : 2 * hidden, 0] = np.linspace(-1, 3, hidden)
    weights["classes"][:, -1] = np.log(symbol_counts.sum(axis=1) / symbol_counts.sum())
    weights["members"][..., -1] = np.log(
        symbol_counts / symbol_counts.sum(axis=1, keepdims=True)
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def train_on_stream(
    optimizer: Adam,
    symbols: np.ndarray,
    batch_size: int,
    window: int,
    learning_rate: float,
) -> None:
    """Run one pass of truncated backpropagation through time over concatenated documents.

    The stream is split into ``batch_size`` parallel sequences. The hidden state carries over between windows of
    ``window`` steps; only the gradient is truncated.
    """

    def batchify(stream: np.ndarray) -> np.ndarray:
        return np.pad(stream, (0, -len(stream) % batch_size)).reshape(batch_size, -1).T

    inputs = batchify(np.roll(symbols, 1))
    targets = batchify(symbols)
    loss_mask = batchify(np.ones(len(symbols), bool))
    state = _zero_state(optimizer.weights, batch_size)
    for start in range(0, len(inputs), window):
        steps = slice(start, start + window)
        state, gradients = compute_window_gradients(
            optimizer.weights, state, inputs[steps], targets[steps], loss_mask[steps]
        )
        optimizer.step(gradients, learning_rate)


def compute_log_likelihoods(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log-likelihood of each document, carrying its hidden state across windows."""
    totals = np.zeros(len(lengths))
    doc_starts = sizes_to_offsets(lengths)[:-1]
    longest_first = np.argsort(-lengths, kind="stable")
    for start in range(0, len(lengths), _SCORING_BATCH_SIZE):
        active_docs = longest_first[start : start + _SCORING_BATCH_SIZE]
        state = _zero_state(weights, len(active_docs))
        offset = 0
        while len(active_docs):
            steps = np.arange(
                offset,
                min(
                    offset + _SCORING_BATCH_TOKENS // len(active_docs),
                    lengths[active_docs[0]],
                ),
            )[:, None]
            positions = doc_starts[active_docs] + np.minimum(
                steps, lengths[active_docs] - 1
            )
            # A document's first input is the end symbol of the preceding document.
            states = _forward_pass(weights, state, symbols[positions - 1])
            log_probs = _HierarchicalSoftmax(
                weights, states, symbols[positions]
            ).log_probabilities()
            totals[active_docs] += log_probs.sum(
                axis=0, where=steps < lengths[active_docs], dtype=np.float64
            )
            offset += len(steps)
            active_docs = active_docs[lengths[active_docs] > offset]
            state = states[-1, :, : len(active_docs)]
    return totals


def compute_window_gradients(
    weights: Weights,
    state: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    loss_mask: np.ndarray,
) -> tuple[np.ndarray, Weights]:
    """Return a window's final state and the gradients of its mean loss. Only targets in ``loss_mask`` contribute."""
    tape: list[tuple[np.ndarray, ...]] = []
    states = _forward_pass(weights, state, inputs, tape)
    d_states, gradients = _HierarchicalSoftmax(weights, states, targets).gradients(
        loss_mask / loss_mask.size
    )

    hidden = len(state)
    cell = _build_cell_matrices(weights)
    cell_transposed = np.ascontiguousarray(np.vstack(cell)[:, :-1].T)
    d_cell = np.zeros_like(cell)
    d_state = np.zeros_like(state)
    d_embedded = np.empty((weights["embedding"].shape[1], *inputs.shape), state.dtype)
    d_reset, d_update, d_recurrent, d_candidate = d_gates = np.empty(
        (len(cell), *state.shape), state.dtype
    )
    for step, (
        state_mask,
        cell_input,
        reset,
        update,
        recurrent,
        candidate,
        state_delta,
    ) in reversed(list(enumerate(tape))):
        d_state += d_states[step]
        d_prev_state = d_state * update
        d_state -= d_prev_state
        np.multiply(d_state, state_delta, out=d_update)
        np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
        np.multiply(d_candidate, reset, out=d_recurrent)
        np.multiply(d_candidate - d_recurrent, recurrent, out=d_reset)
        d_cell += d_gates @ cell_input.T
        d_cell_input = cell_transposed @ d_gates.reshape(cell_transposed.shape[1], -1)
        d_embedded[:, step] = d_cell_input[hidden:]
        np.add(d_prev_state, d_cell_input[:hidden], out=d_state)
        d_state *= state_mask

    d_input = np.vstack(d_cell[_DRIVEN, :, hidden:])
    gradients.update(
        recurrent=np.vstack(d_cell[_RECURRENT, :, :hidden]),
        input=d_input[:, :-1],
        bias=d_input[:, -1:],
    )
    input_ids = inputs.ravel().astype(np.intp)
    sums = [
        np.bincount(input_ids, feature.ravel(), len(weights["embedding"]))
        for feature in d_embedded
    ]
    gradients["embedding"] = np.stack(sums, axis=1).astype(state.dtype)
    return states[-1], gradients


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros(
        (weights["recurrent"].shape[1], batch_size), weights["recurrent"].dtype
    )


def _build_cell_matrices(weights: Weights) -> np.ndarray:
    """Fuse the weights so that a single matrix product maps [state, input, 1] to the cell's four terms."""
    hidden = weights["recurrent"].shape[1]
    embedding = weights["input"].shape[1]
    cell = np.zeros((4, hidden, hidden + embedding + 1), weights["recurrent"].dtype)
    cell[_RECURRENT, :, :hidden] = weights["recurrent"].reshape(3, hidden, -1)
    cell[_DRIVEN, :, hidden:] = np.hstack([weights["input"], weights["bias"]]).reshape(
        3, hidden, -1
    )
    return cell


def _forward_pass(
    weights: Weights, state: np.ndarray, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the hidden state after each input, recording activations on ``tape`` for backpropagation if given.

    Each step uses in-place operations for cache locality.
    """
    hidden, batch_size = state.shape
    cell = _build_cell_matrices(weights)
    # The gates use sigmoid(x) = (1 + tanh(x / 2)) / 2, which cannot overflow.
    cell[:2] /= 2
    state_mask = (inputs != END_SYMBOL).astype(state.dtype)
    states = np.empty((len(inputs), hidden, batch_size), state.dtype)
    for step, symbols in enumerate(inputs):
        cell_input = np.empty((cell.shape[2], batch_size), state.dtype)
        prev_state = np.multiply(state, state_mask[step], out=cell_input[:hidden])
        cell_input[hidden:-1], cell_input[-1] = (
            weights["embedding"].take(symbols, axis=0).T,
            1,
        )
        reset, update, recurrent, candidate = terms = cell @ cell_input
        gates = np.tanh(terms[:2], out=terms[:2])
        gates += 1
        gates *= 0.5
        recurrent *= reset
        candidate += recurrent
        state_delta = prev_state - np.tanh(candidate, out=candidate)
        state_delta *= update
        state = np.add(candidate, state_delta, out=states[step])
        if tape is not None:
            tape.append(
                (
                    state_mask[step],
                    cell_input,
                    reset,
                    update,
                    recurrent,
                    candidate,
                    state_delta,
                )
            )
    return states


class _HierarchicalSoftmax:
    """Class and member softmaxes for a window.

    Tokens are sorted by class, so one matrix product computes all logits for a run of same-class tokens.
    """

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        self.n_classes, n_members, width = weights["members"].shape
        self.shape = targets.shape
        self.order = np.argsort(targets.ravel(), kind="stable")
        classes, members = np.divmod(targets.ravel()[self.order], n_members)
        boundaries = np.union1d(
            sizes_to_offsets(np.bincount(classes)),
            np.arange(0, targets.size, _PREDICTION_CHUNK_SIZE),
        )
        self.runs = [
            (classes[start], slice(start, end))
            for start, end in pairwise(boundaries.tolist())
        ]
        self.output = np.hstack(
            [np.tile(weights["classes"], (self.n_classes, 1, 1)), weights["members"]]
        )

        rows = np.empty((*targets.shape, width), states.dtype)
        rows[..., :-1], rows[..., -1] = states.transpose(0, 2, 1), 1
        self.rows = rows.reshape(-1, width).take(self.order, axis=0)
        self.values = np.empty((self.n_classes + n_members, targets.size), states.dtype)
        for class_id, run in self.runs:
            np.matmul(self.output[class_id], self.rows[run].T, out=self.values[:, run])
        self.softmaxes = list(
            map(_Softmax, np.split(self.values, [self.n_classes]), (classes, members))
        )

    def log_probabilities(self) -> np.ndarray:
        return self._unsorted(
            sum(softmax.log_probabilities() for softmax in self.softmaxes)
        )

    def gradients(self, loss_weights: np.ndarray) -> tuple[np.ndarray, Weights]:
        """Return the gradients of the weighted loss with respect to the states and the output weights.

        Call only once, as this overwrites the softmax buffers.
        """
        loss_weights = loss_weights.ravel()[self.order].astype(self.rows.dtype)
        for softmax in self.softmaxes:
            softmax.leave_gradients(loss_weights)
        d_output = np.zeros_like(self.output)
        d_rows = np.empty_like(self.rows[:, :-1])
        for class_id, run in self.runs:
            d_output[class_id] += self.values[:, run] @ self.rows[run]
            np.matmul(
                self.values[:, run].T, self.output[class_id, :, :-1], out=d_rows[run]
            )
        gradients = {
            "classes": d_output[:, : self.n_classes].sum(axis=0),
            "members": d_output[:, self.n_classes :],
        }
        return self._unsorted(d_rows).transpose(0, 2, 1), gradients

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return values.take(inverse_order.reshape(self.shape), axis=0)


class _Softmax:
    """Column-wise softmax with one target per column. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._places = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        logits -= logits.max(axis=0)
        self._chosen = logits.take(self._places)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)

    def log_probabilities(self) -> np.ndarray:
        return self._chosen - np.log(self._totals)

    def leave_gradients(self, loss_weights: np.ndarray) -> None:
        """Write the gradients of the weighted loss into the logits buffer."""
        self._odds *= loss_weights / self._totals
        self._odds.ravel()[self._places] -= loss_weights
