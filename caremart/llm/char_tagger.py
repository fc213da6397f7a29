"""A character-level bidirectional LSTM with a linear-chain CRF output layer (Lample et al., 2016), in NumPy.

Gates use hard sigmoids and cell states are clipped, so LSTM steps need no exponentials and are cheap
enough to run on every character of a corpus. Tag 0 marks a character outside any span.

Arrays have shape (position, feature, window), and both directions are computed in one matrix multiplication.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caremart.llm.adam import Adam, Weights
from caremart.llm.batches import (
    sizes_to_offsets,
    owners,
    concat_ranges,
    get_utf8_buffers,
)

# Each ASCII character has its own symbol, except digits, which share one. Non-ASCII maps to the last symbol.
_BYTE_TO_SYMBOL = np.minimum(np.arange(256), 128).astype(np.uint8)
_BYTE_TO_SYMBOL[ord("0") : ord("9") + 1] = ord("0")
_PADDING = ord("\n")
_WINDOW_BATCH_SIZE = 512


class CharTagger:
    """BiLSTM-CRF sequence tagger for ``n_tags`` tags, with randomly initialized weights."""

    def __init__(self, n_tags: int, hidden: int, embedding: int, seed: int):
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.5, (embedding, _BYTE_TO_SYMBOL.max() + 1)),
            "lstm": rng.normal(0, 0.08, (2, 4 * hidden, hidden + embedding + 1)),
            "emission": rng.normal(0, 0.3, (2, n_tags, hidden)),
            "transition": np.eye(n_tags) * 4 - 4,
        }
        # Initialize the biases of the input, forget and output gates and the cell candidate.
        weights["lstm"][..., -1] = np.repeat([0.5, 0.7, 0.7, 0.5], hidden)
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def fit(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        n_steps: int,
        batch_size: int,
        learning_rate: float,
        seed: int,
    ) -> None:
        """Maximize the likelihood of labeled windows on random mini-batches, decaying the learning rate to zero."""
        optimizer = Adam(self.weights)
        rng = np.random.default_rng(seed)
        for step in range(n_steps):
            idx = rng.integers(symbols.shape[1], size=batch_size)
            optimizer.step(
                self.gradients(symbols[:, idx], tags[:, idx]),
                learning_rate * min(1, 2 - 2 * step / n_steps),
            )

    def tagged_runs(self, texts: pa.Array, window_size: int, margin: int) -> np.ndarray:
        """Decode the texts in sliding windows and return a (text index, tag, start, end) row per tagged span.

        Windows overlap by ``2 * margin``. Each reports every span that overlaps its center region, where all
        characters have ``margin`` characters of context, so a span crossing a boundary is reported by both windows.
        """
        symbols, lengths = encode_characters(texts)
        stride = window_size - 2 * margin
        n_windows = -(-lengths // stride)
        offsets = sizes_to_offsets(n_windows * stride + 2 * margin)
        padded = np.full(offsets[-1] + window_size, _PADDING, np.uint8)
        padded[concat_ranges(offsets[:-1] + margin, lengths)] = symbols
        windows = np.lib.stride_tricks.sliding_window_view(padded, window_size)
        window_to_text = owners(n_windows)
        shifts = concat_ranges(0, n_windows) * stride

        spans = [np.empty((0, 4), np.int64)]
        for i in range(0, len(shifts), _WINDOW_BATCH_SIZE):
            text_idx = window_to_text[i : i + _WINDOW_BATCH_SIZE]
            shift = shifts[i : i + _WINDOW_BATCH_SIZE]
            tags = np.pad(
                self.decode(
                    np.ascontiguousarray(windows[offsets[text_idx] + shift].T)
                ).T,
                ((0, 0), (1, 1)),
            )
            window_idx, boundaries = np.nonzero(tags[:, 1:] != tags[:, :-1])
            window_idx = window_idx[:-1]
            start = boundaries[:-1]
            end = boundaries[1:]
            tag = tags[window_idx, start + 1]
            window_start = shift[window_idx] - margin
            is_center_span = (tag > 0) & (end > margin) & (start < window_size - margin)
            start = np.maximum(window_start + start, 0)
            end = np.minimum(window_start + end, lengths[text_idx[window_idx]])
            spans.append(
                np.column_stack([text_idx[window_idx], tag, start, end])[
                    is_center_span & (start < end)
                ]
            )
        return np.concatenate(spans)

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window using Viterbi decoding."""
        transition = self.weights["transition"]
        path_scores = self.emissions(symbols)
        for pos in range(1, len(path_scores)):
            path_scores[pos] += (
                path_scores[pos - 1, :, None] + transition[..., None]
            ).max(axis=0)
        # Skip backtracking for windows where tag 0 is always the best predecessor of tag 0; their path is all zeros.
        to_outside_scores = path_scores + transition[:, :1]
        to_outside_scores[-1] = path_scores[-1]
        tagged_windows = np.flatnonzero(
            (to_outside_scores.max(axis=1) > to_outside_scores[:, 0]).any(axis=0)
        )
        tags = np.zeros(symbols.shape, np.uint8)
        next_transition = 0
        for pos, scores in reversed(list(enumerate(path_scores[:, :, tagged_windows]))):
            tags[pos, tagged_windows] = best_tags = (scores + next_transition).argmax(
                axis=0
            )
            next_transition = transition[:, best_tags]
        return tags

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores per position and tag. If given, ``cache`` collects activations for backprop."""
        lstm = self.weights["lstm"]
        emission = self.weights["emission"]
        (seq_len, batch_size), (_, n_tags, hidden) = symbols.shape, emission.shape
        embedded = self.weights["embedding"].take(symbols, axis=1)
        # Inputs per direction: the previous hidden state, the character embedding and a constant 1 for the bias.
        inputs = np.zeros((2, lstm.shape[2], batch_size), lstm.dtype)
        inputs[:, -1] = 1
        output = inputs[:, :hidden]
        cell = np.zeros((2, hidden, batch_size), lstm.dtype)
        gates = np.empty((2, 4 * hidden, batch_size), lstm.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        scores = np.empty((seq_len, 2, n_tags, batch_size), lstm.dtype)
        for step in range(seq_len):
            inputs[0, hidden:-1], inputs[1, hidden:-1] = (
                embedded[:, step],
                embedded[:, -1 - step],
            )
            np.matmul(lstm, inputs, out=gates).clip(0, 1, out=gates)
            if cache is not None:
                cache.append([inputs.copy(), gates.copy(), cell.copy()])
            candidate -= 0.5
            candidate *= input_gate
            cell *= forget_gate
            cell += candidate
            np.multiply(output_gate, cell.clip(-1, 1, out=cell), out=output)
            np.matmul(emission, output, out=scores[step])
            if cache is not None:
                cache[-1].append(cell.copy())
        return scores[:, 0] + scores[::-1, 1]

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> Weights:
        """Compute the gradients of the mean negative log-likelihood of labeled windows."""
        lstm = self.weights["lstm"]
        emission = self.weights["emission"]
        cache = []
        d_scores, d_transition = _compute_crf_gradients(
            self.emissions(symbols, cache), self.weights["transition"], tags
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        inputs, gates, prev_cells, cells = map(np.stack, zip(*cache, strict=True))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        d_outputs = emission.mT @ d_scores
        hidden = emission.shape[2]

        # Derivative of the cell state (the output, for the output gate) with respect to each gate; zero if clipped.
        d_gates = np.concatenate(
            [candidate - 0.5, prev_cells, cells, input_gate], axis=2
        ) * ((gates > 0) & (gates < 1))
        d_per_gate = d_gates.reshape(len(gates), 2, 4, hidden, -1)
        unclipped = np.abs(cells) < 1
        d_inputs = np.empty_like(inputs)
        d_output = d_cell = 0
        for step in reversed(range(len(symbols))):
            d_output = d_output + d_outputs[step]
            d_cell = (d_cell + d_output * output_gate[step]) * unclipped[step]
            d_per_gate[step] *= np.stack([d_cell, d_cell, d_output, d_cell], axis=1)
            np.matmul(lstm.mT, d_gates[step], out=d_inputs[step])
            d_output = d_inputs[step, :, :hidden]
            d_cell = d_cell * forget_gate[step]

        d_embedded = (
            d_inputs[:, 0, hidden:-1] + d_inputs[::-1, 1, hidden:-1]
        ).swapaxes(0, 1)
        flat_symbols = symbols.ravel()
        n_symbols = self.weights["embedding"].shape[1]
        return {
            "embedding": np.stack(
                [
                    np.bincount(flat_symbols, row.ravel(), n_symbols)
                    for row in d_embedded
                ]
            ).astype(lstm.dtype),
            "lstm": (d_gates @ inputs.mT).sum(axis=0),
            "emission": (d_scores @ (output_gate * cells).mT).sum(axis=0),
            "transition": d_transition,
        }


def encode_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with one symbol per code point, and the length of each text in code points."""
    data, _ = get_utf8_buffers(texts)
    return _BYTE_TO_SYMBOL.take(data[data >> 6 != 0b10]), pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)


def _compute_crf_gradients(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts per window, using scaled forward-backward."""
    potentials = (
        np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64) + 1e-30
    )
    exp_transition = np.exp(transition.astype(np.float64))
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.empty((len(scores), 1, scores.shape[2]))
    for pos in range(len(scores)):
        if pos:
            forward[pos] *= exp_transition.T @ forward[pos - 1]
        scales[pos] = forward[pos].sum(axis=0)
        forward[pos] /= scales[pos]
    messages = potentials / scales
    for pos in range(len(scores) - 1, 0, -1):
        messages[pos] *= backward[pos]
        backward[pos - 1] = exp_transition @ messages[pos]

    observed = (tags[:, None] == np.arange(len(exp_transition))[:, None]).astype(
        np.float64
    )
    d_transition = exp_transition * (forward[:-1] @ messages[1:].mT).sum(axis=0) - (
        observed[:-1] @ observed[1:].mT
    ).sum(axis=0)
    return tuple(
        (grad / tags.shape[1]).astype(scores.dtype)
        for grad in (forward * backward - observed, d_transition)
    )
