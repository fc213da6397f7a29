"""Count-based text metrics shared by the quality classifier and the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from caremart.llm.batches import to_binary_array, owners, get_utf8_buffers
from caremart.llm.words import TokenizedTexts

REPEAT_WINDOW = 8
MAX_SHORT_WORD_LENGTH = 3

COUNT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words in a window of eight words that occurs twice or more, the first time included",
    "n_lines": "lines that hold a word",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_punctuation": "ASCII punctuation marks, the symbols included",
    "n_stops": "full stops and commas",
    "n_short_words": "words of up to three characters",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_stutters": "words that equal the word before",
}

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
    "n_stops": ".,",
}
# UTF-8 leading bytes, excluding ASCII whitespace.
_WORD_BYTES = [
    byte
    for byte in range(256)
    if byte >> 6 != 0b10 and chr(byte) not in string.whitespace
]


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every metric in ``COUNT_METRICS`` for each text."""
    words = TokenizedTexts(texts)
    counts = {
        "n_words": words.counts,
        **_character_counts(texts),
        **_line_counts(texts),
        **_word_counts(words),
    }
    return {name: counts[name] for name in COUNT_METRICS}


def count_ratio(
    counts: dict[str, np.ndarray], numerator: str, denominator: str
) -> np.ndarray:
    """Divide one count by another, treating a zero denominator as 1 so that empty texts return 0."""
    return counts[numerator] / np.maximum(counts[denominator], 1)


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_utf8_buffers(texts)
    histogram = np.bincount(
        owners(np.diff(offsets)) * 256 + data, minlength=len(texts) * 256
    ).reshape(-1, 256)
    class_bytes = {
        name: list(chars.encode()) for name, chars in _CHARACTER_CLASSES.items()
    }
    return {
        name: histogram[:, byte_values].sum(axis=1)
        for name, byte_values in {**class_bytes, "word_chars": _WORD_BYTES}.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[is_non_blank]
    distinct_line_text_indices, _ = _count_code_frequencies(
        text_indices, lines.dictionary_encode().indices.to_numpy()[is_non_blank]
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_line_text_indices, minlength=len(texts)),
    }


def _word_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    text_indices, frequencies = _count_code_frequencies(words.owner, words.codes)
    max_frequencies = np.zeros_like(words.counts)
    np.maximum.at(max_frequencies, text_indices, frequencies)
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owner, prepend=-1) == 0
    )
    return {
        "n_repeat_words": words.count(_in_repeated_windows(words)),
        "n_short_words": words.count(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
            <= MAX_SHORT_WORD_LENGTH
        ),
        "n_distinct_words": np.bincount(text_indices, minlength=len(max_frequencies)),
        "n_top_word": max_frequencies,
        "n_stutters": words.count(repeats_previous),
    }


def _count_code_frequencies(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and frequency of each distinct (text, dictionary code) pair."""
    pairs, frequencies = np.unique(text_indices << 32 | codes, return_counts=True)
    return pairs >> 32, frequencies


def _in_repeated_windows(words: TokenizedTexts) -> np.ndarray:
    in_repeated_window = np.zeros(len(words.owner), bool)
    starts = np.flatnonzero(
        words.owner[REPEAT_WINDOW - 1 :] == words.owner[: 1 - REPEAT_WINDOW]
    )
    if len(starts):
        windows = np.empty((len(starts), REPEAT_WINDOW + 1), np.int32)
        windows[:, 0] = words.owner[starts]
        windows[:, 1:] = sliding_window_view(words.codes, REPEAT_WINDOW)[starts]
        window_bytes = to_binary_array(
            windows.ravel(), np.arange(len(starts) + 1) * windows.shape[1]
        )
        window_codes = window_bytes.dictionary_encode().indices.to_numpy()
        repeated_starts = starts[np.bincount(window_codes)[window_codes] > 1]
        in_repeated_window[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return in_repeated_window
