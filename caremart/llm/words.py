"""Tokenize batches of texts into flat arrays of words."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts:
    """Texts split on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.

    ``flat`` holds the words of all texts in order, ``owner`` each word's text index and ``counts`` the word count
    per text. Word-level features are best computed once on ``vocabulary`` and then indexed with ``codes``.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        self.flat = tokens if non_empty.all() else tokens.filter(non_empty)
        self.owner = pc.list_parent_indices(token_lists).to_numpy()[non_empty]
        self.counts = np.bincount(self.owner, minlength=len(texts))

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owner, values, len(self.counts)).astype(np.float64)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owner[mask], minlength=len(self.counts))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.flat.dictionary_encode()


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` for out-of-vocabulary words."""
    return (
        pc.index_in(words, value_set=vocabulary.cast(words.type))
        .fill_null(len(vocabulary))
        .to_numpy()
    )
