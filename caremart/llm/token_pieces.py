"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caremart.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    to_struct_array,
    text_slices,
)
from caremart.llm.words import TokenizedTexts, lookup_word_indices

_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_IDS_ARROW_TYPE = pa.list_(pa.uint32())
_SLICE_BYTES = 4 * 2**20
# The tokenizers library uses a few hundred bytes of memory per input byte in a batch.
_TOKENIZER_BATCH_BYTES = 2**16
_WORD_CACHE_SIZE = 1_000_000

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?)#*$%&"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"
# Covers every letter, punctuation mark and whitespace character on which the fast path must match the library.
_PROBE_TEXT = f" One's  two, Three\n\n4 (5) {' '.join(_LETTERS)}{string.whitespace}{_LETTERS}{_PUNCTUATION} a{' a'.join(_PUNCTUATION)} "


class TextEncoder:
    """Wrapper for a ``tokenizers`` tokenizer. It is serialized with the tasks, so executors do not need the file.

    If the tokenizer drops whitespace and splits punctuation from letters, a text's ids are the concatenated ids
    of its words and their trailing punctuation. This enables a fast path: each task caches the ids of distinct
    words and passes alphabetic words directly to the subword model. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        return self._by_words(texts) if self._goes_by_words else self._by_library(texts)

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts(texts.cast(pa.string()))
        vocabulary = words.vocabulary
        is_plain_word = pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain_word, pc.ascii_rtrim(vocabulary, _PUNCTUATION), vocabulary
        )
        punctuation = pc.if_else(is_plain_word, pc.utf8_ltrim(vocabulary, _LETTERS), "")
        interleaved_indices = np.arange(2 * len(vocabulary)).reshape(2, -1).T.ravel()
        part_ids = self._remembered(pa.concat_arrays([stems, punctuation])).take(
            interleaved_indices
        )
        ids = to_list_array(
            part_ids.flatten(), np.diff(part_ids.offsets.to_numpy()[::2])
        ).take(words.codes)
        return to_list_array(
            ids.flatten(),
            np.diff(ids.offsets.to_numpy()[sizes_to_offsets(words.counts)]),
        )

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        cache_indices = lookup_word_indices(words, self._words).copy()
        cache_misses = np.flatnonzero(cache_indices == len(self._words))
        new_words = words.take(cache_misses).dictionary_encode()
        cache_indices[cache_misses] += new_words.indices.to_numpy()
        self._words = pa.concat_arrays([self._words, new_words.dictionary])
        self._ids = pa.concat_arrays([self._ids, self._tokenized(new_words.dictionary)])
        return self._ids.take(cache_indices)

    def _tokenized(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        tokenize = self._tokenizer.model.tokenize
        char_map = self._alphabet
        alpha_words = words.filter(is_alpha).to_numpy(zero_copy_only=False)
        alpha_ids = pa.array(
            (
                [token.id for token in tokenize(word.translate(char_map))]
                for word in alpha_words
            ),
            _IDS_ARROW_TYPE,
        )
        ids = pa.concat_arrays([self._by_library(words.filter(~is_alpha)), alpha_ids])
        return ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        chunks = []
        for row_slice in text_slices(texts, _TOKENIZER_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _IDS_ARROW_TYPE)
            )
        return pa.chunked_array(chunks, _IDS_ARROW_TYPE).combine_chunks()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _IDS_ARROW_TYPE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _alphabet(self) -> dict[int, str]:
        """Translation table from each letter to the normalized, pre-tokenized form the subword model expects."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = [
            normalizer.normalize_str(letter) if normalizer else letter
            for letter in _LETTERS
        ]
        pre_tokenized = [
            pre_tokenizer.pre_tokenize_str(letter)[0][0] if pre_tokenizer else letter
            for letter in normalized
        ]
        return dict(zip(map(ord, _LETTERS), pre_tokenized, strict=True))

    @cached_property
    def _goes_by_words(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT])
        has_conflicting_tokens = any(
            set(token) <= {*_LETTERS, *_PUNCTUATION} or token.split() != [token]
            for token in added_tokens
        )
        return not has_conflicting_tokens and self._by_words(probe) == self._by_library(
            probe
        )


def tokenize_into_pieces(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document piece, with its key, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so a null or empty text produces one piece with one id. Documents
    longer than ``capacity`` are split into full pieces and a remainder. ``ids`` holds little-endian unsigned
    32-bit integers. Input rows are not deduplicated.
    """

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = encoder.encode(texts)
        token_counts = pc.list_value_length(encoded).to_numpy().astype(np.int64) + 1
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts - 1), end_id
        ).astype("<u4", copy=False)
        n_pieces = -(-token_counts // capacity)
        piece_indices = concat_ranges(0, n_pieces)
        lengths = np.minimum(
            np.repeat(token_counts, n_pieces) - piece_indices * capacity, capacity
        )
        packed_ids = to_binary_array(ids, sizes_to_offsets(lengths))
        pieces = to_struct_array(
            piece=piece_indices.astype(np.int32),
            start=piece_indices * capacity,
            length=lengths,
            ids=packed_ids,
        )
        return to_list_array(pieces, n_pieces)

    pieces = apply_text_udf(
        tokenize_and_split, _PIECES_SCHEMA, text_col, slice_bytes=_SLICE_BYTES
    )
    tokenized_docs = docs.select(F.col(key_col).alias("key"), pieces.alias("pieces"))
    return tokenized_docs.select(F.col("key").alias(key_col), F.inline("pieces"))
