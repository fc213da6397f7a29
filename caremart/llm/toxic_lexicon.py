"""Token log-odds of toxic versus clean text, with informative Dirichlet priors (Monroe et al., 2008).

A token is a lower-cased word with surrounding punctuation stripped. Counts are aggregated for whole tokens and
for their prefixes (stems), so that a rare inflection inherits the log-odds of its stem.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    text_slices,
)
from caremart.llm.segments import find_maximal_segments
from caremart.llm.words import TokenizedTexts, lookup_word_indices
from caremart.sources.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7, 8)
MIN_LOG_ODDS = 2.0
SEGMENTS_SCHEMA = "struct<n_tokens: bigint, segments: array<struct<start: bigint, end: bigint, log_odds: double>>>"
_SEGMENT_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_TRIM_CHARS = "".join(
    character for character in map(chr, range(0x2070)) if not character.isalnum()
)
# Appended to whole tokens to distinguish them from prefixes with the same characters.
_WORD_END_MARKER = " "
_COUNT_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic stems, with a slightly negative ``background`` score for all other tokens."""

    stems: pa.Array
    log_odds: np.ndarray
    background: float

    def segments(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count and maximal scoring segments, with offsets in code points."""
        words = TokenizedTexts(texts)
        tokens = _normalize_tokens(words.vocabulary)
        log_odds = np.append(self.log_odds, 0)
        forms = [
            tokens,
            *(pc.utf8_slice_codeunits(tokens, 0, length) for length in STEM_LENGTHS),
        ]
        scores = np.max(
            [log_odds[lookup_word_indices(form, self.stems)] for form in forms], axis=0
        )[words.codes]
        offsets = sizes_to_offsets(words.counts)
        segments_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(words.count(scores > 0)):
            row_scores = scores[offsets[row] : offsets[row + 1]]
            hits = np.flatnonzero(row_scores)
            word_spans = [
                word.span() for word in _WORD_PATTERN.finditer(texts[row].as_py())
            ]
            segments = find_maximal_segments(
                zip(hits.tolist(), row_scores[hits].tolist(), strict=True),
                self.background,
            )
            segments_by_row[row] = [
                (word_spans[first][0], word_spans[last][1], score)
                for first, last, score in segments
            ]
        return to_struct_array(
            n_tokens=words.counts,
            segments=pa.array(segments_by_row, pa.list_(_SEGMENT_ARROW_TYPE)),
        )


@dataclass(frozen=True)
class StemCounts:
    """Weighted counts of candidate toxic stems, and totals over all tokens, by fold and label."""

    stems: list[str]
    counts: np.ndarray
    totals: np.ndarray

    def lexicon(
        self, prior: float, min_evidence: float, holdout_fold: int | None = None
    ) -> Lexicon:
        """Build a lexicon of stems strongly associated with toxic text, excluding ``holdout_fold`` if given.

        The prior adds ``prior`` pseudo-counts to each stem, split between the labels in proportion to their token
        totals. Each stem is scored only on occurrences not already explained by a longer, more predictive stem.
        """
        train_folds = [fold for fold in range(len(self.totals)) if fold != holdout_fold]
        totals = self.totals[train_folds].sum(axis=0) + 1
        base_rates = totals / totals.sum()
        counts = dict(
            zip(self.stems, self.counts[:, train_folds].sum(axis=1), strict=True)
        )

        def score_counts(observed: np.ndarray) -> tuple[float, float]:
            log_lifts = np.log(
                (observed + prior * base_rates) / (observed.sum() + prior) / base_rates
            )
            return log_lifts[1] - log_lifts[0], observed @ log_lifts

        selected = {}
        explained_counts = defaultdict(lambda: np.zeros(2))
        for stem in sorted(counts, key=len, reverse=True):
            residual_counts = np.maximum(counts[stem] - explained_counts[stem], 0)
            log_odds, evidence = score_counts(residual_counts)
            if evidence < min_evidence or log_odds < MIN_LOG_ODDS:
                continue
            prefixes = [
                stem[:length]
                for length in STEM_LENGTHS
                if length < len(stem) and stem[:length] in counts
            ]
            if all(log_odds >= score_counts(counts[prefix])[0] for prefix in prefixes):
                selected[stem] = log_odds
                for prefix in ("", *prefixes):
                    explained_counts[prefix] += residual_counts
        clean_rate, toxic_rate = 1 - explained_counts[""] / totals
        background = min(math.log(toxic_rate / clean_rate), -0.01)
        return Lexicon(
            pa.array(list(selected), pa.string()),
            np.array(list(selected.values())),
            background,
        )


def count_stems(sample: DataFrame, n_folds: int, max_stems: int) -> StemCounts:
    """Compute weighted stem counts by fold and label, counting each distinct token once per text.

    ``sample`` must have ``text``, ``label``, ``fold`` and ``weight`` columns.
    """
    count_cols = [f"cell_{i}" for i in range(2 * n_folds)]
    texts = sample.select(
        "text", (2 * F.col("fold") + F.col("label")).alias("cell"), "weight"
    )
    partial_counts = texts.mapInArrow(
        lambda batches: _count_tokens(batches, len(count_cols)),
        "token string, cells array<double>",
    )
    sum_exprs = (
        F.sum(F.col("cells")[i]).alias(name) for i, name in enumerate(count_cols)
    )
    token_counts = materialize(partial_counts.groupBy("token").agg(*sum_exprs))
    totals = np.array(
        [total or 0.0 for total in token_counts.agg(*map(F.sum, count_cols)).first()]
    ).reshape(n_folds, 2)

    forms = F.array_distinct(
        F.array("token", *(F.substring("token", 1, length) for length in STEM_LENGTHS))
    )
    stem_counts = (
        token_counts.withColumn("stem", F.explode(forms))
        .groupBy("stem")
        .sum(*count_cols)
        .toDF("stem", *count_cols)
    )
    clean_count, toxic_count = (
        sum(map(F.col, count_cols[label::2])) for label in (0, 1)
    )
    clean_total, toxic_total = (totals.sum(axis=0) + 1).tolist()
    candidates = stem_counts.filter(
        (toxic_count > 2)
        & (
            toxic_count / toxic_total
            > math.exp(MIN_LOG_ODDS - 1) * clean_count / clean_total
        )
    )
    top_stems = (
        candidates.orderBy(F.desc(toxic_count), "stem").limit(max_stems).toArrow()
    )
    counts = np.column_stack(
        [top_stems[name].to_numpy() for name in count_cols]
    ).reshape(-1, n_folds, 2)
    # Round so that floating-point error from the summation order cannot break ties between stems.
    return StemCounts(top_stems["stem"].to_pylist(), counts.round(6), totals)


def _normalize_tokens(words: pa.Array) -> pa.Array:
    trimmed = pc.utf8_trim(pc.utf8_lower(words.cast(pa.string())), _TRIM_CHARS)
    return pc.binary_join_element_wise(trimmed, _WORD_END_MARKER, "")


def _count_tokens(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _COUNT_SLICE_BYTES):
            rows = batch[row_slice]
            words = TokenizedTexts(batch["text"][row_slice])
            tokens = _normalize_tokens(words.vocabulary).dictionary_encode()
            text_indices, token_codes = np.divmod(
                np.unique(words.owner << 32 | tokens.indices.to_numpy()[words.codes]),
                2**32,
            )
            vocab_size = len(tokens.dictionary)
            bin_indices = token_codes * n_cells + rows["cell"].to_numpy()[text_indices]
            counts = np.bincount(
                bin_indices,
                rows["weight"].to_numpy()[text_indices],
                vocab_size * n_cells,
            ).astype(np.float64)
            yield pa.record_batch(
                {
                    "token": tokens.dictionary,
                    "cells": to_list_array(counts, np.full(vocab_size, n_cells)),
                }
            )
