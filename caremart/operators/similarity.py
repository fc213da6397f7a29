"""Similarity self-join on character trigrams, using k-wise prefix filtering (Wang et al., 2016).

Each block is split into slices of bounded size, which are grouped into a few bundles. Each pair of bundles is
assigned to a task that compares their slices pairwise. Only the texts are shuffled, once per bundle; their trigrams
are about fifty times larger and stay local to the task.

Given any global ordering of the trigrams, partitioned into c classes, two similar texts share 2c + 1 trigrams in
their prefixes, and therefore three from the same class. Ordering by ascending frequency keeps boilerplate out of
the prefixes, and only texts that share such a triple become candidates. A bitmap filter prunes the candidates
before their exact overlap is computed. No step introduces false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.operators.joins import skew_safe_join
from caremart.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

# Approximate maximum number of texts per slice. Texts longer than TEXT_LENGTH are weighted by their length.
TEXTS_PER_SLICE = 65_536
TEXT_LENGTH = 64
# A block gets more than BUNDLE_COUNT_THRESHOLD bundles only if a bundle would otherwise exceed SLICES_PER_BUNDLE.
BUNDLE_COUNT_THRESHOLD = 8
SLICES_PER_BUNDLE = 16

# Number of candidate pairs, or of their trigrams, that a task holds in memory at a time.
_CHUNK_SIZE = 250_000
_BITMAP_WORDS = 4
_TRIGRAMS_PER_CLASS = 10
# Prevents floating-point rounding from making a filter stricter than the threshold.
_EPSILON = 1e-9


def find_similar_pairs(
    texts_df: DataFrame, threshold: float, texts_per_slice: int = TEXTS_PER_SLICE
) -> DataFrame:
    """Return the pairs (``id_a`` < ``id_b``, ``similarity``) in each block with a Jaccard index >= ``threshold``.

    ``texts_df`` has a unique ``id``, a ``block`` and a ``text`` of at least three characters. Texts should already be
    deduplicated. The result is exact, and neither a block's result nor its cost depends on other blocks.
    """

    def compare_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        slices = table["slice"].to_numpy()
        slice_ids, first_indices = np.unique(slices, return_index=True)
        sides = dict(
            zip(slice_ids, table["side"].to_numpy()[first_indices], strict=True)
        )
        for left, right in combinations_with_replacement(slice_ids, 2):
            if sides[left] + sides[right]:
                continue
            rows = table.filter((slices == left) | (slices == right))
            ids = rows["id"].combine_chunks()
            sets = _TrigramSets(
                [text.decode(errors="replace") for text in rows["text"].to_pylist()]
            )
            for a, b, similarity in sets.similar_pairs(
                np.sign(2 * rows["slice"].to_numpy() - left - right), threshold
            ):
                yield pa.record_batch(
                    {"a": ids.take(a), "b": ids.take(b), "similarity": similarity}
                )

    texts_df = texts_df.select("id", "block", "text").filter("length(text) >= 3")
    weight = F.sum(F.greatest(F.length("text") / TEXT_LENGTH, F.lit(1)))
    slice_counts_df = texts_df.groupBy("block").agg(
        F.ceil(weight / texts_per_slice).alias("slices")
    )
    bundle_count_expr = f"least(slices, greatest({BUNDLE_COUNT_THRESHOLD}, ceil(slices / {SLICES_PER_BUNDLE})))"
    bundle_pairs_df = (
        skew_safe_join(texts_df, slice_counts_df, ["block"])
        .selectExpr(
            "*",
            "pmod(xxhash64(id), slices) AS slice",
            f"{bundle_count_expr} AS bundles",
        )
        .selectExpr(
            "*", "slice % bundles AS own", "explode(sequence(0, bundles - 1)) AS other"
        )
        .selectExpr(
            "block",
            "least(own, other) * bundles + greatest(own, other) AS meeting",
            "int(sign(own - other)) AS side",
            "slice",
            "id",
            "binary(text) AS text",
        )
    )
    id_type = texts_df.schema["id"].dataType.simpleString()
    return (
        bundle_pairs_df.repartition(
            get_shuffle_partitions(texts_df.sparkSession), "block", "meeting"
        )
        .groupBy("block", "meeting")
        .applyInArrow(compare_slices, f"a {id_type}, b {id_type}, similarity double")
        .selectExpr("least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity")
    )


class _TrigramSets:
    """Trigram sets for one task's texts, indexed by ascending size. Trigrams are encoded by rank, rarest first."""

    def __init__(self, texts: list[str]):
        lengths = np.fromiter(map(len, texts), np.int64)
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        row, offsets = _expand_ranges(
            np.cumsum(lengths) - lengths, np.maximum(lengths - 2, 0)
        )
        codes = (
            pa.array((chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:])[offsets])
            .dictionary_encode()
            .indices
        )
        ranks = np.argsort(np.argsort(np.bincount(codes)))
        self.vocabulary = len(ranks)
        self.entries = _sorted_unique(row << 32 | ranks[codes.to_numpy()])
        row = self.entries >> 32
        self.grams = self.entries & 0xFFFFFFFF
        sizes = np.bincount(row, minlength=len(texts))
        bitmaps = np.zeros((_BITMAP_WORDS, len(texts)), np.int64)
        np.bitwise_or.at(
            bitmaps.ravel(),
            (self.grams >> 6) % _BITMAP_WORDS * len(texts) + row,
            1 << (self.grams & 63),
        )
        self.rows = np.argsort(sizes, kind="stable")
        self.sizes, self.starts = (
            sizes[self.rows],
            (np.cumsum(sizes) - sizes)[self.rows],
        )
        self.bitmaps = [word[self.rows].view(np.uint64) for word in bitmaps]

    def similar_pairs(
        self, sides: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of row indices and similarity scores for similar pairs whose ``sides`` sum to zero."""
        lower_bound = threshold - _EPSILON
        for a, b in self._candidates(sides[self.rows].astype(np.int64), lower_bound):
            diff_budget = (
                (self.sizes[a] + self.sizes[b])
                * ((1 - lower_bound) / (1 + lower_bound))
            ).astype(np.int32)
            for word in self.bitmaps:
                diff_budget -= np.bitwise_count(word[a] ^ word[b])
                within_budget = np.flatnonzero(diff_budget >= 0)
                a = a[within_budget]
                b = b[within_budget]
                diff_budget = diff_budget[within_budget]
            pairs = _sorted_unique(b << 32 | a)
            for chunk in _chunk_by_weight(self.sizes[pairs >> 32]):
                a = pairs[chunk] & 0xFFFFFFFF
                b = pairs[chunk] >> 32
                pair_ids, offsets = _expand_ranges(self.starts[a], self.sizes[a])
                keys = self.rows[b][pair_ids] << 32 | self.grams[offsets]
                overlap = np.bincount(
                    pair_ids,
                    self.entries.take(self.entries.searchsorted(keys), mode="clip")
                    == keys,
                )
                similarity = overlap / (self.sizes[a] + self.sizes[b] - overlap)
                is_similar = similarity >= threshold
                yield self.rows[a[is_similar]], self.rows[b[is_similar]], similarity[
                    is_similar
                ]

    def _candidates(
        self, sides: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate set IDs ``a`` < ``b``, once per shared triple. Pairs with the same ``b`` are batched together.

        The smaller sets are processed in size bands, so long texts get more classes rather than more triples each.
        """
        sizes = self.sizes
        id_bits = len(self.sizes).bit_length()
        id_mask = (1 << id_bits) - 1
        low = 0
        high = TEXT_LENGTH
        while low < sizes[-1]:
            smaller = np.flatnonzero((sizes > low) & (sizes <= high))
            larger = np.flatnonzero((sizes > low) & (sizes * threshold <= high))
            low, high = high, 2 * high
            if not len(smaller):
                continue
            num_classes = (
                max(int(sizes[larger[-1]] * (1 - threshold)) // _TRIGRAMS_PER_CLASS, 0)
                + 1
            )
            index = self._triples(
                smaller, sides, 2 * threshold / (1 + threshold), num_classes, id_bits
            )
            probes = self._triples(larger, -sides, threshold, num_classes, id_bits)
            starts = index.searchsorted(probes & ~id_mask)
            has_match = (starts < len(index)) & (
                index.take(starts, mode="clip") < probes
            )
            starts = starts[has_match]
            probes = probes[has_match]
            counts = index.searchsorted(probes) - starts
            order = np.argsort(probes & id_mask)
            starts = starts[order]
            counts = counts[order]
            set_ids = probes[order] & id_mask
            for id_range in _chunk_by_weight(np.bincount(set_ids, counts)):
                chunk = slice(*set_ids.searchsorted([id_range.start, id_range.stop]))
                probe_indices, offsets = _expand_ranges(starts[chunk], counts[chunk])
                yield index[offsets] & id_mask, set_ids[chunk][probe_indices]

    def _triples(
        self,
        ids: np.ndarray,
        sides: np.ndarray,
        overlap: float,
        num_classes: int,
        bits: int,
    ) -> np.ndarray:
        """Return sorted hashes of side and triple, with the set ID in the low ``bits``.

        ``overlap`` is the required overlap as a fraction of the set size. Each set is padded with two sentinel
        trigrams per class, so even the smallest sets produce triples.
        """
        sizes = self.sizes[ids]
        prefix_lengths = (
            sizes
            - np.maximum(np.ceil(overlap * sizes), 1).astype(np.int64)
            + 2 * num_classes
            + 1
        )
        set_indices, offsets = _expand_ranges(np.zeros_like(sizes), prefix_lengths)
        raw_grams = self.grams.take(
            self.starts[ids][set_indices] + offsets, mode="clip"
        )
        grams = np.where(
            offsets < sizes[set_indices],
            raw_grams,
            self.vocabulary + offsets - sizes[set_indices],
        )
        grams_by_class = np.sort(
            (set_indices * num_classes + grams % num_classes) << 32 | grams
        )
        salts = np.random.default_rng(0).integers(
            2**63, size=self.vocabulary + 2 * num_classes
        ) << (bits + 2)
        gram_hashes = salts[grams_by_class & 0xFFFFFFFF]
        lengths = np.bincount(grams_by_class >> 32)
        starts, triples = np.cumsum(lengths) - lengths, []
        for length in _sorted_unique(lengths[lengths >= 3]):
            groups = np.flatnonzero(lengths == length)
            hashes = gram_hashes[starts[groups] + np.arange(length)[:, None]]
            set_ids = ids[groups // num_classes]
            i, j, k = np.array(list(combinations(range(length), 3))).T
            triples.append(
                (
                    hashes[i]
                    + hashes[j]
                    + hashes[k]
                    + ((sides[set_ids] + 1) << bits | set_ids)
                ).ravel()
            )
        return np.sort(np.concatenate(triples))


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and position of every element in the given ranges."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def _chunk_by_weight(weights: np.ndarray) -> Iterator[slice]:
    """Split items into contiguous slices, each with a total weight of about ``_CHUNK_SIZE``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(weights) // _CHUNK_SIZE, prepend=-1))
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(weights)]))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values of a non-negative array."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]
