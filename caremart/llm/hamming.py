"""Exact search for pairs of 64-bit fingerprints within a small Hamming distance.

If two fingerprints differ in at most r bits, they agree on at least one of any r + 1 disjoint sets of bits.
Fingerprints are therefore bucketed by their bits under r + 1 masks. Oversized buckets are split recursively on
their unmasked bits until every bucket fits in a task. Within a bucket, comparison is bit-sliced.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.batches import owners, concat_ranges, slice_by_size
from caremart.operators.components import union_components
from caremart.sources.scratch import materialize_counted

FINGERPRINT_BITS = 64
_ALL_BITS_MASK = np.uint64(2**FINGERPRINT_BITS - 1)
_PLANES_PER_CHECK = 8
_BLOCK_BATCH_SIZE = 2**14


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of ``fingerprint`` values within ``radius``.

    The fingerprints must be distinct. Each task returns a spanning forest of its matches, never all pairs.
    """
    if not 0 <= radius < FINGERPRINT_BITS or max_bucket < 2**radius:
        raise ValueError(
            "the radius must not be negative, and max_bucket must be at least 2 ** radius"
        )
    # All rows start in the same bucket, so compute the initial masks once instead of per row.
    initial_masks = (
        fingerprints.sparkSession.range(1)
        .select(_refine_mask(F.lit(0).cast("long"), radius))
        .first()[0]
    )
    to_split = fingerprints.withColumn(
        "finer", F.lit(initial_masks).cast("array<bigint>")
    )
    leaf_buckets, n_oversized = [], True
    while n_oversized:
        members = to_split.select("fingerprint", F.explode("finer").alias("mask"))
        members = members.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        if leaf_buckets:
            members = members.distinct()
        bucket_sizes = members.groupBy("mask", "bits").count().filter("count > 1")
        is_oversized = F.col("count") > max_bucket
        bucket_sizes, n_oversized = materialize_counted(bucket_sizes, is_oversized)
        leaf_buckets.append(
            members.join(
                bucket_sizes.filter(~is_oversized), ["mask", "bits"], "left_semi"
            )
        )
        refined_masks = bucket_sizes.filter(is_oversized).withColumn(
            "finer", _refine_mask(F.col("mask"), radius)
        )
        to_split = members.join(refined_masks, ["mask", "bits"])
    buckets = reduce(DataFrame.unionByName, leaf_buckets).repartition("mask", "bits")
    sorted_buckets = buckets.sortWithinPartitions("mask", "bits")
    return sorted_buckets.mapInArrow(
        partial(_build_spanning_forests, radius=radius), "a bigint, b bigint"
    )


def find_pairs_within_radius(
    values: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all index pairs i < j < ``ends[i]`` whose values differ in at most ``radius`` bits."""
    planes = _to_bit_planes(values)
    starts = np.arange(1, len(values) + 1)
    n_blocks = np.where(
        starts < ends,
        (ends - 1) // FINGERPRINT_BITS - starts // FINGERPRINT_BITS + 1,
        0,
    )
    for chunk in slice_by_size(n_blocks, _BLOCK_BATCH_SIZE):
        queries = chunk.start + owners(n_blocks[chunk])
        blocks = concat_ranges(starts[chunk] // FINGERPRINT_BITS, n_blocks[chunk])
        lane_masks = _lane_mask_from(
            starts[queries] - blocks * FINGERPRINT_BITS
        ) & ~_lane_mask_from(ends[queries] - blocks * FINGERPRINT_BITS)
        matches, lane_masks = _match_within_radius(
            planes, blocks, values[queries], lane_masks, radius
        )
        match_indices, lane_indices = np.nonzero(_unpack_bits(lane_masks))
        yield queries[matches[match_indices]], blocks[
            matches[match_indices]
        ] * FINGERPRINT_BITS + lane_indices


def _refine_mask(mask: Column, radius: int) -> Column:
    """Split the unmasked bits evenly into radius + 1 bands and return ``mask`` extended by each band."""
    bits = F.lit((1 << np.arange(FINGERPRINT_BITS, dtype=np.int64)).tolist()).cast(
        "array<bigint>"
    )
    unmasked_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)
    return F.transform(
        F.sequence(F.lit(0), F.lit(radius)),
        lambda band: F.aggregate(
            F.filter(unmasked_bits, lambda _, i: i % (radius + 1) == band),
            mask,
            lambda acc, bit: acc.bitwiseOR(bit),
        ),
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for values, ends in _rebatch_by_bucket(batches):
        roots = np.arange(len(values))
        for left, right in find_pairs_within_radius(
            values.view(np.uint64), ends, radius
        ):
            roots = union_components(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        yield pa.record_batch({"a": values[roots[non_roots]], "b": values[non_roots]})


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches to bucket boundaries, yielding fingerprints and the end offset of each one's bucket."""
    remainder = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                remainder,
                [batch[name].to_numpy() for name in ("fingerprint", "mask", "bits")],
            ]
        )
        boundaries = np.flatnonzero((rows[1:, 1:] != rows[1:, :-1]).any(axis=0)) + 1
        ends = np.repeat(boundaries, np.diff(boundaries, prepend=0))
        yield rows[0, : len(ends)], ends
        remainder = rows[:, len(ends) :]
    yield remainder[0], np.full(remainder.shape[1], remainder.shape[1])


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into bit planes: word b of plane p holds bit p of the 64 values in block b, one per lane."""
    padded = np.pad(values, (0, -len(values) % FINGERPRINT_BITS))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < FINGERPRINT_BITS,
        _ALL_BITS_MASK << np.clip(start, 0, FINGERPRINT_BITS - 1).astype(np.uint64),
        np.uint64(0),
    )


def _match_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    queries: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block and return the matching indices and lane masks.

    A block's 64 distances are accumulated in bit-sliced counters, one word per binary digit. The counters are
    initialized so that they overflow exactly when the distance exceeds the radius.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = 2**n_digits - 1 - radius
    digits = [
        np.full(len(blocks), _ALL_BITS_MASK if initial_count >> i & 1 else 0, np.uint64)
        for i in range(n_digits)
    ]
    matches = np.arange(len(blocks))
    for plane in range(0, FINGERPRINT_BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (queries >> bit & 1) * _ALL_BITS_MASK
            for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest digit; its carry ripples through the higher digits.
        partial_sum = diff_a ^ diff_b
        digits[0], carry = (
            digits[0] ^ partial_sum,
            diff_a & diff_b | digits[0] & partial_sum,
        )
        for i in range(1, n_digits):
            digits[i], carry = digits[i] ^ carry, digits[i] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            matches, blocks, queries, lane_masks, *digits = (
                array[active]
                for array in (matches, blocks, queries, lane_masks, *digits)
            )
    return matches, lane_masks
