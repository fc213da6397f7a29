"""An exact Levenshtein distance join that scales with the number of strings rather than the number of pairs.

Candidates are joined on blocking keys that any two strings within two edits are guaranteed to share. Short
strings use symmetric deletion: the keys are all variants with up to two characters deleted. Long strings have
too many variants, so one side is split into three segments. Two edits leave at least one segment intact, at
nearly the same offset in the other string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.operators.joins import skew_safe_join
from caremart.session import repartition_by_hash
from caremart.sources.scratch import materialize, materialize_counted

MAX_EDITS = 2
# Up to this many known strings per block, pairwise comparison is cheaper than generating a probe's blocking keys.
SMALL_BLOCK_THRESHOLD = 32

_NUM_SEGMENTS = MAX_EDITS + 1
# Segments of shorter strings are too often common phrases, such as "medical center", to be selective keys.
_LONG_TEXT_LENGTH = 64


def edit_distance_join(
    probe_df: DataFrame,
    known_df: DataFrame,
    small_block_threshold: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return all pairs of probe and known strings in the same block that are at most ``MAX_EDITS`` apart.

    Both inputs have the columns ``block`` and ``text``; duplicates are dropped. ``probe_df`` is read several
    times, so it should be materialized. The result has ``block``, ``text``, ``known_text`` and ``edit_distance``.
    """
    probe_df, known_df = (
        df.select("block", "text").dropna().distinct() for df in (probe_df, known_df)
    )
    known_df, is_large = materialize(known_df), F.col("count") > small_block_threshold
    block_sizes_df, large_block_count = materialize_counted(
        known_df.groupBy("block").count(), is_large
    )

    small_block_texts_df = skew_safe_join(
        known_df, block_sizes_df.filter(~is_large), ["block"], "left_semi"
    )
    candidates_df = probe_df.join(
        small_block_texts_df.withColumnRenamed("text", "known_text"), "block"
    )
    if large_block_count:
        large_blocks_df = block_sizes_df.filter(is_large)
        probe_df, known_df = (
            skew_safe_join(df, large_blocks_df, ["block"], "left_semi")
            for df in (probe_df, known_df)
        )
        candidates_df = candidates_df.unionByName(
            _find_candidate_pairs(probe_df, known_df)
        )
    distance = F.levenshtein("text", "known_text", MAX_EDITS)
    return candidates_df.withColumn("edit_distance", distance).filter(
        "edit_distance >= 0"
    )


def _find_candidate_pairs(probe_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Find pairs that share a blocking key. The large shuffle carries only hashes; strings are joined back later."""
    probe_df, known_df = (
        df.withColumn("id", F.xxhash64("block", "text")) for df in (probe_df, known_df)
    )
    # Force a sort-merge join: Spark's size estimate ignores the exploded keys, so it would broadcast them.
    known_keys_df = (
        _generate_blocking_keys(known_df, slack=0).toDF("known_id", "key").hint("merge")
    )
    pairs_df = (
        _generate_blocking_keys(probe_df, slack=MAX_EDITS)
        .join(known_keys_df, "key")
        .select("id", "known_id")
        .distinct()
    )
    return (
        pairs_df.join(probe_df, "id")
        .join(known_df.toDF("block", "known_text", "known_id"), ["known_id", "block"])
        .select("block", "text", "known_text")
    )


def _generate_blocking_keys(df: DataFrame, slack: int) -> DataFrame:
    """Return each string's ``id`` and blocking keys, tolerating length and offset differences of up to ``slack``."""
    df = repartition_by_hash(df, "id")
    text = F.col("text")
    length = F.length("text")
    empty_string = F.lit("")
    # Deleting just past the end is a no-op, which yields the single deletions and the original string.
    deletion_keys_df = (
        df.filter(length < _LONG_TEXT_LENGTH + slack)
        .withColumn("first", _explode_range(1, length + 1))
        .withColumn("rest", F.overlay(text, empty_string, F.col("first"), 1))
        .withColumn("second", _explode_range(F.col("first"), length + 1))
        .select(
            "id",
            F.xxhash64(
                "block", F.overlay("rest", empty_string, F.col("second"), 1)
            ).alias("key"),
        )
    )
    segment_length = F.floor(F.col("other_length") / _NUM_SEGMENTS).cast("int")
    segment_start = F.greatest(
        F.col("piece") * segment_length + F.col("shift") + 1, F.lit(1)
    )
    segment_keys_df = (
        df.filter(length >= _LONG_TEXT_LENGTH - slack)
        .withColumn("other_length", _explode_range(length - slack, length + slack))
        .withColumn("piece", _explode_range(0, _NUM_SEGMENTS - 1))
        .withColumn("shift", _explode_range(-slack, slack))
        .select(
            "id",
            F.xxhash64(
                "block",
                "other_length",
                "piece",
                text.substr(segment_start, segment_length),
            ),
        )
    )
    return deletion_keys_df.union(segment_keys_df)


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))
