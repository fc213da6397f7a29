"""Bounded sampling for model training. Sampling is hash-based, so results do not depend on partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.sources.scratch import materialize

_HASH_RANGE = 2**40


def assign_fold(key_col: str, n_folds: int) -> Column:
    """Return each row's fold: the CRC-32 of its key as a string, modulo ``n_folds``. Null keys count as empty."""
    return F.crc32(F.coalesce(F.col(key_col).cast("string"), F.lit(""))) % n_folds


def sample_by_key(df: DataFrame, key_col: str, target_rows: int) -> DataFrame:
    """Sample about ``target_rows`` rows by key hash without shuffling them. Smaller inputs are returned in full."""
    fraction = min(1.0, target_rows / max(df.count(), 1))
    return df.filter(F.pmod(F.xxhash64(key_col), _HASH_RANGE) < fraction * _HASH_RANGE)


def limit_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows, ordered by a hash of all columns."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(limit)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_keys: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_keys`` labelled keys and return the ``key``, ``text`` and ``label`` of their documents.

    Null keys and labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. The sampled
    keys are broadcast to avoid shuffling the text.
    """
    texts = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    key_labels = labels.select(
        F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("label")
    )
    key_labels = (
        key_labels.filter("label IN (0, 1)")
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = materialize(
        key_labels.join(texts.select("key").distinct(), "key", "left_semi")
    )
    return texts.join(
        F.broadcast(
            limit_by_hash(sample_by_key(matched_labels, "key", 2 * max_keys), max_keys)
        ),
        "key",
    )
