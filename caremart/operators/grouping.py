"""Skew-resistant aggregations that stay distributed when one key holds most rows."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.operators.sieve import with_candidate_flag


def aggregate_with_hash_prefix(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimized for min and max over strings or structs.

    Spark uses sort-based aggregation for these. Prefixing the keys with their hash resolves nearly every
    comparison on a single integer, even when the keys share a long prefix.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
        .agg(*aggregates)
        .drop("_key_hash")
    )


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
    sift: bool = False,
) -> DataFrame:
    """Return the maximum row per key by ``order`` (nulls lowest), breaking ties on the remaining columns.

    Map-side aggregation means that even a key with a billion duplicates shuffles only one row per task.
    ``count_as`` names an optional output column holding the number of input rows for the key.

    Use ``sift`` for wide rows with few duplicate keys. It counts key hashes first so that rows with a unique
    key skip the sort and shuffle. The result is the same, but ``df`` is read three times.
    """
    if sift:
        key_hash = F.xxhash64(*keys)
        duplicate_hashes_df = (
            df.groupBy(key_hash.alias("hash"))
            .count()
            .filter("count > 1")
            .select("hash")
        )
        flagged_df = with_candidate_flag(df, key_hash, duplicate_hashes_df, "_rivalled")
        max_df = get_max_row_per_key(
            flagged_df.filter("_rivalled").drop("_rivalled"), keys, order, count_as
        )
        unique_df = flagged_df.filter("NOT _rivalled").drop("_rivalled")
        return max_df.unionByName(
            unique_df.withColumn(count_as, F.lit(1).cast("bigint"))
            if count_as
            else unique_df
        )
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    max_df = aggregate_with_hash_prefix(
        df, keys, F.max(F.struct(*order, *other_cols)).alias("_best"), *count_exprs
    )
    return max_df.select("*", "_best.*").drop("_best")


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the inputs, with ``surplus`` as after minus before (null-safe)."""
    signed_df = before_df.withColumn("surplus", F.lit(-1)).unionByName(
        after_df.withColumn("surplus", F.lit(1))
    )
    return (
        signed_df.groupBy(*before_df.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus <> 0")
    )


def find_changed_partitions(
    before_df: DataFrame, after_df: DataFrame, partition_col: str
) -> set:
    """Return the ``partition_col`` values whose rows differ between two materialized tables.

    The column must be low-cardinality and non-null. A checksum mismatch proves a change without shuffling
    rows, so only the remaining partitions are compared row by row.
    """
    checksum = F.sum(F.hash(*before_df.columns).cast("decimal(10,0)")).alias("checksum")
    checksum_dfs = [
        df.groupBy(partition_col).agg(F.count("*").alias("rows"), checksum)
        for df in (before_df, after_df)
    ]
    checksum_counts = Counter(
        map(tuple, checksum_dfs[0].union(checksum_dfs[1]).collect())
    )
    changed_partitions = {
        value for (value, *_), count in checksum_counts.items() if count == 1
    }
    if checksum_matches := [
        value for (value, *_), count in checksum_counts.items() if count == 2
    ]:
        diff_df = diff_rows(
            *(
                df.filter(F.col(partition_col).isin(checksum_matches))
                for df in (before_df, after_df)
            )
        )
        changed_partitions |= {
            value for (value,) in diff_df.select(partition_col).distinct().collect()
        }
    return changed_partitions


def most_frequent(value_col: str, count_col: str, among: Column) -> Column:
    """Build an aggregate for the mode of pre-counted rows matching ``among``. Ties go to the smallest value."""
    return F.min(
        F.when(among, F.struct((-F.col(count_col)).alias("rarity"), value_col))
    )[value_col]
