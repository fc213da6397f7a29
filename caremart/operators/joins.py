"""Skew-safe joins between rows and their per-group aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame,
    summary_df: DataFrame,
    on: Sequence[str] | Mapping[str, Column],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a summary that has one row per key.

    Adaptive query execution splits a skewed join partition only when both sides come directly from a
    shuffle, and a summary just grouped by the join key does not. Wrapping the key in a struct, preceded by a
    short hash for cheap sorting, forces a separate shuffle. It also makes the join null-safe.

    ``on`` lists the summary's key columns, or maps each one to the expression that computes it from ``df``.
    """
    left_cols = (
        [expr.alias(name) for name, expr in on.items()]
        if isinstance(on, Mapping)
        else on
    )
    left_keys, right_keys = (
        {
            "_join_hash": F.shiftrightunsigned(F.hash(*key), 16),
            "_join_key": F.struct(*key),
        }
        for key in (left_cols, on)
    )
    return (
        df.withColumns(left_keys)
        .join(summary_df.withColumns(right_keys).drop(*on), list(left_keys), how)
        .drop(*left_keys)
    )
