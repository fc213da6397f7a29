"""Distributed row numbers, surrogate keys and medians that avoid moving a table or group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.operators.joins import skew_safe_join
from caremart.sources.scratch import materialize

# Up to this many new members are numbered by a plain window, which saves a sort and a write.
SMALL_DIMENSION_THRESHOLD = 50_000


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
    size_as: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order_by``, globally or within groups.

    A range sort distributes rows evenly across partitions, splitting large groups. Each partition numbers
    its own rows, and only the partition counts go through a window to compute offsets. The sorted rows are
    materialized because recomputing the sort could choose different range boundaries. ``order_by`` should be
    unique within each group. ``size_as`` names an optional output column holding the group's row count.
    """
    helper_cols = {
        "_group": F.struct(*within) if within else F.lit(0),
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*within, *order_by).withColumns(helper_cols))
    partition_stats_df = sorted_df.groupBy("_group", "_slice").agg(
        F.count("*").alias("_rows"), F.max("_row").alias("_last_row")
    )
    group_window = Window.partitionBy("_group")
    offsets_df = partition_stats_df.select(
        "_group",
        "_slice",
        (
            F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last_row")
        ).alias("_offset"),
        *([F.sum("_rows").over(group_window).alias(size_as)] if size_as else []),
    )
    return (
        sorted_df.join(offsets_df, ["_group", "_slice"])
        .withColumn(output_col, F.col("_row") + F.col("_offset"))
        .drop(*helper_cols, "_offset")
    )


def with_rank(
    df: DataFrame, score_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a descending rank (1 plus the number of rows with a higher score) for a low-cardinality score.

    The window runs over the counts per score, never over the input rows.
    """
    counts_df = df.groupBy(*within, score_col).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*within).orderBy(F.desc(score_col))
    )
    ranks_df = counts_df.select(
        *within, score_col, (cumulative_count - F.col("count") + 1).alias(output_col)
    )
    return skew_safe_join(df, ranks_df, [*within, score_col])


def assign_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    last_key: int = 0,
    new_members: int | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys after ``last_key`` to rows with a null ``key_col``, sorted by ``order_by``.

    Existing keys are preserved. Assignment is deterministic and independent of partitioning. If known, pass
    the number of rows without a key as ``new_members`` so that small batches can skip the distributed sort.
    """
    if new_members == 0:
        return df
    new_df = df.filter(F.col(key_col).isNull())
    if new_members is not None and new_members <= SMALL_DIMENSION_THRESHOLD:
        numbered_df = new_df.withColumn(
            key_col, F.row_number().over(Window.partitionBy(key_col).orderBy(*order_by))
        )
    else:
        numbered_df = with_row_number(new_df, order_by, key_col)
    numbered_df = numbered_df.withColumn(
        key_col, F.col(key_col).cast("bigint") + last_key
    )
    return df.filter(F.col(key_col).isNotNull()).unionByName(numbered_df)


def compute_exact_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return one row per group with the exact median of a decimal column, for groups of any size.

    ``tiebreakers`` lets the sort split a long run of equal values. ``group_size`` holds the group's row count.
    """
    ranked_df = with_row_number(
        df.select(*group_cols, value_col, *tiebreakers),
        [value_col, *tiebreakers],
        "_position",
        group_cols,
        "group_size",
    )
    middle_df = ranked_df.filter(
        (2 * F.col("_position") - F.col("group_size")).between(0, 2)
    )
    return middle_df.groupBy(*group_cols, "group_size").agg(
        F.avg(value_col).alias(output_col)
    )
