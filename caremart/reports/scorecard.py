"""Scorecard comparing hospital quality measures with the national benchmark."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.numbers import total
from caremart.functions.text import as_count
from caremart.schemas import COMPARED_GROUPS, OUTCOMES


def measure_count(group: str, suffix: str) -> Column:
    """Parse a measure count column, returning null for text notes and invalid values."""
    return as_count(F.col(f"{group}_{suffix}"), max_digits=9).cast("bigint")


def build_measure_scorecard(hospitals_df: DataFrame) -> DataFrame:
    """Aggregate mortality, safety and readmission outcomes per snapshot and ownership group.

    A hospital's measure group is valid only if all its counts are numeric and the outcomes sum to the
    number of measures reported. ``hospitals_df`` must include the quality columns.
    """
    unpivoted_measures = F.inline(F.array(*map(_measure_group_struct, COMPARED_GROUPS)))
    outcome_total = reduce(add, map(F.col, OUTCOMES))
    is_consistent = outcome_total == F.col("facility_count")
    return (
        hospitals_df.select("snapshot_date", "ownership_group", unpivoted_measures)
        .groupBy("snapshot_date", "ownership_group", "measure_group")
        .agg(
            F.count_if(is_consistent.isNull()).alias("unreported"),
            F.count_if(~is_consistent).alias("inconsistent"),
            F.count_if(is_consistent).alias("valid"),
            *(
                total(F.when(is_consistent, F.col(outcome))).alias(outcome)
                for outcome in OUTCOMES
            ),
        )
        .withColumn(
            "net_better_share",
            F.try_divide(F.col("better") - F.col("worse"), outcome_total),
        )
    )


def _measure_group_struct(group: str) -> Column:
    counts = (
        measure_count(group, suffix).alias(suffix)
        for suffix in ("facility_count", *OUTCOMES)
    )
    return F.struct(F.lit(group).alias("measure_group"), *counts)
