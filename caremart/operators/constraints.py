"""Database-style integrity constraints, validated with aggregations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.operators.joins import skew_safe_join


class ConstraintViolation(ValueError):
    """Raised when rows about to be written violate a constraint."""


@dataclass(frozen=True)
class Constraints:
    """Integrity constraints for one table.

    ``allowed`` lists a column's permitted values. ``unique`` defines a unique key, whose violations are
    reported under its last column. Nulls pass every rule except ``not_null``.
    """

    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique: Sequence[str] = ()

    def breaches(self) -> dict[tuple[str, str], Column]:
        """Return violation predicates keyed by (column, rule). Excludes uniqueness, which is not a row-level check."""
        predicates = {
            (name, "not_null"): F.col(name).isNull() for name in self.not_null
        }
        predicates |= {
            (name, "max_length"): F.length(name) > limit
            for name, limit in self.max_length.items()
        }
        return predicates | {
            (name, "allowed"): ~F.col(name).isin(*values)
            for name, values in self.allowed.items()
        }


def list_violations(
    df: DataFrame, constraints: Constraints, *id_cols: Column
) -> DataFrame:
    """Return one row per violation, with ``id_cols``, ``column_name``, ``rule`` and ``stored_value``."""
    predicates = constraints.breaches()
    if key := list(constraints.unique):
        duplicates_df = (
            df.groupBy(*key)
            .agg(F.count("*").alias("_copies"))
            .filter("_copies > 1")
            .dropna()
        )
        df, predicates[key[-1], "unique"] = (
            skew_safe_join(df, duplicates_df, key, "left"),
            F.col("_copies").isNotNull(),
        )
    violations = (
        F.when(
            predicate,
            F.expr(
                f"struct('{name}' AS column_name, '{rule}' AS rule, string(`{name}`) AS stored_value)"
            ),
        )
        for (name, rule), predicate in predicates.items()
    )
    return df.select(*id_cols, F.inline(F.array_compact(F.array(*violations))))


def audit_constraints(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Compute ``column_name``, ``rule``, ``violations`` and ``rows_checked`` for every rule in one pass."""
    predicates = constraints.breaches()
    count_cols = {rule: f"_broken_{index}" for index, rule in enumerate(predicates)}

    key_counts_df = df.groupBy(*constraints.unique).agg(
        F.count("*").alias("_rows"),
        *(
            F.count_if(predicates[rule]).alias(name)
            for rule, name in count_cols.items()
        ),
    )
    violation_counts = {rule: F.sum(name) for rule, name in count_cols.items()}
    if constraints.unique:
        key_not_null = reduce(
            and_, (F.col(name).isNotNull() for name in constraints.unique)
        )
        violation_counts[constraints.unique[-1], "unique"] = F.sum(
            F.when(key_not_null, F.col("_rows") - 1)
        )

    rule_results = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.zeroifnull(count).alias("violations"),
        )
        for (name, rule), count in violation_counts.items()
    )
    totals_df = key_counts_df.agg(
        F.array(*rule_results).alias("findings"), F.sum("_rows").alias("rows_checked")
    )
    return totals_df.select(
        F.inline("findings"), F.zeroifnull("rows_checked").alias("rows_checked")
    )


def audit_foreign_keys(
    fact_df: DataFrame, valid_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Check integer foreign keys against ``valid_keys``, which maps each key column to a one-column DataFrame.

    Returns one row per ``key_column`` with ``fact_rows``, ``orphan_rows`` and the distinct ``orphan_keys``
    count. All keys share one scan of the fact table and one pre-aggregated shuffle, so a skewed key
    costs no more than any other.
    """
    stack_args = ", ".join(f"'{name}', CAST(`{name}` AS BIGINT)" for name in valid_keys)
    quoted_names = ", ".join(f"'{name}'" for name in valid_keys)
    references_df = fact_df.selectExpr(
        f"stack({len(valid_keys)}, {stack_args}) AS (key_column, key)",
        "1 AS uses",
        "0 AS members",
    )
    valid_key_dfs = [
        df.toDF("key").selectExpr(f"'{name}'", "key", "0", "1")
        for name, df in valid_keys.items()
    ]
    placeholders_df = fact_df.sparkSession.sql(
        f"SELECT explode(array({quoted_names})), NULL, 0, 0"
    )

    key_counts_df = (
        reduce(DataFrame.union, [references_df, *valid_key_dfs, placeholders_df])
        .groupBy("key_column", "key")
        .agg(F.sum("uses").alias("uses"), F.sum("members").alias("members"))
    )
    is_orphan = (F.col("members") == 0) & F.col("key").isNotNull()
    return key_counts_df.groupBy("key_column").agg(
        F.sum("uses").alias("fact_rows"),
        F.sum(F.when(is_orphan, F.col("uses")).otherwise(0)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def enforce_constraints(df: DataFrame, constraints: Constraints) -> None:
    """Raise ``ConstraintViolation`` if any row violates a constraint."""
    failed_checks = (
        audit_constraints(df, constraints).filter("violations > 0").collect()
    )
    if failed_checks:
        messages = (
            f"{row.column_name} breaks {row.rule} {row.violations} times"
            for row in failed_checks
        )
        raise ConstraintViolation("; ".join(messages))
