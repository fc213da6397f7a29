"""Fixed-effects least squares on categorical factors, one of which may have unbounded cardinality."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.operators.joins import skew_safe_join
from caremart.sources.frames import collect_bounded
from caremart.sources.scratch import materialize

MAX_LEVELS = 1_000


def with_fixed_effects_fit(
    df: DataFrame,
    outcome_col: str,
    absorbed_col: str,
    factors: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the fitted value of ``outcome_col``, with one effect per level of ``absorbed_col`` and of each factor.

    By the Frisch-Waugh-Lovell theorem the absorbed effects drop out of the normal equations, leaving
    one equation per level of the other factors. Spark aggregates the coefficients of that system, so the
    fit is exact and needs no iteration. Null is treated as its own level.
    """
    levels = F.array(
        *(
            F.to_json(F.struct(factor), {"ignoreNullFields": "false"})
            for factor in factors
        )
    )
    df = materialize(df).withColumn("_levels", levels)
    aggregates = (F.count("*").alias("n"), F.sum(outcome_col).cast("double").alias("y"))
    cell_stats = materialize(df.groupBy(absorbed_col, "_levels").agg(*aggregates))

    effects = _estimate_factor_effects(cell_stats, absorbed_col, len(factors))
    effect_by_level = F.map_from_arrays(
        F.lit(list(effects)).cast("array<string>"),
        F.lit(list(effects.values())).cast("array<double>"),
    )
    factor_effect = sum(
        effect_by_level[F.col("_levels")[index]] for index in range(len(factors))
    )
    group_intercept = F.sum(F.col("y") - F.col("n") * factor_effect) / F.sum("n")
    fitted = skew_safe_join(
        df,
        cell_stats.groupBy(absorbed_col).agg(group_intercept.alias(output_col)),
        [absorbed_col],
    )
    return fitted.withColumn(output_col, F.col(output_col) + factor_effect).drop(
        "_levels"
    )


def _estimate_factor_effects(
    cell_stats: DataFrame, absorbed_col: str, factor_count: int
) -> dict[str, float]:
    """Solve (X'X - X'PX) b = X'y - X'Py, where P takes the means within the absorbed groups.

    Each group is aggregated to one count per level before its levels are paired, regardless of its row count.
    """
    per_level = cell_stats.withColumn("level", F.explode("_levels"))
    raw_terms = per_level.select(
        "level", F.explode("_levels").alias("other"), F.col("n").alias("xx"), "y"
    )
    group_stats = (
        per_level.groupBy(absorbed_col, "level")
        .agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
        .groupBy(absorbed_col)
        .agg(
            F.collect_list(F.struct("level", "n")).alias("levels"),
            (F.sum("n") / factor_count).alias("size"),
            (F.sum("y") / F.sum("n")).alias("mean"),
        )
    )
    projection_terms = (
        group_stats.withColumn("a", F.explode("levels"))
        .withColumn("b", F.explode("levels"))
        .selectExpr(
            "a.level", "b.level AS other", "-a.n / size * b.n AS xx", "-a.n * mean AS y"
        )
    )
    sums = raw_terms.union(projection_terms).groupBy("level", "other").sum("xx", "y")
    entries = collect_bounded(sums, MAX_LEVELS**2, "pairs of factor levels")

    level_index = {
        level: i for i, level in enumerate(sorted({entry.level for entry in entries}))
    }
    matrix = np.zeros((len(level_index), len(level_index)))
    rhs = np.zeros(len(level_index))
    for level, other, xx, y in entries:
        matrix[level_index[level], level_index[other]] = xx
        if level == other:
            rhs[level_index[level]] = y
    return dict(zip(level_index, _solve_singular(matrix, rhs).tolist(), strict=True))


def _solve_singular(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of a symmetric system, ignoring eigenvalues that are numerically zero."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    nonzero = eigenvalues > 1e-10 * eigenvalues.max(initial=100.0)
    return eigenvectors[:, nonzero] @ (
        rhs @ eigenvectors[:, nonzero] / eigenvalues[nonzero]
    )
