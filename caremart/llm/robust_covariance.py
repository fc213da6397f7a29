"""Distributed minimum covariance determinant (MCD) estimation for groups of any size.

Each group is hash-partitioned into shards small enough for one task. Concentration steps (Rousseeuw and Van
Driessen, 1999) find the MCD subset of each shard, and the inlier moments are then pooled across shards,
similar to RT-DetMCD (De Ketelaere et al., 2020). The input is not sampled.

All covariances are regularized by adding the identity matrix, so callers must scale each feature such that a
difference of 1 is negligible. This prevents a feature that is constant in most of a group from making the
covariance singular or turning the rest of the group into outliers.
"""

from itertools import count
from operator import itemgetter
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.batches import to_list_array
from caremart.operators.joins import skew_safe_join
from caremart.sources.scratch import materialize

SUPPORT_FRACTION = 0.6
_INLIER_QUANTILE = 0.975
_NUM_BEST_CANDIDATES = 3


def estimate_robust_covariance(
    vectors: DataFrame, n_features: int, min_rows: int, rows_per_shard: int
) -> DataFrame:
    """Estimate a ``whitening`` transform for each ``scope`` with at least ``min_rows`` distinct ``vector`` values.

    Vectors are deduplicated first so that duplicates cannot dominate the estimate. Each transform is a flattened
    ``n_features`` by ``n_features + 1`` matrix that maps (1, vector) to uncorrelated, unit-variance coordinates.
    """
    vectors = materialize(vectors.select("scope", "vector").distinct())
    scope_counts = vectors.groupBy("scope").count().filter(F.col("count") >= min_rows)
    shard = F.pmod(F.xxhash64("vector"), F.ceil(F.col("count") / rows_per_shard))
    shards = skew_safe_join(vectors, scope_counts, ["scope"]).select(
        "scope", shard.alias("shard"), "vector"
    )
    moments = shards.groupBy("scope", "shard").applyInArrow(
        _compute_inlier_moments, "scope string, sums array<double>"
    )
    pooled = F.array(*(F.sum(F.col("sums")[i]) for i in range((n_features + 1) ** 2)))
    whitening_udf = F.arrow_udf(_compute_whitening_transforms, "array<double>")
    return (
        moments.groupBy("scope")
        .agg(pooled.alias("sums"))
        .select("scope", whitening_udf("sums").alias("whitening"))
    )


def squared_mahalanobis_distance(
    vector: Column, whitening: Column, n_features: int
) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, or null if ``whitening`` is null."""

    def whiten_coordinate(row: int) -> Column:
        offset = row * (n_features + 1)
        return sum(
            (whitening[offset + 1 + i] * vector[i] for i in range(row + 1)),
            whitening[offset],
        )

    return sum(F.pow(whiten_coordinate(row), 2) for row in range(n_features))


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-squared quantile for ``dof`` degrees of freedom (Wilson and Hilferty, 1931)."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def find_mcd_subset(rows: np.ndarray) -> np.ndarray:
    """Return the indices of the ``SUPPORT_FRACTION`` of rows with the smallest covariance determinant found.

    Initial subsets are the rows nearest the median and the rows at either end of each principal axis, since a
    dense cluster of outliers can bias the median. The best candidates after two steps are run to convergence.
    """
    centred = rows - np.median(rows, axis=0)
    scaled = centred / np.hypot(1.4826 * np.median(np.abs(centred), axis=0), 1)
    projections = np.linalg.eigh(scaled.T @ scaled).eigenvectors.T @ scaled.T
    initial_scores = [np.linalg.norm(scaled, axis=1), *projections, *-projections]
    candidates = sorted(
        (
            _run_concentration_steps(rows, _select_support_indices(scores), steps=2)
            for scores in initial_scores
        ),
        key=itemgetter(0),
    )
    return min(
        (
            _run_concentration_steps(rows, subset)
            for _, subset in candidates[:_NUM_BEST_CANDIDATES]
        ),
        key=itemgetter(0),
    )[1]


def _run_concentration_steps(
    rows: np.ndarray, subset: np.ndarray, steps: int | None = None
) -> tuple[float, np.ndarray]:
    """Refit to the closest rows until convergence or ``steps`` iterations; return the log-determinant and subset."""
    best_log_det = np.inf
    for step in count():
        mean, covariance = _estimate_mean_covariance(
            _compute_moments(rows[subset]), SUPPORT_FRACTION
        )
        log_det = np.linalg.slogdet(covariance).logabsdet
        if step == steps or log_det > best_log_det - 1e-9:
            return log_det, subset
        best_log_det = log_det
        subset = _select_support_indices(_squared_distances(rows, mean, covariance))


def _select_support_indices(distances: np.ndarray) -> np.ndarray:
    support_size = int(np.ceil(SUPPORT_FRACTION * len(distances)))
    return np.argpartition(distances, support_size - 1)[:support_size]


def _compute_inlier_moments(shard: pa.Table) -> pa.Table:
    rows = (
        shard["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(shard), -1)
        .astype(np.float64)
    )
    rows = rows[np.lexsort(rows.T)]
    raw_estimate = _estimate_mean_covariance(
        _compute_moments(rows[find_mcd_subset(rows)]), SUPPORT_FRACTION
    )
    is_inlier = _squared_distances(rows, *raw_estimate) <= chi_squared_quantile(
        _INLIER_QUANTILE, rows.shape[1]
    )
    return pa.table(
        {
            "scope": shard["scope"][:1],
            "sums": [_compute_moments(rows[is_inlier]).ravel()],
        }
    )


def _compute_whitening_transforms(pooled: pa.Array) -> pa.Array:
    transforms = []
    for sums in pooled.to_numpy(zero_copy_only=False):
        mean, covariance = _estimate_mean_covariance(
            sums.reshape(-1, round(len(sums) ** 0.5)), _INLIER_QUANTILE
        )
        inverse_cholesky = np.linalg.inv(np.linalg.cholesky(covariance))
        transforms.append(
            np.column_stack([-inverse_cholesky @ mean, inverse_cholesky]).ravel()
        )
    return to_list_array(
        np.array(transforms).ravel(),
        np.array([len(transform) for transform in transforms]),
    )


def _compute_moments(rows: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-product sums as one matrix that can be summed across shards."""
    augmented = np.column_stack([np.ones(len(rows)), rows])
    return augmented.T @ augmented


def _estimate_mean_covariance(
    moments: np.ndarray, fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate a normal population's mean and regularized covariance from the moments of its central ``fraction``."""
    mean = moments[0, 1:] / moments[0, 0]
    n_features = len(mean)
    retained_variance = _wilson_hilferty_distribution(n_features + 2).cdf(
        (chi_squared_quantile(fraction, n_features) / (n_features + 2)) ** (1 / 3)
    )
    scatter = moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
    return mean, scatter * fraction / retained_variance + np.eye(n_features)


def _squared_distances(
    rows: np.ndarray, mean: np.ndarray | float, covariance: np.ndarray
) -> np.ndarray:
    centred = rows - mean
    return np.einsum("ij,ij->i", centred @ np.linalg.inv(covariance), centred)


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)
