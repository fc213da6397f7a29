"""Approximate maximum inner product search with collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

Vectors are partitioned into shards and queries into blocks. Each task indexes one shard and searches it for one
block, so its memory is bounded regardless of input size. The top results from all shards are then merged.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.llm.words import lookup_word_indices
from caremart.session import get_shuffle_partitions

# Window half-width, in standard deviations of the projected distance to a vector at the search radius.
_REACH = 1.5
# Vectors lie on a unit sphere, where no distance exceeds 2.
_FIRST_RADIUS = 0.5
_QUERY_BATCH_SIZE = 32
# Smaller query blocks do not justify the cost of indexing a shard again.
_MIN_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Index and search parameters.

    Each vector is projected onto ``projections`` random directions. The search radius grows by a factor of
    ``growth`` per round, and a vector within it is scored with a probability of at least ``recall``. A task
    holds about ``shard_rows`` vectors and up to about ``block_rows`` queries.
    """

    projections: int = 128
    growth: float = 1.5
    recall: float = 0.95
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = 0

    def grid(self, n_vectors: int, n_queries: int, tasks: int) -> tuple[int, int]:
        """Return the number of vector shards and query blocks. The block count does not affect results.

        Each block requires shuffling and indexing another copy of every shard, so blocks are as large as
        possible unless there are too few shards to run ``tasks`` tasks in parallel.
        """
        n_shards = max(1, math.ceil(n_vectors / self.shard_rows))
        parallel_blocks = min(
            math.ceil(tasks / n_shards), math.ceil(n_queries / _MIN_BLOCK_SIZE)
        )
        return n_shards, max(1, parallel_blocks, math.ceil(n_queries / self.block_rows))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: CollisionCountingConfig = CollisionCountingConfig(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id``, ``rank``, the key and ``score``.

    Scores are exact, in double precision, and ties go to the smaller key. A query never matches its own key, and
    matches all other vectors of the same dimension if there are at most ``k``. Rows are excluded if their key is
    null, or their vector is null, all zeros, or contains a null or non-finite value. A duplicate key counts as
    one query or one result, with the best score of any of its vectors.
    """
    key_type = vectors.schema[key_col].dataType.simpleString()
    vectors = _filter_valid_vectors(vectors, key_col, vector_col)
    queries = _filter_valid_vectors(queries, key_col, vector_col)
    spark = vectors.sparkSession
    n_shards, n_blocks = config.grid(
        vectors.count(), queries.count(), spark.sparkContext.defaultParallelism
    )
    group_keys = ["width", "shard", "block"]
    n_partitions = get_shuffle_partitions(spark)
    shards = (
        _partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
        .repartition(n_partitions, *group_keys)
        .groupBy(*group_keys)
    )
    blocks = (
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .repartition(n_partitions, *group_keys)
        .groupBy(*group_keys)
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, config)

    candidates = shards.cogroup(blocks).applyInArrow(
        search, f"query_id {key_type}, id {key_type}, score double"
    )
    best_scores = candidates.groupBy("query_id", "id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = best_scores.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key_col), "score")


class ProjectionIndex:
    """An index of one shard's vectors, with a sorted array per random projection.

    An extra coordinate maps all vectors onto a unit sphere, where maximizing the inner product minimizes the
    distance (Neyshabur and Srebro, 2015). ``owners`` holds each vector's index into the sorted distinct keys.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        key_indices: np.ndarray,
        config: CollisionCountingConfig,
    ):
        self.vectors = vectors
        self.owners = key_indices
        self.method = config
        self._repeats_owners = len(np.unique(key_indices)) < len(key_indices)
        self.scale = _norms(vectors).max()
        scaled = vectors / self.scale
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        self.lines = _random_projections(augmented.shape[1], config)
        self.sorted = (self.lines @ augmented.T).astype(np.float32)
        self.ranks = np.empty(self.sorted.shape, np.min_scalar_type(len(vectors)))
        for values, ranks in zip(self.sorted, self.ranks, strict=True):
            ranks[np.argsort(values)] = np.arange(len(values))
            values.sort()

        p_collision = 2 * NormalDist().cdf(_REACH) - 1
        collision_dist = NormalDist(
            config.projections * p_collision,
            (config.projections * p_collision * (1 - p_collision)) ** 0.5,
        )
        self.threshold = int(
            np.clip(collision_dist.inv_cdf(1 - config.recall), 1, config.projections)
        )

    def search(
        self, queries: np.ndarray, query_key_indices: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` key indices and scores for each query, excluding the query's own key.

        Growing the radius only widens the windows around the query's projections, so no rehashing is needed. A
        query finishes once its k-th best verified vector lies within the radius, or nothing is left to verify.
        """
        norms = _norms(queries)
        centres = (self.lines[:, :-1] @ (queries / norms[:, None]).T).astype(np.float32)
        unverified = query_key_indices[:, None] != self.owners
        top_k = [(self.owners[:0], np.empty(0))] * len(queries)
        radius = dict.fromkeys(range(len(queries)), _FIRST_RADIUS)
        while active_queries := list(radius):
            counts = self.collisions(
                centres[:, active_queries], np.array(list(radius.values()))
            )
            for query_idx, is_candidate in zip(
                active_queries, counts >= self.threshold, strict=True
            ):
                row_indices = np.flatnonzero(is_candidate & unverified[query_idx])
                unverified[query_idx, row_indices] = False
                _, scores = top_k[query_idx] = self._verified(
                    queries[query_idx], row_indices, *top_k[query_idx], k
                )
                cosine = (
                    scores[-1] / norms[query_idx] / self.scale
                    if len(scores) == k
                    else -math.inf
                )
                kth_distance = math.sqrt(max(2 - 2 * cosine, 0))
                if kth_distance > radius[query_idx] and unverified[query_idx].any():
                    radius[query_idx] = min(
                        kth_distance, radius[query_idx] * self.method.growth
                    )
                else:
                    del radius[query_idx]
        return top_k

    def collisions(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projections where the vector falls within the query's window."""
        counts = np.zeros(
            (len(radius), len(self.vectors)),
            np.min_scalar_type(self.method.projections),
        )
        half_width = (_REACH * radius).astype(np.float32)
        for values, ranks, centre in zip(self.sorted, self.ranks, centres, strict=True):
            start, end = np.searchsorted(
                values, [centre - half_width, centre + half_width]
            ).astype(ranks.dtype)
            # Unsigned subtraction wraps ranks below the window around to large numbers.
            counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts

    def _verified(
        self,
        query: np.ndarray,
        row_indices: np.ndarray,
        key_indices: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the candidate rows and merge them into the running top ``k`` key indices and scores."""
        # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
        scores = np.concatenate(
            [scores, np.einsum("ij,j->i", self.vectors[row_indices], query)]
        )
        key_indices = np.concatenate([key_indices, self.owners[row_indices]])
        order = np.lexsort([key_indices, -scores])
        if self._repeats_owners:
            order = order[np.sort(np.unique(key_indices[order], return_index=True)[1])]
        return key_indices[order[:k]], scores[order[:k]]


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    df = df.select(F.col(key_col).alias("id"), F.col(vector_col).alias("vector"))
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return df.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Deduplicate rows, hash each into one of ``n_partitions`` and replicate it ``n_replicas`` times."""
    return df.distinct().select(
        "id",
        "vector",
        F.size("vector").alias("width"),
        F.pmod(F.xxhash64("id", "vector"), n_partitions)
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, config: CollisionCountingConfig
) -> pa.Table:
    query_indices = [np.empty(0, int)]
    match_indices = [np.empty(0, int)]
    scores = [np.empty(0)]
    keys = shard["id"].unique().sort()
    if len(shard) and len(block):
        index = ProjectionIndex(
            _to_matrix(shard),
            lookup_word_indices(shard["id"].combine_chunks(), keys),
            config,
        )
        queries = _to_matrix(block)
        query_key_indices = lookup_word_indices(block["id"].combine_chunks(), keys)
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            for query_idx, (key_indices, query_scores) in enumerate(
                index.search(queries[batch], query_key_indices[batch], k), start
            ):
                query_indices.append(np.full(len(key_indices), query_idx))
                match_indices.append(key_indices)
                scores.append(query_scores)
    query_indices, match_indices, scores = map(
        np.concatenate, (query_indices, match_indices, scores)
    )
    return pa.table(
        {
            "query_id": block["id"].take(query_indices).cast(keys.type),
            "id": keys.take(match_indices),
            "score": scores,
        }
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
        .astype(np.float64)
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _random_projections(n_dims: int, config: CollisionCountingConfig) -> np.ndarray:
    """Generate directions that project a unit vector with variance 1. Orthogonal sets reduce count variance."""
    rng = np.random.default_rng(config.seed)
    basis_size = min(n_dims, config.projections)
    bases = [
        np.linalg.qr(rng.normal(size=(n_dims, basis_size))).Q.T
        for _ in range(0, config.projections, basis_size)
    ]
    return np.vstack(bases)[: config.projections] * n_dims**0.5
