"""Exact k-nearest-neighbour search for low-dimensional data.

Space is recursively partitioned with k-d trees until each cell holds a bounded number of points. Each query
first searches its own cell for an upper bound on the distance to its neighbours, then searches only the cells
within that radius. The trees are stored as DataFrames, so there is no limit on the number of splits.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.operators.joins import skew_safe_join
from caremart.session import register_pickle_by_value
from caremart.sources.scratch import materialize, materialize_counted

register_pickle_by_value(__name__)

# Maximum number of distinct positions per cell.
POINTS_PER_CELL = 1024

# Each pass splits an oversized cell with a tree of at most this depth, built from about _SAMPLE_SIZE points.
_MAX_TREE_DEPTH = 6
_SAMPLE_SIZE = 16 * 2**_MAX_TREE_DEPTH
_DISTANCE_BATCH_SIZE = 1_000_000


def find_nearest_neighbours(
    points_df: DataFrame, k: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Find the ``k`` nearest other points for each point (``id``, ``position``), by Euclidean distance and then id.

    The result has ``id``, ``rank``, ``neighbour`` and ``distance``. ``points_df`` is read twice, so it should be
    materialized. When points share a position, only the first ``k + 1`` are candidate neighbours and only the
    first is queried, so duplicates add no search cost.
    """
    numbered_df = points_df.withColumn(
        "copy", F.row_number().over(Window.partitionBy("position").orderBy("id"))
    )
    candidates_df = numbered_df.filter(F.col("copy") <= k + 1).select(
        "id", "position", "copy"
    )
    indexed_df, trees_by_pass = split_into_cells(candidates_df, points_per_cell)

    queries_df = indexed_df.groupBy("cell").applyInArrow(
        lambda cell: _compute_search_radii(cell, k + 1),
        "position array<double>, reach double, cell bigint",
    )
    for trees_df in trees_by_pass:
        queries_df = _assign_to_subcells(queries_df, trees_df)
    id_type = points_df.schema["id"].dataType.simpleString()
    matches_df = (
        queries_df.groupBy("cell")
        .cogroup(
            indexed_df.selectExpr(
                "id AS id", "position AS position", "cell AS cell"
            ).groupBy("cell")
        )
        .applyInArrow(
            lambda queries, cell: _search_cell(queries, cell, k + 1),
            f"position array<double>, neighbour {id_type}, distance double",
        )
    )
    distance_window = Window.partitionBy("position").orderBy("distance", "neighbour")
    nearest_df = (
        matches_df.withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= k + 1)
        .groupBy("position")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != F.col("id")),
        1,
        k,
    )
    return (
        skew_safe_join(points_df, nearest_df, ["position"])
        .select("id", F.posexplode(neighbours).alias("index", "near"))
        .selectExpr("id", "index + 1 AS rank", "near.neighbour", "near.distance")
    )


def split_into_cells(
    points_df: DataFrame, points_per_cell: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their ``cell``, and the trees from each pass. Only ``copy`` 1 counts towards cell size."""
    indexed_df = materialize(points_df.selectExpr("*", "0D AS reach", "0L AS cell"))
    trees_by_pass = []
    while True:
        distinct_df = indexed_df.filter("copy = 1")
        cell_sizes_df = distinct_df.groupBy("cell").count()
        oversized_df, oversized_count = materialize_counted(
            cell_sizes_df.filter(F.col("count") > points_per_cell)
        )
        if not oversized_count:
            return indexed_df, trees_by_pass
        sample_df = distinct_df.join(oversized_df, "cell").filter(
            F.pmod(F.xxhash64("cell", "position"), F.col("count")) < _SAMPLE_SIZE
        )
        trees_df = sample_df.groupBy("cell").applyInArrow(
            lambda cell: _build_kd_tree(cell, points_per_cell),
            "cell bigint, axes array<int>, cuts array<double>",
        )
        trees_by_pass.append(materialize(trees_df))
        indexed_df = materialize(_assign_to_subcells(indexed_df, trees_by_pass[-1]))


def _build_kd_tree(sample: pa.Table, points_per_cell: int) -> pa.Table:
    """Build a k-d tree by repeatedly splitting a cell on its widest axis.

    Nodes are stored in heap order: node n has children 2n and 2n + 1. A node estimated to hold at most half of
    ``points_per_cell`` gets an infinite split value, which leaves it unsplit.
    """
    leaf_size = max(len(sample) / sample["count"][0].as_py() * points_per_cell / 2, 1)
    axes = np.zeros(2**_MAX_TREE_DEPTH, np.int32)
    split_values = np.full(2**_MAX_TREE_DEPTH, np.inf)
    points_by_node = {1: _to_position_matrix(sample)}
    for node in range(1, 2**_MAX_TREE_DEPTH):
        points = points_by_node.pop(node)
        if len(points) > leaf_size:
            axes[node] = (
                np.abs(points - np.median(points, axis=0)).mean(axis=0).argmax()
            )
            split_values[node] = _find_balanced_split(points[:, axes[node]])
        left_mask = points[:, axes[node]] <= split_values[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            points[left_mask],
            points[~left_mask],
        )
    return pa.table(
        {"cell": sample["cell"][:1], "axes": [axes], "cuts": [split_values]}
    )


def _assign_to_subcells(points_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Assign points in cells that have a tree to every subcell within ``reach``; a radius of 0 gives exactly one."""
    traversal_df = points_df.join(trees_df, "cell", "left").withColumn("node", F.lit(1))
    offset = "(position[axes[node]] - cuts[node])"
    first_child = f"2 * node + if({offset} > reach, 1, 0)"
    last_child = f"2 * node + if(-{offset} < reach, 1, 0)"
    for _ in range(_MAX_TREE_DEPTH):
        traversal_df = traversal_df.withColumn(
            "node", F.expr(f"explode(sequence({first_child}, {last_child}))")
        )
    return traversal_df.withColumn(
        "cell", F.expr("if(cuts IS NULL, cell, xxhash64(cell, node))")
    ).select(*points_df.columns)


def _find_balanced_split(values: np.ndarray) -> float:
    """Return the value whose cumulative count is closest to half of the total."""
    unique_values, counts = np.unique(values, return_counts=True)
    return unique_values[np.abs(np.cumsum(counts) - len(values) / 2).argmin()]


def _to_position_matrix(points: pa.Table) -> np.ndarray:
    if not points.num_rows:
        return np.empty((0, 1))
    return (
        points["position"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(points.num_rows, -1)
    )


def _compute_search_radii(cell: pa.Table, k: int) -> pa.Table:
    """Return each distinct position with a search radius covering ``k`` points, and its cell reset to the root."""
    queries = cell.filter(cell["copy"].to_numpy() == 1)
    radii = np.full(queries.num_rows, np.inf if cell.num_rows < k else 0.0)
    query_idx, _, distances = _find_k_nearest(
        _to_position_matrix(queries), _to_position_matrix(cell), k
    )
    np.maximum.at(radii, query_idx, distances)
    root_cell = np.zeros(queries.num_rows, np.int64)
    return pa.table(
        {
            "position": queries["position"],
            "reach": np.nextafter(radii, np.inf),
            "cell": root_cell,
        }
    )


def _search_cell(queries: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    query_idx, candidate_idx, distances = _find_k_nearest(
        _to_position_matrix(queries), _to_position_matrix(cell), k
    )
    columns = [
        queries["position"].take(query_idx),
        cell["id"].take(candidate_idx),
        distances,
    ]
    return pa.table(columns, names=["position", "neighbour", "distance"])


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and distances for each query's ``k`` nearest, including ties."""
    results = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
    if len(candidates):
        kth = min(k, len(candidates)) - 1
        batch_size = max(_DISTANCE_BATCH_SIZE // len(candidates), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            squared_distances = sum(
                (batch[:, [axis]] - candidates[:, axis]) ** 2
                for axis in range(batch.shape[1])
            )
            distances = np.sqrt(squared_distances)
            rows, columns = np.nonzero(
                distances <= np.partition(distances, kth, axis=1)[:, [kth]]
            )
            results.append((rows + start, columns, distances[rows, columns]))
    return tuple(np.concatenate(arrays) for arrays in zip(*results, strict=True))
