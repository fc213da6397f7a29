"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.operators.grouping import aggregate_with_hash_prefix
from caremart.operators.joins import skew_safe_join
from caremart.session import register_pickle_by_value
from caremart.sources.scratch import materialize, materialize_counted, materialized

register_pickle_by_value(__name__)


def build_shared_key_edges(
    df: DataFrame, node_col: str, key_cols: list[str]
) -> DataFrame:
    """Build edges linking each node to the smallest node with the same ``key_cols`` values.

    A key shared by n nodes produces n - 1 edges rather than all pairs.
    """
    bounds_df = aggregate_with_hash_prefix(
        df, key_cols, F.min(node_col).alias("b"), F.max(node_col).alias("_greatest")
    )
    linked_df = skew_safe_join(df, bounds_df.filter("b < _greatest"), key_cols)
    return linked_df.select(F.col(node_col).alias("a"), "b").filter("a <> b")


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, identified by a representative node.

    Each iteration merges every node into the lowest-hash node reachable within any single batch of edges,
    which includes its neighbours. This shrinks any graph by at least a constant factor, so chains converge in
    O(log n) iterations and the total shuffle volume is a small multiple of the input. Each iteration is
    materialized to truncate the lineage.
    """
    edges, mappings = materialize(edges), []
    for seed in count():
        mappings.append(materialize(_find_component_representatives(edges, seed)))
        edges, edge_count = materialize_counted(_contract_edges(edges, mappings[-1]))
        if not edge_count:
            break

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        final_labels_df = labels_df.toDF("component", "_final")
        labels_df = mapping_df.join(final_labels_df, "component", "left").select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return labels_df


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the updated union-find ``roots`` after adding the edges (``src``, ``dst``).

    Nodes are zero-indexed, and each root is the smallest node in its component.
    """
    roots = roots.copy()
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots


def _find_component_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    hashed_df = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_hash")
            for endpoint in "ab"
        ),
    )
    candidates_df = hashed_df.mapInArrow(
        _emit_component_candidates, f"node {node_type}, hash bigint, id {node_type}"
    )
    return aggregate_with_hash_prefix(
        candidates_df, ["node"], F.min(F.struct("hash", "id"))["id"].alias("component")
    )


def _emit_component_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        nodes = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        codes = nodes.indices.to_numpy()
        hashes = np.empty(len(nodes.dictionary), np.int64)
        hashes[codes] = np.concatenate([edges["a_hash"], edges["b_hash"]])
        hash_order = np.argsort(hashes)
        src, dst = np.argsort(hash_order)[codes].reshape(2, -1)
        roots = hash_order[union_components(np.arange(len(hashes)), src, dst)]
        yield pa.record_batch(
            {
                "node": nodes.dictionary.take(hash_order),
                "hash": hashes[roots],
                "id": nodes.dictionary.take(roots),
            }
        )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    relabelled_df = edges.join(mapping_df.toDF("a", "_a"), "a").join(
        mapping_df.toDF("b", "_b"), "b"
    )
    return (
        relabelled_df.filter("_a <> _b")
        .selectExpr("least(_a, _b) AS a", "greatest(_a, _b) AS b")
        .distinct()
    )
