"""Near-duplicate detection with SimHash (Charikar, 2002), grouping fingerprints by Hamming distance."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    owners,
    concat_ranges,
)
from caremart.llm.columns import unique_column_name
from caremart.llm.hamming import find_spanning_edges
from caremart.llm.words import TokenizedTexts
from caremart.operators.components import connected_components
from caremart.sources.scratch import materialize, materialized

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash fingerprinting and matching.

    Shingles of ``shingle_words`` words are hashed with ``seed``. Fingerprints match if their Hamming distance is
    at most ``max_distance``. Buckets with more than ``max_bucket`` distinct fingerprints are split further,
    without losing any matches.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    max_bucket: int = 4096


def simhash_fingerprint(
    text_col: str, simhash: SimHashConfig = SimHashConfig()
) -> Column:
    """Compute a signed 64-bit fingerprint. A bit is set if it is set in the XXH64 of over half the shingles.

    ASCII letters are lower-cased, and a shingle's words are joined by a single space. Every occurrence of a shingle
    counts. A text shorter than a shingle is treated as one shingle; null texts and texts with no words return 0.
    """
    return apply_text_udf(
        lambda texts: pa.array(_compute_fingerprints(texts, simhash)),
        "bigint",
        text_col,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the minimum key in its connected component.

    Texts with no words are grouped together, and duplicate rows are preserved. Rows with null keys still connect
    other rows, but ``component_id`` is null only if every key in the component is null.
    """
    fingerprints = materialize(
        docs.select(
            F.col(key_col).alias("id"),
            simhash_fingerprint(text_col, simhash).alias("fingerprint"),
        )
    )
    grouped = fingerprints.join(
        _min_ids_by_fingerprint(fingerprints, simhash).drop("id"), "fingerprint"
    )
    return grouped.select(
        F.col("id").alias(key_col), "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the minimum key, nulls last.

    Ties on the key are broken by a hash of the text, and exact duplicates are reduced to one row. Columns are
    unchanged, and the text is shuffled only once.
    """
    row_id = F.struct(
        F.isnull(key_col).alias("unkeyed"),
        F.col(key_col).alias("key"),
        F.xxhash64(text_col).alias("text"),
    )
    fingerprints = materialize(
        docs.select(
            row_id.alias("id"),
            simhash_fingerprint(text_col, simhash).alias("fingerprint"),
        )
    )
    id_col = unique_column_name(docs, "id")
    rank_col = unique_column_name(docs, "place")
    canonical_ids = (
        _min_ids_by_fingerprint(fingerprints, simhash)
        .filter("id = least")
        .select(F.col("id").alias(id_col))
    )
    dedup_window = Window.partitionBy(id_col).orderBy(
        F.xxhash64(F.to_json(F.struct(docs.drop(text_col)["*"])))
    )
    # Materialized fields are nullable. Cast here: an implicit cast in the join would hide the window's partitioning.
    docs_with_id = docs.withColumn(
        id_col, row_id.cast(canonical_ids.schema[id_col].dataType)
    )
    deduplicated = docs_with_id.withColumn(
        rank_col, F.row_number().over(dedup_window)
    ).filter(F.col(rank_col) == 1)
    return deduplicated.join(canonical_ids, id_col, "left_semi").drop(id_col, rank_col)


@materialized
def _min_ids_by_fingerprint(prints: DataFrame, simhash: SimHashConfig) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``id`` and its component's minimum id, ``least``."""
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    edges = find_spanning_edges(
        nodes.select("fingerprint"), simhash.max_distance, simhash.max_bucket
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    min_ids = materialize(
        components.join(nodes, "fingerprint")
        .groupBy("component")
        .agg(F.min("id").alias("least"))
    )
    grouped = nodes.join(components.join(min_ids, "component"), "fingerprint", "left")
    return grouped.select("fingerprint", "id", F.coalesce("least", "id").alias("least"))


def _compute_fingerprints(texts: pa.Array, simhash: SimHashConfig) -> np.ndarray:
    words = TokenizedTexts(pc.ascii_lower(texts))
    shingle_sizes = np.minimum(words.counts, simhash.shingle_words)
    n_shingles = words.counts - shingle_sizes + (shingle_sizes > 0)
    text_indices = owners(n_shingles)
    starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], n_shingles)

    # Join all words with spaces so that every shingle is a slice of a single byte string.
    joined = pc.binary_join(
        to_list_array(words.flat.cast(pa.binary()), [len(words.flat)]), b" "
    )[0].as_py()
    byte_offsets = sizes_to_offsets(pc.binary_length(words.flat).to_numpy() + 1)
    slices = map(
        slice,
        byte_offsets[starts].tolist(),
        (byte_offsets[starts + shingle_sizes[text_indices]] - 1).tolist(),
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(joined.__getitem__, slices),
            repeat(simhash.seed),
        ),
        "<u8",
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
