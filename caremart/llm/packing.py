"""Hierarchical best-fit bin packing of token chunks into as few fixed-size training sequences as possible.

Chunks are hash-partitioned into groups that fit in a task, and each group is packed by best-fit decreasing.
Nearly full bins are final. Underfilled bins become the items of the next round, which combines bins from many
groups, as in a tree reduction. Packing uses only sizes; one final join attaches the placements to the chunks.
"""

import math
from bisect import bisect_left, insort
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.columns import unique_column_name
from caremart.sources.scratch import materialize_counted


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    A sequence holds up to ``capacity`` tokens and is final once its fill ratio reaches ``full``. Each task packs
    groups of about ``group_items`` items.
    """

    capacity: int = 2048
    full: float = 0.99
    group_items: int = 50_000


def pack_sequences(
    chunks: DataFrame,
    config: PackingConfig = PackingConfig(),
    length_col: str = "length",
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, replacing any existing columns of those names.

    Chunks in a sequence are contiguous from offset 0. Every row is placed exactly once, including duplicates.
    A null length counts as 0, and a length below 0 or above the capacity is an error. Sequence ids are arbitrary
    numbers. Packing stops when a single task has processed all underfilled bins, or when a round reduces their
    number by less than 10%, for example when no two fit together.
    """
    item_col = unique_column_name(chunks, "item")
    # Materialize the ids so that they stay unique and stable across retries.
    chunks, n_items = materialize_counted(
        chunks.withColumn(item_col, F.monotonically_increasing_id())
    )
    items = chunks.select(
        F.col(item_col).alias("item"),
        F.coalesce(length_col, F.lit(0)).cast("long").alias("size"),
    )
    is_underfilled_bin = (F.col("item") == F.col("bin")) & (
        F.col("fill") < config.full * config.capacity
    )
    rounds = []
    for level in count():
        n_groups = max(1, math.ceil(n_items / config.group_items))
        packed, n_underfilled = materialize_counted(
            _pack_groups(items, level, n_groups, config.capacity), is_underfilled_bin
        )
        rounds.append(packed.select("item", "bin", "offset"))
        if n_groups == 1 or not 0 < n_underfilled <= 0.9 * n_items:
            break
        items = packed.filter(is_underfilled_bin).select(
            "item", F.col("fill").alias("size")
        )
        n_items = n_underfilled

    placements = rounds.pop()
    for child_placements in reversed(rounds):
        joined = child_placements.join(
            placements.toDF("bin", "outer", "shift"), "bin", "left"
        )
        placements = joined.selectExpr(
            "item",
            "coalesce(outer, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return (
        chunks.drop("sequence_id", "offset")
        .join(placements.toDF(item_col, "sequence_id", "offset"), item_col)
        .drop(item_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and the ``offsets`` of its chunks."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that can hold it.

    Return each item's bin, identified by the index of the bin's first item, and its offset within that bin.
    """
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        if not 0 <= size <= capacity:
            raise ValueError(f"a piece of length {size} fits no sequence of {capacity}")
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            bin_id, free_space = item, capacity
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index], bins_by_free_space[free_space]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    return bins, offsets


def _pack_groups(
    items: DataFrame, level: int, n_groups: int, capacity: int
) -> DataFrame:
    """Return each ``item`` with its ``bin`` (the id of the bin's first item), ``offset`` and the bin's ``fill``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bins, offsets = pack_best_fit(sizes.tolist(), capacity)
        bin_sizes = np.bincount(bins, sizes).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "fill": bin_sizes[bins],
            }
        )

    bucketed = items.withColumn(
        "group", F.pmod(F.xxhash64("item", F.lit(level)), n_groups)
    )
    return bucketed.groupBy("group").applyInArrow(
        pack_group, "item bigint, bin bigint, offset bigint, fill bigint"
    )
