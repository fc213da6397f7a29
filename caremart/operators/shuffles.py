"""Repartition wide rows by key with a compact shuffle encoding and partitions small enough to sort in memory."""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.schemas import string_schema
from caremart.session import get_shuffle_partitions
from caremart.sources.frames import create_local_df

# The encoding dictionary is broadcast, so entry count and length are capped. Other strings are shuffled unencoded.
CODEBOOK_ENTRIES = 4096
MAX_ENTRY_LENGTH = 500

# Sorting this many rows of 500 bytes takes about 200 MB.
ROWS_PER_TASK = 400_000


def build_encoding_dictionary(texts_df: DataFrame) -> DataFrame:
    """Return the most frequent rows of an all-string DataFrame, each as an ``_entry`` struct with a unique ``_code``."""
    text_cols = texts_df.columns
    counts_df = (
        texts_df.filter(F.length(F.concat_ws("", *text_cols)) <= MAX_ENTRY_LENGTH)
        .groupBy(*text_cols)
        .count()
    )
    entries = dict.fromkeys(
        row[:-1] for row in counts_df.orderBy(F.desc("count")).take(CODEBOOK_ENTRIES)
    )
    coded_entries = [(code, *entry) for code, entry in enumerate(entries)]
    dictionary_df = create_local_df(
        texts_df.sparkSession,
        {"_code": "int", **string_schema(text_cols)},
        coded_entries,
    )
    return dictionary_df.select("_code", F.struct(*text_cols).alias("_entry"))


def repartition_packed(
    rows: DataFrame,
    key: str,
    book: DataFrame,
    sparse: Sequence[Sequence[str]],
    row_count: int,
) -> DataFrame:
    """Repartition like ``rows.repartition(key)``, encoding the rows during the shuffle to reduce its size.

    Strings found in ``book`` (see ``build_encoding_dictionary``) are dictionary-encoded. Each group of ``sparse``
    columns collapses to a single null when all of them are null. The partition count is increased if
    ``row_count`` is too large for the session's shuffle partitions.
    """

    def pack_sparse_columns(names: Sequence[str]) -> Column:
        return F.when(
            reduce(or_, (F.col(name).isNotNull() for name in names)), F.struct(*names)
        )

    text_cols = book.schema["_entry"].dataType.names
    book = F.broadcast(book)
    packed_cols = {
        f"_sparse_{index}": pack_sparse_columns(names)
        for index, names in enumerate(sparse)
    }
    packed_cols["_texts"] = F.when(F.isnull("_code"), F.struct(*text_cols))
    packed_df = (
        rows.join(book, F.struct(*text_cols) == F.col("_entry"), "left")
        .withColumns(packed_cols)
        .drop("_entry", *text_cols, *(name for names in sparse for name in names))
    )
    num_tasks = ceil(row_count / ROWS_PER_TASK)
    shuffled_df = (
        packed_df.repartition(num_tasks, key)
        if num_tasks > get_shuffle_partitions(rows.sparkSession)
        else packed_df.repartition(key)
    )
    return (
        shuffled_df.join(book, "_code", "left")
        .withColumn("_texts", F.coalesce("_entry", "_texts"))
        .select("*", *(f"{name}.*" for name in packed_cols))
        .select(rows.columns)
    )
