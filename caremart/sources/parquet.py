"""Shared settings and helpers for writing Parquet files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.session import SharedSettings

# Small row groups let downstream reads split a file across tasks, and limit the memory used by each open writer.
ROW_GROUP_BYTES = 4 * 1024 * 1024

# Concurrent writers avoid sorting each task's rows by partition. Above this limit, Spark falls back to sorting.
_CONCURRENT_WRITER_SETTINGS = SharedSettings(
    {"spark.sql.maxConcurrentOutputFileWriters": "16"}
)


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` to a new folder. Zstandard halves the size of hashes and names, which Snappy barely compresses."""
    writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES)
    with _CONCURRENT_WRITER_SETTINGS.applied(df.sparkSession):
        writer.parquet(path, partitionBy=partition_by, compression="zstd")


def nullify_derived_values(df: DataFrame, derived: Mapping[str, Column]) -> DataFrame:
    """Set each ``derived`` column to null where it equals the default computed from the rest of the row."""
    for name, default_expr in derived.items():
        df = df.withColumn(name, F.nullif(F.col(name), default_expr))
    return df


def restore_derived_values(df: DataFrame, derived: Mapping[str, Column]) -> DataFrame:
    """Recompute the values that ``nullify_derived_values`` set to null."""
    for name, default_expr in derived.items():
        df = df.withColumn(name, F.coalesce(name, default_expr))
    return df
