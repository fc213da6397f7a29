"""The landing folder for CSV files: ``<feed folder>/<snapshot date>/<dataset>/<file>``.

A file's ``received_at`` is its modification time. Copying does not preserve that, so the file name may
encode it instead: ``20250501T002507.252673_<percent-encoded file name>``.
"""

import posixpath
from collections.abc import Iterator
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.schemas import to_ddl
from caremart.session import coalesce_partitions, register_pickle_by_value
from caremart.sources.frames import conform_to_schema, create_local_df
from caremart.sources.inputs import read_input
from caremart.sources.large_files import CHUNK_BYTES
from caremart.sources.locations import Location
from caremart.sources.scratch import create_scratch_folder
from caremart.sources.task_files import resolve_filesystem

register_pickle_by_value(__name__)

DATASETS = ("hospital", "county")
# Files above this size are read in chunks.
LARGE_FILE_BYTES = 2 * CHUNK_BYTES

_DATE_GLOB = "????-??-??"
_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"
_TIMESTAMPED_NAME_PATTERN = r"^([0-9]{8}T[0-9]{6}\.[0-9]{6})_(.*)\z"


def read_feed_folder(
    spark: SparkSession,
    folder: str,
    dataset: str,
    snapshot_date: date | None = None,
    large_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read a dataset as one row per file, for one or all snapshots.

    The result has the ``feed_files`` columns plus ``path``, ``length`` and ``is_large``.
    """
    pattern = f"{snapshot_date or _DATE_GLOB}/{dataset}"
    total_bytes = Location(spark, folder).size(pattern)
    empty_files_df = find_empty_files(spark, folder, pattern)
    if not total_bytes:
        return empty_files_df
    is_large = (
        F.col("length") > large_bytes if total_bytes > large_bytes else F.lit(False)
    )
    files_df = coalesce_partitions(
        spark.read.format("binaryFile").load(f"{folder}/{pattern}")
    )
    return _extract_file_metadata(files_df, is_large).union(empty_files_df)


def find_empty_files(
    spark: SparkSession, folder: str, pattern: str = f"{_DATE_GLOB}/*"
) -> DataFrame:
    """Find zero-byte files. Spark's sources skip them, but they must be logged as failures.

    There are two folders per snapshot, and they are listed on the executors.
    """
    folders_df = create_local_df(
        spark,
        {"folder": "string"},
        [(path,) for path in Location(spark, folder).paths(pattern)],
    )
    paths_df = folders_df.mapInArrow(_list_empty_files, "path string")
    files_df = paths_df.selectExpr(
        "path", "NULL AS modificationTime", "0 AS length", "'' AS content"
    )
    return _extract_file_metadata(
        conform_to_schema(files_df, _BINARY_FILE_SCHEMA), F.lit(False)
    )


def watch_feed_folder(
    spark: SparkSession, folder: str, large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Stream the non-empty files that arrive in a feed folder. Files must be moved in atomically."""
    reader = spark.readStream.format("binaryFile").schema(to_ddl(_BINARY_FILE_SCHEMA))
    # Files with an old modification time are late-arriving data and must not be skipped.
    files_df = reader.option("maxFileAge", "36500d").load(f"{folder}/{_DATE_GLOB}/*")
    files_df = _extract_file_metadata(
        coalesce_partitions(files_df), F.col("length") > large_bytes
    )
    large_files_df = files_df.filter("is_large").drop("content")
    return files_df.filter("NOT is_large").unionByName(
        large_files_df, allowMissingColumns=True
    )


def read_archive(
    spark: SparkSession, data_dir: str, datasets: tuple[str, ...] = DATASETS
) -> DataFrame:
    """Read the given datasets' archived files from the ``feed_files`` table."""
    return read_input(spark, data_dir, "feed_files").filter(
        F.col("dataset").isin(*datasets)
    )


def unpack_archive(
    archive_df: DataFrame, folder: str | None = None, below: Column | None = None
) -> str:
    """Restore archived files to a feed folder, by default a new scratch folder, and return its path.

    The executors write the files, and task retries are idempotent.
    ``below`` adds a subfolder between the feed folder and each file's usual path.
    """
    spark = archive_df.sparkSession
    folder = folder or create_scratch_folder(spark, "feed")
    path_segments = [
        F.lit(Location(spark, folder).qualified()),
        *([] if below is None else [below]),
    ]
    files_df = archive_df.withColumn(
        "folder", F.concat_ws("/", *path_segments, "snapshot_date", "dataset")
    )
    files_df.mapInArrow(_write_files, "files bigint").write.format("noop").mode(
        "append"
    ).save()
    return folder


def _list_empty_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["folder"].to_pylist():
            fs, folder = resolve_filesystem(path)
            entries = (
                []
                if fs.get_file_info(folder).is_file
                else fs.get_file_info(FileSelector(folder))
            )
            names = [
                entry.base_name for entry in entries if entry.is_file and not entry.size
            ]
            visible_paths = [
                f"{path}/{name}" for name in names if not name.startswith(("_", "."))
            ]
            yield pa.record_batch({"path": pa.array(visible_paths, pa.string())})


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        resolved_folders = {
            folder: resolve_filesystem(folder)
            for folder in batch["folder"].unique().to_pylist()
        }
        for fs, folder in resolved_folders.values():
            fs.create_dir(folder)
        for file in batch.to_pylist():
            fs, folder = resolved_folders[file["folder"]]
            name = f"{file['received_at']:%Y%m%dT%H%M%S.%f}_{quote(file['file_name'], safe='')}"
            with fs.open_output_stream(
                posixpath.join(folder, name), compression=None
            ) as stream:
                stream.write(file["content"])
        yield pa.record_batch({"files": [batch.num_rows]})


def _extract_file_metadata(files_df: DataFrame, is_large: Column) -> DataFrame:
    name, dataset, date_str = (
        F.split_part("path", F.lit("/"), F.lit(-level)) for level in (1, 2, 3)
    )
    timestamp_str, encoded_name = (
        F.when(
            name.rlike(_TIMESTAMPED_NAME_PATTERN),
            F.regexp_extract(name, _TIMESTAMPED_NAME_PATTERN, group),
        )
        for group in (1, 2)
    )
    modified_at = F.expr(
        "timestampadd(MILLISECOND, unix_millis(modificationTime), TIMESTAMP_NTZ'1970-01-01')"
    )
    return files_df.select(
        F.coalesce(F.try_url_decode(encoded_name), name).alias("file_name"),
        dataset.alias("dataset"),
        date_str.try_cast("date").alias("snapshot_date"),
        F.coalesce(
            F.to_timestamp_ntz(timestamp_str, F.lit(_TIMESTAMP_FORMAT)), modified_at
        ).alias("received_at"),
        "content",
        "path",
        "length",
        is_large.alias("is_large"),
    )
