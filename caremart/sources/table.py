"""Parquet tables with atomic commits.

Spark's overwrite mode clears a folder before writing, so a job can neither read the table it
replaces nor fail safely. Here every write goes to a new folder, and a small commit file then lists
the folders or individual files that make up the table. Existing files are never deleted.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caremart.operators.joins import skew_safe_join
from caremart.operators.sieve import filter_candidate_matches, split_candidate_matches
from caremart.schemas import Schema, to_ddl
from caremart.sources.frames import conform_to_schema, create_local_df
from caremart.sources.locations import Location
from caremart.sources.parquet import (
    restore_derived_values,
    nullify_derived_values,
    write_parquet,
)

CommitMetadata = Mapping[str, Any]

# When a swap deletes more rows than this, it first finds the retained rows by key alone to reduce shuffle volume.
FEW_SWAPPED = 100_000


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)


class Table:
    """A single-writer Parquet table, optionally partitioned by a date or integer column.

    A write may include commit metadata (``marks``): JSON values such as the last assigned key or the last
    processed micro-batch. They are committed atomically with the rows and persist until overwritten.

    ``derived`` maps non-nullable columns to default expressions over the rest of the row. Only values that
    differ from the default are stored; the others are recomputed on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: Schema,
        partition_by: str | None = None,
        derived: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = f"{str(root).rstrip('/')}/{name.replace('.', '/')}"
        self.schema = schema
        self.partition_by = partition_by
        self.derived = derived or {}

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``. Later writes do not affect the result."""
        paths = self._latest().folders
        return self._read(
            paths if partitions is None else self._within(paths, partitions)
        )

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as sorted strings."""
        return sorted(
            {
                _parse_partition_value(path)
                for path in self._latest().folders
                if self.partition_by
            }
        )

    def version(self) -> int:
        """Return the current table version, which is the number of committed writes."""
        return self._latest().version

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the latest commit metadata value for ``name``, or ``default`` if it is unset."""
        return self._latest().marks.get(name, default)

    def append(self, rows: DataFrame, marks: CommitMetadata | None = None) -> DataFrame:
        """Append ``rows`` and return them as read back from storage."""
        base_commit = self._latest()
        new_paths = self._write(rows, base_commit)
        self._commit(base_commit, base_commit.folders + new_paths, marks)
        return self._read(new_paths)

    def append_few(
        self, rows: Sequence[Sequence], marks: CommitMetadata | None = None
    ) -> None:
        """Append a few driver-side rows, such as log entries, to an unpartitioned table without a Spark job."""
        base_commit = self._latest()
        buffer = pa.BufferOutputStream()
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(self.schema)))
        pq.write_table(pa.table(list(zip(*rows, strict=True)), schema=schema), buffer)
        write_dir = _generate_folder_name(base_commit)
        Location(self.spark, f"{self.path}/{write_dir}/part-0.parquet").write_bytes(
            buffer.getvalue().to_pybytes()
        )
        self._commit(base_commit, [*base_commit.folders, write_dir], marks)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        marks: CommitMetadata | None = None,
        approve: Callable[[DataFrame], CommitMetadata | None] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions.

        A listed partition with no new rows becomes empty; unlisted partitions keep their files. ``approve`` is
        called with the written rows before the commit. It may raise to abort, or return extra commit metadata.
        """
        base_commit = self._latest()
        new_paths = self._write(rows, base_commit)
        retained_paths = set()
        if partitions is not None:
            partitions = list(partitions)
            unexpected_paths = set(new_paths) - set(self._within(new_paths, partitions))
            if unexpected_paths:
                raise ValueError(
                    f"{self.name}: rows outside the partitions to replace: {sorted(unexpected_paths)}"
                )
            retained_paths = set(base_commit.folders) - set(
                self._within(base_commit.folders, partitions)
            )
        extra_metadata = approve(self._read(new_paths)) if approve else None
        self._commit(
            base_commit,
            sorted(retained_paths) + new_paths,
            {**(marks or {}), **(extra_metadata or {})},
        )

    def swap(
        self,
        keys: DataFrame,
        rows: DataFrame,
        partitions: Iterable | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Delete the rows that match ``keys`` on all its columns (null-safe) and insert ``rows``.

        Only files containing matching rows are rewritten, and only ``partitions`` are scanned for matches.
        ``keys`` is read more than once, so it should be materialized.
        """
        base_commit = self._latest()
        matches_by_file: dict[str, int] = {}
        if scan_paths := (
            base_commit.folders
            if partitions is None
            else self._within(base_commit.folders, partitions)
        ):
            file = F.substring_index(
                "_metadata.file_path", "/", -3 if self.partition_by else -2
            ).alias("_file")
            matches = skew_safe_join(
                self._scan(scan_paths).select(*keys.columns, file),
                keys,
                keys.columns,
                "left_semi",
            )
            matches_by_file = dict(matches.groupBy("_file").count().collect())
        affected_dirs = {file.rpartition("/")[0] for file in matches_by_file}
        paths = [
            p
            for entry in base_commit.folders
            for p in (self._files(entry) if entry in affected_dirs else [entry])
        ]
        candidates = self._read(sorted(matches_by_file))
        rows = conform_to_schema(rows, self.schema)
        if sum(matches_by_file.values()) > FEW_SWAPPED:
            candidates, unmatched_rows = split_candidate_matches(candidates, keys)
            candidates = filter_candidate_matches(
                candidates,
                skew_safe_join(
                    candidates.select(keys.columns), keys, keys.columns, "left_anti"
                ),
            )
            rows = rows.unionByName(unmatched_rows)
        retained_rows = skew_safe_join(candidates, keys, keys.columns, "left_anti")
        new_paths = self._write(retained_rows.unionByName(rows), base_commit)
        self._commit(
            base_commit,
            [path for path in paths if path not in matches_by_file] + new_paths,
            marks,
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced or failed writes. They are safe to delete when no job is running."""
        referenced = {
            "/".join(path.split("/")[: 2 if self.partition_by else 1])
            for path in self._latest().folders
        }
        table_dir = Location(self.spark, self.path)
        all_folders = [
            folder
            for name in table_dir.names("_write=*")
            for folder in self._folders(name) or [name]
        ]
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self._scan(paths).select(*self.schema)
            if paths
            else create_local_df(self.spark, self.schema)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return restore_derived_values(
            reader.parquet(*(f"{self.path}/{path}" for path in paths)), self.derived
        )

    def _write(self, rows: DataFrame, base_commit: _Commit) -> list[str]:
        write_dir = _generate_folder_name(base_commit)
        rows = nullify_derived_values(
            conform_to_schema(rows, self.schema), self.derived
        )
        write_parquet(rows, f"{self.path}/{write_dir}", self.partition_by)
        return self._folders(write_dir)

    def _folders(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        names = Location(self.spark, f"{self.path}/{write_dir}").names(
            f"{self.partition_by}=*"
        )
        return [f"{write_dir}/{name}" for name in names]

    def _files(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Location(self.spark, f"{self.path}/{folder}").names("part-*")
        ]

    def _within(self, paths: list[str], partitions: Iterable) -> list[str]:
        if not self.partition_by:
            raise ValueError(f"{self.name} is not partitioned")
        partition_values = set(map(str, partitions))
        return [
            path for path in paths if _parse_partition_value(path) in partition_values
        ]

    def _latest(self) -> _Commit:
        commits_dir = Location(self.spark, f"{self.path}/_commits")
        file_name = commits_dir.last_name("*.json")
        return (
            _Commit(**json.loads((commits_dir / file_name).read_text()))
            if file_name
            else _Commit()
        )

    def _commit(
        self, base_commit: _Commit, paths: list[str], marks: CommitMetadata | None
    ) -> None:
        commit = _Commit(
            base_commit.version + 1, paths, {**base_commit.marks, **(marks or {})}
        )
        commit_file = Location(
            self.spark, f"{self.path}/_commits/{commit.version:010d}.json"
        )
        commit_file.publish_text(json.dumps(vars(commit)))


def _generate_folder_name(base_commit: _Commit) -> str:
    return f"_write=v{base_commit.version + 1}-{uuid.uuid4().hex[:12]}"


def _parse_partition_value(folder: str) -> str:
    return folder.split("/")[1].partition("=")[2]
