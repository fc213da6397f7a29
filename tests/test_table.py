"""Test atomic table writes and scratch space cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caremart.sources.frames import collect_bounded, create_local_df
from caremart.sources.locations import Location
from caremart.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_root,
)
from caremart.sources.table import Table
from tests.comparing import collect_sorted_rows

SCHEMA = {"day": "int", "value": "string"}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(
        spark, tmp_path / "a folder", "layer.example", SCHEMA, partition_by="day"
    )
    table.append(
        create_local_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]), {"batch": 1}
    )
    return table


def test_unwritten_table_is_empty(spark, tmp_path):
    df = Table(spark, tmp_path, "layer.new", SCHEMA).read()
    assert df.dtypes == list(SCHEMA.items()) and df.isEmpty()


def test_partition_overwrite_keeps_files_of_other_partitions(spark, table):
    other_files = table.read([1, 3]).inputFiles()
    table.replace(create_local_df(spark, SCHEMA, [(2, "new")]), [2])
    assert collect_sorted_rows(table.read(), *SCHEMA) == [
        (1, "a"),
        (2, "new"),
        (3, "c"),
    ]
    assert table.read([1, 3]).inputFiles() == other_files


def test_empty_overwrite_drops_partition(spark, table):
    table.replace(create_local_df(spark, SCHEMA), [1])
    assert table.partitions() == ["2", "3"]


def test_swap_rewrites_only_files_with_matching_keys(spark, table):
    table.append(
        spark.range(4, numPartitions=2).selectExpr(
            "2 AS day", "nullif(string(id), '0') AS value"
        )
    )
    files_before = set(table.read().inputFiles())
    table.swap(
        create_local_df(spark, SCHEMA, [(2, None)]),
        create_local_df(spark, SCHEMA, [(2, "new")]),
    )
    assert collect_sorted_rows(table.read([2]), "value") == [
        ("1",),
        ("2",),
        ("3",),
        ("b",),
        ("new",),
    ]
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert table.partitions() == ["1", "2", "3"] and not table.unused_folders()


def test_write_that_fails_validation_is_not_committed(spark, table):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} bad row")

    with pytest.raises(ValueError, match="1 bad row"):
        table.replace(
            create_local_df(spark, SCHEMA, [(2, "bad")]), [2], approve=fail_validation
        )
    assert table.version() == 1


def test_table_can_be_overwritten_from_its_own_data(table):
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.upper("value")))
    assert collect_sorted_rows(table.read(), "value") == [("A",), ("B",), ("C",)]
    assert collect_sorted_rows(original_df, "value") == [("a",), ("b",), ("c",)]


def test_failed_write_leaves_rows_and_commit_metadata_unchanged(table):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("day") == 3, F.raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df, marks={"batch": 2})
    assert collect_sorted_rows(table.read(), "value") == [("a",), ("b",), ("c",)]
    assert table.mark("batch") == 1


def test_rows_outside_target_partitions_are_rejected(spark, table):
    with pytest.raises(ValueError, match="day=3"):
        table.replace(create_local_df(spark, SCHEMA, [(2, "x"), (3, "y")]), [2])
    assert table.version() == 1


def test_concurrent_write_conflict_fails_later_commit(spark, table, monkeypatch):
    other_writer = Table(
        spark, Path(table.path).parent.parent, table.name, SCHEMA, "day"
    )
    original_write = table._write

    def write_after_concurrent_commit(*args):
        other_writer.append(create_local_df(spark, SCHEMA, [(4, "rival")]))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(create_local_df(spark, SCHEMA, [(5, "late")]))
    assert table.partitions() == ["1", "2", "3", "4"]


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, table):
    table.replace(create_local_df(spark, SCHEMA, [(2, "new")]), [2])
    (unused_folder,) = table.unused_folders()
    assert unused_folder.endswith("day=2") and Path(unused_folder).is_dir()
    assert not any(
        Path(unused_folder).parent.name in file for file in table.read([2]).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_path = create_scratch_folder(spark, "test")
    with scratch_scope():
        inner_path = materialize(spark.range(3)).inputFiles()[0]
        assert Location(spark, inner_path).exists()
    assert not Location(spark, inner_path).exists()
    assert Location(spark, outer_path).exists()


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_cluster_session({}))


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rules")
