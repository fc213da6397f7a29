"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caremart.sources.locations import TemporaryFolder
from caremart.sources.parquet import (
    restore_derived_values,
    nullify_derived_values,
    write_parquet,
)

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if no scope is active.
    """
    folder = TemporaryFolder(spark, get_checkpoint_root(spark), purpose)
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.discard()


def materialize(
    rows: DataFrame,
    partition_by: str | None = None,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Evaluate ``rows`` once, write the result to shared storage and read it back.

    The result survives executor loss. Unlike a checkpoint, it is columnar and has a known size, so downstream
    plans can prune columns and choose join strategies from accurate statistics. See ``Table`` for ``derived``.
    """
    spark, derived = rows.sparkSession, derived or {}
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    write_parquet(nullify_derived_values(rows, derived), path, partition_by)
    return restore_derived_values(spark.read.schema(rows.schema).parquet(path), derived)


def materialize_counted(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also count all rows, or those matching ``condition``, during the write."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        materialize(rows.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def materialized(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to materialize its result and then delete its intermediate scratch folders."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialize, job(*args, **kwargs))

    return wrapper


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder in local mode only."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
