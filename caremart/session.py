"""Spark session configuration and execution helpers."""

import contextvars
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Cap file listing parallelism; otherwise Spark launches one task per file in a micro-batch.
STREAM_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}

# These settings only affect performance and verbosity, never results.
RECOMMENDED_SETTINGS = {
    **STREAM_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("caremart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SharedSettings:
    """Thread-safe, reference-counted runtime settings, reverted when a session's last context exits."""

    def __init__(self, settings: Mapping[str, str]):
        self._settings, self._lock = settings, Lock()
        self._blocks: Counter[SparkSession] = Counter()
        self._undo: dict[SparkSession, ExitStack] = {}

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        """Apply the settings for at least the duration of this context."""
        with self._lock:
            if not self._blocks[spark]:
                self._undo[spark] = ExitStack()
                self._undo[spark].enter_context(session_settings(spark, self._settings))
            self._blocks[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._blocks[spark] -= 1
                if not self._blocks[spark]:
                    del self._blocks[spark]
                    self._undo.pop(spark).close()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle.

    Wait for all actions to finish, then return their results or raise the first error in argument order.
    """
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, wrap_thread_target(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached while several actions read them. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_hash(rows: DataFrame, *keys: str) -> DataFrame:
    """Spread small but compute-heavy data over all shuffle partitions, which Spark would otherwise coalesce.

    Partitioning by a hash of the keys stops Spark from optimizing this shuffle away after one on the same keys.
    """
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), F.xxhash64(*keys)
    )


def coalesce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to just enough partitions to balance the load. Use when each task outputs a file or a sketch."""
    spark = rows.sparkSession
    return rows.coalesce(
        4 * max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
