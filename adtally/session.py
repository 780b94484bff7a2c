"""Spark session setup.

Results never depend on the session's time zone or ANSI mode, so any session can be used. The one built
here adds performance tuning.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split a skewed join key across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the prints when every lookup table partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Parsing a row costs far more than opening a file, so even a small log is split by row group.
    "spark.sql.files.openCostInBytes": "512k",
    # A job plans many similar stages, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Events expand to many times their on-disk size in a sort or a hash table. A batch also spans only a few days, so at
# Spark's default partition sizes only a few tasks would write and read each day.
_SMALL_TASK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.files.maxPartitionBytes": 32 << 20,
}


def build_session(
    app_name: str = "adtally", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default configuration, overridden by ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unsorted_writes(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily use concurrent writers, so a task writing at most ``max_partitions`` partitions skips the sort."""
    return overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_partitions + 1)}
    )


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce scan and shuffle partition sizes, unless the session's limits are already lower."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        key: str(limit)
        for key, limit in _SMALL_TASK_CONF.items()
        if parse_bytes(spark.conf.get(key)) > limit
    }
    return overridden(spark, overrides)


def run_concurrently(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run independent steps concurrently in the caller's job group. All steps finish before any error is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]:
            future.result()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
