"""Spark session defaults and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A report run or a single micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Active override values per (session, config key), with the newest first and the original value last.
_overrides: dict[tuple[SparkSession, str], list[str]] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str = "meterline",
    *,
    master: str | None = None,
    shuffle_partitions: int | None = None,
    split_bytes: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Unspecified settings fall back to spark-submit and the cluster configuration.

    `shuffle_partitions` is an upper bound, since adaptive query execution coalesces small partitions.
    `split_bytes` is the input split size per task.
    """
    optional_conf = {
        "spark.master": master,
        "spark.sql.shuffle.partitions": shuffle_partitions,
        "spark.sql.files.maxPartitionBytes": split_bytes,
    }
    explicit_conf = {
        key: value for key, value in optional_conf.items() if value is not None
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**DEFAULT_SETTINGS, **explicit_conf, **(settings or {})}
    ).getOrCreate()


@contextmanager
def using_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of the context.

    Contexts may overlap across threads. The original value is restored when the last one exits.
    """
    with _overrides_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        values = _overrides.setdefault((spark, key), [previous_value])
        values.insert(0, value)
    try:
        yield
    finally:
        with _overrides_lock:
            values.remove(value)
            if len(values) == 1:
                del _overrides[spark, key]
            spark.conf.set(key, values[0])


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent actions, at most `max_workers` at a time, and return their results in order.

    Overlapping actions uses capacity that would sit idle while one action's last tasks finish. If an action
    fails, those that have not started are cancelled and the error is raised.
    """
    pool = ThreadPoolExecutor(max_workers or max(len(actions), 1))
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
