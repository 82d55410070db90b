"""Helpers to create and configure Spark sessions and run independent jobs concurrently."""

import math
import threading
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Legs compress to under 20 bytes per row, so the default 4 MB minimum split leaves cores idle.
    "spark.sql.files.openCostInBytes": "512k",
    # A full run overflows the default codegen cache of 100 classes, causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
INITIAL_SHUFFLE_PARTITIONS_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# Grouping this many legs by their key uses under 300 MB of memory.
ROWS_PER_TASK = 1_000_000

_conf_requests: dict[tuple[SparkSession, str], list[int]] = {}
_conf_requests_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Query results do not depend on them."""
    builder = SparkSession.builder.appName("legwork")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def with_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> SparkSession:
    """Return a new session with the config of `spark` overridden by `settings`. None unsets a key.

    The original session is not modified, so jobs running on it concurrently are unaffected.
    """
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) == value:
            continue
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        if value is None:
            new_session.conf.unset(key)
        else:
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 64) -> Iterator[None]:
    """Temporarily enable concurrent file writers so partitioned writes skip the per-task sort.

    Once a task has `open_files` writers open, it falls back to sorting the remaining rows. Spark
    reads this setting only from the session, so it stays set there until the last active context
    exits. A value already set by the caller takes precedence.
    """
    with _request_conf_value(spark, MAX_FILE_WRITERS_KEY, open_files):
        yield


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily scale scan and shuffle partition counts with `rows` to limit the rows per task.

    Spark splits scans by bytes and uses a fixed number of shuffle partitions. Ten million legs fit
    in one split, and a task that groups them spills them all to disk. Values already set by the
    caller take precedence.
    """
    min_tasks = math.ceil(rows / ROWS_PER_TASK)
    leaf_parallelism = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    scan_partitions = max(
        min_tasks, int(leaf_parallelism or spark.sparkContext.defaultParallelism)
    )
    shuffle_partitions = max(
        min_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with _request_conf_value(
        spark, MIN_SCAN_PARTITIONS_KEY, scan_partitions
    ), _request_conf_value(spark, INITIAL_SHUFFLE_PARTITIONS_KEY, shuffle_partitions):
        yield


def run_concurrently(
    spark: SparkSession, steps: Collection[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently, so that small tables do not wait for large ones.

    Every step is allowed to finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def _request_conf_value(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Set `key` to the highest value any active context requests, unless the caller has set it."""
    with _conf_requests_lock:
        is_managed = (spark, key) in _conf_requests or spark.conf.get(key, None) is None
        if is_managed:
            requested_values = _conf_requests.setdefault((spark, key), [])
            requested_values.append(value)
            spark.conf.set(key, max(requested_values))
    try:
        yield
    finally:
        with _conf_requests_lock:
            if is_managed:
                requested_values.remove(value)
                if requested_values:
                    spark.conf.set(key, max(requested_values))
                else:
                    del _conf_requests[spark, key]
                    spark.conf.unset(key)
