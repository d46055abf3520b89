"""Spark session helpers: session creation, configurable size limits and concurrent jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS = "spark.askline.taskRows"
BROADCAST_BYTES = "spark.askline.broadcastBytes"
WHOLE_FILE_BYTES = "spark.askline.wholeFileBytes"

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended config. The library also works with any other session."""
    return (
        SparkSession.builder.appName("askline")
        .config(map={**_RECOMMENDED_CONFIG, **(options or {})})
        .getOrCreate()
    )


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may hold."""
    return int(spark.conf.get(TASK_ROWS, "200000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which applies to a table's measured size."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


def whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a CSV export that a single task reads as one string."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(16 << 20)))


def shuffle_width(spark: SparkSession) -> int:
    """Return the number of partitions to use for expensive stages."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily apply tuning ``settings``, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Waits for all steps to finish before returning or raising, so no write is still running after a failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value with the tasks that use them, so executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_function(sc: SparkContext, function: Callable) -> Broadcast:
    """Broadcast a function and its dependencies for reuse across jobs. It is deserialized once per worker, not per task."""
    return sc.broadcast(_PickledPayload(cloudpickle.dumps(function)))


class _PickledPayload(bytes):
    """Pickled bytes that deserialize to the original object. A plain broadcast would pickle a function by reference."""

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (bytes(self),)
