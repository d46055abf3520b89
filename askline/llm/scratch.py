"""Intermediate tables for jobs whose shuffles are about as large as the corpus.

Tables are written to the shared ``spark.checkpoint.dir`` directory, so they survive executor loss.
Once a table is written, its upstream shuffle files are no longer needed and are cleaned up.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from askline.sources import files
from askline.sources.workspace import shared_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups, with the size checked after every row, bound reader memory when individual values are large.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Per session: the number of active writes and the shuffle cleanup setting before the first one started.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = Lock()


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fail if the path already exists."""
    spark = frame.sparkSession
    with _shuffle_cleanup_enabled(spark):
        frame.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def store(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a temporary table that is kept until the application ends."""
    spark = frame.sparkSession
    return write_table(
        frame, f"{files.make_temporary_folder(spark, shared_folder(spark))}/table"
    )


@contextmanager
def stored(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame to a temporary table that is deleted when the context exits."""
    spark = frame.sparkSession
    with files.temporary_folder(spark, shared_folder(spark)) as folder:
        yield write_table(frame, f"{folder}/table")


class RollingCheckpoint(AbstractContextManager):
    """A series of checkpoints in which each replaces the previous one. The last is deleted when the context exits."""

    def __init__(self) -> None:
        self._latest = ExitStack()

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame, which may read from the previous checkpoint, then delete that checkpoint."""
        with self._latest.pop_all():
            return self._latest.enter_context(stored(frame))

    def __exit__(self, *exc_info: object) -> None:
        self._latest.close()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is session-wide, so only the last concurrent write to finish restores it.
    """
    with _active_writes_lock:
        ref_count, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _active_writes[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _active_writes_lock:
            ref_count, original_value = _active_writes.pop(spark)
            if ref_count > 1:
                _active_writes[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)
