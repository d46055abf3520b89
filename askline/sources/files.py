"""Helpers for small files and folder listings, using Spark's Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Add the ``_SUCCESS`` marker if missing. Call after a write, since a cluster may have markers disabled."""
    if not is_committed(spark, folder):
        write_text(spark, f"{folder}/_SUCCESS", "")


def is_partially_written(spark: SparkSession, path: str) -> bool:
    """Return whether the path holds an uncommitted Spark write. Files from other tools never count as partial."""
    if is_committed(spark, path):
        return False
    return any(
        name.startswith(("_temporary", "part-")) for name in list_folder(spark, path)
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the path is not a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, excluding those that Spark's readers treat as hidden."""
    return [
        name for name in list_folder(spark, folder) if not name.startswith(("_", "."))
    ]


def move(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file into a folder, creating the folder if needed."""
    make_folder(spark, folder)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(
        hadoop_path, _resolve_hadoop_path(spark, f"{folder}/{hadoop_path.getName()}")[1]
    ):
        raise OSError(f"{path} could not be moved to {folder}")


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent}/staged-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the ``with`` block exits."""
    folder = make_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content.encode("utf-8"))
    finally:
        stream.close()
