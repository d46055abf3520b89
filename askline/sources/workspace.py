"""Store intermediate results in the shared folder set by ``spark.checkpoint.dir``.

No result is stored only on an executor, so results survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from askline.sources import files


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. It must be configured unless the session is local."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="askline-"))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no configured output path."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame, truncating its lineage and preserving its partitioning."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that later scans benefit from column pruning."""
    spark = frame.sparkSession
    folder = files.make_temporary_folder(spark, shared_folder(spark))
    frame.write.mode("append").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is retained so lost partitions can be recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
