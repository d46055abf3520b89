"""Base class for file-source streaming jobs, and helpers to replay a stored table as a feed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from askline.config import DEFAULTS, Settings
from askline.functions.values import to_utc_date
from askline.operators.frames import aggregate, collect_single_row
from askline.schemas import RESCRAPE_SCHEMA, to_ddl
from askline.session import preferring, shuffle_width
from askline.sources import files
from askline.sources.incremental import BatchTable
from askline.sources.tables import Outputs

_BYTES_PER_TASK = 128 << 20
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class FolderStream(ABC):
    """A streaming job that reads new files from an inbox folder and writes tables under ``outputs``.

    Spark replays an interrupted micro-batch with the same batch ID, and every table overwrites
    a batch that is written again. This gives exactly-once semantics across restarts.
    """

    layout: ClassVar[Mapping[str, str]] = RESCRAPE_SCHEMA
    output_mode: ClassVar[str] = "append"

    def __init__(
        self, outputs: Outputs, inbox: str | None = None, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = outputs.spark
        self.outputs = outputs
        self.settings = settings
        self.inbox = inbox or outputs.path("inbox")

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``stream``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with an optional trigger, such as ``processingTime="1 minute"``."""
        files.make_folder(self.spark, self.inbox)
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        checkpoint_path = self.outputs.path(f"checkpoints/{type(self).__name__}")
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=checkpoint_path
        )

    def catch_up(self) -> None:
        """Process all available input, then stop.

        Listing parallelism is capped because Spark otherwise runs one task per file, whose overhead far exceeds the lookup.
        """
        with preferring(
            self.spark, {_LISTING_TASKS: self.spark.sparkContext.defaultParallelism}
        ):
            self.start(availableNow=True).awaitTermination()

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the inbox as new files."""
        df.write.mode("append").parquet(self.inbox)

    def replay(self, input_dfs: Iterable[DataFrame]) -> DataFrame:
        """Process the inputs one at a time, stopping the query after each, and return the job's result."""
        for df in input_dfs:
            self.deliver(df)
            self.catch_up()
        return self.result()

    def arrivals(self) -> DataFrame:
        return self.reader().schema(to_ddl(self.layout)).parquet(self.inbox)

    def reader(self) -> DataStreamReader:
        """Return a stream reader that splits a backlog into micro-batches of one wave of tasks each."""
        return self.spark.readStream.option(
            "maxBytesPerTrigger", _BYTES_PER_TASK * shuffle_width(self.spark)
        )

    def table(self, name: str, schema: StructType | str | None = None) -> BatchTable:
        return BatchTable(self.spark, self.outputs.path(name), schema)


def split_by_period(
    df: DataFrame, timestamp_column: str, num_periods: int = 3
) -> list[DataFrame]:
    """Split a DataFrame by ``timestamp_column`` into consecutive periods of whole UTC days."""
    return split_by_range(
        df, f"unix_date({to_utc_date(timestamp_column)})", num_periods
    )


def split_by_range(
    df: DataFrame, key_expr: str, num_ranges: int = 3
) -> list[DataFrame]:
    """Split a DataFrame into ascending, equal-width ranges of a non-null integer expression."""
    min_key, max_key = collect_single_row(
        aggregate(
            df,
            first=f"coalesce(min({key_expr}), 0)",
            last=f"coalesce(max({key_expr}), 0)",
        )
    )
    bounds = [
        min_key + (max_key - min_key + 1) * index // num_ranges
        for index in range(num_ranges + 1)
    ]
    return [
        df.filter(f"{key_expr} BETWEEN {start} AND {end - 1}")
        for start, end in zip(bounds, bounds[1:])
        if start < end
    ]
