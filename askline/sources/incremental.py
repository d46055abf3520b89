"""Parquet tables that are written incrementally in batches.

Each batch has its own folder and becomes visible only once it is committed. Rewriting a
batch overwrites it, so a retried or restarted job neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askline.operators.frames import with_columns, union
from askline.operators.lookup import Lookup
from askline.operators.ranking import top_n_single_shuffle
from askline.sources import files
from askline.sources.tables import write_parquet

_BATCH_PREFIX = "batch-"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table. If ``schema`` is set, it can be read before any batch is written."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return a DataFrame backed by the written files."""
        write_parquet(df, self._folder(batch_id))
        return self.spark.read.schema(df.schema).parquet(self._folder(batch_id))

    def batches(self, after: int = -1) -> list[int]:
        """Return the committed batch IDs greater than ``after``, in ascending order."""
        return [
            batch_id
            for batch_id in self._begun()
            if batch_id > after and self._is_finished(batch_id)
        ]

    def latest(self) -> int | None:
        """Return the latest committed batch ID, if any, without checking earlier batches."""
        return next(filter(self._is_finished, reversed(self._begun())), None)

    def next_batch(self) -> int:
        return 0 if (latest_id := self.latest()) is None else latest_id + 1

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        folders = [
            self._folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(*folders)
        if not folders:
            raise FileNotFoundError(f"there is no finished batch at {self.path}")
        return self.spark.read.parquet(*folders)

    def _begun(self) -> list[int]:
        names = files.list_folder(self.spark, self.path)
        return [
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]

    def _is_finished(self, batch_id: int) -> bool:
        return files.is_committed(self.spark, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id:09}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserting batches.

    Each batch writes only its changed rows. After ``max_pending`` batches the table is
    compacted into a snapshot to keep reads cheap. Keys must not be null.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_pending: int = 16

    @property
    def changes(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/changes")

    @property
    def snapshots(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/snapshots")

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or replace the rows of ``df``, which must have unique keys."""
        self.changes.write(batch_id, df)
        if batch_id - (self.snapshots.latest() or 0) >= self.max_pending:
            self.snapshots.write(batch_id, self.read())

    def read(self) -> DataFrame:
        if (snapshot_id := self.snapshots.latest()) is None:
            batch_ids = self.changes.batches()
            base_df, pending_ids = self.changes.read(batch_ids[:1]), batch_ids[1:]
        else:
            base_df, pending_ids = self.snapshots.read(
                [snapshot_id]
            ), self.changes.batches(after=snapshot_id)
        if not pending_ids:
            return base_df
        changes_table = BatchTable(self.spark, self.changes.path, base_df.schema)
        changes_df = union(
            with_columns(changes_table.read([batch_id]), _batch=str(batch_id))
            for batch_id in pending_ids
        )
        latest_df = top_n_single_shuffle(
            changes_df, ["_batch DESC"], 1, self.keys
        ).selectExpr(*base_df.columns)
        return union(
            [latest_df, self._without(base_df, changes_df.selectExpr(*self.keys))]
        )

    def _without(self, df: DataFrame, updated_keys_df: DataFrame) -> DataFrame:
        """Anti-join on the updated keys. Batches update few rows, so a single-column key avoids shuffling the rest."""
        if len(self.keys) > 1:
            return df.join(updated_keys_df, list(self.keys), "anti")
        return Lookup.stored(updated_keys_df).sifted_join(
            df, self.keys[0], "anti", balanced=True
        )


def exclude_existing_keys(
    new_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``new_df`` whose key is not in ``existing_df``, so that appends are idempotent."""
    return new_df.join(existing_df.selectExpr(key).distinct(), key, "anti").selectExpr(
        *new_df.columns
    )
