"""Skew-aware joins between a large DataFrame and a lookup table of unknown size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from askline.functions.sql import all_of
from askline.operators.frames import (
    aggregate,
    with_columns,
    collect_single_row,
    select_columns,
    union,
)
from askline.schemas import ROW_ID_COLUMNS
from askline.session import broadcast_bytes, shuffle_width, task_rows
from askline.sources.workspace import materialize

_SLOTS_PER_TASK = 16
_BLOOM_HASHES = 3


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table whose estimated size determines the join strategy.

    A table within ``spark.askline.broadcastBytes`` is broadcast. A larger one uses a
    sort-merge join, with hot keys salted across several tasks.
    """

    frame: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize a DataFrame and estimate its size."""
        return cls.stored(materialize(df))

    @classmethod
    def stored(cls, df: DataFrame) -> Lookup:
        """Wrap a DataFrame that is already cheap to rescan and estimate its size."""
        row_bytes = " + ".join(
            _bytes(field.name, field.dataType) for field in df.schema
        )
        size_bytes = (
            collect_single_row(aggregate(df, size=f"sum({row_bytes})"))["size"] or 0
        )
        return cls(df, size_bytes <= broadcast_bytes(df.sparkSession))

    def part(self, condition: str, /, *kept: str, **columns: str) -> Lookup:
        """Filter and project the table, rechecking whether a large table can now be broadcast."""
        df = select_columns(self.frame.filter(condition), *kept, **columns)
        return Lookup(df, True) if self.small else Lookup.stored(df)

    def renamed(self, /, **names: str) -> Lookup:
        """Return the lookup with the given columns renamed."""
        return Lookup(
            self.frame.toDF(*(names.get(name, name) for name in self.frame.columns)),
            self.small,
        )

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        balanced: bool = False,
    ) -> DataFrame:
        """Join ``df`` to this table; ``how`` is left, inner, semi or anti.

        Join keys use null-safe equality, as in ``groupBy``. Set ``balanced`` to skip
        skew detection when ``df`` is known to have no hot keys.
        """
        aliases = {key: f"_lookup_{key}" for key in keys}
        lookup_df = self.frame.withColumnsRenamed(aliases)
        if not (self.small or balanced) and (
            skewed_slots := _find_skewed_slots(df, keys)
        ):
            df = with_columns(
                df,
                _salt=f"pmod({_row_hash(df, keys)}, {_salt_count_expr(df, keys, skewed_slots)})",
            )
            salt_count = _salt_count_expr(
                lookup_df, list(aliases.values()), skewed_slots
            )
            lookup_df = with_columns(
                lookup_df, _lookup_salt=f"explode(sequence(0L, {salt_count} - 1))"
            )
            aliases["_salt"] = "_lookup_salt"
        condition = all_of(f"{key} <=> {alias}" for key, alias in aliases.items())
        strategy = "broadcast" if self.small else "merge"
        return df.join(lookup_df.hint(strategy), F.expr(condition), how).drop(
            "_salt", *aliases.values()
        )

    def sifted_join(
        self, df: DataFrame, key: str, how: str, balanced: bool = False
    ) -> DataFrame:
        """Join with a Bloom prefilter, for wide rows with a low match rate.

        If the table is too large to broadcast, a Bloom filter of its keys, sized to the broadcast limit,
        is broadcast instead, and only the rows that pass the filter are shuffled.
        """
        if self.small:
            return self.join(df, [key], how)
        word_index = (
            f"pmod(xxhash64({key}), {max(broadcast_bytes(df.sparkSession) // 16, 1)})"
        )
        bitmask = f"({' | '.join(f'shiftleft(1L, hash({key}, {seed}) & 63)' for seed in range(_BLOOM_HASHES))})"
        bloom_filter = materialize(
            aggregate(
                with_columns(self.frame, _word=word_index),
                ["_word"],
                _bits=f"bit_or({bitmask})",
            )
        )
        probed = df.join(
            F.broadcast(bloom_filter), F.expr(f"_word = {word_index}"), "left"
        )
        might_match = F.expr(f"(_bits & {bitmask}) <=> {bitmask}")
        candidates, unmatched = (
            probed.filter(condition).drop("_word", "_bits")
            for condition in (might_match, ~might_match)
        )
        joined = self.join(candidates, [key], how, balanced)
        return union([joined, unmatched]) if how in ("left", "anti") else joined


def _row_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Build a row hash expression for salting. It depends only on the row, so task retries are deterministic."""
    id_columns = [
        name for name in ROW_ID_COLUMNS if name in df.columns and name not in keys
    ]
    return f"xxhash64({', '.join(id_columns or df.columns)})"


def _slot_expr(df: DataFrame, keys: Sequence[str]) -> str:
    return f"pmod(xxhash64({', '.join(keys)}), {_SLOTS_PER_TASK * shuffle_width(df.sparkSession)})"


def _find_skewed_slots(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hash slot that exceeds the per-task row target to the number of tasks it needs.

    Counting rows in a fixed number of slots detects skew without shuffling the keys.
    """
    spark = df.sparkSession
    slot_counts = dict(
        aggregate(df, [_slot_expr(df, keys)], records="count(*)").collect()
    )
    rows_per_task = max(
        task_rows(spark), sum(slot_counts.values()) / shuffle_width(spark) / 2
    )
    return {
        slot: math.ceil(num_rows / rows_per_task)
        for slot, num_rows in slot_counts.items()
        if num_rows > rows_per_task
    }


def _salt_count_expr(
    df: DataFrame, keys: Sequence[str], skewed_slots: dict[int, int]
) -> str:
    entries = ", ".join(
        f"{slot}L, {num_tasks}L" for slot, num_tasks in skewed_slots.items()
    )
    return f"coalesce(try_element_at(map({entries}), {_slot_expr(df, keys)}), 1L)"


def _bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes(f"{expr}.{field.name}", field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _bytes("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + {item_bytes}), 8L)"
    return "8L"
