"""Aggregations and joins on 64-bit keys that are too numerous to shuffle as individual rows.

A corpus has about as many n-grams as words, and one Spark row per n-gram would be several times the
size of the text. Instead, each task sorts its keys, range-partitions them into *shards*, and emits each
range as a single row, a *packet*, whose columns are compressed arrays. Spark shuffles packets by shard.
Keys are hashes and each task emits a key only once, so hot keys do not skew the shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askline.llm.scratch import stored
from askline.operators.frames import union

Arrays = dict[str, np.ndarray]
Row = dict[str, object]

_ASCENDING = b"a"
_HASHES = b"u"
_INTEGERS = b"i"
_FLOATS = b"f"


def compress(values: np.ndarray) -> bytes:
    """Compress an array of uint64 hashes, int64 or float64 into a single binary value.

    Sorted hashes are delta-encoded. Numbers are byte-shuffled, which groups their zero bytes together.
    """
    encoding = values.dtype.kind.encode()
    if encoding == _HASHES and (values[1:] >= values[:-1]).all():
        encoding = _ASCENDING
        values = np.diff(values, prepend=np.uint64(0))
    data = (
        values
        if encoding == _HASHES
        else np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    )
    return encoding + zstandard.compress(data.tobytes(), 1)


def decompress(payload: bytes) -> np.ndarray:
    encoding = payload[:1]
    data = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8)
    if encoding == _HASHES:
        return data.view(np.uint64)
    values = (
        data.reshape(8, -1)
        .T.ravel()
        .view(
            {_ASCENDING: np.uint64, _INTEGERS: np.int64, _FLOATS: np.float64}[encoding]
        )
    )
    return np.cumsum(values) if encoding == _ASCENDING else values


def to_packets(keys: np.ndarray, arrays: Arrays, shards: int) -> Iterator[Row]:
    """Split arrays aligned with ascending ``keys`` into one packet per non-empty shard."""
    shard_ids = (keys >> 32) * shards >> 32
    for start, end in pairwise(
        [*np.flatnonzero(_differs_from_previous(shard_ids)).tolist(), len(keys)]
    ):
        yield {"shard": int(shard_ids[start])} | {
            name: compress(values[start:end]) for name, values in arrays.items()
        }


def concat_packets(packets: Sequence[Row], *names: str) -> Arrays:
    """Decompress and concatenate the named arrays of one or more packets."""
    return {
        name: np.concatenate([decompress(packet[name]) for packet in packets])
        for name in names
    }


def sum_by_key(keys: np.ndarray, arrays: Arrays) -> tuple[np.ndarray, Arrays]:
    """Return the sorted distinct keys and per-key sums. Hashes are determined by the key, so they are not summed."""
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(_differs_from_previous(keys))
    return keys[group_starts], {
        name: (
            values[order[group_starts]]
            if values.dtype == np.uint64
            else np.add.reduceat(values[order], group_starts)
        )
        for name, values in arrays.items()
    }


def flat_map_rows(
    frame: DataFrame, function: Callable[[Row], Iterable[Row]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows. Input rows are large, so they are converted one at a time."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            yield pa.RecordBatch.from_pylist(list(function(row)), arrow_schema)

    return frame.mapInArrow(map_batches, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


@dataclass(frozen=True)
class ShardedTable:
    """A key-value table with one row per non-empty shard: ``shard``, an ascending ``key`` array, and value arrays."""

    frame: DataFrame
    shards: int

    @property
    def values(self) -> list[str]:
        return [name for name in self.frame.columns if name not in ("shard", "key")]

    def answer(
        self, blocks: DataFrame, get_keys: Callable[[Row], np.ndarray]
    ) -> DataFrame:
        """Look up each block's distinct keys and return the values as packets. Missing keys get zeros."""
        shards = self.shards

        def build_requests(block: Row) -> Iterator[Row]:
            keys = np.sort(get_keys(block))
            keys = keys[_differs_from_previous(keys)]
            return (
                packet | {"block": block["block"]}
                for packet in to_packets(keys, {"key": keys}, shards)
            )

        requests = flat_map_rows(
            blocks, build_requests, "block bigint, shard bigint, key binary"
        )
        schema = ", ".join(
            [
                "block bigint",
                "shard bigint",
                *(f"{name} binary" for name in self.values),
            ]
        )
        return self._reply(requests, schema)

    def _reply(self, requests: DataFrame, schema: str) -> DataFrame:
        value_columns = self.values
        arrow_schema = ddl_to_arrow_schema(schema)

        def lookup_in_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
            empty_packet = dict.fromkeys(
                ("key", *value_columns), compress(np.empty(0, np.int64))
            )
            shard_arrays = concat_packets(
                shard.to_pylist() or [empty_packet], "key", *value_columns
            )
            # Append a sentinel entry that supplies zeros for missing keys.
            sentinel_index = len(shard_arrays["key"])
            shard_arrays = {
                name: np.append(values, values.dtype.type(0))
                for name, values in shard_arrays.items()
            }
            responses = shard_requests.to_pylist()
            for request in responses:
                keys = decompress(request.pop("key"))
                indices = np.searchsorted(shard_arrays["key"][:sentinel_index], keys)
                indices[shard_arrays["key"][indices] != keys] = sentinel_index
                request |= {
                    name: compress(shard_arrays[name][indices])
                    for name in value_columns
                }
            return pa.Table.from_pylist(responses, arrow_schema)

        return (
            requests.groupBy("shard")
            .cogroup(self.frame.groupBy("shard"))
            .applyInArrow(lookup_in_shard, schema)
        )


@contextmanager
def join_blocks(
    blocks: DataFrame,
    questions: Sequence[tuple[ShardedTable, Callable[[Row], np.ndarray]]],
    function: Callable[[Row, list[Arrays]], Iterable[Row]],
    schema: str,
) -> Iterator[DataFrame]:
    """Look up each block's keys in sharded tables and build output rows from the results.

    ``blocks`` must be materialized and have a unique ``block`` column. Each entry of ``questions`` is a
    lookup: a table and a function returning a block's keys, which may be unsorted and contain duplicates.
    ``function`` receives the block and, for each lookup, the table's values aligned with those keys.
    The result is only valid inside the ``with`` block.
    """
    arrow_schema = ddl_to_arrow_schema(schema)
    lookups = [(table.values, get_keys) for table, get_keys in questions]

    def process_block(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        (block,), packets = (
            block_rows.to_pylist(),
            responses.sort_by("shard").to_pylist(),
        )
        results = []
        for lookup_id, (value_columns, get_keys) in enumerate(lookups):
            inverse_indices = np.unique(get_keys(block), return_inverse=True)[1]
            distinct = concat_packets(
                [packet for packet in packets if packet["question"] == lookup_id],
                *value_columns,
            )
            results.append(
                {name: values[inverse_indices] for name, values in distinct.items()}
            )
        return pa.Table.from_pylist(list(function(block, results)), arrow_schema)

    # Run the lookups sequentially so that only one has its requests on disk at a time.
    with ExitStack() as stack:
        responses = union(
            stack.enter_context(stored(table.answer(blocks, get_keys))).withColumn(
                "question", F.lit(lookup_id)
            )
            for lookup_id, (table, get_keys) in enumerate(questions)
        )
        yield blocks.groupBy("block").cogroup(responses.groupBy("block")).applyInArrow(
            process_block, schema
        )


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]
