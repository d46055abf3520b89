"""Vectorised work on the Arrow batches of text that a task is given."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def chunks(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[slice]:
    """Runs of whole texts of about ``chunk_bytes``, so that working memory does not follow the batch size."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    cuts = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    return (
        slice(first, last) for first, last in pairwise([0, *cuts.tolist(), len(texts)])
    )


def map_texts(
    text: Column | str, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """A column computed by ``function`` from chunks of a text column, in which null is the empty text."""

    def over_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows].fill_null("")) for rows in chunks(texts)]
        )

    return F.arrow_udf(over_chunks, result_type)(text)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and how many each text has. Only ASCII white space separates words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets at which they start, followed by the total."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a series of runs starts when they are laid end to end."""
    return np.cumsum(lengths) - lengths


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """For runs laid end to end, each element's place in its own run."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, least_bytes: int
) -> Iterator[pa.Table]:
    """Rows that arrive group by group, in tables of about ``least_bytes`` or more that divide no group."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(part.nbytes for part in held) > least_bytes:
            rows = pa.Table.from_batches(held)
            if last_group := pc.index(rows[key], rows[key][-1]).as_py():
                yield rows[:last_group]
            held = rows[last_group:].to_batches()
    if held:
        yield pa.Table.from_batches(held)
