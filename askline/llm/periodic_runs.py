"""Detect and collapse consecutively repeated passages, as found in spam and degenerate model output.

A *run* is a maximal span of words that repeats with some minimal period: no adjacent word extends it.
Runs never cross texts, so detection is a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askline.llm.batches import (
    to_bytes_and_offsets,
    map_texts,
    positions_within_runs,
    split_words,
    start_offsets,
)
from askline.llm.minimizers import find_runs_by_lag_scan, find_runs_by_minimizers

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` (3 or more) full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(f"min_repeats must be at least 3, not {self.min_repeats}")


def periodic_runs(text: Column | str, rule: RunRule = RunRule()) -> Column:
    """Return a struct with each text's ``runs``, ordered by ``start`` then ``period``, and its ``collapsed`` form.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Runs may overlap and nest.
    The collapsed text drops every word after the first period of any run and joins the rest with single spaces.
    Null, empty or blank text has no runs and collapses to an empty string. A text of n words is searched
    in full, for periods of any length, in roughly O(n log n) time and O(n) memory.
    """
    return map_texts(text, partial(_analyse_texts, rule=rule), _RESULT_SCHEMA)


def find_runs(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id`` and the fields of ``periodic_runs`` for every row.

    Duplicate rows and rows with a null ID each produce a result. Empty input gives empty output.
    """
    return documents.select(
        "doc_id", periodic_runs("text", rule).alias("found")
    ).select("doc_id", "found.*")


def collapse_repeats(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse the runs in ``text``, preserving the original formatting and all rows and columns.

    Each dropped word is removed with its leading whitespace, so line breaks and indentation around a run are
    kept and text without runs is unchanged. Null text stays null, and empty input gives empty output.
    """
    collapsed = map_texts("text", partial(_remove_repeats, rule=rule), "string")
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), collapsed))


def most_repeated_run(runs: str) -> str:
    """Build a SQL expression for the run with the highest length/period ratio: the first on ties, null if none."""
    is_better = "_run.length * _best.period > _best.length * _run.period"
    return f"aggregate({runs}, get({runs}, 0), (_best, _run) -> IF({is_better}, _run, _best))"


def _analyse_texts(texts: pa.Array, rule: RunRule) -> pa.Array:
    words, word_counts = split_words(texts)
    text_indices, *run_fields = runs = _detect_runs(
        words.dictionary_encode().indices.to_numpy(), word_counts, rule
    )
    run_structs = pa.StructArray.from_arrays(run_fields, ["start", "length", "period"])
    runs_by_text = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), run_structs
    )

    offsets = np.append(0, np.cumsum(word_counts))
    keep_mask = _word_keep_mask(runs, word_counts)
    kept_words = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(keep_mask))[offsets], words.filter(keep_mask)
    )
    return pa.StructArray.from_arrays(
        [runs_by_text, pc.binary_join(kept_words, pa.scalar(" ", words.type))],
        ["runs", "collapsed"],
    )


def _remove_repeats(texts: pa.Array, rule: RunRule) -> pa.Array:
    words, word_counts = split_words(texts)
    drop_indices = np.flatnonzero(
        ~_word_keep_mask(
            _detect_runs(
                words.dictionary_encode().indices.to_numpy(), word_counts, rule
            ),
            word_counts,
        )
    )
    data, offsets = to_bytes_and_offsets(texts)
    is_whitespace = _IS_WHITESPACE[data]
    is_boundary = np.append(is_whitespace, True)
    is_boundary[offsets] = True
    word_ends = np.flatnonzero(~is_whitespace & is_boundary[1:]) + 1
    # A text's first word is never dropped, so each removed range starts at the end of a word in the same text.
    mask_deltas = np.zeros(len(data) + 1, np.int8)
    mask_deltas[word_ends[drop_indices - 1]] += 1
    mask_deltas[word_ends[drop_indices]] -= 1
    kept_bytes = data[np.cumsum(mask_deltas[:-1], dtype=np.int8) == 0]
    cumulative_removed = np.append(
        0, np.cumsum(word_ends[drop_indices] - word_ends[drop_indices - 1])
    )
    new_offsets = (
        offsets
        - cumulative_removed[np.searchsorted(word_ends[drop_indices], offsets, "right")]
    )
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(kept_bytes)
    ).cast(texts.type)


def _word_keep_mask(runs: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return a mask over the words of all texts that is false for words in a run after its first period."""
    (text_indices, starts, lengths, periods), keep_mask = runs, np.ones(
        word_counts.sum(), bool
    )
    for start, length, period in zip(
        start_offsets(word_counts)[text_indices] + starts, lengths, periods
    ):
        keep_mask[start + period : start + length] = False
    return keep_mask


def _detect_runs(
    word_ids: np.ndarray, word_counts: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Find runs in dictionary-encoded words. Return them sorted, as four rows: text index, start, length, period."""
    size_order = np.argsort(-word_counts)
    sizes = word_counts[size_order] + 1
    text_offsets = start_offsets(sizes)
    tokens = np.repeat(~np.arange(len(word_counts), dtype=np.int32), sizes)
    tokens[
        np.repeat(text_offsets[np.argsort(size_order)], word_counts)
        + positions_within_runs(word_counts)
    ] = word_ids

    # A span also repeats at multiples of its period. Keep the first period found, which is the smallest.
    periods = {}
    thresholds = (rule.min_words, rule.min_repeats)
    for start, end, period in chain(
        find_runs_by_lag_scan(tokens, *thresholds),
        find_runs_by_minimizers(tokens, sizes, *thresholds),
    ):
        periods.setdefault((start, end), period)
    starts, ends = np.array(list(periods), np.int64).reshape(-1, 2).T
    text_ranks = np.searchsorted(text_offsets, starts, "right") - 1
    runs = np.array(
        [
            size_order[text_ranks],
            starts - text_offsets[text_ranks],
            ends - starts,
            list(periods.values()),
        ],
        np.int64,
    )
    return runs[:, np.lexsort(runs[[3, 1, 0]])]
