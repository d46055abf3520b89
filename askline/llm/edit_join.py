"""Segment index for edit-distance joins (Li, Deng, Wang and Feng, "Pass-Join", 2011).

If a string is split into ``max_edits`` + 1 segments, ``max_edits`` edits leave at least one unchanged.
Each string is indexed by its segments. It also probes the index for strings up to ``max_edits``
characters shorter, using only the substrings that could align with a segment. Index and probe entries
are hashed into *buckets* by length, segment number and content, so matching strings share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from askline.functions.sql import array
from askline.llm.edit_distance import banded_distance, parity_sketch
from askline.llm.heavy_hitters import with_group_totals
from askline.llm.scratch import store
from askline.operators.frames import aggregate, with_columns, select_columns, union
from askline.operators.lookup import Lookup
from askline.session import shuffle_width

_MATCHES_PER_BATCH = 10_000


class Probe(NamedTuple):
    """An index lookup for ``segment`` of strings with ``shorter`` fewer characters, offset by ``shift`` positions."""

    shorter: int
    segment: int
    shift: int


@dataclass(frozen=True)
class SegmentIndex:
    """Pass-Join index. Buckets larger than ``bucket_rows`` are split to limit comparisons; results are unaffected."""

    max_edits: int
    bucket_rows: int

    @property
    def probes(self) -> list[Probe]:
        """The probes to generate for each string.

        Segment i only needs probing at offsets with at most i edits before it and ``max_edits`` - i after it.
        Probes with zero ``shorter`` and ``shift`` also serve as the string's own index entries.
        """
        max_edits = self.max_edits
        return [
            Probe(length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ]

    def buckets(self, string_expr: str, length_expr: str, scope: str = "0L") -> str:
        """Build a SQL array of bucket hashes, one per probe, from a string and its precomputed length."""
        return array(
            f"xxhash64({scope}, {length_expr} - {probe.shorter}, {probe.segment}, substring({string_expr}, {start}, {size}))"
            for probe, (start, size) in zip(self.probes, self._spans(length_expr))
        )

    def meetings(self, strings: DataFrame) -> DataFrame:
        """Explode the materialized ``buckets`` array, keeping buckets with an index entry and at least one other entry.

        Returns the other input columns plus ``probe``, ``bucket`` and ``members`` (the bucket's row count).
        """
        other_columns = [name for name in strings.columns if name != "buckets"]
        entries = strings.selectExpr(
            *other_columns, "posexplode(buckets) AS (probe, bucket)"
        )
        index_probe_ids = ", ".join(
            str(i)
            for i, probe in enumerate(self.probes)
            if not (probe.shorter or probe.shift)
        )
        counted = with_group_totals(
            entries,
            "bucket",
            members="count(*)",
            indexed=f"max(probe IN ({index_probe_ids}))",
        )
        return store(counted.filter("members > 1 AND indexed").drop("indexed"))

    def earlier_matches(self, candidates: DataFrame, strings: DataFrame) -> DataFrame:
        """Match each string to its lowest-ranked predecessor within ``max_edits``.

        Returns ``id``, ``match_id`` and ``edits``, omitting unmatched strings. ``strings`` must provide
        the ``id``, ``string`` and a unique ``rank`` for every string in ``candidates``.
        """
        members = self._uncrowded(candidates, strings).join(strings, "id")
        partitioned = members.repartition(shuffle_width(members.sparkSession), "bucket")
        partitioned = partitioned.sortWithinPartitions("bucket", "rank").select(
            "bucket", "id", "string"
        )
        verify = partial(_verify_candidates, max_edits=self.max_edits)
        matches = partitioned.mapInArrow(
            verify, "id bigint, match_id bigint, edits bigint"
        )
        ranked = matches.join(
            select_columns(strings, "rank", match_id="id"), "match_id"
        )
        best_matches = aggregate(
            ranked, ["id"], best="min(struct(rank, match_id, edits))"
        )
        return best_matches.select("id", "best.match_id", "best.edits")

    def _spans(self, length_expr: str) -> list[tuple[str, str]]:
        """Build SQL expressions for the 1-based start and the length of each probe's substring."""
        spans = []
        for length_diff, segment, shift in self.probes:
            start, end = (
                f"({length_expr} - {length_diff}) * {i}L DIV {self.max_edits + 1}"
                for i in (segment, segment + 1)
            )
            spans.append(
                (
                    f"INT(greatest({start} + {shift}, 0) + 1)",
                    f"INT(greatest({end} - {start}, 0))",
                )
            )
        return spans

    def _uncrowded(self, candidates: DataFrame, strings: DataFrame) -> DataFrame:
        """Split oversized buckets, such as those caused by templated lines, and return ``bucket`` and ``id``.

        Matching strings still match after removing their shared segment and the prefix and suffix
        common to the whole bucket, so the remainders are reindexed within that bucket. Splitting stops
        at remainders of 2 x ``max_edits`` characters, where the alphabet size bounds the distinct values.
        """
        start, size = (
            f"{array(exprs)}[probe]" for exprs in zip(*self._spans("length(rest)"))
        )
        is_oversized = f"members > {self.bucket_rows}"
        final_parts = [candidates.filter(f"NOT {is_oversized}")]
        oversized = candidates.filter(is_oversized)
        if not oversized.isEmpty():
            oversized = oversized.join(
                select_columns(strings, "id", rest="string"), "id"
            )
        while not oversized.isEmpty():
            remainders = store(
                select_columns(
                    oversized,
                    "bucket",
                    "id",
                    rest=f"overlay(rest, '', {start}, {size})",
                ).distinct()
            )
            trimmed = with_columns(
                _strip_bucket_affixes(remainders), size="length(rest)"
            )
            indexed = select_columns(
                trimmed,
                "id",
                "rest",
                buckets=self.buckets("rest", "size", scope="bucket"),
            )
            candidates = self.meetings(store(indexed))
            final_parts.append(
                candidates.filter(f"NOT ({is_oversized} AND {size} > 0)")
            )
            oversized = candidates.filter(f"{is_oversized} AND {size} > 0")
        return union(part.select("bucket", "id") for part in final_parts)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Yield verified matches within each bucket. Input rows must be sorted by bucket and rank."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buckets = (
        {row[1]: row[2] for row in members}
        for _, members in groupby(rows, key=lambda row: row[0])
    )
    matches = (
        match
        for members in buckets
        for match in _find_first_matches(members, max_edits)
    )
    for match_batch in batched(matches, _MATCHES_PER_BATCH):
        yield pa.record_batch(dict(zip(("id", "match_id", "edits"), zip(*match_batch))))


def _find_first_matches(
    strings_by_id: dict[int, str], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each string's first predecessor within ``max_edits``, if any. Sketches prune most pairs before alignment."""
    ids = list(strings_by_id)
    strings = list(strings_by_id.values())
    sketches = np.array([parity_sketch(string) for string in strings])
    for i in range(1, len(ids)):
        for j in np.flatnonzero(
            np.bitwise_count(sketches[:i] ^ sketches[i]) <= 2 * max_edits
        ):
            if (
                edits := banded_distance(strings[j], strings[i], max_edits)
            ) <= max_edits:
                yield ids[i], ids[j], edits
                break


def _strip_bucket_affixes(df: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix, then its common suffix, from ``rest``."""
    for _ in ("front", "back"):
        bounds = aggregate(df, ["bucket"], low="min(rest)", high="max(rest)")
        char_matches = "array_append(zip_with(split(low, ''), split(high, ''), (a, b) -> a <=> b), false)"
        offsets = Lookup.of(
            select_columns(
                bounds, "bucket", kept_from=f"array_position({char_matches}, false)"
            )
        )
        df = select_columns(
            offsets.join(df, ["bucket"]),
            "bucket",
            "id",
            rest="reverse(substring(rest, INT(kept_from)))",
        )
    return df
