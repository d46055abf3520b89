"""An exact edit-distance join whose threshold is a percentage of the longer string's length.

As in ``edit_join``, each string is indexed under more segments than its allowed edits, so some segments stay
intact. ``segment_cells`` finds the strings that contain them. Small buckets produce candidate pairs, which are
then verified. This is sufficient for any string with enough segments in small buckets. For the rest, members of
very large buckets, such as lines with a common prefix, are reindexed with shorter segments, enough of which may
fall outside the shared text. The remaining strings are mostly near duplicates and are handled by ``crowds``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askline.llm.batches import start_offsets, rebatch_by_group
from askline.llm.crowds import (
    MATCHES_SCHEMA,
    collect_hot_buckets,
    find_earliest_matches,
)
from askline.llm.edit_distance import banded_distances
from askline.llm.scratch import store, stored
from askline.llm.segment_cells import meetings
from askline.operators.frames import aggregate, with_columns, select_columns, union
from askline.operators.lookup import Lookup
from askline.session import shuffle_width

_REFINEMENT_FACTORS = (2, 4)
_LENGTH_CLASSES_PER_DOUBLING = 4
_HELD_BYTES, _ALIGNED_CHARS = 1 << 23, 1 << 22

Keep = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RelativeIndex:
    """An index that matches strings within ``percent`` edits per 100 characters of the longer string.

    The other settings limit the work per task and never affect the result: ``bucket_rows`` is the size above
    which a bucket is reindexed, ``cell_segments`` the segments covered by a cell, ``tile_chars`` the characters
    per hot-bucket tile, and ``wave_bytes`` the approximate amount of text shuffled in one pass.
    """

    percent: int
    bucket_rows: int = 2_000
    cell_segments: int = 1 << 21
    tile_chars: int = 1 << 18
    wave_bytes: int = 1 << 31

    def earlier_matches(self, strings: DataFrame) -> DataFrame:
        """For each ``id`` that matches a lower-ranked string, return the lowest-ranked ``match_id`` and its ``edits``.

        ``strings`` must be materialized and have the columns ``id``, ``string``, ``size`` and a unique ``rank``.
        """
        with ExitStack() as stack:

            def checkpoint(frame: DataFrame) -> DataFrame:
                return stack.enter_context(stored(frame))

            pairs, members = self._candidates(strings, checkpoint)
            hot_buckets = checkpoint(collect_hot_buckets(members))
            candidate_ids = union(
                [
                    select_columns(pairs, id="explode(array(id, other))"),
                    hot_buckets.select("id"),
                ]
            )
            texts = checkpoint(
                _filter_by_ids(strings, candidate_ids).select(
                    "id", "rank", "size", "string"
                )
            )
            hot_texts = checkpoint(texts.join(hot_buckets, "id"))
            hot_matches = find_earliest_matches(
                hot_texts, self.percent, self.tile_chars, self.wave_bytes, checkpoint
            )
            matches = union([self._verified(pairs, texts), *hot_matches])
            ranked = matches.join(
                select_columns(texts, "rank", match_id="id"), "match_id"
            )
            earliest = aggregate(
                ranked, ["id"], best="min(struct(rank, match_id, edits))"
            )
            return store(earliest.select("id", "best.match_id", "best.edits"))

    def _candidates(
        self, strings: DataFrame, checkpoint: Keep
    ) -> tuple[DataFrame, DataFrame]:
        """Return candidate pairs (``id``, ``other``) and the members of hot buckets that may contain more matches."""
        segment_matches = self._meetings(strings, 1, checkpoint)
        required_counts = checkpoint(_required_segment_matches(segment_matches))
        members = checkpoint(
            aggregate(
                segment_matches.filter("is_crowded"),
                ["other AS bucket", "id"],
                segments="max(segments)",
            )
        )
        unresolved = required_counts.filter("needed <= 0")
        pairs = [_pairs(segment_matches, required_counts)]
        members = checkpoint(_filter_unresolved_buckets(members, unresolved))
        large_buckets = Lookup.of(
            aggregate(members, ["bucket"], rows="count(*)").filter(
                f"rows > {self.bucket_rows}"
            )
        )
        if not large_buckets.frame.isEmpty():
            to_reindex = checkpoint(large_buckets.join(members, ["bucket"], "semi"))
            strings = checkpoint(_filter_by_ids(strings, to_reindex))
            for refinement_factor in _REFINEMENT_FACTORS:
                segment_matches = self._meetings(strings, refinement_factor, checkpoint)
                required_counts = checkpoint(_required_segment_matches(segment_matches))
                pairs.append(
                    _pairs(segment_matches, required_counts).filter("needed > 0")
                )
                if (
                    unresolved := checkpoint(
                        required_counts.filter("needed <= 0").join(
                            unresolved, "id", "semi"
                        )
                    )
                ).isEmpty():
                    break
            members = checkpoint(
                union(
                    [
                        large_buckets.join(members, ["bucket"], "anti"),
                        _filter_unresolved_buckets(to_reindex, unresolved),
                    ]
                )
            )
        return checkpoint(union(pairs).select("id", "other").distinct()), members

    def _meetings(
        self, strings: DataFrame, refinement_factor: int, checkpoint: Keep
    ) -> DataFrame:
        return union(
            map(
                checkpoint,
                meetings(
                    strings,
                    self.percent,
                    refinement_factor,
                    self.cell_segments,
                    self.wave_bytes,
                ),
            )
        )

    def _verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify candidate pairs and return the matches as ``MATCHES_SCHEMA`` rows.

        Pairs of similar length are sent to the same tasks so that they can be aligned in batches.
        """
        num_partitions = shuffle_width(pairs.sparkSession)
        rows = _batch_candidate_pairs(pairs, texts, self.percent).join(texts, "id")
        partitioned = rows.repartition(
            num_partitions,
            "length_class",
            F.expr(f"pmod(xxhash64(hub), {num_partitions // 16 + 1})"),
        )
        sorted_rows = partitioned.sortWithinPartitions("length_class", "hub", "rank")
        grouped_rows = select_columns(
            sorted_rows,
            "id",
            "size",
            "string",
            "others",
            lot="xxhash64(length_class, hub)",
        )
        return grouped_rows.mapInArrow(
            partial(_align_pairs, percent=self.percent), MATCHES_SCHEMA
        )


def _batch_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Group candidate pairs, returning the IDs each group needs and the ``others`` to align each ID with.

    Near duplicates produce many pairs from few strings. Strings with the same ``length_class`` and lowest
    paired ID (``hub``) therefore form a group (``lot``), so a text is shuffled once per group, not once per pair.
    """
    adjacency = select_columns(
        aggregate(pairs, ["id"], others="collect_list(other)").join(
            texts.select("id", "size"), "id"
        ),
        "id",
        "others",
        hub="least(id, array_min(others))",
        length_class=f"INT(log2(size * {percent}L DIV 100 + 1) * {_LENGTH_CLASSES_PER_DOUBLING})",
    )
    candidates_expr = "transform(others, other -> struct(other AS id, CAST(NULL AS ARRAY<BIGINT>) AS others))"
    members = adjacency.selectExpr(
        "length_class",
        "hub",
        f"inline(array_append({candidates_expr}, struct(id, others)))",
    )
    return aggregate(
        members, ["length_class", "hub", "id"], others="flatten(collect_list(others))"
    )


def _required_segment_matches(segment_matches: DataFrame) -> DataFrame:
    """For each ``id`` with segments in hot buckets, count the remaining segments a match must share (``needed``)."""
    return aggregate(
        segment_matches.filter("is_crowded AND segments > 0"),
        ["id"],
        needed="max(spare) - sum(segments)",
    )


def _pairs(segment_matches: DataFrame, required_counts: DataFrame) -> DataFrame:
    shared_counts = aggregate(
        segment_matches.filter("NOT is_crowded"),
        ["id", "other", "spare"],
        segments="sum(segments)",
    )
    return with_columns(
        shared_counts.join(required_counts, "id", "left"),
        needed="coalesce(needed, spare)",
    ).filter("segments >= needed")


def _filter_unresolved_buckets(members: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Return the members of buckets containing a segment of any string that small buckets alone cannot resolve."""
    unresolved_members = members.filter("segments > 0").join(unresolved, "id", "semi")
    return Lookup.of(unresolved_members.select("bucket").distinct()).join(
        members, ["bucket"], "semi"
    )


def _filter_by_ids(strings: DataFrame, ids: DataFrame) -> DataFrame:
    return Lookup.of(ids.select("id").distinct()).sifted_join(
        strings, "id", "inner", balanced=True
    )


def _align_pairs(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs within the edit threshold. Rows must be grouped by ``lot`` and sorted by rank in each group."""
    for rows in rebatch_by_group(batches, "lot", _HELD_BYTES):
        ids, sizes, strings = (
            rows[name].to_numpy() for name in ("id", "size", "string")
        )
        pairs = _pair_row_indices(rows)
        pairs = pairs[:, np.argsort(sizes[pairs[0]], kind="stable")]
        chunk_ids = start_offsets(sizes[pairs[0]].astype(np.int64)) // _ALIGNED_CHARS
        for left_indices, right_indices in np.split(
            pairs, np.flatnonzero(np.diff(chunk_ids)) + 1, axis=1
        ):
            max_edits = sizes[left_indices].astype(np.int64) * percent // 100
            edits = banded_distances(
                strings[left_indices], strings[right_indices], max_edits
            )
            later_ids = ids[np.maximum(left_indices, right_indices)]
            earlier_ids = ids[np.minimum(left_indices, right_indices)]
            yield pa.record_batch(
                {"id": later_ids, "match_id": earlier_ids, "edits": edits}
            ).filter(edits <= max_edits)


def _pair_row_indices(rows: pa.Table) -> np.ndarray:
    """Return a 2 x n array of row indices that pairs each row with each of its ``others`` in the same ``lot``."""
    candidate_ids = rows["others"].combine_chunks()
    group_codes = np.unique(rows["lot"], return_inverse=True)[1]
    unique_ids, id_codes = np.unique(rows["id"], return_inverse=True)
    left_indices = np.repeat(np.arange(len(rows)), candidate_ids.value_lengths())
    keys = group_codes * len(unique_ids) + id_codes
    order = np.argsort(keys)
    lookup_keys = group_codes[left_indices] * len(unique_ids) + np.searchsorted(
        unique_ids, candidate_ids.flatten()
    )
    return np.array([left_indices, order[np.searchsorted(keys[order], lookup_keys)]])
