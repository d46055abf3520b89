"""Find each string's earliest match in hot buckets, where many near-duplicate or templated strings share a segment.

Near-duplicates share dozens of hot buckets. Buckets whose members have the same MinHash are merged into
a *bucket group* (the ``crowd`` column), so each string belongs to only a few groups. A group is ordered by
rank and split into bounded-size *tiles*. Each query string (``is_seeker``) scans tiles of candidates
(``is_rival``) in order and stops at its first match, which avoids comparing all pairs of near-duplicates.
Within a pair of tiles, a missing-chunk count prunes the pairs that share only a template.

Tiles are shuffled in *blocks*, and a text is shuffled once per *block pair* (the ``meeting`` column) it is in.
Block size therefore grows with group size, up to the amount of text a task can hold. The task processes
each block in *parts* of a few tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from askline.llm.batches import positions_within_runs, start_offsets, rebatch_by_group
from askline.llm.edit_distance import banded_distances, code_points
from askline.operators.frames import (
    aggregate,
    with_columns,
    collect_single_row,
    select_columns,
)
from askline.operators.lookup import Lookup
from askline.operators.ranking import number_rows
from askline.session import shuffle_width, task_rows

MATCHES_SCHEMA = "id bigint, match_id bigint, edits bigint"

_BLOCK_PAIR_KEY = ("crowd", "block", "rival_block")
_ROLE_COLUMNS = ("is_seeker", "is_rival")
_CHUNK_CHARS = 5
_BITS_PER_CHARACTER = 4
_FEWEST_TILE_ROWS, _MOST_TILE_ROWS = 8, 512
_TILE_GROWTH = 16
_PART_TILES = 4
_MOST_BLOCK_PARTS = 32
_CROWD_BLOCKS = 4
_SEATS_WORTH_A_TASK, _FEWEST_TASKS = 20_000, 8
_PAIRS_WORTH_A_COUNT, _TRIAL_ROWS = 4, 8


def collect_hot_buckets(members: DataFrame) -> DataFrame:
    """Return the bucket groups (``crowds``) of each ``id``, given its materialized ``bucket`` memberships."""
    bucket_groups = aggregate(
        members, ["bucket"], crowd="min(xxhash64(id))", is_shared="min(id) < max(id)"
    ).filter("is_shared")
    return aggregate(
        Lookup.of(bucket_groups).join(members, ["bucket"], "inner"),
        ["id"],
        crowds="collect_set(crowd)",
    )


def find_earliest_matches(
    strings: DataFrame,
    percent: int,
    tile_chars: int,
    wave_bytes: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield ``MATCHES_SCHEMA`` DataFrames that include each string's earliest match across its bucket groups.

    ``strings`` must be materialized and have the columns ``id``, ``rank``, ``string``, ``size`` and ``crowds``.
    ``materialize`` stores intermediate results. Each round limits the number of blocks searched so that it
    shuffles at most roughly ``wave_bytes`` of text, but always searches at least one block.
    """
    part_rows = f"({_PART_TILES} * least({tile_chars} DIV longest + {_FEWEST_TILE_ROWS}, {_MOST_TILE_ROWS}))"
    parts_per_block = f"least((members - 1) DIV ({_CROWD_BLOCKS} * {part_rows}) + 1, {_MOST_BLOCK_PARTS})"
    blocked_df = with_columns(
        _rank_bucket_members(strings),
        block=f"(seat - 1) DIV ({parts_per_block} * {part_rows})",
    )
    pending_df = members_df = materialize(
        blocked_df.select("id", "size", "crowd", "seat", "block")
    )
    texts_df = strings.select("id", "string", "crowds")
    start_block = 0
    search = partial(_search_batches, percent=percent, tile_chars=tile_chars)
    workload_aggs = {"seats": "count(*)", "chars": "sum(size)"}
    while (workload := collect_single_row(aggregate(pending_df, **workload_aggs)))[
        "seats"
    ]:
        stop_block = start_block + max(
            min(
                start_block * (_TILE_GROWTH - 1), wave_bytes // (2 * workload["chars"])
            ),
            1,
        )
        target_partitions = (
            workload["seats"] * (stop_block - start_block) // _SEATS_WORTH_A_TASK
            + _FEWEST_TASKS
        )
        queries_df = with_columns(
            pending_df,
            rival_block=f"explode(sequence({start_block}L, least(block, {stop_block - 1})))",
            is_seeker="true",
        )
        pair_keys_df = queries_df.select(*_BLOCK_PAIR_KEY).distinct()
        candidates_df = with_columns(
            members_df.withColumnRenamed("block", "rival_block"), is_seeker="false"
        )
        # Deduplicate so that a block paired with itself is shuffled once: its queries are also candidates.
        roles_df = aggregate(
            queries_df.unionByName(
                candidates_df.join(pair_keys_df, ["crowd", "rival_block"])
            ),
            [*_BLOCK_PAIR_KEY, "id", "seat"],
            is_seeker="max(is_seeker)",
            is_rival="NOT min(is_seeker)",
        )
        partitioned_df = roles_df.join(texts_df, "id").repartition(
            min(target_partitions, shuffle_width(strings.sparkSession)),
            *_BLOCK_PAIR_KEY,
        )
        block_pairs_df = with_columns(
            partitioned_df.sortWithinPartitions(*_BLOCK_PAIR_KEY, "seat"),
            meeting=f"xxhash64({', '.join(_BLOCK_PAIR_KEY)})",
        )
        matches_df = materialize(
            block_pairs_df.mapInArrow(search, f"crowd bigint, {MATCHES_SCHEMA}")
        )
        yield matches_df.drop("crowd")
        pending_df = pending_df.filter(f"block >= {stop_block}").join(
            matches_df, ["crowd", "id"], "anti"
        )
        start_block = stop_block


def find_first_matches(
    rows: pa.Table, percent: int, tile_chars: int = 1 << 18
) -> pa.Table:
    """Return each query's first candidate within the edit distance limit.

    ``rows`` must contain complete block pairs. Candidates are checked tile by tile, in batches of
    increasing size within each tile.
    """
    strings = rows["string"].to_numpy()
    lengths = pc.utf8_length(rows["string"]).to_numpy().astype(np.int64)
    match = np.full(len(rows), -1)
    edits = np.zeros(len(rows), np.int64)
    starts, counts = np.unique(rows["meeting"], return_index=True, return_counts=True)[
        1:
    ]
    candidate_iters = (
        _candidates(rows[pair_slice], percent, tile_chars, match[pair_slice])
        for pair_slice in map(slice, starts, starts + counts)
    )
    for tiles in zip_longest(*candidate_iters, fillvalue=np.empty((2, 0), np.int32)):
        queries, candidates = np.hstack(
            [int(start) + pairs for start, pairs in zip(starts, tiles)]
        )
        ranks = positions_within_runs(
            np.diff(np.flatnonzero(np.diff(queries, prepend=-1, append=-1)))
        )
        rank_limit = 2
        while len(queries):
            left = queries[ranks < rank_limit]
            right = candidates[ranks < rank_limit]
            limits = np.maximum(lengths[left], lengths[right]) * percent // 100
            distances = banded_distances(strings[left], strings[right], limits)
            hits = np.flatnonzero(distances <= limits)
            matched_queries, first_hits = np.unique(left[hits], return_index=True)
            match[matched_queries], edits[matched_queries] = (
                right[hits[first_hits]],
                distances[hits[first_hits]],
            )
            is_pending = (ranks >= rank_limit) & (match[queries] < 0)
            queries = queries[is_pending]
            candidates = candidates[is_pending]
            ranks = ranks[is_pending]
            rank_limit = 4 * rank_limit
    matched_rows = rows.select(["crowd", "id"]).filter(match >= 0)
    match_columns = (rows["id"].take(match[match >= 0]), edits[match >= 0])
    return pa.table(
        [*matched_rows.columns, *match_columns], ["crowd", "id", "match_id", "edits"]
    )


def _rank_bucket_members(strings: DataFrame) -> DataFrame:
    """Number each bucket group's rows by rank (``seat``), adding its size (``members``) and max length (``longest``)."""
    members_df = select_columns(strings, "id", "rank", "size", crowd="explode(crowds)")
    group_stats = Lookup.of(
        aggregate(members_df, ["crowd"], longest="max(size)", members="count(*)")
    )
    if group_stats.frame.filter(
        f"members > {task_rows(strings.sparkSession)}"
    ).isEmpty():
        window_prefix = "OVER (PARTITION BY crowd"
        window_aggs = {
            "longest": f"max(size) {window_prefix})",
            "members": f"count(*) {window_prefix})",
        }
        return with_columns(
            members_df,
            seat=f"row_number() {window_prefix} ORDER BY rank)",
            **window_aggs,
        )
    return group_stats.join(
        number_rows(members_df, ["rank"], ["crowd"], "seat"), ["crowd"]
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], percent: int, tile_chars: int
) -> Iterator[pa.RecordBatch]:
    """Search Arrow batches, combining small block pairs so that their edit distances are computed together."""
    for rows in rebatch_by_group(batches, "meeting", 2 * _PART_TILES * tile_chars):
        yield from _search_block_pairs(rows, percent, tile_chars)


def _search_block_pairs(
    rows: pa.Table, percent: int, tile_chars: int
) -> Iterator[pa.RecordBatch]:
    """Search block pairs larger than two parts individually, then the rest in a single batch."""
    starts, counts = np.unique(rows["meeting"], return_index=True, return_counts=True)[
        1:
    ]
    lengths = pc.utf8_length(rows["string"]).to_numpy()
    is_small = np.ones(len(rows), bool)
    for pair_slice in map(slice, starts, starts + counts):
        part_rows = _PART_TILES * _rows_per_tile(lengths[pair_slice], tile_chars)
        if pair_slice.stop - pair_slice.start > 2 * part_rows:
            is_small[pair_slice] = False
            yield from _search_large_block_pair(
                rows[pair_slice].combine_chunks(), part_rows, percent, tile_chars
            )
    if is_small.any():
        yield from find_first_matches(
            rows.filter(is_small), percent, tile_chars
        ).to_batches()


def _search_large_block_pair(
    meeting: pa.Table, part_rows: int, percent: int, tile_chars: int
) -> Iterator[pa.RecordBatch]:
    """Compare each part of the queries with successive parts of earlier candidates, dropping queries once matched."""
    ids = meeting["id"].to_numpy()
    texts = meeting.drop_columns(list(_ROLE_COLUMNS))
    queries, candidates = (np.flatnonzero(meeting[role]) for role in _ROLE_COLUMNS)
    for pending in np.split(queries, range(part_rows, len(queries), part_rows)):
        for start in range(0, len(candidates), part_rows):
            if pending.max(initial=0) <= candidates[start]:
                break
            row_indices = np.union1d(
                pending, part_candidates := candidates[start : start + part_rows]
            )
            part = texts.take(row_indices)
            for role, role_indices in zip(_ROLE_COLUMNS, (pending, part_candidates)):
                part = part.append_column(role, [np.isin(row_indices, role_indices)])
            matches = find_first_matches(part, percent, tile_chars)
            yield from matches.to_batches()
            pending = pending[~np.isin(ids[pending], matches["id"].to_numpy())]


def _rows_per_tile(lengths: np.ndarray, tile_chars: int) -> int:
    return min(tile_chars // int(lengths.max()) + _FEWEST_TILE_ROWS, _MOST_TILE_ROWS)


def _candidates(
    meeting: pa.Table, percent: int, tile_chars: int, match: np.ndarray
) -> Iterator[np.ndarray]:
    """For each candidate tile, yield the sorted row indices of (query, earlier candidate) pairs that may match.

    Queries that already have a ``match`` when a tile is reached are skipped. A pair that shares several
    bucket groups is compared only in the one with the lowest ID. An edit affects at most one chunk of a
    string, so the missing-chunk count is a lower bound on the edit distance.
    """
    strings = meeting["string"].to_numpy()
    lengths = pc.utf8_length(meeting["string"]).to_numpy().astype(np.int32)
    queries, all_candidates = (np.flatnonzero(meeting[role]) for role in _ROLE_COLUMNS)
    lower_groups = _lower_bucket_membership(meeting)
    max_edits = (lengths.astype(np.int64) * percent // 100).astype(np.int32)
    tile_rows = _rows_per_tile(lengths, tile_chars)
    # The chunk filter prunes nothing among near-duplicates, so test it on a sample before computing all signatures.
    sample = slice(None, None, len(meeting) // _TRIAL_ROWS + 1)
    signatures = None
    for candidates in np.split(
        all_candidates, range(tile_rows, len(all_candidates), tile_rows)
    ):
        queries = queries[
            (match[queries] < 0) & (queries > candidates.min(initial=len(meeting)))
        ]
        limits = np.maximum(max_edits[queries, None], max_edits[candidates])
        pair_mask = (candidates < queries[:, None]) & (
            np.abs(lengths[queries, None] - lengths[candidates]) <= limits
        )
        pair_mask &= lower_groups[queries] @ lower_groups[candidates].T == 0
        should_sample = signatures is None and np.count_nonzero(
            pair_mask
        ) > _PAIRS_WORTH_A_COUNT * len(meeting)
        if (
            should_sample
            and (
                _count_missing_chunks(
                    *_chunk_signatures(strings[sample], lengths[sample])
                )
                > max_edits[sample]
            ).mean()
            > 0.2
        ):
            signatures = _chunk_signatures(strings, lengths)
        if signatures is not None:
            pair_mask &= (
                _count_missing_chunks(signatures[0, queries], signatures[1, candidates])
                <= limits
            )
        left, right = np.nonzero(pair_mask)
        yield np.array([queries[left], candidates[right]], np.int32)


def _chunk_signatures(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return two hash bitmap matrices with a row per string: one for its non-overlapping chunks, one for all its n-grams."""
    codes = code_points("".join(strings))
    counts = np.maximum(lengths - _CHUNK_CHARS + 1, 0)
    row_indices = np.repeat(np.arange(len(lengths)), counts)
    positions = positions_within_runs(counts)
    hashes = np.zeros(max(len(codes) - _CHUNK_CHARS + 1, 0), np.uint32)
    for offset in range(_CHUNK_CHARS):
        hashes = (hashes + codes[offset : offset + len(hashes)]) * np.uint32(0x9E3779B1)
    signatures = np.zeros(
        (2, len(lengths), _BITS_PER_CHARACTER * int(lengths.max()) + 512), bool
    )
    bits = (
        hashes[start_offsets(lengths)[row_indices] + positions].astype(np.int64)
        * signatures.shape[2]
        >> 32
    )
    is_chunk = positions % _CHUNK_CHARS == 0
    signatures[0, row_indices[is_chunk], bits[is_chunk]] = signatures[
        1, row_indices, bits
    ] = True
    return signatures


def _count_missing_chunks(chunks: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """For each pair of strings, return a lower bound on how many chunks of the first are absent from the second."""
    return chunks.astype(np.float32) @ (~ngrams).astype(np.float32).T


def _lower_bucket_membership(meeting: pa.Table) -> np.ndarray:
    """Return a 0/1 membership matrix with a column for each bucket group whose ID is lower than the current one."""
    groups = meeting["crowds"].combine_chunks()
    group_ids = groups.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(groups)), groups.value_lengths())
    is_lower = group_ids < meeting["crowd"][0].as_py()
    distinct_ids, column_indices = np.unique(group_ids[is_lower], return_inverse=True)
    membership = np.zeros((len(meeting), len(distinct_ids)), np.float32)
    membership[row_indices[is_lower], column_indices] = 1
    return membership
