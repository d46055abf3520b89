"""A length-aware substring index that is built and probed inside Spark tasks.

Emitting a row per substring would expand the text about twentyfold, and almost none of those rows would
match. A segment can only match in a string of similar length, near its own position. The index is therefore
partitioned into *cells* by length *tier* and position window, and each string sends a cell only the relevant
slice of its text. A task streams a cell from the longest string to the shortest, as in Pass-Join
(Li et al., 2011), evicts segments that can no longer pass the length filter, and emits only the matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from askline.functions.sql import case_when, struct
from askline.llm.batches import (
    chunks,
    to_bytes_and_offsets,
    positions_within_runs,
    start_offsets,
)
from askline.llm.edit_distance import code_points
from askline.operators.frames import aggregate, with_columns, select_columns
from askline.session import shuffle_width

# A bucket holds the strings that contain a given segment. Above this size it is crowded and not expanded into pairs.
SMALL_BUCKET = 16

_WINDOWS_PER_TIER, _FEWEST_SEGMENTS = 3, 12
_CHUNK_BYTES, _ENTRIES_AT_ONCE = 1 << 16, 400_000
_ROW_BYTES, _TASK_BYTES = 40, 1 << 27
_BASE, _MIXER = 0x9E3779B1, np.uint32(0x85EBCA6B)
_MINHASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Low bits of a bucket hash reserved for sorting entries by bucket, then by arrival order.
_ARRIVAL_BITS = 28
_ENTRY_DTYPE = np.dtype(
    [
        ("bucket", "<u8"),
        ("name", "<i8"),
        ("id", "<i8"),
        ("size", "<i4"),
        ("place", "<i4"),
        ("own", "?"),
    ]
)
_CANDIDATES_SCHEMA = (
    "id bigint, other bigint, is_crowded boolean, spare bigint, segments bigint"
)


class LengthTier(NamedTuple):
    """Strings of ``low`` to ``high`` characters, indexed by segments of length ``width``.

    Each window covers ``span`` characters and has ``parts`` cells. Cell ids start at ``first_cell``.
    """

    low: int
    high: int
    width: int
    span: int
    parts: int
    first_cell: int

    @property
    def next_cell(self) -> int:
        return (
            self.first_cell
            + -(-(self.high // self.width * self.width) // self.span) * self.parts
        )


def meetings(
    strings: DataFrame,
    percent: int,
    granularity: int,
    cell_segments: int,
    wave_bytes: int,
) -> Iterator[DataFrame]:
    """Find candidate pairs by matching each string's segments against strings of equal or shorter length.

    ``strings`` has the columns ``id``, ``string`` and ``size``. The segment width gives each string more segments
    than its edit budget (``percent`` of its length), and is then divided by ``granularity``. A true match
    contains at least ``spare`` segments: the segment count minus the edit budget.

    Each output row counts the ``segments`` of ``id`` that occur in string ``other``. If ``is_crowded``, ``other`` is
    instead a bucket containing ``id``, and ``segments`` counts that string's own segments in it, possibly zero.
    Crowded buckets are keyed by a MinHash of their members, so the hundreds shared by near duplicates merge
    into one or two.

    Yields one DataFrame per wave of cells. Materializing them sequentially keeps only one wave's shuffle on disk.
    """
    spark = strings.sparkSession
    counts = dict(aggregate(strings, ["size"], strings="count(*)").collect())
    if not (tiers := plan_tiers(counts, percent, granularity, cell_segments)):
        yield spark.createDataFrame([], _CANDIDATES_SCHEMA)
        return
    for cells, shuffle_bytes in plan_waves(counts, tiers, percent, wave_bytes):
        num_partitions = min(
            max(shuffle_width(spark), shuffle_bytes // _TASK_BYTES), len(cells)
        )
        pieces = _slice_by_cell(strings, tiers, percent, cells).repartitionById(
            num_partitions, "cell"
        )
        ordered = with_columns(
            pieces, turn="shiftleft(BIGINT(cell), 32) - size"
        ).sortWithinPartitions("turn", "id")
        yield ordered.drop("turn").mapInArrow(
            partial(_search_cells, tiers=tiers, percent=percent), _CANDIDATES_SCHEMA
        )


def plan_tiers(
    counts: Mapping[int, int], percent: int, granularity: int, cell_segments: int
) -> list[LengthTier]:
    """Plan tiers from a length histogram so that each cell has at most about ``cell_segments`` active segments.

    As the string count grows, windows shrink to a single segment. Beyond that, they are hash-partitioned.
    """
    sizes = np.array(sorted(counts), np.int64)
    cumulative = np.cumsum([0, *map(counts.get, sizes.tolist())])
    active_counts = (
        cumulative[1:]
        - cumulative[np.searchsorted(sizes, sizes - sizes * percent // 100)]
    )
    tiers, high = [], 0
    while high < sizes.max(initial=0):
        low = int(sizes[sizes > high][0])
        high = low * 3 // 2
        in_tier = (low <= sizes) & (sizes <= high)
        width = max(
            int((sizes[in_tier] // (sizes[in_tier] * percent // 100 + 1)).min())
            // granularity,
            1,
        )
        default_segments = max(-(-high // width // _WINDOWS_PER_TIER), _FEWEST_SEGMENTS)
        max_active = int(active_counts[in_tier].max())
        span = width * max(min(default_segments, cell_segments // max_active), 1)
        tiers.append(
            LengthTier(
                low,
                high,
                width,
                span,
                -(-max_active // cell_segments),
                tiers[-1].next_cell if tiers else 0,
            )
        )
    return tiers


def plan_waves(
    counts: Mapping[int, int],
    tiers: Sequence[LengthTier],
    percent: int,
    wave_bytes: int,
) -> list[tuple[range, int]]:
    """Group cells into waves and return each wave's cell range and estimated shuffle size in bytes.

    A wave targets ``wave_bytes`` or half the total text size, whichever is larger. Narrow windows overlap,
    so the total shuffle for a large corpus is several times the size of its text.
    """
    sizes, frequencies = np.array(list(counts.items()), np.int64).T
    cell_bytes = []
    for tier in tiers:
        in_range = (tier.low - tier.low * percent // 100 <= sizes) & (
            sizes <= tier.high
        )
        padded_span = tier.span + tier.high * percent * 3 // 200
        rows_per_window, piece_length = (
            (1, padded_span)
            if tier.parts == 1
            else (padded_span - tier.width + 1, tier.width)
        )
        num_windows = frequencies[in_range] @ sizes[in_range] // tier.span + 1
        num_cells = tier.next_cell - tier.first_cell
        cell_bytes += [
            num_windows * rows_per_window * (piece_length + _ROW_BYTES) // num_cells
        ] * num_cells
    wave_ids = start_offsets(np.array(cell_bytes)) // max(
        sizes @ frequencies // 2, wave_bytes
    )
    wave_starts = np.unique(wave_ids, return_index=True)[1].tolist()
    return [
        (range(start, stop), int(sum(cell_bytes[start:stop])))
        for start, stop in pairwise([*wave_starts, len(cell_bytes)])
    ]


def _slice_by_cell(
    strings: DataFrame, tiers: Sequence[LengthTier], percent: int, cells: range
) -> DataFrame:
    """Explode each string into the ``piece`` and ``start`` offset needed by each relevant ``cell`` in ``cells``.

    With k edits, a segment of the longer string shifts at most k positions left and k / 2 positions right.
    """
    tiers = [
        tier
        for tier in tiers
        if tier.first_cell < cells.stop and cells.start < tier.next_cell
    ]
    tier_exprs = (
        f"IF(size BETWEEN {tier.low - tier.low * percent // 100} AND {tier.high}, {tier_index}, NULL)"
        for tier_index, tier in enumerate(tiers)
    )
    layouts = (
        (
            f"tier = {tier_index}",
            struct(
                **{
                    name: str(getattr(tier, name))
                    for name in (*LengthTier._fields, "next_cell")
                }
            ),
        )
        for tier_index, tier in enumerate(tiers)
    )
    with_tier = select_columns(
        strings, "id", "size", "string", tier=f"explode(array({', '.join(tier_exprs)}))"
    )
    with_layout = with_columns(
        with_tier.filter("tier IS NOT NULL"), layout=case_when(layouts)
    ).select("*", "layout.*")
    with_edits = with_columns(
        with_layout,
        edits=f"INT(least(size * 100L DIV {100 - percent}, high) * {percent} DIV 100)",
    )
    last_window = (
        "least((size - width + edits) DIV span, (next_cell - first_cell) DIV parts - 1)"
    )
    windows = with_columns(
        with_columns(with_edits, window=f"explode(sequence(0, INT({last_window})))"),
        first="greatest(window * span - edits, 0)",
        last="least((window + 1) * span + INT(edits DIV 2), size) - width",
    )
    wave_windows = windows.filter(
        f"first_cell + window * parts BETWEEN {cells[0]} - parts + 1 AND {cells[-1]}"
    )
    # A hash-partitioned window needs one row per substring.
    starts = with_columns(
        wave_windows,
        start="explode(IF(parts = 1, array(first), sequence(first, last)))",
    )
    pieces = with_columns(
        starts,
        piece="substr(string, start + 1, IF(parts = 1, last - first, 0) + width)",
    )
    cell_expr = "first_cell + window * parts + IF(parts = 1, 0, INT(pmod(xxhash64(piece), parts)))"
    return select_columns(
        pieces, "id", "size", "start", "piece", cell=cell_expr
    ).filter(f"cell BETWEEN {cells[0]} AND {cells[-1]}")


def _search_cells(
    batches: Iterator[pa.RecordBatch], tiers: Sequence[LengthTier], percent: int
) -> Iterator[pa.RecordBatch]:
    for cell, cell_chunks in groupby(
        _chunk_by_cell(batches), key=lambda rows: rows["cell"][0].as_py()
    ):
        tier = next(tier for tier in tiers if cell < tier.next_cell)
        index = _CellIndex(tier, (cell - tier.first_cell) // tier.parts, percent)
        for rows in cell_chunks:
            if index.add(rows):
                yield from index.report(rows["size"][-1].as_py())
        yield from index.report(0)


def _chunk_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into single-cell chunks small enough to process within the CPU cache."""
    for batch in batches:
        for start, count in zip(
            *np.unique(batch["cell"], return_index=True, return_counts=True)[1:]
        ):
            rows = batch.slice(start, count)
            yield from (rows[chunk] for chunk in chunks(rows["piece"], _CHUNK_BYTES))


class _CellIndex:
    """Index of a cell's active segments and of the substrings that passed a Bloom filter over them."""

    def __init__(self, tier: LengthTier, window: int, percent: int) -> None:
        self._tier, self._percent = tier, percent
        self._window = range(window * tier.span, (window + 1) * tier.span)
        self._keep(np.empty(0, _ENTRY_DTYPE))

    def add(self, rows: pa.RecordBatch) -> bool:
        """Index the rows' segments and probe with all their substrings. Return True if ``report`` should be called."""
        ids, sizes, starts = (rows[name].to_numpy() for name in ("id", "size", "start"))
        lengths = pc.utf8_length(rows["piece"]).to_numpy()
        width = self._tier.width
        offsets, (hashes, check_bits) = start_offsets(lengths), _substring_hashes(
            rows["piece"], width
        )
        counts = (
            (starts + lengths).clip(self._window.start, self._window.stop)
            - self._window.start
        ) // width
        counts *= (sizes >= self._tier.low) & (starts <= self._window.start)
        segment_starts = (
            np.repeat(offsets + self._window.start - starts, counts)
            + positions_within_runs(counts) * width
        )
        slots, masks = self._bits(hashes)
        np.bitwise_or.at(self._bitmap, slots[segment_starts], masks[segment_starts])
        passed = self._bitmap.take(slots) & masks == masks
        hits = np.flatnonzero(passed)
        is_segment = np.zeros_like(passed)
        is_segment[segment_starts] = True

        row_indices = np.repeat(
            np.arange(len(rows)),
            np.diff(np.searchsorted(hits, offsets), append=len(hits)),
        )
        in_bounds = hits + width <= (offsets + lengths)[row_indices]
        hits = hits[in_bounds]
        row_indices = row_indices[in_bounds]
        entries = np.empty(len(hits), _ENTRY_DTYPE)
        entries["bucket"] = (
            hashes[hits].astype(np.uint64) << 4 | check_bits[hits] >> 28
        ) << _ARRIVAL_BITS
        entries["name"], entries["id"] = 0, ids[row_indices]
        entries["size"], entries["own"] = sizes[row_indices], is_segment[hits]
        entries["place"] = hits + (starts - offsets)[row_indices]
        self._entries.append(entries)
        self._room -= len(entries)
        return self._room <= 0

    def report(self, next_size: int) -> Iterator[pa.RecordBatch]:
        """Yield matches since the last report, then evict segments that a string of ``next_size`` cannot match."""
        entries = np.frombuffer(bytearray().join(self._entries), _ENTRY_DTYPE)
        num_retained = len(self._entries[0])
        keys = np.sort(entries["bucket"] | np.arange(len(entries), dtype=np.uint64))
        same_bucket = np.zeros(len(keys) + 1, bool)
        same_bucket[1:-1] = keys[1:] ^ keys[:-1] < 1 << _ARRIVAL_BITS
        is_shared = same_bucket[:-1] | same_bucket[1:]
        shared = (keys[is_shared] & (1 << _ARRIVAL_BITS) - 1).astype(np.int64)
        offsets = np.flatnonzero(~same_bucket[:-1][is_shared])
        counts = np.diff(offsets, append=len(shared))
        bucket_starts = np.repeat(offsets, counts)
        is_crowded = np.repeat(counts > SMALL_BUCKET, counts)

        # Pair each new entry with the earlier entries in its bucket.
        pair_counts = positions_within_runs(counts) * (
            ~is_crowded & (shared >= num_retained)
        )
        earlier_indices = shared[
            np.repeat(bucket_starts, pair_counts) + positions_within_runs(pair_counts)
        ]
        yield from self._pairs(
            entries.take(earlier_indices), entries.take(np.repeat(shared, pair_counts))
        )
        members = entries.take(shared[is_crowded])
        entries["name"][shared[is_crowded]] = bucket_ids = _assign_bucket_ids(
            members, counts[counts > SMALL_BUCKET]
        )
        yield from self._summed(members, bucket_ids, is_crowded=True)

        if next_size:
            # Retaining only a crowded bucket's latest segments is enough for later strings to see it as crowded.
            is_active = entries["own"] & (
                entries["size"] <= next_size * 100 // (100 - self._percent)
            )
            suffix_sums = np.append(np.cumsum(is_active[shared][::-1])[::-1], 0)
            is_active[
                shared[
                    suffix_sums[:-1] - np.repeat(suffix_sums[offsets + counts], counts)
                    > SMALL_BUCKET
                ]
            ] = False
            self._keep(entries.compress(is_active))

    def _pairs(
        self, indexed: np.ndarray, probes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Count segment matches that pass the position filter, per pair of strings.

        Edits before a segment account for its shift; edits after it must cover the remaining length difference.
        """
        shift = probes["place"] - indexed["place"]
        length_diff = indexed["size"] - probes["size"]
        is_aligned = np.abs(shift) + np.abs(shift + length_diff) <= self._edits(indexed)
        is_candidate = is_aligned & indexed["own"] & (indexed["id"] != probes["id"])
        return self._summed(
            indexed.compress(is_candidate), probes["id"][is_candidate], is_crowded=False
        )

    def _summed(
        self, entries: np.ndarray, others: np.ndarray, is_crowded: bool
    ) -> Iterator[pa.RecordBatch]:
        min_matches = entries["size"] // self._tier.width - self._edits(entries)
        keys = {
            "id": entries["id"],
            "other": others,
            "is_crowded": np.full(len(others), is_crowded),
            "spare": min_matches,
        }
        grouped = pa.table({**keys, "own": entries["own"].astype(np.int64)}).group_by(
            list(keys), use_threads=False
        )
        yield from grouped.aggregate([("own", "sum")]).rename_columns(
            [*keys, "segments"]
        ).to_batches()

    def _keep(self, entries: np.ndarray) -> None:
        self._entries, self._room = [entries], max(len(entries), _ENTRIES_AT_ONCE)
        self._bitmap = np.zeros(1 << (self._room // 2).bit_length(), np.uint32)
        np.bitwise_or.at(
            self._bitmap, *self._bits((entries["bucket"] >> 32).astype(np.uint32))
        )

    def _bits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the Bloom filter word index and two-bit mask for each hash."""
        one = np.uint32(1)
        return hashes >> 33 - len(self._bitmap).bit_length(), one << (
            hashes & 31
        ) | one << (hashes >> 5 & 31)

    def _edits(self, entries: np.ndarray) -> np.ndarray:
        return entries["size"].astype(np.int64) * self._percent // 100


def _assign_bucket_ids(members: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a bucket id for each member of the concatenated buckets, preserving existing ids.

    Buckets with the same MinHash are merged, and the results merge again under the next hash. No pair is lost.
    """
    offsets = start_offsets(counts)
    bucket_ids = np.arange(len(counts))
    for multiplier in map(np.uint64, _MINHASH_MULTIPLIERS):
        hashes = (members["id"].astype(np.uint64) + multiplier) * multiplier
        hashes = ((hashes ^ hashes >> 32) * multiplier | 1).view(np.int64)
        groups = np.unique(bucket_ids, return_inverse=True)[1]
        min_hashes = np.full(len(counts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, groups, np.minimum.reduceat(hashes, offsets))
        bucket_ids = min_hashes[groups]
    existing_ids = members["name"][offsets]
    return np.repeat(np.where(existing_ids == 0, bucket_ids, existing_ids), counts)


def _substring_hashes(pieces: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the substring and of its prefix at each position in the concatenated pieces."""
    hashes = prefix_hashes = (
        code_points(to_bytes_and_offsets(pieces)[0].tobytes().decode()) * _MIXER
    )
    hashed_width = 1
    while step := min(hashed_width, width - hashed_width):
        prefix_hashes = hashes
        hashes = hashes[:-step] * np.uint32(pow(_BASE, hashed_width, 1 << 32))
        hashes += prefix_hashes[step:]
        hashed_width += step
    return hashes ^ hashes >> 16, prefix_hashes
