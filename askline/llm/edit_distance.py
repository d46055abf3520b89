"""Bounded Levenshtein distance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WORD_BITS = 64
_CELLS_PER_BATCH = 1 << 21
_COLUMNS_PER_BATCH = 128


def banded_distance(left: str, right: str, limit: int) -> int:
    """Return the edit distance in code points, or ``limit + 1`` if it exceeds ``limit``.

    This is Myers' bit-vector algorithm on a band of diagonals (Hyyrö, "A bit-vector algorithm for
    computing Levenshtein and Damerau edit distances", 2003). Bit i of a vector represents the i-th
    of the 2 x ``limit`` + 1 cells of a column; the band moves down one row with every column.

    As in the paper, ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and horizontal
    deltas, and ``d0`` marks zero diagonal deltas.
    """
    if abs(len(left) - len(right)) > limit:
        return limit + 1
    for _ in ("front", "back"):
        prefix_len = len(commonprefix((left, right)))
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    last_diagonal = 1 << (limit + len(left) - len(right))
    distance = abs(len(left) - len(right))
    padded_left = [None] * limit + list(left)
    for column, character in enumerate(right):
        match_mask = sum(
            1 << bit
            for bit, other in enumerate(padded_left[column : column + width])
            if other == character
        )
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        distance += not d0 & last_diagonal
        if distance > limit:
            break
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return distance


def banded_distances(
    lefts: Sequence[str], rights: Sequence[str], limits: np.ndarray | int
) -> np.ndarray:
    """Compute ``banded_distance`` for many pairs, each with its own limit.

    If a pair's band would exceed a machine word, its common prefix and suffix are stripped and
    narrower bands are tried first. Its cost then scales with its actual distance rather than its limit.
    """
    limits = np.broadcast_to(limits, len(lefts))
    pairs = list(zip(lefts, rights))
    for index in np.flatnonzero(limits >= _WORD_BITS):
        pairs[index] = _strip_common_affixes(*pairs[index])
    lengths = np.fromiter(map(len, chain.from_iterable(pairs)), np.int64).reshape(-1, 2)
    distances = limits + 1
    bands = np.abs(lengths[:, 0] - lengths[:, 1]) + 2 * _WORD_BITS - 1
    pending = np.flatnonzero(np.abs(lengths[:, 0] - lengths[:, 1]) <= limits)
    while len(pending):
        bands = np.minimum(bands, limits)
        max_lengths = lengths.max(axis=1)
        queue = pending[np.argsort(max_lengths[pending])]
        while len(queue):
            # Batch pairs of similar length together.
            max_columns = int(max_lengths[queue[0]]) * 3 // 2 + 32
            batch_size = min(
                np.searchsorted(max_lengths[queue], max_columns),
                _CELLS_PER_BATCH // max_columns + 1,
            )
            batch, queue = queue[:batch_size], queue[batch_size:]
            distances[batch] = _batch_myers_distances(
                [pairs[index] for index in batch.tolist()], lengths[batch], bands[batch]
            )
        pending = pending[(distances > bands)[pending] & (bands < limits)[pending]]
        bands = 4 * bands
    return distances


def _batch_myers_distances(
    pairs: Sequence[Sequence[str]], lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Run Myers' algorithm on all pairs at once, each on the ``limit`` + 1 diagonals a path within its limit can use.

    Each pair occupies one lane of the bit vectors. Shorter pairs are padded with a common suffix, which adds no edits.
    """
    length_diffs = lengths[:, 0] - lengths[:, 1]
    width = int(limits.max()) + 1
    num_columns = int(lengths[:, 1].max())
    offsets = (limits - length_diffs) // 2
    lanes = _NarrowLanes(width) if width <= _WORD_BITS else _WideLanes(width)
    left_codes = _padded_code_points(
        ["\0" * offset + left for (left, _), offset in zip(pairs, offsets.tolist())],
        num_columns + 8 * lanes.size,
    )
    right_codes = _padded_code_points([right for _, right in pairs], num_columns)
    band_mask, vn, below_last, up_to_last = (
        lanes.of(
            np.packbits(
                np.arange(8 * lanes.size) < num_bits[:, None], bitorder="little"
            )
        )
        for num_bits in (
            np.full(len(pairs), width),
            offsets,
            offsets + length_diffs,
            offsets + length_diffs + 1,
        )
    )
    vp, last_diagonal = band_mask ^ vn, below_last ^ up_to_last
    distances = np.abs(length_diffs)
    active = np.arange(len(pairs))
    for end_column in range(
        _COLUMNS_PER_BATCH, num_columns + _COLUMNS_PER_BATCH, _COLUMNS_PER_BATCH
    ):
        last_diagonal_d0 = []
        for match_mask in lanes.matches(
            left_codes, right_codes[:, :_COLUMNS_PER_BATCH]
        ):
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
            hp = vn | band_mask ^ (d0 | vp)
            hn = d0 & vp
            d0_shifted = d0 >> 1 & band_mask
            vp, vn = hn | band_mask ^ (d0_shifted | hp), d0_shifted & hp
            last_diagonal_d0.append(d0 & last_diagonal)
        distances[active] += len(last_diagonal_d0) - lanes.count(
            last_diagonal_d0, (offsets + length_diffs)[active]
        )
        left_codes = left_codes[:, _COLUMNS_PER_BATCH:]
        right_codes = right_codes[:, _COLUMNS_PER_BATCH:]
        # Drop the lanes of pairs that have finished or exceeded their limit.
        if not (
            is_pending := ((distances <= limits) & (lengths[:, 1] > end_column))[active]
        ).any():
            break
        if is_pending.mean() < 0.8:
            left_codes = left_codes[is_pending]
            right_codes = right_codes[is_pending]
            active = active[is_pending]
            band_mask, vp, vn, last_diagonal = (
                lanes.only(v, is_pending) for v in (band_mask, vp, vn, last_diagonal)
            )
    return np.minimum(distances, limits + 1)


class _NarrowLanes:
    """Lanes for bands of up to 64 bits, stored as an array with one integer per lane."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.size = np.min_scalar_type(2**width - 1).itemsize

    def of(self, packed: np.ndarray) -> np.ndarray:
        return packed.view(f"<u{self.size}")

    def only(self, vector: np.ndarray, lane_mask: np.ndarray) -> np.ndarray:
        return vector[lane_mask]

    def matches(self, left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
        """Return each column's match masks, where bit i is set if right[column] equals left[column + i]."""
        return self.of(
            _match_masks_by_bit(left_codes, right_codes, self.width, self.size)
        )

    def count(self, vectors: list[np.ndarray], bit_positions: np.ndarray) -> np.ndarray:
        """Count, per lane, the vectors with the bit at ``bit_positions`` set. All other bits must be zero."""
        return np.count_nonzero(vectors, axis=0)


class _WideLanes:
    """Lanes for bands over 64 bits, packed into one big integer. Padding bits between lanes absorb carries and counts."""

    def __init__(self, width: int) -> None:
        self.width, self.size = width, width // 8 + 2

    def of(self, packed: np.ndarray) -> int:
        return int.from_bytes(packed, "little")

    def only(self, vector: int, lane_mask: np.ndarray) -> int:
        return self.of(self._bytes(vector, len(lane_mask))[lane_mask])

    def matches(self, left_codes: np.ndarray, right_codes: np.ndarray) -> Iterator[int]:
        bands = sliding_window_view(left_codes, 8 * self.size, axis=1)[
            :, : right_codes.shape[1]
        ].transpose(1, 0, 2)
        is_match = np.equal(bands, right_codes.T[:, :, None], order="C")
        return map(
            self.of, np.packbits(is_match, bitorder="little").reshape(len(is_match), -1)
        )

    def count(self, vectors: list[int], bit_positions: np.ndarray) -> np.ndarray:
        low, high = self._bytes(sum(vectors), len(bit_positions))[
            np.arange(len(bit_positions)), [bit_positions // 8, bit_positions // 8 + 1]
        ].astype(int)
        return (low | high << 8) >> bit_positions % 8

    def _bytes(self, vector: int, num_lanes: int) -> np.ndarray:
        return np.frombuffer(
            vector.to_bytes(self.size * num_lanes, "little"), np.uint8
        ).reshape(num_lanes, self.size)


def _match_masks_by_bit(
    left_codes: np.ndarray, right_codes: np.ndarray, width: int, lane_bytes: int
) -> np.ndarray:
    """Build each column's match masks as bytes, using one vectorised comparison across all columns per bit."""
    num_columns = right_codes.shape[1]
    left_codes, right_codes = (
        np.ascontiguousarray(codes.T)
        for codes in (left_codes[:, : num_columns + width], right_codes)
    )
    planes = np.zeros((lane_bytes, *right_codes.shape), np.uint8)
    for bit in reversed(range(width)):
        plane = planes[bit // 8]
        plane += plane
        plane += (left_codes[bit : bit + num_columns] == right_codes).view(np.uint8)
    return np.stack(planes, axis=2).reshape(num_columns, -1)


def _padded_code_points(strings: Sequence[str], width: int) -> np.ndarray:
    """Return a zero-padded matrix of code points, using one byte each if all the text is Latin-1."""
    joined = "".join([string.ljust(width, "\0") for string in strings])
    try:
        codes = np.frombuffer(joined.encode("latin-1"), np.uint8)
    except UnicodeEncodeError:
        codes = code_points(joined)
    return codes.reshape(len(strings), width)


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix of two strings, unless both are too short to justify the scan."""
    min_len = min(len(left), len(right))
    if not (
        left.startswith(right[: min_len // 8])
        or left.endswith(right[len(right) - min_len // 8 :])
    ):
        return left, right
    left_codes = code_points(left)
    right_codes = code_points(right)
    prefix_len = int(
        np.append(left_codes[:min_len] != right_codes[:min_len], True).argmax()
    )
    suffix_len = int(
        np.append(
            left_codes[::-1][: min_len - prefix_len]
            != right_codes[::-1][: min_len - prefix_len],
            True,
        ).argmax()
    )
    return (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def parity_sketch(text: str) -> np.uint64:
    """Return a bitmask of which of 64 character buckets have an odd count. One edit flips at most two bits."""
    buckets = code_points(text) % 64
    return np.bitwise_xor.reduce(np.uint64(1) << buckets.astype(np.uint64))
