"""A longest common subsequence (LCS) filter for strings that share phrases and so have no rare chunks.

Two strings within k edits have an LCS of at least the longer length minus k, so there are no false negatives.
Texts that only share phrases fall well below that bound. The LCS length is computed with one bit per character
(Crochemore et al., "A fast and practical bit-vector algorithm for the longest common subsequence problem",
2001), and multiple strings are packed into one integer, so each step compares a string with all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from askline.reposts.rules import FIELDS
from askline.session import register_pickle_by_value

register_pickle_by_value(__name__)

SCREENED_PAIR_SCHEMA = "a_no bigint, b_no bigint"
# Larger packs would add little speedup and include more strings that the length filter already rejects.
_STRINGS_PER_PACK = 32

Columns = dict[str, np.ndarray]


class BitPackedStrings:
    """Strings packed into the bits of one integer. A guard bit after each stops carries from reaching the next."""

    def __init__(self, strings: Sequence[str]) -> None:
        end_offsets = np.cumsum([len(string) + 1 for string in strings])
        code_points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), "<i4"
        ).copy()
        code_points[end_offsets - 1] = -1
        self._starts = np.append(0, end_offsets[:-1])
        self._bytes = len(code_points) // 8 + 1
        self._filled = _to_bitmask(code_points >= 0)
        self._places = {
            chr(code_point): _to_bitmask(code_points == code_point)
            for code_point in np.unique(code_points)[1:].tolist()
        }

    def common_lengths(self, query: str) -> np.ndarray:
        """Return the LCS length between ``query`` and each packed string."""
        valid_bits = unmatched_bits = self._filled
        for char_mask in filter(None, map(self._places.get, query)):
            matched_bits = unmatched_bits & char_mask
            unmatched_bits = (
                (unmatched_bits + matched_bits) | (unmatched_bits ^ matched_bits)
            ) & valid_bits
        lcs_bytes = np.frombuffer(
            (unmatched_bits ^ valid_bits).to_bytes(self._bytes, "little"), np.uint8
        )
        return np.add.reduceat(
            np.unpackbits(lcs_bytes, bitorder="little"), self._starts, dtype=np.int32
        )


def screen_tile(seekers: pa.Table, rivals: pa.Table) -> pa.Table:
    """Pair each probe in ``seekers`` with the candidates in ``rivals`` whose ``field`` may be within its ``edits``.

    Both tables have ``entry_no``, ``family``, both text fields and the ``size`` of the compared field.
    A probe with ``both_differ`` skips candidates with an identical title or description, which another
    match condition covers. Returns entry number pairs in ``SCREENED_PAIR_SCHEMA``.
    """
    a = _to_numpy_columns(seekers)
    rivals = rivals.sort_by("size")
    pair_batches = [np.empty((2, 0), np.int64)]
    for offset in range(0, len(rivals), _STRINGS_PER_PACK):
        b = _to_numpy_columns(rivals[offset : offset + _STRINGS_PER_PACK])
        pair_mask = _candidate_pair_mask(
            {name: values[:, None] for name, values in a.items()}, b
        )
        probe_rows = np.flatnonzero(pair_mask.any(axis=1))
        packed_by_field = {
            field: BitPackedStrings(b[field]) for field in set(a["field"][probe_rows])
        }
        for row, field in zip(probe_rows.tolist(), a["field"][probe_rows]):
            pair_mask[row] &= (
                packed_by_field[field].common_lengths(a[field][row])
                >= a["size"][row] - a["edits"][row]
            )
        pair_batches.append(
            [side["entry_no"][rows] for side, rows in zip((a, b), pair_mask.nonzero())]
        )
    return pa.table(list(np.hstack(pair_batches)), ["a_no", "b_no"])


def _candidate_pair_mask(a: Columns, b: Columns) -> np.ndarray:
    """Flag cross-cluster pairs where ``b`` is at most ``edits`` shorter than ``a``. Entry number breaks length ties."""
    length_diff = a["size"] - b["size"]
    is_candidate = (length_diff >= (a["entry_no"] <= b["entry_no"])) & (
        length_diff <= a["edits"]
    )
    if a["both_differ"].any():
        is_candidate &= ~a["both_differ"] | np.logical_and.reduce(
            [a[field] != b[field] for field in FIELDS]
        )
    return is_candidate & (a["family"] != b["family"])


def _to_numpy_columns(table: pa.Table) -> Columns:
    return {name: table[name].to_numpy() for name in table.column_names}


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
