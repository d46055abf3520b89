"""Find periodic runs in an integer sequence using minimizers at multiple scales.

Each scale covers the periods from p to 1.5 p. Its n-grams are as long as its longest period, and its
windows are narrow enough that a run of three periods contains a full window and its repeat. Both have
the same minimum n-gram, their *minimizer*, exactly one period apart. An n-gram spanning a full period cannot
recur sooner within a run, so only consecutive equal minimizers need to be paired, rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Below this period windows are so narrow that comparing every lag is cheaper.
MIN_SCALE = 16

_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
PeriodicSpan = tuple[int, int, int]


def find_runs_by_lag_scan(
    tokens: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[PeriodicSpan]:
    """Yield ``(start, end, period)`` for each sufficiently long run with a period below ``MIN_SCALE``."""
    for period in range(1, min(MIN_SCALE, len(tokens))):
        boundaries = np.flatnonzero(
            np.diff(tokens[:-period] == tokens[period:], prepend=False, append=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2] + period
        is_long_enough = ends - starts >= max(min_length, min_repeats * period)
        yield from (
            (start, end, period)
            for start, end in zip(
                starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
            )
        )


def find_runs_by_minimizers(
    tokens: np.ndarray, text_lengths: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[PeriodicSpan]:
    """Yield ``(start, end, period)`` for sufficiently long runs with periods from ``MIN_SCALE`` up, smallest scale first.

    ``tokens`` concatenates texts in descending order of ``text_lengths``, each ending in a unique sentinel. Runs
    therefore never cross text boundaries, and texts too short for a scale can be truncated from the end.
    """
    hashes = tokens.astype(np.uint64)
    ngram_size = 1
    min_period = MIN_SCALE
    while scan_length := text_lengths[text_lengths >= min_repeats * min_period].sum():
        max_period = min_period * 3 // 2
        hashes = hashes[: scan_length - ngram_size + 1]
        while step := min(ngram_size, max_period - ngram_size):
            hashes = _combine_hashes(hashes[:-step], hashes[step:])
            ngram_size = ngram_size + step
        last_period = last_end = 0
        for period, seed in _find_seeds(
            hashes, 2 * min_period - ngram_size + 1, range(min_period, max_period + 1)
        ):
            if period == last_period and seed + period < last_end:
                continue
            start = seed - _common_prefix_length(
                tokens[:seed][::-1], tokens[: seed + period][::-1]
            )
            last_period = period
            last_end = (
                seed
                + period
                + _common_prefix_length(tokens[seed + period :], tokens[seed:])
            )
            if last_end - start >= max(min_length, min_repeats * period):
                yield start, last_end, period
        min_period = max_period + 1


def _find_seeds(
    hashes: np.ndarray, window_size: int, periods: range
) -> list[tuple[int, int]]:
    """Return ``(distance, position)`` for each minimizer whose distance to the next equal one is in ``periods``."""
    # A key's low bits hold its position, so a window's minimum key identifies its leftmost minimum n-gram.
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    positions = (keys[np.append(True, keys[1:] != keys[:-1])] & position_mask).astype(
        np.int64
    )
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    distances = np.diff(positions)
    is_seed = (
        (np.diff(hashes[positions]) == 0)
        & (periods.start <= distances)
        & (distances < periods.stop)
    )
    return sorted(zip(distances[is_seed].tolist(), positions[:-1][is_seed].tolist()))


def _combine_hashes(prefix_hashes: np.ndarray, suffix_hashes: np.ndarray) -> np.ndarray:
    """Hash a longer n-gram from its prefix and suffix hashes. Non-linear mixing avoids collisions on patterned input."""
    mixed = prefix_hashes * _HASH_MULTIPLIERS[0] + suffix_hashes
    return (mixed ^ mixed >> np.uint64(29)) * _HASH_MULTIPLIERS[1]


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the length of the common prefix of two sequences, in time proportional to that length."""
    matched = 0
    while matched < len(shorter):
        stop = min(2 * matched + 256, len(shorter))
        if (mismatches := shorter[matched:stop] != longer[matched:stop]).any():
            return matched + int(mismatches.argmax())
        matched = stop
    return matched
