"""Meet-in-the-middle Hamming distance join for 64-bit fingerprints.

Two fingerprints are within distance d only if their Hamming balls of radius ceil(d / 2) share a
variant. Each fingerprint therefore emits every variant in its ball, the variants are shuffled, and
fingerprints that collide on a variant are verified.

A ball of radius 2 has 2,081 variants, too many to shuffle as separate rows. Instead, the shuffle key
is a variant's bit prefix. All variants of a fingerprint with the same prefix are sent as one row and
expanded by the receiving task. If a key would receive more than ``max_task_variants``, for example from
a large cluster of near-duplicates, its prefix is extended, up to the full variant if necessary.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from askline.functions.sql import array
from askline.operators.frames import aggregate, with_columns, select_columns, union
from askline.operators.lookup import Lookup

_FINGERPRINT_BITS = 64
_BITS_PER_STEP = 8
# The initial prefix length is chosen so that the average key receives this fraction of the per-task limit.
_TYPICAL_LOAD_FACTOR = 1 / 4


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_task_variants: int = 1 << 21
) -> DataFrame:
    """Return edges (``left_node``, ``right_node``) for a materialized table of distinct ``fingerprint`` values.

    Each edge spans at most ``max_distance`` bits, and any two fingerprints within that distance are
    connected by a path. ``max_task_variants`` limits memory use and does not affect the result.
    """
    radius = (max_distance + 1) // 2
    num_variants = fingerprints.count() * _ball_size(_FINGERPRINT_BITS, radius)
    bits = min(
        max(
            int(num_variants / max_task_variants / _TYPICAL_LOAD_FACTOR).bit_length(), 1
        ),
        _FINGERPRINT_BITS,
    )
    prefixes = _extend_prefixes(
        select_columns(fingerprints, "fingerprint", variant="fingerprint"),
        0,
        bits,
        radius,
    )
    final_parts = []
    while bits < _FINGERPRINT_BITS:
        ball_sizes = array(
            f"{_ball_size(_FINGERPRINT_BITS - bits, radius - flips)}L"
            for flips in range(radius + 1)
        )
        key_loads = aggregate(
            prefixes,
            ["key"],
            load=f"sum({ball_sizes}[bit_count(variant ^ fingerprint)])",
        )
        hot_keys = Lookup.of(
            key_loads.filter(f"load > {max_task_variants}").select("key")
        )
        if hot_keys.frame.isEmpty():
            break
        final_parts.append(hot_keys.join(prefixes, ["key"], "anti"))
        next_bits = min(bits + _BITS_PER_STEP, _FINGERPRINT_BITS)
        prefixes, bits = (
            _extend_prefixes(
                hot_keys.join(prefixes, ["key"], "semi"), bits, next_bits, radius
            ),
            next_bits,
        )
    by_key = (
        union([*final_parts, prefixes])
        .select("bits", "key", "fingerprint")
        .groupBy("bits", "key")
    )
    schema = "left_node bigint, right_node bigint"
    return by_key.applyInArrow(
        lambda group: _link_colliding_variants(group, radius, max_distance), schema
    ).distinct()


def _ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, count) for count in range(radius + 1))


def _flip_masks(positions: range, max_flips: int) -> np.ndarray:
    """Return all bitmasks with at most ``max_flips`` bits set among the given positions."""
    bit_values = [1 << position for position in positions]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bit_values, count)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _extend_prefixes(
    prefixes: DataFrame, from_bits: int, to_bits: int, radius: int
) -> DataFrame:
    """Extend each prefix from ``from_bits`` to ``to_bits`` bits, emitting one row per extension within ``radius``."""
    for offset in range(from_bits, to_bits, _BITS_PER_STEP):
        positions = range(
            _FINGERPRINT_BITS - min(offset + _BITS_PER_STEP, to_bits),
            _FINGERPRINT_BITS - offset,
        )
        masks = array(
            array(f"{mask}L" for mask in _flip_masks(positions, radius - flips))
            for flips in range(radius + 1)
        )
        exploded = with_columns(
            prefixes, mask=f"explode({masks}[bit_count(variant ^ fingerprint)])"
        )
        prefixes = select_columns(exploded, "fingerprint", variant="variant ^ mask")
    return with_columns(
        prefixes,
        bits=str(to_bits),
        key=f"shiftright(variant, {_FINGERPRINT_BITS - to_bits})",
    )


def _link_colliding_variants(
    group: pa.Table, radius: int, max_distance: int
) -> pa.Table:
    """Expand one key's variants and link the fingerprints sharing each variant to the one nearest that variant.

    Skipping the all-pairs comparison preserves connectivity: midway between two matching fingerprints
    is a variant whose nearest source fingerprint is within ``max_distance`` of both.
    """
    variants, sources = _expand_variants(group, radius)
    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    collision_indices = order[
        np.append(equals_next, False) | np.append(False, equals_next)
    ]
    variants = variants[collision_indices]
    sources = sources[collision_indices]
    order = np.lexsort((sources, _hamming_distance(variants, sources), variants))
    _, first_indices, counts = np.unique(
        variants[order], return_index=True, return_counts=True
    )
    hubs = np.repeat(sources[order][first_indices], counts)
    sources = sources[order]
    is_match = (hubs != sources) & (_hamming_distance(hubs, sources) <= max_distance)
    edges = pa.table(
        {
            "left_node": np.minimum(hubs, sources),
            "right_node": np.maximum(hubs, sources),
        }
    ).filter(is_match)
    return edges.group_by(edges.column_names, use_threads=False).aggregate([])


def _expand_variants(group: pa.Table, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all variants for one prefix key, along with the source fingerprint of each."""
    suffix_bits = _FINGERPRINT_BITS - group["bits"][0].as_py()
    fingerprints = group["fingerprint"].to_numpy()
    base_variants = (group["key"].to_numpy() << suffix_bits) | (
        fingerprints & ((1 << suffix_bits) - 1)
    )
    prefix_flips = _hamming_distance(base_variants, fingerprints)
    variants, sources = [], []
    for flips in range(radius + 1):
        masks = _flip_masks(range(suffix_bits), radius - flips)
        variants.append((base_variants[prefix_flips == flips, None] ^ masks).ravel())
        sources.append(np.repeat(fingerprints[prefix_flips == flips], len(masks)))
    return np.concatenate(variants), np.concatenate(sources)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
