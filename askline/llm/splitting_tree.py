"""Assign exact quotas of blocks to shards, as if all blocks had been globally shuffled.

Shards are the leaves of a binary tree. The root holds every source's quota, and each node assigns
a multivariate hypergeometric sample of its counts to its left child and the remainder to its right.
A node's sample depends only on the seed and the node, so each shard computes its own allocation by
traversing from the root, and the allocations sum to the quotas without coordination between tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_SPLITS, _PERMUTATIONS, _LOCAL_ORDER = range(3)


def draw_without_replacement(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, even beyond NumPy's limit of a billion items.

    Bernoulli sampling selects a uniform subset of approximately the requested size. A much smaller
    recursive draw then removes the surplus or fills the shortfall.
    """
    if size == 0:
        return np.zeros_like(counts)
    sampled = rng.binomial(counts, size / counts.sum())
    surplus = int(sampled.sum()) - size
    if surplus > 0:
        return sampled - draw_without_replacement(sampled, surplus, rng)
    return sampled + draw_without_replacement(counts - sampled, -surplus, rng)


@dataclass(frozen=True)
class SplittingTree:
    """Distributes ``quotas[s]`` draws from each source s across ``shards`` shards that differ in size by at most one.

    Source s has ``offers[s]`` blocks. Its draws cycle through a fixed permutation of those blocks.
    """

    quotas: tuple[int, ...]
    offers: tuple[int, ...]
    shards: int
    seed: int

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source draw counts assigned to earlier shards and to this shard."""
        counts = np.array(self.quotas, np.int64)
        offsets = np.zeros_like(counts)
        low, high = 0, self.shards
        while high - low > 1:
            middle = (low + high) // 2
            left_size = self._blocks_before(middle) - self._blocks_before(low)
            left_counts = draw_without_replacement(
                counts, left_size, self._random(_SPLITS, low, high)
            )
            if shard < middle:
                counts, high = left_counts, middle
            else:
                counts = counts - left_counts
                offsets = offsets + left_counts
                low = middle
        return offsets, counts

    def blocks(self, shard: int) -> list[tuple[int, int, int]]:
        """Return a shard's (source, draw index, block index) tuples in read order."""
        offsets, counts = (values.tolist() for values in self.share(shard))
        assignments = []
        for source in np.flatnonzero(counts).tolist():
            last, (stride, shift) = self.offers[source] - 1, self.permutation(source)
            for draw in range(offsets[source], offsets[source] + counts[source]):
                position = draw % self.offers[source]
                assignments.append(
                    (
                        source,
                        draw,
                        (
                            last
                            if position == last
                            else (position * stride + shift) % last
                        ),
                    )
                )
        self._random(_LOCAL_ORDER, shard).shuffle(assignments)
        return assignments

    def permutation(self, source: int) -> tuple[int, int]:
        """Return the stride and shift of an affine permutation of a source's blocks.

        The final block may be partial, so it always stays last.
        """
        modulus = max(self.offers[source] - 1, 1)
        stride, shift = (
            self._random(_PERMUTATIONS, source).integers(modulus, size=2).tolist()
        )
        while math.gcd(stride, modulus) != 1:
            stride += 1
        return stride, shift

    def _blocks_before(self, shard: int) -> int:
        return sum(self.quotas) * shard // self.shards

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, *stream_key])
