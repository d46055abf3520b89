"""An array-backed additive ensemble of shallow trees, evaluated one Arrow batch at a time.

Model size is fixed by the settings (380 trees of depth 7 take 1.5 MB), so it is serialized with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Contributions are summed as fixed-point integers, so a row's result does not depend on its batch.
_FIXED_POINT_SCALE = 2.0**50
# Number of split levels in each bottom subtree, whose leaves share SHAP lookup tables.
_BOTTOM_SUBTREE_LEVELS = 2


def as_matrix(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_column)).reshape(len(list_column), -1)


class Trees(NamedTuple):
    """Complete binary trees, one per array row. The children of node i are 2i + 1 and 2i + 2.

    A row goes right when its ``feature`` exceeds the ``threshold``, which is infinite at a
    node that does not split. ``value`` and ``cover`` (training row count) describe the leaves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def blank(cls, num_trees: int, depth: int) -> Trees:
        node_shape = (num_trees, 2**depth - 1)
        leaf_shape = (num_trees, 2**depth)
        return cls(
            np.zeros(node_shape, np.int64),
            np.full(node_shape, np.inf),
            np.zeros(leaf_shape),
            np.zeros(leaf_shape),
        )

    @property
    def rounds(self) -> int:
        return len(self.value)

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length()

    def leaves(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index for each tree, computed bottom-up by selecting a child's leaf at each node."""
        for goes_right in self._turns(inputs):
            width = len(goes_right) // 2 + 1
            leaf = goes_right[width - 1 :].astype(
                np.min_scalar_type(len(goes_right)), copy=False
            )
            right_offset = 2
            while width := width // 2:
                left, leaf = leaf[::2], leaf[1::2] + right_offset
                leaf -= left
                leaf *= goes_right[width - 1 : 2 * width - 1]
                leaf += left
                right_offset *= 2
            yield leaf[0].astype(np.intp)

    def _turns(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a (nodes, rows) matrix of split decisions for each tree, where 1 means the row goes right.

        Inputs are first binned by their rank among the thresholds, since vectorized byte comparisons
        are far cheaper than traversing the tree row by row.
        """
        bin_edges = [
            np.unique(self.threshold[self.feature == feature])
            for feature in range(inputs.shape[1])
        ]
        bin_dtype = np.min_scalar_type(
            max(int((edges < np.inf).sum()) for edges in bin_edges)
        )
        input_bins = np.empty(inputs.shape[::-1], bin_dtype)
        threshold_bins = np.empty(self.threshold.shape, bin_dtype)
        for feature, edges in enumerate(bin_edges):
            uses_feature = self.feature == feature
            # Treat NaN as -inf so that it always goes left.
            input_bins[feature] = np.searchsorted(
                edges, np.fmax(inputs[:, feature], -np.inf)
            )
            threshold_bins[uses_feature] = np.searchsorted(
                edges, self.threshold[uses_feature]
            )
        for feature, threshold_bin in zip(self.feature, threshold_bins):
            yield (input_bins.take(feature, axis=0) > threshold_bin[:, None]).view(
                np.uint8
            )

    def outputs(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's leaf value for every row."""
        return map(np.take, self.value, self.leaves(inputs))

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return sum(self.outputs(inputs), np.zeros(len(inputs)))

    def mean_output(self) -> float:
        """Return the mean prediction over the training rows (the SHAP base value)."""
        return float(
            ((self.value * self.cover).sum(axis=1) / self.cover.sum(axis=1)).sum()
        )

    def gains(self, num_features: int) -> np.ndarray:
        """Return each feature's total split gain: the variance in tree outputs explained by its splits."""
        total = np.zeros(num_features)
        cover = self.cover
        weighted_sum = self.cover * self.value
        while (num_nodes := cover.shape[1] // 2) > 0:
            mean = weighted_sum / np.maximum(cover, 1)
            left, right = cover[:, ::2], cover[:, 1::2]
            gain = (
                left
                * right
                / np.maximum(left + right, 1)
                * (mean[:, ::2] - mean[:, 1::2]) ** 2
            )
            np.add.at(total, self.feature[:, num_nodes - 1 : 2 * num_nodes - 1], gain)
            cover = left + right
            weighted_sum = weighted_sum[:, ::2] + weighted_sum[:, 1::2]
        return total

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Compute exact Shapley values for each row and feature (TreeSHAP: Lundberg, Erion and Lee, 2018).

        A leaf's contribution to the features on its path depends only on which of their split conditions
        the row fails, so contributions are precomputed per leaf and failure pattern (Yang, 2021).
        Leaves in a bottom subtree share most of their splits, so their tables are summed before the row lookups.
        """
        total = np.zeros(inputs.shape[::-1], np.int64)
        subtree_nodes, off_path = _bottom_subtree_tables(self.depth)
        bits = (1 << np.arange(subtree_nodes.shape[1])).astype(
            np.min_scalar_type(off_path.shape[2] - 1)
        )
        for feature, value, cover, goes_right in zip(
            self.feature, self.value, self.cover, self._turns(inputs)
        ):
            leaves = np.flatnonzero(cover)
            paths = (
                (leaves[:, None] + len(cover)) >> np.arange(self.depth, -1, -1)
            ) - 1
            nodes, children = paths[:, :-1], paths[:, 1:]
            node_cover = np.bincount(
                paths.ravel(), np.repeat(cover[leaves], self.depth + 1)
            )
            # A feature repeated on a path is a single Shapley player, indexed by its first split.
            player = (feature[nodes][:, :, None] == feature[nodes][:, None, :]).argmax(
                axis=2
            )
            cover_fractions = np.ones(nodes.shape)
            np.multiply.at(
                cover_fractions,
                (np.arange(len(leaves))[:, None], player),
                node_cover[children] / node_cover[nodes],
            )
            leaf_shap = np.rint(
                _shapley_weights(cover_fractions)
                * value[leaves, None, None]
                * _FIXED_POINT_SCALE
            ).astype(np.int64)

            failure_masks = np.bitwise_or.reduce(
                off_path[leaves] << player[:, :, None].astype(off_path.dtype), axis=1
            )
            leaf, level = np.nonzero(cover_fractions < 1)
            leaf_tables = leaf_shap.take(
                ((leaf * self.depth + level) * len(cover))[:, None]
                + failure_masks[leaf]
            )
            subtrees = leaves[leaf] * len(subtree_nodes) // len(cover)
            tables = {}
            for subtree, feature_idx, leaf_table in zip(
                subtrees.tolist(), feature[nodes[leaf, level]].tolist(), leaf_tables
            ):
                by_feature = tables.setdefault(subtree, {})
                by_feature[feature_idx] = (
                    by_feature[feature_idx] + leaf_table
                    if feature_idx in by_feature
                    else leaf_table
                )

            outcomes = sum(
                goes_right.take(node_ids, axis=0) * bit
                for node_ids, bit in zip(subtree_nodes.T, bits)
            )
            for subtree, by_feature in tables.items():
                outcome = outcomes[subtree].astype(np.intp)
                for feature_idx, table in by_feature.items():
                    total[feature_idx] += table.take(outcome)
        return total.T / _FIXED_POINT_SCALE


def _bottom_subtree_tables(depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bottom subtree's ancestor and internal nodes, and off-path flags by leaf, level and outcome.

    An outcome is a bitmask over those nodes, with a bit set where the row goes right.
    """
    paths = ((np.arange(2**depth)[:, None] + 2**depth) >> np.arange(depth, -1, -1)) - 1
    nodes = paths[:, :-1]
    is_right_child = paths[:, 1:] % 2 == 0
    leaves_per_subtree = 2 ** min(depth, _BOTTOM_SUBTREE_LEVELS)
    subtree_nodes = np.array(
        [
            np.unique(node_ids)
            for node_ids in nodes.reshape(-1, leaves_per_subtree * depth)
        ]
    )
    bit = (
        nodes[:, :, None]
        == subtree_nodes.repeat(leaves_per_subtree, axis=0)[:, None, :]
    ).argmax(axis=2)
    off_path = (
        np.arange(2 ** subtree_nodes.shape[1]) >> bit[:, :, None]
    ) & 1 != is_right_child[:, :, None]
    return subtree_nodes, off_path.astype(np.min_scalar_type(2**depth - 1))


def _shapley_weights(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute the fraction of a leaf's value attributed to each player on its path, per failure pattern.

    ``cover_fractions`` is the fraction of training rows that satisfy each player's split conditions.
    The Shapley weights are polynomial moments, which Gauss-Legendre quadrature integrates exactly.
    """
    num_players = cover_fractions.shape[1]
    points, weights = np.polynomial.legendre.leggauss(num_players // 2 + 1)
    inclusion_prob = (points + 1) / 2
    passes = np.array([1.0, 0.0])
    factor = (
        cover_fractions[:, :, None, None] * (1 - inclusion_prob)
        + passes[:, None] * inclusion_prob
    )
    product = np.ones((len(cover_fractions), 1, len(inclusion_prob)))
    for player in range(num_players):
        product = np.concatenate(
            [product * factor[:, player, None, outcome] for outcome in (0, 1)], axis=1
        )
    marginal_weights = (
        (passes[:, None] - cover_fractions[:, :, None, None]) * weights / 2 / factor
    )
    outcome_weights = marginal_weights @ product.transpose(0, 2, 1)[:, None]
    fails = (np.arange(2**num_players) >> np.arange(num_players)[:, None]) & 1
    return np.where(fails, outcome_weights[:, :, 1], outcome_weights[:, :, 0])
