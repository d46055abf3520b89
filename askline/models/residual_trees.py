"""Core computations for one boosting round: building residual histograms and finding splits.

Residuals are quantized to fixed point before aggregation. Their sums are then exact for up to many
millions of rows, so a tree does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from askline.models.binning import NUM_BINS
from askline.session import register_pickle_by_value

register_pickle_by_value(__name__)

NO_SPLIT = NUM_BINS - 1
_FIXED_POINT_SCALE = 2.0**30
# Below this batch size, NumPy call overhead outweighs the computation.
_MIN_BATCH_ROWS = 40_000
# Up to this depth, a tree has few enough nodes to evaluate every split on all rows.
_COLUMNWISE_LEVELS = 5
# Maximum joint bins in a feature bundle, per node and per level, that fit in the CPU cache.
_NODE_CELLS, _LEVEL_CELLS = 4_096, 16_384


class Rows(NamedTuple):
    """A columnar block of rows, where ``bins`` has shape (features, rows).

    ``residual`` is the target minus the current prediction. ``fitted`` is true for training rows and
    false for evaluation-only rows.
    """

    bins: np.ndarray
    residual: np.ndarray
    fitted: bool

    @classmethod
    def joined(cls, blocks: Sequence[Rows]) -> Rows:
        bins, residuals, fitted = zip(*blocks)
        return cls(np.concatenate(bins, axis=1), np.concatenate(residuals), fitted[0])

    def take(self, indices: np.ndarray) -> Rows:
        return Rows(
            _take_columns(self.bins, indices),
            _take_columns(self.residual, indices),
            self.fitted,
        )


class Tree(NamedTuple):
    """A complete binary tree with the same layout as ``trees.Trees`` and bin indices as thresholds.

    The tree is valid at every stage of training: an unsplit node routes all rows left, and its ``records``
    and ``residual_sum`` are stored in its leftmost leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    records: np.ndarray
    residual_sum: np.ndarray

    @classmethod
    def unsplit(cls, depth: int) -> Tree:
        num_nodes = 2**depth - 1
        return cls(
            np.zeros(num_nodes, np.uint8),
            np.full(num_nodes, NO_SPLIT, np.uint8),
            *np.zeros((2, num_nodes + 1)),
        )

    def places(self, block: Rows, level: int) -> np.ndarray:
        """Return the position, from the left, of the node each row reaches at ``level``.

        Near the root, every split is evaluated on all rows, since comparing whole byte columns is far cheaper than
        per-row traversal. The node count doubles with each level, so deeper levels switch to per-row traversal.
        """
        num_rows = len(block.residual)
        columnwise_depth = min(level, _COLUMNWISE_LEVELS)
        positions = self._below(block, 0, 0, 2**columnwise_depth).astype(np.intp)
        for width in (2**depth for depth in range(columnwise_depth, level)):
            nodes = slice(width - 1, 2 * width - 1)
            flat_indices = _take_columns(
                self.feature[nodes] * np.intp(num_rows), positions
            )
            flat_indices += np.arange(num_rows)
            goes_right = _take_columns(
                block.bins.ravel(), flat_indices
            ) > _take_columns(self.threshold[nodes], positions)
            positions += positions
            positions += goes_right
        return positions

    def sizes(self, level: int) -> np.ndarray:
        """Return the training row count of each node at ``level``."""
        return self.records.reshape(2**level, -1).sum(axis=1)

    def graft(self, other: Tree, level: int, position: int) -> None:
        """Copy the subtree rooted at the given node from ``other`` into this tree."""
        start, width = 2**level - 1 + position, 1
        while start < len(self.feature):
            nodes = slice(start, start + width)
            self.feature[nodes], self.threshold[nodes] = (
                other.feature[nodes],
                other.threshold[nodes],
            )
            start, width = 2 * start + 1, 2 * width
        leaves = slice(position * width, (position + 1) * width)
        self.records[leaves], self.residual_sum[leaves] = (
            other.records[leaves],
            other.residual_sum[leaves],
        )

    def _below(self, block: Rows, node: int, offset: int, width: int) -> np.ndarray:
        """Route each row from ``node`` to one of its ``width`` descendant positions, which start at ``offset``."""
        if width == 1 or self.threshold[node] == NO_SPLIT:
            return np.full(len(block.residual), offset, np.uint8)
        positions = (block.bins[self.feature[node]] > self.threshold[node]).view(
            np.uint8
        )
        half_width = width // 2
        if half_width == 1:
            return np.add(positions, offset, out=positions)
        positions *= self._below(block, 2 * node + 2, offset + half_width, half_width)
        return np.maximum(
            positions,
            self._below(block, 2 * node + 1, offset, half_width),
            out=positions,
        )


class Grower(NamedTuple):
    """Hyperparameters and logic for finding splits and leaf values for the trees of one model.

    A *histogram* has shape (2, nodes, cells) and holds the training row count and residual sum
    for every bin of every feature. ``bin_counts`` gives the number of cells per feature.
    """

    bin_counts: np.ndarray
    depth: int
    min_leaf_rows: int
    leaf_penalty: float
    learning_rate: float

    def leaf_values(self, tree: Tree) -> np.ndarray:
        return (
            self.learning_rate
            * tree.residual_sum
            / np.maximum(tree.records + self.leaf_penalty, 1)
        )

    def advanced(self, block: Rows, trees: Sequence[Tree]) -> Rows:
        """Return the block with the predictions of ``trees`` subtracted from its residuals."""
        residual = block.residual
        for tree in trees:
            residual = residual - _take_columns(
                self.leaf_values(tree), tree.places(block, self.depth)
            )
        return Rows(block.bins, residual, block.fitted)

    def totals(
        self,
        blocks: Iterable[Rows],
        tree: Tree | None = None,
        level: int = 0,
        unapplied: Sequence[Tree] = (),
    ) -> tuple[np.ndarray, ...]:
        """Compute the partial aggregates needed to split a level, after applying the ``unapplied`` trees.

        At level 0, return the root histogram and the current ``error_sums``. At deeper levels, return only the
        histogram counts and residual sums of each node's smaller child, since its sibling is derived by subtraction.
        """
        if level:
            counts, sums = self._of_smaller_children(
                blocks, tree, level, range(2 ** (level - 1)), unapplied
            )
            return counts.astype(np.min_scalar_type(int(counts.max()))), sums
        builder = _HistogramBuilder(self.bin_counts, 1)
        errors = np.zeros((2, 3))
        for block in (self.advanced(input_block, unapplied) for input_block in blocks):
            errors += error_sums(block)
            if block.fitted:
                builder.add(block, np.intp(0))
        return builder.histogram(), errors

    def split(
        self, tree: Tree, level: int, histogram: np.ndarray, offset: int = 0
    ) -> bool:
        """Apply the best splits to the nodes at ``level``, starting at ``offset``. Return whether any node was split.

        Every bin of every feature is evaluated. Ties go to the first candidate.
        """
        cell_features = np.repeat(np.arange(len(self.bin_counts)), self.bin_counts)
        node_totals = histogram[:, :, : self.bin_counts[0]].sum(axis=2, keepdims=True)
        leaves = (offset + np.arange(node_totals.shape[1])) << self.depth - level
        half_width = 1 << self.depth - level - 1
        tree.records[leaves], tree.residual_sum[leaves] = node_totals[:, :, 0]

        nodes = np.flatnonzero(node_totals[0] >= 2 * self.min_leaf_rows)
        left = (
            histogram[:, nodes].cumsum(axis=2) - node_totals[:, nodes] * cell_features
        )
        right = node_totals[:, nodes] - left
        scores = (self._merit(left) + self._merit(right)) * (
            np.minimum(left[0], right[0]) >= self.min_leaf_rows
        )
        improved = np.flatnonzero(
            scores.max(axis=1) > self._merit(node_totals[:, nodes, 0])
        )
        nodes = nodes[improved]
        best_cells = scores[improved].argmax(axis=1)
        node_ids = 2**level - 1 + offset + nodes
        tree.feature[node_ids] = cell_features[best_cells]
        tree.threshold[node_ids] = (
            best_cells - self._first_cells()[cell_features[best_cells]]
        )
        for child_stats, positions in (
            (left, leaves[nodes]),
            (right, leaves[nodes] + half_width),
        ):
            tree.records[positions], tree.residual_sum[positions] = child_stats[
                :, improved, best_cells
            ]
        return bool(len(nodes))

    def histogram(self, block: Rows) -> np.ndarray:
        """Build the histogram for a block of training rows from a single node."""
        builder = _HistogramBuilder(self.bin_counts, 1)
        builder.add(block, np.intp(0))
        return builder.histogram()

    def finish(
        self,
        blocks: Sequence[Rows],
        tree: Tree,
        level: int,
        position: int,
        histogram: np.ndarray | None = None,
    ) -> None:
        """Grow a node's subtree from all of that node's rows, reusing its ``histogram`` if provided."""
        if histogram is None:
            histogram, _ = self.totals(blocks)
        while (
            self.split(tree, level, histogram, position)
            and (level := level + 1) < self.depth
        ):
            smaller_hist = self._of_smaller_children(
                blocks, tree, level, range(position, position + histogram.shape[1])
            )
            histogram = derive_sibling_histograms(
                smaller_hist, histogram, tree, level, position
            )
            position = 2 * position

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        """Return the reduction in regularized squared error achieved by the optimal leaf value."""
        return sums[1] ** 2 / np.maximum(sums[0] + self.leaf_penalty, 1)

    def _first_cells(self) -> np.ndarray:
        return np.cumsum(self.bin_counts) - self.bin_counts

    def _of_smaller_children(
        self,
        blocks: Iterable[Rows],
        tree: Tree,
        level: int,
        parents: range,
        unapplied: Sequence[Tree] = (),
    ) -> np.ndarray:
        builder = _HistogramBuilder(self.bin_counts, len(parents))
        for block, positions in _iter_smaller_child_rows(blocks, tree, level):
            builder.add(
                self.advanced(block, unapplied), (positions >> 1) - parents.start
            )
        return builder.histogram()


class _HistogramBuilder:
    """Accumulates a histogram. Features with few bins are grouped into *bundles* and counted in joint bins.

    Each row adds one complex number to a bin: the real part is a count of 1 and the imaginary part is the residual.
    """

    def __init__(self, bin_counts: np.ndarray, num_nodes: int) -> None:
        self._counts = bin_counts.tolist()
        self._nodes = num_nodes
        self._bundles = [[]]
        max_joint_bins = max(min(_NODE_CELLS, _LEVEL_CELLS // num_nodes), NUM_BINS)
        for feature in np.argsort(bin_counts).tolist():
            if (
                math.prod(
                    self._counts[member] for member in (*self._bundles[-1], feature)
                )
                > max_joint_bins
            ):
                self._bundles.append([])
            self._bundles[-1].append(feature)
        self._cell_type = np.min_scalar_type(max_joint_bins * num_nodes)
        self._sums = [
            np.zeros(num_nodes * math.prod(bin_counts[bundle]), complex)
            for bundle in self._bundles
        ]

    def add(self, block: Rows, nodes: np.ndarray) -> None:
        row_stats = np.empty(len(block.residual), complex)
        nodes = nodes.astype(self._cell_type)
        row_stats.real, row_stats.imag = 1, _to_fixed_point(block.residual)
        for sums, (first_feature, *other_features) in zip(self._sums, self._bundles):
            cells = block.bins[first_feature].astype(self._cell_type)
            for feature in other_features:
                cells *= self._counts[feature]
                cells += block.bins[feature]
            if self._nodes > 1:
                cells *= self._nodes
                cells += nodes
            np.add.at(sums, cells.astype(np.intp), row_stats)

    def histogram(self) -> np.ndarray:
        by_feature = {}
        for joint_hist, bundle in zip(self._sums, self._bundles):
            for feature in bundle[:-1]:
                joint_hist = joint_hist.reshape(self._counts[feature], -1, self._nodes)
                by_feature[feature], joint_hist = joint_hist.sum(
                    axis=1
                ), joint_hist.sum(axis=0)
            by_feature[bundle[-1]] = joint_hist.reshape(-1, self._nodes)
        cells = np.concatenate(
            [by_feature[feature] for feature in sorted(by_feature)]
        ).T
        return np.array([cells.real, cells.imag / _FIXED_POINT_SCALE], order="C")


def derive_sibling_histograms(
    smaller_hist: np.ndarray,
    parent_hist: np.ndarray,
    tree: Tree,
    level: int,
    offset: int = 0,
) -> np.ndarray:
    """Return both child histograms for each parent from ``offset`` on, deriving the larger child by subtraction."""
    nodes = np.arange(parent_hist.shape[1])
    positions = 2 * nodes + _smaller_child_sides(tree, level)[offset + nodes]
    child_hist = np.empty((2, 2 * len(nodes), parent_hist.shape[2]))
    child_hist[:, positions], child_hist[:, positions ^ 1] = (
        smaller_hist,
        parent_hist - smaller_hist,
    )
    return child_hist


def error_sums(block: Rows) -> np.ndarray:
    """Return the count and the absolute and squared error sums, with training in row 0 and evaluation in row 1."""
    errors = (
        _to_fixed_point(error).sum() / _FIXED_POINT_SCALE
        for error in (np.abs(block.residual), block.residual**2)
    )
    return np.outer([block.fitted, not block.fitted], (len(block.residual), *errors))


def _iter_smaller_child_rows(
    blocks: Iterable[Rows], tree: Tree, level: int
) -> Iterator[tuple[Rows, np.ndarray]]:
    """Yield batches of the training rows that reach each smaller sibling at ``level``, with their node positions."""
    is_smaller = (_smaller_child_sides(tree, level)[:, None] == [0, 1]).ravel()
    block_buffer, position_buffer = [], []
    for block in blocks:
        if block.fitted:
            positions = tree.places(block, level)
            row_indices = np.flatnonzero(_take_columns(is_smaller, positions))
            block_buffer.append(block.take(row_indices))
            position_buffer.append(_take_columns(positions, row_indices))
            if sum(map(len, position_buffer)) >= _MIN_BATCH_ROWS:
                yield Rows.joined(block_buffer), np.concatenate(position_buffer)
                block_buffer, position_buffer = [], []
    if block_buffer:
        yield Rows.joined(block_buffer), np.concatenate(position_buffer)


def _smaller_child_sides(tree: Tree, level: int) -> np.ndarray:
    return tree.sizes(level).reshape(-1, 2).argmin(axis=1)


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    scaled = values * _FIXED_POINT_SCALE
    return np.rint(scaled, out=scaled)


def _take_columns(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select columns by indices known to be in range. Wrap mode is over twice as fast as bounds checking."""
    return values.take(indices, axis=-1, mode="wrap")
