"""Local training of regression subtrees whose rows fit in a single task.

Inputs are bin indices, and targets and weights are integers. All sums are therefore exact,
so splits do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from askline.models.binning import NUM_BINS
from askline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Gains below this threshold are rounding noise.
MIN_GAIN = 1e-3
# Row count and weight are packed into one integer: the weight in these low bits and the count above them.
_WEIGHT_BITS = 32
# Rows per batch, chosen so that the working arrays fit in the CPU cache.
_CACHED_ROWS = 2_000


class Subtree(NamedTuple):
    """Tree nodes in breadth-first order. ``child`` is the index of a node's left child; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def predict(
        self, inputs: np.ndarray, start_node: np.ndarray | int = 0
    ) -> np.ndarray:
        flat_inputs = inputs.ravel()
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        node = np.full(len(inputs), start_node, np.intp)
        while ((left := self.child.take(node)) != node).any():
            np.add(
                left,
                flat_inputs.take(row_offsets + self.feature.take(node))
                > self.threshold.take(node),
                out=node,
            )
        return self.value.take(node)


class NodeSplits(NamedTuple):
    """The best split for each node, with the summed ``pack_split_stats`` of the node and of its left child."""

    gain: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    whole: np.ndarray
    left: np.ndarray


def pack_split_stats(target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Return a (2, rows) integer array holding each row's packed count and weight, and its weighted target.

    Their sums are sufficient statistics for evaluating a split.
    """
    weight = weight.astype(np.int64)
    return np.array([weight + (1 << _WEIGHT_BITS), weight * target])


def unpack_row_count(stats: np.ndarray) -> np.ndarray:
    return stats[0] >> _WEIGHT_BITS


def mean_target(stats: np.ndarray) -> np.ndarray:
    return stats[1] // _unpack_weight(stats)


def find_best_splits(
    cells: np.ndarray, stats: np.ndarray, lengths: np.ndarray, min_leaf_rows: int
) -> NodeSplits:
    """Find each node's best split by evaluating a threshold after every non-empty histogram cell.

    ``cells`` are encoded as feature * NUM_BINS + bin and sorted within each node. ``stats`` holds their summed
    ``pack_split_stats``, and ``lengths`` gives the number of cells per node. Ties are broken by the fewest
    rows on the left, then by the lowest feature index.
    """
    node_starts = np.cumsum(lengths) - lengths
    feature = cells // NUM_BINS
    is_feature_start = np.append(True, feature[1:] != feature[:-1])
    is_feature_start[node_starts] = True
    feature_starts = np.flatnonzero(is_feature_start)
    feature_totals = np.add.reduceat(stats, feature_starts, axis=1)
    left_stats = stats.copy()
    # Subtract the previous feature's total at each boundary so that a single cumulative sum resets per feature.
    left_stats[:, feature_starts[1:]] -= feature_totals[:, :-1]
    np.cumsum(left_stats, axis=1, out=left_stats)

    node_stats = feature_totals[:, np.searchsorted(feature_starts, node_starts)]
    node_weight = _unpack_weight(node_stats).astype(float)
    left_weight = _unpack_weight(left_stats).astype(float)
    left_rows = unpack_row_count(left_stats)
    gain = np.square(
        left_stats[1] - left_weight * (node_stats[1] / node_weight).repeat(lengths)
    )
    gain /= np.maximum(left_weight * (node_weight.repeat(lengths) - left_weight), 1)
    gain *= (left_rows >= min_leaf_rows) & (
        left_rows
        <= (unpack_row_count(node_stats) - max(min_leaf_rows, 1)).repeat(lengths)
    )

    candidates = np.flatnonzero(
        gain == np.maximum.reduceat(gain, node_starts).repeat(lengths)
    )
    best = np.minimum.reduceat(
        left_rows[candidates] * len(cells) + candidates,
        np.searchsorted(candidates, node_starts),
    ) % len(cells)
    low_bin = cells[best] % NUM_BINS
    high_bin = cells.take(best + 1, mode="clip") % NUM_BINS
    return NodeSplits(
        gain[best],
        feature[best],
        (low_bin + high_bin) // 2,
        node_stats,
        left_stats[:, best],
    )


def grow_subtree(
    inputs: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    root_id: int,
    max_depth: int,
    min_leaf_rows: int,
    get_feature_mask: Callable[[np.ndarray], np.ndarray],
) -> Subtree:
    """Grow a subtree level by level, using ``find_best_splits`` to minimize squared error.

    Node n has children 2n and 2n + 1. ``get_feature_mask`` returns a mask of candidate features for each node ID.
    """
    inputs = np.ascontiguousarray(inputs)
    row_stats = pack_split_stats(target, weight)
    frontier = _Frontier(inputs, row_stats)
    node_ids = np.array([root_id])
    nodes = [node_ids]
    values = [mean_target(row_stats.sum(axis=1, keepdims=True))]
    splits = []
    for level in range(1, max_depth + 1):
        best_splits = frontier.cuts(get_feature_mask(node_ids), min_leaf_rows)
        should_split = best_splits.gain > MIN_GAIN
        child_stats = np.stack(
            [best_splits.left, best_splits.whole - best_splits.left], axis=2
        )
        splits.append(
            (
                node_ids[should_split],
                best_splits.feature[should_split],
                best_splits.threshold[should_split],
            )
        )
        child_ids = 2 * node_ids[:, None] + [0, 1]
        nodes.append(child_ids[should_split].ravel())
        values.append(mean_target(child_stats[:, should_split]).ravel())
        is_splittable = should_split[:, None] & (
            unpack_row_count(child_stats) >= 2 * min_leaf_rows
        )
        if level == max_depth or not is_splittable.any():
            break
        node_ids = child_ids.take(frontier.divide(best_splits, is_splittable))

    order = np.argsort(node_ids := np.concatenate(nodes))
    node_ids, num_nodes = node_ids[order], len(order)
    tree = Subtree(
        np.zeros(num_nodes, np.int64),
        np.full(num_nodes, NUM_BINS),
        np.arange(num_nodes),
        np.concatenate(values)[order],
    )
    for parent_ids, feature, threshold in splits:
        positions = np.searchsorted(node_ids, parent_ids)
        tree.feature[positions], tree.threshold[positions] = feature, threshold
        tree.child[positions] = np.searchsorted(node_ids, 2 * parent_ids)
    return tree


class _Frontier:
    """The nodes that can still be split, with their rows and sparse histograms.

    When a node is split, only the smaller child's rows are aggregated; its sibling is derived by subtraction.
    Rows reference their cells through stable handles (``_tickets``), which stay valid when cells move,
    so the larger child's rows need no update.
    """

    def __init__(self, inputs: np.ndarray, own: np.ndarray) -> None:
        self._inputs, self._amounts = inputs, own
        self._rows = np.arange(len(inputs))
        self._node = np.zeros(len(inputs), np.intp)
        self._held = inputs + np.arange(inputs.shape[1]) * NUM_BINS
        self._issued = inputs.shape[1] * NUM_BINS
        self._tickets = np.arange(self._issued)
        stats, handles = self._take_out(self._rows)
        cells = np.flatnonzero(stats[0])
        self._cells = cells.astype(np.int32)
        self._sums = stats[:, cells]
        self._tickets = handles[cells]
        self._lengths = np.array([len(cells)])

    def cuts(self, feature_mask: np.ndarray, min_leaf_rows: int) -> NodeSplits:
        cell_mask = feature_mask.take(
            np.arange(0, feature_mask.size, feature_mask.shape[1]).repeat(self._lengths)
            + self._cells // NUM_BINS
        )
        cell_indices = np.flatnonzero(cell_mask)
        return find_best_splits(
            self._cells[cell_indices],
            self._sums.take(cell_indices, axis=1),
            self._by_node(cell_indices),
            min_leaf_rows,
        )

    def divide(self, splits: NodeSplits, is_splittable: np.ndarray) -> np.ndarray:
        """Replace the nodes with their splittable children and return each child's flat index in ``is_splittable``."""
        rows = self._rows
        node = self._node
        left_child = np.arange(0, is_splittable.size, 2)
        values = self._inputs.take(
            rows * self._inputs.shape[1] + splits.feature.take(node)
        )
        child = 2 * node + (values > splits.threshold.take(node))
        smaller_child = left_child + (
            2 * unpack_row_count(splits.left) > unpack_row_count(splits.whole)
        )
        should_aggregate = np.zeros(is_splittable.size, bool)
        should_aggregate[smaller_child] = is_splittable.any(axis=1)
        smaller_stats, new_handles = self._take_out(
            rows.compress(should_aggregate.take(child))
        )

        parts = []
        for side, stats, handles in (
            (smaller_child, smaller_stats, new_handles),
            (smaller_child ^ 1, self._sums - smaller_stats, self._tickets),
        ):
            can_split = is_splittable.take(side)
            cell_indices = np.flatnonzero(
                (stats[0] != 0) & can_split.repeat(self._lengths)
            )
            cell_arrays = (
                self._cells.take(cell_indices),
                stats.take(cell_indices, axis=1),
                handles.take(cell_indices),
            )
            parts.append(
                (side[can_split], self._by_node(cell_indices)[can_split], *cell_arrays)
            )
        children, self._lengths, self._cells, self._sums, self._tickets = map(
            np.hstack, zip(*parts)
        )

        positions = np.full(is_splittable.size, -1)
        positions[children] = np.arange(len(children))
        is_active = is_splittable.take(child)
        self._rows, self._node = rows[is_active], positions.take(child)[is_active]
        return children

    def _by_node(self, cell_indices: np.ndarray) -> np.ndarray:
        """Count how many of the sorted ``cell_indices`` belong to each node."""
        return np.diff(
            np.searchsorted(cell_indices, np.cumsum(self._lengths)), prepend=0
        )

    def _take_out(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate ``rows`` by cell and assign them new cell handles. Return the per-cell sums and the new handles."""
        num_cells = len(self._tickets)
        num_features = self._inputs.shape[1]
        handle_to_position = np.empty(self._issued, np.intp)
        stats = np.zeros((2, num_cells), np.int64)
        handle_to_position[self._tickets] = np.arange(num_cells)
        for start in range(0, len(rows), _CACHED_ROWS):
            batch = rows[start : start + _CACHED_ROWS]
            positions = handle_to_position.take(self._held.take(batch, axis=0))
            for cell_sums, row_stats in zip(stats, self._amounts):
                np.add.at(
                    cell_sums,
                    positions.ravel(),
                    row_stats.take(batch).repeat(num_features),
                )
            positions += self._issued
            self._held[batch] = positions
        self._issued += num_cells
        return stats, np.arange(self._issued - num_cells, self._issued)


def _unpack_weight(stats: np.ndarray) -> np.ndarray:
    return stats[0] & (1 << _WEIGHT_BITS) - 1
