"""The top trees of a random forest: the upper nodes that hold too many rows for a single task.

These nodes are split level by level from histograms aggregated across all tasks, using the same split rule as
``subtrees.grow_subtree``. The cutoff between the two therefore affects performance but never the resulting trees.
Input rows have a ``source_order``, binned features in ``bins`` and an integer ``target``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from askline.config import ForestSettings
from askline.models.binning import NUM_BINS
from askline.models.subtrees import (
    MIN_GAIN,
    pack_split_stats,
    find_best_splits,
    mean_target,
    unpack_row_count,
)
from askline.models.trees import as_matrix
from askline.operators.frames import union
from askline.schemas import FEATURES
from askline.session import broadcast_bytes, register_pickle_by_value, task_rows
from askline.sources.workspace import materialize

register_pickle_by_value(__name__)

# CDF of the number of times a row appears in a bootstrap sample: Poisson with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])
# A task emits one histogram per frontier node for each block of this many rows (40 MB of input).
_HISTOGRAM_BLOCK_ROWS = 1_000_000
_CELL_DTYPE = np.dtype([("cell", "<i2"), ("sums", "<i8", 2)])
_SPLIT_SCHEMA = "node bigint, value bigint, gain double, feature bigint, threshold bigint, left_rows bigint, right_rows bigint"


class TopTrees(NamedTuple):
    """A forest's upper splits: sorted node IDs in ``numbers``, each with a ``feature`` and a ``threshold``.

    Node n has children 2n and 2n + 1. All ``roots`` have the same bit length, so node IDs are unique across trees.
    ``tips`` holds the sorted frontier (the unsplit nodes a pass processes) and ``marks`` an integer label for each.
    """

    trees: int
    tried: int
    seed: int
    roots: np.ndarray
    numbers: np.ndarray = np.empty(0, np.int64)
    feature: np.ndarray = np.empty(0, np.uint8)
    threshold: np.ndarray = np.empty(0, np.uint8)
    tips: np.ndarray = np.empty(0, np.int64)
    marks: np.ndarray = np.empty(0, np.int32)

    def with_tips(self, tips: np.ndarray, marks: np.ndarray | int = 0) -> TopTrees:
        return self._replace(tips=tips, marks=np.full(len(tips), marks, np.int32))

    def trees_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the zero-based tree index of each node."""
        bits = self.trees.bit_length()
        return (nodes >> np.frexp(nodes)[1] - 1 - bits) - (1 << bits)

    def parts(
        self, limit: int, extra_bytes: Sequence[int] | int = 0
    ) -> Iterator[TopTrees]:
        """Yield chunks of consecutive trees of at most ``limit`` bytes, including each tree's ``extra_bytes``.

        A chunk always holds at least one tree, whose size is bounded by the forest's depth: 7 MB at depth 18.
        """
        split_tree_ids = self.trees_of(self.numbers)
        frontier_tree_ids = self.trees_of(self.tips)
        split_counts, frontier_counts = (
            np.bincount(ids, minlength=self.trees)
            for ids in (split_tree_ids, frontier_tree_ids)
        )
        offsets, start = (
            np.append(
                0, np.cumsum(10 * split_counts + 12 * frontier_counts + extra_bytes)
            ),
            0,
        )
        while start < self.trees:
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
                start + 1,
            )
            split_mask, frontier_mask = (
                (start <= ids) & (ids < stop)
                for ids in (split_tree_ids, frontier_tree_ids)
            )
            yield self._replace(
                roots=self.roots[start:stop],
                **{
                    name: getattr(self, name)[split_mask]
                    for name in ("numbers", "feature", "threshold")
                },
                **{
                    name: getattr(self, name)[frontier_mask]
                    for name in ("tips", "marks")
                },
            )
            start = stop

    def ends(self) -> np.ndarray:
        """Return the sorted IDs of all terminal nodes of the top trees."""
        return np.setdiff1d(
            np.concatenate([self.roots, 2 * self.numbers, 2 * self.numbers + 1]),
            self.numbers,
        )

    def marks_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's label from ``marks``, or -1 if it is not a frontier node."""
        indices = np.searchsorted(self.tips, nodes)
        return np.where(
            np.append(self.tips, 0)[indices] == nodes,
            np.append(self.marks, -1)[indices],
            -1,
        )

    def depth_of(self, node: int) -> int:
        return node.bit_length() - 1 - self.trees.bit_length()

    def features_tried(self, nodes: np.ndarray) -> np.ndarray:
        """Return a boolean mask per node of the random feature subset it may split on."""
        return (
            _splitmix64(
                _splitmix64(nodes, self.seed)[:, None], np.arange(len(FEATURES))
            ).argsort(axis=1)
            < self.tried
        )

    def lots(self, row_ids: np.ndarray) -> np.ndarray:
        """Return the hash of each row, from which ``draws`` derives its bootstrap weight in every tree."""
        return _splitmix64(row_ids, self.seed)

    def draws(self, root: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return the number of times each row appears in a tree's bootstrap sample."""
        uniforms = _splitmix64(row_hashes, root) / 2.0**64
        return sum((uniforms > bound).view(np.uint8) for bound in _POISSON_CDF)

    def arrivals(
        self, root: int, columns: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and rows of each frontier node that ``rows`` reach in a tree. ``columns`` is feature-major."""
        stack = [(int(root), rows)]
        while stack:
            node, node_rows = stack.pop()
            if not len(node_rows):
                continue
            if (split_idx := _find_sorted_index(self.numbers, node)) is not None:
                goes_right = (
                    columns[self.feature[split_idx]].take(node_rows)
                    > self.threshold[split_idx]
                )
                stack += [
                    (2 * node, node_rows.compress(~goes_right)),
                    (2 * node + 1, node_rows.compress(goes_right)),
                ]
            elif (frontier_idx := _find_sorted_index(self.tips, node)) is not None:
                yield frontier_idx, node_rows

    def reaching(self, node: int, bins: np.ndarray) -> np.ndarray:
        """Return the indices of the rows that satisfy every split condition on the path to ``node``."""
        mask = np.ones(len(bins), bool)
        for step in range(self.depth_of(node)):
            split_idx = _find_sorted_index(self.numbers, node >> step + 1)
            mask &= (
                bins[:, self.feature[split_idx]] > self.threshold[split_idx]
            ) == bool(node >> step & 1)
        return np.flatnonzero(mask)

    def branches(self, root: int, bins: np.ndarray) -> np.ndarray:
        """Return the terminal node that each row reaches in the top tree at ``root``."""
        nodes = np.full(len(bins), root)
        while len(self.numbers):
            indices = np.minimum(
                np.searchsorted(self.numbers, nodes), len(self.numbers) - 1
            )
            if not len(rows := np.flatnonzero(self.numbers[indices] == nodes)):
                break
            nodes[rows] += nodes[rows] + (
                bins[rows, self.feature[indices[rows]]] > self.threshold[indices[rows]]
            )
        return nodes


def grow_top_trees(
    rows: DataFrame, records: int, settings: ForestSettings
) -> tuple[TopTrees, list[DataFrame]]:
    """Grow the top trees and return them with (``node``, ``value``) DataFrames of the leaves too large for one task."""
    max_task_rows = task_rows(rows.sparkSession)
    features_per_node = max(round(settings.feature_share * len(FEATURES)), 1)
    top_trees = TopTrees(
        settings.trees,
        features_per_node,
        settings.seed,
        np.arange(settings.trees) + (1 << settings.trees.bit_length()),
    )
    frontier = top_trees.roots if records > max_task_rows else ()
    leaf_dfs = []
    while len(frontier):
        best_splits_df = map_broadcast_chunks(
            top_trees.with_tips(frontier),
            rows,
            partial(_aggregate_best_splits, min_leaf_rows=settings.min_leaf_rows),
        )
        is_split = f"gain > {MIN_GAIN}D AND {top_trees.depth_of(int(frontier[0])) < settings.max_depth}"
        leaf_dfs.append(
            best_splits_df.filter(f"NOT ({is_split})").select("node", "value")
        )
        splits = (
            best_splits_df.filter(is_split)
            .select("node", "feature", "threshold", "left_rows", "right_rows")
            .toArrow()
        )
        nodes, feature, threshold, *child_counts = (
            column.to_numpy() for column in splits.sort_by("node").columns
        )
        new_splits = {
            "numbers": nodes,
            "feature": feature.astype(np.uint8),
            "threshold": threshold.astype(np.uint8),
        }
        top_trees = top_trees._replace(
            **{
                name: np.append(getattr(top_trees, name), values)
                for name, values in new_splits.items()
            }
        )
        frontier = (2 * nodes[:, None] + [0, 1])[
            np.column_stack(child_counts) > max_task_rows
        ]
    return top_trees, leaf_dfs


def map_broadcast_chunks(
    top_trees: TopTrees,
    rows: DataFrame,
    job: Callable[[DataFrame, Broadcast], DataFrame],
) -> DataFrame:
    """Run ``job`` on ``rows`` for each broadcast-sized chunk of the top trees and materialize the combined results."""
    spark = rows.sparkSession
    broadcasts = [
        spark.sparkContext.broadcast(tuple(chunk))
        for chunk in top_trees.parts(broadcast_bytes(spark))
    ]
    result_df = materialize(union(job(rows, chunk) for chunk in broadcasts))
    for chunk in broadcasts:
        chunk.unpersist()
    return result_df


def coalesce_to_cores(rows: DataFrame, records: int) -> DataFrame:
    """Repartition into the fewest partitions that keep all cores busy, since each task emits its own histograms."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        cores * math.ceil(records / cores / _HISTOGRAM_BLOCK_ROWS), "source_order"
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int = _HISTOGRAM_BLOCK_ROWS
) -> Iterator[pa.Table]:
    """Combine consecutive record batches into tables of about ``size`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def to_bin_matrix(block: pa.Table) -> np.ndarray:
    return as_matrix(block["bins"]).view(np.uint8)


def to_bin_columns(block: pa.Table) -> np.ndarray:
    return np.ascontiguousarray(to_bin_matrix(block).T)


def _find_sorted_index(ascending: np.ndarray, value: int) -> int | None:
    idx = int(ascending.searchsorted(value))
    return idx if idx < len(ascending) and ascending[idx] == value else None


def _splitmix64(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Compute uniform 64-bit hashes with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(
        salt
    ).astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> shift) * np.uint64(factor)
    return mixed ^ mixed >> 31


def _histograms(rows: DataFrame, part: Broadcast) -> DataFrame:
    """Build a sparse histogram (``cells``) over the candidate features for each row block and frontier ``node``."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_trees = TopTrees(*part.value)
        feature_masks = top_trees.features_tried(top_trees.tips)
        roots = top_trees.roots[
            np.isin(
                top_trees.trees_of(top_trees.roots), top_trees.trees_of(top_trees.tips)
            )
        ]
        for block in iter_blocks(batches):
            columns, target = to_bin_columns(block), block["target"].to_numpy()
            row_hashes = top_trees.lots(block["source_order"].to_numpy())
            for root in roots:
                weights = top_trees.draws(root, row_hashes)
                histograms = {
                    idx: _pack_histogram(
                        columns,
                        feature_masks[idx],
                        node_rows,
                        pack_split_stats(
                            target.take(node_rows), weights.take(node_rows)
                        ),
                    )
                    for idx, node_rows in top_trees.arrivals(
                        root, columns, np.flatnonzero(weights > 0)
                    )
                }
                if histograms:
                    yield pa.record_batch(
                        {
                            "node": top_trees.tips[list(histograms)],
                            "cells": list(histograms.values()),
                        }
                    )

    return rows.mapInArrow(build_histograms, "node bigint, cells binary")


def _pack_histogram(
    columns: np.ndarray, feature_mask: np.ndarray, rows: np.ndarray, added: np.ndarray
) -> bytes:
    sums = np.zeros((2, len(columns), NUM_BINS), np.int64)
    for feature in np.flatnonzero(feature_mask):
        bins = columns[feature].take(rows).astype(np.intp)
        for stat_sums, stat_values in zip(sums[:, feature], added):
            np.add.at(stat_sums, bins, stat_values)
    nonzero_indices = np.flatnonzero(sums[0])
    cells = np.empty(len(nonzero_indices), _CELL_DTYPE)
    cells["cell"], cells["sums"] = (
        nonzero_indices,
        sums.reshape(2, -1).T[nonzero_indices],
    )
    return cells.tobytes()


def _aggregate_best_splits(
    rows: DataFrame, part: Broadcast, min_leaf_rows: int
) -> DataFrame:
    """Return each frontier node's mean ``value`` and highest-``gain`` split. Each group has one histogram per block."""

    def select_best_split(group: pa.Table) -> pa.Table:
        partial_cells = np.frombuffer(b"".join(group["cells"].to_pylist()), _CELL_DTYPE)
        sums = np.zeros((2, len(FEATURES) * NUM_BINS), np.int64)
        for stat_sums, stat_values in zip(sums, partial_cells["sums"].T.copy()):
            np.add.at(stat_sums, partial_cells["cell"], stat_values)
        cells = np.flatnonzero(sums[0])
        split = find_best_splits(
            cells, sums[:, cells], np.array([len(cells)]), min_leaf_rows
        )
        split_columns = {
            "gain": split.gain,
            "feature": split.feature,
            "threshold": split.threshold,
        }
        child_counts = {
            "left_rows": unpack_row_count(split.left),
            "right_rows": unpack_row_count(split.whole - split.left),
        }
        return pa.table(
            {
                "node": group["node"][:1],
                "value": mean_target(split.whole),
                **split_columns,
                **child_counts,
            }
        )

    return (
        _histograms(rows, part)
        .groupBy("node")
        .applyInArrow(select_best_split, _SPLIT_SCHEMA)
    )
