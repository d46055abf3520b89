"""Grow a forest's subtrees in groups that share one copy of their training rows.

The trees of a forest tend to partition the rows similarly, so each task is assigned a group of
subtrees from different trees that cover mostly the same rows (the ``grove`` column). Subtrees are
grouped by MinHash, using the minimum hash of the rows that reach them. Each row is shuffled once per
group that needs it instead of once per tree. The grouping does not affect the resulting subtrees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from askline.config import ForestSettings
from askline.models.crown import (
    TopTrees,
    to_bin_matrix,
    map_broadcast_chunks,
    to_bin_columns,
    iter_blocks,
)
from askline.models.subtrees import Subtree, grow_subtree
from askline.operators.frames import aggregate, with_columns
from askline.schemas import FEATURES
from askline.session import register_pickle_by_value, shuffle_width

register_pickle_by_value(__name__)

SUBTREE_SCHEMA = ", ".join(
    ["branch bigint", *(f"{name} array<int>" for name in Subtree._fields)]
)

# Maximum subtrees per group. This caps a group at this many times the rows of one subtree, at 36 bytes per row.
_MAX_BRANCHES = 16
_ROUTING_BLOCK_ROWS = 50_000
_ROUTED_ROW_DTYPE = np.dtype(
    [("source_order", "<i8"), ("target", "<i4"), ("bins", "u1", len(FEATURES))]
)


def plan_subtree_groups(
    rows: DataFrame, top_trees: TopTrees, frontier_nodes: np.ndarray
) -> TopTrees:
    """Return ``top_trees`` with a group ID assigned to each of ``frontier_nodes``, which must be in ascending order."""
    min_hashes = np.zeros(len(frontier_nodes), np.int64)
    if len(top_trees.numbers):
        min_hash_table = map_broadcast_chunks(
            top_trees.with_tips(frontier_nodes), rows, _min_hash_per_branch
        ).toArrow()
        min_hashes = min_hash_table.sort_by("branch")["landmark"].to_numpy()
    # Only trees in the same bucket share groups. With few subtrees, use more buckets to avoid idle cores.
    buckets_for_parallelism = (
        rows.sparkSession.sparkContext.defaultParallelism
        * top_trees.trees
        // max(len(frontier_nodes), 1)
    )
    num_buckets = max(
        math.ceil(top_trees.trees / _MAX_BRANCHES), buckets_for_parallelism
    )
    group_keys = np.column_stack(
        [top_trees.trees_of(frontier_nodes) % num_buckets, min_hashes]
    )
    return top_trees.with_tips(
        frontier_nodes, np.unique(group_keys, axis=0, return_inverse=True)[1]
    )


def grow_subtree_groups(
    rows: DataFrame, planned_trees: TopTrees, settings: ForestSettings
) -> DataFrame:
    """Grow and materialize a subtree, up to the forest's maximum depth, for each planned node with sampled rows."""
    return map_broadcast_chunks(
        planned_trees,
        rows,
        partial(
            _grow_chunk_subtrees,
            max_depth=settings.max_depth,
            min_leaf_rows=settings.min_leaf_rows,
        ),
    )


def visits(rows: DataFrame, part: Broadcast) -> DataFrame:
    """Route sampled rows to subtree groups, serializing them as ``visitors`` for each block and group (``grove``)."""

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_trees = TopTrees(*part.value)
        for block in iter_blocks(batches, _ROUTING_BLOCK_ROWS):
            packed_rows = np.empty(len(block), _ROUTED_ROW_DTYPE)
            packed_rows["source_order"], packed_rows["target"], packed_rows["bins"] = (
                block["source_order"],
                block["target"],
                to_bin_matrix(block),
            )
            bin_columns = to_bin_columns(block)
            row_hashes = top_trees.lots(packed_rows["source_order"])
            indices_by_group = {}
            for root in top_trees.roots:
                for frontier_index, sampled_indices in top_trees.arrivals(
                    root,
                    bin_columns,
                    np.flatnonzero(top_trees.draws(root, row_hashes) > 0),
                ):
                    indices_by_group.setdefault(
                        top_trees.marks[frontier_index], []
                    ).append(sampled_indices)
            for group_id, sampled_indices in indices_by_group.items():
                group_mask = np.zeros(len(packed_rows), bool)
                group_mask[np.concatenate(sampled_indices)] = True
                yield pa.record_batch(
                    {
                        "grove": np.array([group_id]),
                        "visitors": [packed_rows.compress(group_mask).tobytes()],
                    }
                )

    return rows.mapInArrow(route_rows, "grove int, visitors binary")


def _grow_chunk_subtrees(
    rows: DataFrame, part: Broadcast, max_depth: int, min_leaf_rows: int
) -> DataFrame:
    def grow_group(group_table: pa.Table) -> pa.Table:
        top_trees, subtrees = TopTrees(*part.value), {}
        group_rows = np.frombuffer(
            b"".join(group_table["visitors"].to_pylist()), _ROUTED_ROW_DTYPE
        )
        for node_id in top_trees.tips[
            top_trees.marks == group_table["grove"][0].as_py()
        ].tolist():
            root = node_id >> top_trees.depth_of(node_id)
            remaining_depth = max_depth - top_trees.depth_of(node_id)
            row_indices = top_trees.reaching(node_id, group_rows["bins"])
            bootstrap_weights = top_trees.draws(
                root, top_trees.lots(group_rows["source_order"][row_indices])
            )
            if len(
                sampled_rows := group_rows.take(row_indices.compress(bootstrap_weights))
            ):
                training_data = (
                    sampled_rows["bins"],
                    sampled_rows["target"],
                    bootstrap_weights.compress(bootstrap_weights),
                )
                subtrees[node_id] = grow_subtree(
                    *training_data,
                    node_id,
                    remaining_depth,
                    min_leaf_rows,
                    top_trees.features_tried,
                )
        node_arrays = (
            pa.array([values.astype(np.int32) for values in column])
            for column in zip(*subtrees.values())
        )
        return pa.table([list(subtrees), *node_arrays], ["branch", *Subtree._fields])

    # Groups are compute-heavy for their size, so partition them round-robin instead of by hash or size.
    partitioned_df = visits(rows, part).repartitionById(
        shuffle_width(rows.sparkSession), "grove"
    )
    return partitioned_df.groupBy("grove").applyInArrow(grow_group, SUBTREE_SCHEMA)


def _min_hash_per_branch(rows: DataFrame, part: Broadcast) -> DataFrame:
    """Compute the minimum hash of the rows that reach each frontier node (``branch``)."""

    def compute_block_min_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_trees = TopTrees(*part.value)
        for block in iter_blocks(batches):
            bin_columns, row_hashes = to_bin_columns(block), block["lot"].to_numpy()
            for root in top_trees.roots:
                node_assignments = top_trees.arrivals(
                    root, bin_columns, np.arange(len(block))
                )
                if min_hashes := {
                    frontier_index: row_hashes.take(row_indices).min()
                    for frontier_index, row_indices in node_assignments
                }:
                    yield pa.record_batch(
                        {
                            "branch": top_trees.tips[list(min_hashes)],
                            "lot": list(min_hashes.values()),
                        }
                    )

    block_min_hashes_df = with_columns(rows, lot="xxhash64(source_order)").mapInArrow(
        compute_block_min_hashes, "branch bigint, lot bigint"
    )
    return aggregate(block_min_hashes_df, ["branch"], landmark="min(lot)")
