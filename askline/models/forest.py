"""Random forest benchmark model.

Most nodes in a deep tree hold too few rows to justify a distributed pass, so only the top levels
are grown that way. Rows are then shuffled to their frontier nodes, and each subtree is grown within
a single task, as in PLANET (Panda et al., 2009). The subtrees stay in a DataFrame regardless of
forest size. For prediction, the trees are broadcast in size-limited chunks.
Each feature is binned once at its exact quantiles and encoded as a single byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askline.config import DEFAULTS, ForestSettings
from askline.functions.sql import array, number
from askline.models.binning import NUM_BINS, BinEdges, to_bin_indices, compute_bin_edges
from askline.models.crown import TopTrees, grow_top_trees, coalesce_to_cores
from askline.models.encoding import Preprocessor
from askline.models.groves import grow_subtree_groups, plan_subtree_groups
from askline.models.subtrees import Subtree
from askline.models.trees import as_matrix
from askline.operators.frames import (
    aggregate,
    with_columns,
    collect_single_row,
    select_columns,
    union,
)
from askline.schemas import CATEGORICAL_FEATURES
from askline.session import broadcast_bytes, register_pickle_by_value, run_concurrently
from askline.sources.workspace import materialize

register_pickle_by_value(__name__)

# Targets are stored as fixed-point integer offsets from the minimum log price.
_FIXED_POINT_SCALE = 2**20
_PACKED_DTYPES = Subtree(
    feature=np.uint8, threshold=np.int16, child=np.int32, value=np.int32
)
_NODE_BYTES = sum(np.dtype(dtype).itemsize for dtype in _PACKED_DTYPES)
_FRONTIER_NODE_BYTES = 12


@dataclass(frozen=True)
class ForestModel:
    """Averages its trees' predictions. If the training set was empty, ``crown`` is None and predictions are null."""

    preprocessor: Preprocessor
    target_range: tuple[float | None, float | None]
    edges: BinEdges = ()
    crown: TopTrees | None = None
    subtrees: DataFrame | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: ForestSettings = DEFAULTS.forest
    ) -> ForestModel:
        """Fit the forest. The result is deterministic regardless of partitioning or resource limits."""
        preprocessor, (num_rows, min_target, max_target) = run_concurrently(
            train_df.sparkSession,
            lambda: Preprocessor.fit(train_df),
            lambda: collect_single_row(
                aggregate(
                    train_df, n="count(*)", low="min(log_price)", high="max(log_price)"
                )
            ),
        )
        if not num_rows:
            return cls(preprocessor, (min_target, max_target))
        target_expr = (
            f"BIGINT(rint((log_price - {number(min_target)}) * {_FIXED_POINT_SCALE}))"
        )
        inputs_df = materialize(
            select_columns(
                _with_inputs(train_df, preprocessor),
                "source_order",
                "inputs",
                target=target_expr,
            )
        )
        (edges,) = compute_bin_edges(inputs_df).values()
        binned_df = materialize(
            coalesce_to_cores(_with_bins(inputs_df, edges), num_rows)
        )

        top_trees, large_leaf_dfs = grow_top_trees(binned_df, num_rows, settings)
        frontier_nodes = top_trees.ends()
        for leaf_df in large_leaf_dfs:
            frontier_nodes = np.setdiff1d(
                frontier_nodes, leaf_df.toArrow()["node"].to_numpy()
            )
        single_leaf_exprs = {
            "feature": "array(0)",
            "threshold": f"array({NUM_BINS})",
            "child": "array(0)",
        }
        leaf_subtree_dfs = (
            select_columns(
                leaf_df, branch="node", **single_leaf_exprs, value="array(INT(value))"
            )
            for leaf_df in large_leaf_dfs
        )
        subtrees_df = grow_subtree_groups(
            binned_df,
            plan_subtree_groups(binned_df, top_trees, frontier_nodes),
            settings,
        )
        return cls(
            preprocessor,
            (min_target, max_target),
            edges,
            top_trees,
            union([subtrees_df, *leaf_subtree_dfs]),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_log_price``. Each row must have a unique ``source_order``.

        A forest that fits within ``spark.askline.broadcastBytes`` is evaluated in one scan. Larger forests are
        evaluated in chunks, accumulating predictions in a narrow materialized table with one row per listing.
        """
        if self.crown is None:
            return with_columns(df, predicted_log_price=number(None))
        tree_bits = self.crown.trees.bit_length()
        subtrees_df = with_columns(
            self.subtrees,
            tree=f"shiftright(branch, length(bin(branch)) - {tree_bits + 1}) - {1 << tree_bits}",
        )
        bytes_by_tree = dict(
            aggregate(
                subtrees_df,
                ["tree"],
                size=f"sum({_NODE_BYTES}L * size(child) + {_FRONTIER_NODE_BYTES})",
            ).collect()
        )
        max_bytes = broadcast_bytes(df.sparkSession)
        *leading_chunks, last_chunk = self.crown.parts(
            max_bytes, [bytes_by_tree.get(tree, 0) for tree in range(self.crown.trees)]
        )

        scoring_df = with_columns(
            _with_bins(_with_inputs(df, self.preprocessor), self.edges), _votes="0L"
        )
        if leading_chunks:
            partial_sums_df = scoring_df.select("source_order", "bins", "_votes")
            for chunk in leading_chunks:
                partial_sums_df = materialize(
                    _with_votes(partial_sums_df, chunk, subtrees_df)
                )
            scoring_df = df.join(partial_sums_df, "source_order")
        min_target, max_target = map(number, self.target_range)
        prediction_expr = f"least({min_target} + try_divide(_votes, {len(bytes_by_tree)}) / {_FIXED_POINT_SCALE}, {max_target})"
        return select_columns(
            _with_votes(scoring_df, last_chunk, subtrees_df),
            *df.columns,
            predicted_log_price=prediction_expr,
        )


def _with_inputs(df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    ordinal_exprs = (f"coalesce({name}_code, -1)" for name in CATEGORICAL_FEATURES)
    inputs_expr = array(
        f"float({expr})"
        for expr in (*preprocessor.scaler.scaled().values(), *ordinal_exprs)
    )
    return select_columns(
        preprocessor.codes.with_codes(df, "ordinal_index"),
        *df.columns,
        inputs=inputs_expr,
    )


def _with_bins(df: DataFrame, edges: BinEdges) -> DataFrame:
    @F.arrow_udf("array<tinyint>")
    def bin_features(inputs: pa.Array) -> pa.Array:
        bin_indices = to_bin_indices(as_matrix(inputs), edges).view(np.int8)
        return pa.ListArray.from_arrays(
            np.arange(0, bin_indices.size + 1, len(edges)), bin_indices.ravel()
        )

    return df.withColumn("bins", bin_features("inputs")).drop("inputs")


def _with_votes(df: DataFrame, chunk: TopTrees, subtrees_df: DataFrame) -> DataFrame:
    """Add a chunk's tree predictions to ``_votes``. Its subtrees are concatenated, and frontier nodes store their offsets."""
    first_tree, last_tree = chunk.trees_of(chunk.roots[[0, -1]])
    table = (
        subtrees_df.filter(f"tree BETWEEN {first_tree} AND {last_tree}")
        .toArrow()
        .sort_by("branch")
    )
    node_counts = pc.list_value_length(table["child"]).to_numpy()
    offsets = np.cumsum(node_counts, dtype=np.int32) - node_counts
    nodes = Subtree(
        *(
            pc.list_flatten(table[name]).to_numpy().astype(dtype)
            for name, dtype in _PACKED_DTYPES._asdict().items()
        )
    )
    reindexed_nodes = nodes._replace(
        child=nodes.child + np.repeat(offsets, node_counts)
    )
    # Skip trees with an empty bootstrap sample, since they have no subtrees.
    nonempty_trees = chunk._replace(
        roots=chunk.roots[np.unique(table["tree"]) - first_tree]
    )
    trees_with_offsets = nonempty_trees.with_tips(table["branch"].to_numpy(), offsets)
    broadcast_trees = df.sparkSession.sparkContext.broadcast(
        (tuple(trees_with_offsets), tuple(reindexed_nodes))
    )

    @F.arrow_udf("bigint")
    def sum_tree_predictions(bins: pa.Array) -> pa.Array:
        top_trees = TopTrees(*broadcast_trees.value[0])
        subtrees = Subtree(*broadcast_trees.value[1])
        bin_matrix = as_matrix(bins).view(np.uint8)
        tree_predictions = (
            subtrees.predict(
                bin_matrix, top_trees.marks_of(top_trees.branches(root, bin_matrix))
            )
            for root in top_trees.roots
        )
        return pa.array(sum(tree_predictions, np.zeros(len(bin_matrix), np.int64)))

    return df.withColumn("_votes", F.col("_votes") + sum_tree_predictions("bins"))
