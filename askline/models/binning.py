"""Exact quantile binning of model inputs, so that tree training uses one byte per feature value."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from askline.operators.frames import aggregate, with_columns
from askline.operators.ranking import RunningTotal, running_totals
from askline.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_BINS = 256

# For each feature, the upper bound of every bin except the last.
BinEdges = Sequence[Sequence[float]]


def compute_bin_edges(df: DataFrame, group_expr: str = "0") -> dict[int, BinEdges]:
    """Compute the bin edges of each feature in the ``inputs`` array column, per group.

    Each value is assigned to the quantile bin that contains its midrank within the group.
    """
    values_df = df.selectExpr(
        f"{group_expr} AS part", "posexplode(inputs) AS (feature, value)"
    )
    keys = ["part", "feature"]
    ranked_df = running_totals(
        aggregate(values_df, [*keys, "value"], n="count(*)"),
        "value",
        keys,
        rank=RunningTotal("n"),
    )
    binned_df = with_columns(
        ranked_df, bin=f"(2 * rank_upto - rank_tied) * {NUM_BINS // 2} DIV rank_total"
    )
    bounds_df = aggregate(
        aggregate(binned_df, [*keys, "bin"], last="max(value)"),
        keys,
        ends="collect_list(last)",
    )
    edges: dict[int, list[list[float]]] = {}
    for group_id, _, upper_bounds in sorted(bounds_df.collect()):
        edges.setdefault(group_id, []).append(sorted(upper_bounds)[:-1])
    return edges


def to_bin_indices(inputs: np.ndarray, edges: BinEdges) -> np.ndarray:
    """Map each value to its bin index, given a matrix with one column per feature."""
    return np.column_stack(list(map(np.searchsorted, edges, inputs.T))).astype(np.uint8)
