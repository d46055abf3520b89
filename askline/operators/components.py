"""Connected components for graphs whose components are mostly small but may include a giant one."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    collect_single_row,
    select_columns,
)
from askline.operators.lookup import Lookup
from askline.session import register_pickle_by_value, task_rows
from askline.sources.workspace import materialize, stage

register_pickle_by_value(__name__)


def connected_components(
    edges: DataFrame, region: str, by: Sequence[str] = ()
) -> DataFrame:
    """Label every ``node`` that has an edge with a ``component``, identified by a representative node.

    ``edges`` has the bigint columns ``left_node`` and ``right_node``. The ``by`` columns
    identify independent graphs. No component may span multiple values of the ``region`` column.

    While any region exceeds the per-task row limit, the graph is contracted with joins,
    which takes a logarithmic number of steps (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). The remaining graph is solved locally per region.
    """
    max_task_rows = task_rows(edges.sparkSession)
    edges = materialize(edges.selectExpr(*by, region, "left_node", "right_node"))
    mappings: list[Lookup] = []
    for step in count():
        region_sizes = aggregate(edges, [*by, region], links="count(*)")
        edge_stats = collect_single_row(
            aggregate(
                region_sizes,
                largest="coalesce(max(links), 0)",
                total="coalesce(sum(links), 1)",
            )
        )
        if edge_stats["largest"] <= max_task_rows:
            break
        mappings.append(_merge_into_neighbours(edges, by, step))
        for endpoint in ("left_node", "right_node"):
            edges = _relabel_nodes(edges, endpoint, mappings[-1], by)
        # A checkpoint would inherit the joins' size estimate, whose digit count then triples with every step.
        edges = stage(edges.filter("left_node <> right_node").distinct())

    bucketed_edges = with_columns(
        edges,
        _bundle=f"pmod(xxhash64({region}), {math.ceil(edge_stats['total'] / max_task_rows)})",
    ).drop(region)
    schema = select_columns(edges, *by, node="left_node", component="right_node").schema
    local_components = bucketed_edges.groupBy(*by, "_bundle").applyInArrow(
        lambda bucket: _label_local_components(bucket, by), schema.toNullable()
    )
    if not mappings:
        return local_components
    components = mappings[0].frame
    for mapping in [*mappings[1:], Lookup.of(local_components)]:
        components = materialize(_relabel_nodes(components, "component", mapping, by))
    return components


def _merge_into_neighbours(edges: DataFrame, by: Sequence[str], step: int) -> Lookup:
    """Map each node to the node with the lowest hash among itself and its neighbours, seeded by ``step``."""
    min_hash_node = f"IF(xxhash64(left_node, {step}) < xxhash64(right_node, {step}), left_node, right_node)"
    candidates = explode_variants(
        edges,
        by,
        (
            {"node": endpoint, "offer": min_hash_node}
            for endpoint in ("left_node", "right_node")
        ),
    )
    return Lookup.of(
        aggregate(
            candidates,
            [*by, "node"],
            component=f"min_by(offer, xxhash64(offer, {step}))",
        )
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: Lookup, by: Sequence[str]
) -> DataFrame:
    targets = mapping.renamed(node=column, component="_target")
    return with_columns(
        targets.join(df, [*by, column]), **{column: f"coalesce(_target, {column})"}
    ).drop("_target")


def _label_local_components(edges: pa.Table, by: Sequence[str]) -> pa.Table:
    """Label the components in one task's edges using vectorized union-find with path compression."""
    endpoints = np.concatenate(
        [edges["left_node"].to_numpy(), edges["right_node"].to_numpy()]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    group_columns = {name: pa.repeat(edges[name][0], len(nodes)) for name in by}
    return pa.table({**group_columns, "node": nodes, "component": nodes[root]})
