"""Connected components by joins alone, so that no step needs the graph in one place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from askline.llm.scratch import RollingCheckpoint, store
from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    create_local_df,
    select_columns,
)
from askline.sources.workspace import materialize

_EDGE_COLUMNS = ("left_node", "right_node")


def label_components(links: DataFrame) -> DataFrame:
    """Give every ``node`` that is linked to another a ``component``: one of the nodes it is chained to.

    ``links`` has the columns ``left_node`` and ``right_node``. In each step every node merges into
    whichever of itself and its neighbours hashes lowest, which takes a logarithmic number of steps
    even for long chains. That aggregate combines before its shuffle, and adaptive execution splits
    the joins of a node with very many links.
    """
    merges: list[DataFrame] = []
    # A checkpoint would inherit the joins' size estimate, whose digits then triple with every step.
    with RollingCheckpoint() as steps:
        while not (
            links := steps.store(
                links.filter("left_node <> right_node")
                .select(*_EDGE_COLUMNS)
                .distinct()
            )
        ).isEmpty():
            step = len(merges)
            lower = f"IF(xxhash64(left_node, {step}) < xxhash64(right_node, {step}), left_node, right_node)"
            offers = explode_variants(
                links, (), ({"node": end, "offer": lower} for end in _EDGE_COLUMNS)
            )
            merges.append(
                materialize(
                    aggregate(
                        offers,
                        ["node"],
                        component=f"min_by(offer, xxhash64(offer, {step}))",
                    )
                )
            )
            for end in _EDGE_COLUMNS:
                links = relabel(links, end, merges[-1])
    if not merges:
        return create_local_df(
            links.sparkSession, [], links.toDF("node", "component").schema.toDDL()
        )
    labels = reduce(
        lambda later, earlier: relabel(earlier, "component", later), reversed(merges)
    )
    return store(labels.select("node", "component"))


def relabel(frame: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` by its component; a node without a label stands for itself."""
    moves = select_columns(labels, **{column: "node", "_component": "component"})
    return with_columns(
        frame.join(moves, column, "left"), **{column: f"coalesce(_component, {column})"}
    ).drop("_component")
