"""Exact Jaccard similarity clustering using only DataFrame operations.

Four optimizations keep the number of comparisons close to the number of sets:

* Unique-element pruning: elements found in only one set cannot overlap, so sets with too many are dropped.
* Prefix filtering: similar sets share one of their rarest elements, so only those are indexed.
* Length filtering: similar sets have similar sizes, so the index is partitioned by set size.
* Hub comparison: each posting list is first compared against a single hub set. Only pairs still in different
  components are compared afterwards, which avoids generating all pairs in a large near-duplicate cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from askline.llm.components import label_components, relabel
from askline.llm.heavy_hitters import key_in, aggregate_heavy_hitters
from askline.llm.scratch import store, stored
from askline.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    select_columns,
    union,
)
from askline.operators.ranking import top_n_single_shuffle
from askline.sources.workspace import materialize

# Candidate filters use a slightly lower threshold than verification so that rounding errors cannot drop a match.
_EPSILON = 1e-9


def cluster_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the connected components (``node``, ``component``) of sets linked by similarity >= ``threshold``.

    ``sets`` must be materialized and have a unique ``node``, an array of distinct bigint ``elements``,
    its ``size``, and a ``digest`` that is equal for equal sets. Nodes missing from the result, such as
    empty sets, are singletons.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must lie above 0 and at most at 1")
    filter_threshold = threshold * (1 - _EPSILON)
    with (
        stored(_shared_elements(sets, filter_threshold)) as candidates,
        stored(
            top_n_single_shuffle(candidates, ["node"], 1, ["digest"])
        ) as distinct_sets,
    ):
        postings = _build_postings(distinct_sets, filter_threshold)
        hubs = materialize(
            aggregate(postings, ["list"], hub="min(struct(oddness, node)).node")
        )
        hub_pairs = select_columns(
            postings.join(hubs, "list"), left_node="node", right_node="hub"
        )
        hub_labels = label_components(_verified(hub_pairs, distinct_sets, threshold))

        labelled_postings = materialize(
            relabel(with_columns(postings, component="node"), "component", hub_labels)
        )
        cross_edges = _verified(
            _cross_component_candidates(labelled_postings, filter_threshold),
            distinct_sets,
            threshold,
        )
        merged_labels = label_components(
            relabel(
                relabel(cross_edges, "left_node", hub_labels), "right_node", hub_labels
            )
        )

        members = candidates.select("node", "digest").join(
            select_columns(distinct_sets, "digest", component="node"), "digest"
        )
        return store(
            relabel(
                relabel(members, "component", hub_labels), "component", merged_labels
            ).select("node", "component")
        )


def _shared_elements(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the sets that could reach ``threshold``, with the elements they share with any other set, rarest first.

    Heavy hitters skip the window count to avoid skew. They are known to be shared and are sorted last.
    """
    exploded = sets.selectExpr("node", "explode(elements) AS element")
    is_heavy = key_in(
        "element",
        (
            element
            for (element,) in aggregate_heavy_hitters(exploded, "element").collect()
        ),
    )
    counted = with_columns(
        exploded.filter(f"NOT {is_heavy}"), uses="count(*) OVER (PARTITION BY element)"
    )
    elements = union(
        [counted, with_columns(exploded.filter(is_heavy), uses=f"{2**63 - 1}L")]
    )
    sorted_elements_expr = "sort_array(collect_list(struct(uses, element))).element"
    shared = aggregate(
        elements.filter("uses > 1"), ["node"], shared=sorted_elements_expr
    )
    return shared.join(sets.select("node", "size", "digest"), "node").filter(
        f"size(shared) >= {threshold}D * size"
    )


def _build_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of each set's rarest elements, in both its size partition and the next one.

    Partition boundaries grow by a factor of 1 / ``threshold``, so similar sets fall in the same or adjacent
    partitions. ``list`` is the posting list key, ``reach`` is the number of elements from the indexed one
    onwards, and ``oddness`` is the fraction of elements unique to the set.
    """
    prefix = f"slice(shared, 1, INT(size(shared) - ceil({threshold}D * size) + 1))"
    entries = sets.selectExpr(
        "node",
        "size",
        "size(shared) AS sharing",
        f"posexplode({prefix}) AS (place, element)",
    )
    return select_columns(
        with_columns(entries, visiting="explode(array(false, true))"),
        "node",
        "size",
        "visiting",
        list=f"xxhash64(element, floor(ln(size) / {-math.log(threshold)}D) + INT(visiting))",
        reach="sharing - place",
        oddness="1 - sharing / size",
    )


def _cross_component_candidates(postings: DataFrame, threshold: float) -> DataFrame:
    """Return the cross-component pairs in each posting list that pass the length and positional filters.

    One side of each pair is outside the list's largest component, which avoids a self-join of that component.
    Both sides of each join are materialized so that adaptive query execution can split skewed posting lists.
    """
    component_sizes = aggregate(postings, ["list", "component"], members="count(*)")
    largest = materialize(
        aggregate(
            component_sizes,
            ["list"],
            largest="max(struct(members, component)).component",
        )
    )
    outside_largest = materialize(
        postings.join(largest, "list").filter("component <> largest")
    )
    pairs = select_columns(outside_largest, "list", a="struct(*)").join(
        select_columns(postings, "list", b="struct(*)"), "list"
    )
    candidates = pairs.filter(
        "(a.component < b.component OR b.component = a.largest) AND NOT (a.visiting AND b.visiting)"
        f" AND least(a.reach, b.reach) >= {threshold / (1 + threshold)}D * (a.size + b.size)"
    )
    return select_columns(candidates, left_node="a.node", right_node="b.node")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity is at least ``threshold``."""
    endpoints = {
        "left_node": "least(left_node, right_node)",
        "right_node": "greatest(left_node, right_node)",
    }
    pairs = select_columns(
        pairs.filter("left_node <> right_node"), **endpoints
    ).distinct()
    for side in ("left", "right"):
        aliased_sets = sets.selectExpr(
            *(f"{name} AS {side}_{name}" for name in ("node", "size", "shared"))
        )
        pairs = pairs.join(aliased_sets, f"{side}_node")
    overlaps = with_columns_no_pushdown(
        pairs, overlap="size(array_intersect(left_shared, right_shared))"
    )
    return overlaps.filter(
        f"overlap / (left_size + right_size - overlap) >= {threshold}D"
    ).select(*endpoints)
