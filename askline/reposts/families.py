"""Repost clusters (connected components of matching adverts) and the impact of deduplicating them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.functions.adverts import IS_PLACEHOLDER
from askline.operators.components import connected_components
from askline.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    select_columns,
    union,
)
from askline.operators.lookup import Lookup
from askline.reposts.blocks import block_sizes
from askline.reposts.similarity import TextMatches
from askline.sources.workspace import materialize

# Ordered from the strictest rule (fewest removals) to the loosest.
RULES = ("exact", "strong", "balanced", "broad")

_CLUSTER_KEYS = ["match_rule", "family"]


def cluster_members(matches: TextMatches) -> DataFrame:
    """Return every linked advert under the strong and balanced rules, with its cluster's canonical advert."""
    texts = _texts_by_cluster(matches)
    clusters = aggregate(
        texts,
        _CLUSTER_KEYS,
        component_id="min(text_id)",
        component_size="sum(copies)",
        canonical_source_order="max(best).source_order",
    )
    clustered_texts = Lookup.of(clusters.filter("component_size > 1")).join(
        texts, _CLUSTER_KEYS, "inner"
    )
    cluster_columns = ["component_id", "component_size", "canonical_source_order"]
    adverts = matches.members.selectExpr("source_order", "listing_id", "copy_key")
    return select_columns(
        Lookup.of(
            clustered_texts.selectExpr("copy_key", "match_rule", *cluster_columns)
        ).join(adverts, ["copy_key"], "inner"),
        "match_rule",
        "source_order",
        "listing_id",
        *cluster_columns,
        is_canonical="source_order = canonical_source_order",
    )


def rule_impact(scrape: DataFrame, matches: TextMatches) -> DataFrame:
    """For each rule in ``RULES``, count the duplicate groups it forms and the adverts it would remove."""
    group_sizes = union(
        [
            select_columns(matches.texts, match_rule="'exact'", adverts="copies"),
            aggregate(
                _texts_by_cluster(matches), _CLUSTER_KEYS, adverts="sum(copies)"
            ).drop("family"),
            select_columns(
                block_sizes(matches.members), match_rule="'broad'", adverts="block_size"
            ),
        ]
    )
    all_rules = create_local_df(scrape.sparkSession, zip(RULES), "match_rule string")
    impact = aggregate(
        union([group_sizes.filter("adverts > 1"), all_rules]),
        ["match_rule"],
        components="count(adverts)",
        rows_involved="coalesce(sum(adverts), 0)",
        extra_rows="coalesce(sum(adverts - 1), 0)",
    )
    non_placeholder_count = scrape.filter(f"NOT {IS_PLACEHOLDER}").count()
    return with_columns(
        impact, extra_percent=f"100 * extra_rows / {max(non_placeholder_count, 1)}"
    )


def text_components(links: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each linked ``text_id``, per ``match_rule``."""
    edges = select_columns(
        links,
        "block_key",
        left_node="left_text",
        right_node="right_text",
        match_rule="explode(array_distinct(array(match_rule, 'balanced')))",
    )
    return connected_components(
        edges, region="block_key", by=["match_rule"]
    ).withColumnRenamed("node", "text_id")


def _texts_by_cluster(matches: TextMatches) -> DataFrame:
    """Assign each distinct text a cluster ID (``family``) under both rules. Exact duplicates share a cluster."""
    texts = select_columns(
        matches.texts,
        "copy_key",
        "text_id",
        "copies",
        "best",
        match_rule="explode(array('strong', 'balanced'))",
    )
    labelled_texts = texts.join(
        text_components(matches.links), ["match_rule", "text_id"], "left"
    )
    return materialize(
        with_columns(labelled_texts, family="coalesce(component, text_id)").drop(
            "component"
        )
    )
