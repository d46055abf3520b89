"""A sparse set of links that keeps every repost cluster connected.

A cluster of n near-duplicates has about n * n / 2 links, but n - 1 are enough to connect it. In large blocks,
each text is therefore first compared with a single *hub*, a text likely to be similar. This repeats as long as
it merges many clusters. The exact search then runs only across the remaining clusters, so hub selection
affects performance but never the result.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from askline.functions.sql import array
from askline.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    select_columns,
    union,
)
from askline.operators.lookup import Lookup
from askline.reposts.families import text_components
from askline.reposts.rules import BALANCED, STRONG, SimilarityThresholds
from askline.reposts.similarity import (
    DIRECT_BLOCK_TEXTS,
    DistinctTexts,
    TextMatches,
    find_cross_cluster_links,
    verify_candidate_pairs,
)
from askline.session import shuffle_width
from askline.sources.workspace import materialize, stage

_SHINGLE_SIZE = 8
_BUCKETS_PER_TEXT = 3
# Run another hub iteration only if the last one reduced the cluster count by at least this fraction.
_PRODUCTIVE_SHARE = 0.2


def spanning_matches(
    members: DataFrame, direct_block_texts: int = DIRECT_BLOCK_TEXTS
) -> TextMatches:
    """Return matches that produce the same strong and balanced clusters as ``TextMatches.find`` with fewer links."""
    distinct_texts = DistinctTexts.of(members, direct_block_texts)
    links = [distinct_texts.direct_links(BALANCED)]
    if distinct_texts.crowded is not None:
        links += _ClusterState(distinct_texts.crowded).spanning_links()
    return TextMatches(members, distinct_texts.texts, union(links))


class _ClusterState:
    """Cluster assignments for large-block entries, based on the links found so far."""

    def __init__(self, entries: DataFrame) -> None:
        self._entries = materialize(
            entries.repartition(shuffle_width(entries.sparkSession), "entry_no")
        )
        self._links: list[DataFrame] = []
        self._labels: DataFrame | None = None

    def spanning_links(self) -> list[DataFrame]:
        text_count = self._entries.filter("entry.code IS NULL").count()
        cluster_counts = {
            thresholds.name: text_count for thresholds in (STRONG, BALANCED)
        }
        for iteration in count():
            if not self._add(
                verify_candidate_pairs(self._with_hubs(iteration), BALANCED)
            ):
                break
            merge_counts = aggregate(
                self._labels,
                ["match_rule"],
                merged="count(*) - count(DISTINCT component)",
            )
            previous_counts, cluster_counts = cluster_counts, cluster_counts | {
                rule: text_count - merged for rule, merged in merge_counts.collect()
            }
            if all(
                cluster_counts[rule] > (1 - _PRODUCTIVE_SHARE) * previous_counts[rule]
                for rule in previous_counts
            ):
                break
        for thresholds in (STRONG, BALANCED):
            if not (
                multi_cluster_entries := self._of_divided_blocks(thresholds)
            ).isEmpty():
                self._add(find_cross_cluster_links(multi_cluster_entries, thresholds))
        return self._links

    def _add(self, links: DataFrame) -> bool:
        """Add links and recompute the cluster labels. Return whether any links were added."""
        # A checkpoint would carry the joins' size estimate into the next iteration, where it would compound.
        if (links := stage(links)).isEmpty():
            return False
        self._links.append(links)
        self._labels = stage(text_components(union(self._links)))
        return True

    def _labelled(self, thresholds: SimilarityThresholds) -> DataFrame:
        """Return the entries with their cluster ID (``family``) under the given rule."""
        entries = with_columns(
            self._entries, text_id="entry.id", block_key="entry.block_key"
        )
        if self._labels is None:
            return with_columns(entries, family="text_id")
        labels = self._labels.filter(f"match_rule = '{thresholds.name}'").drop(
            "match_rule"
        )
        return with_columns(
            entries.join(labels, "text_id", "left"),
            family="coalesce(component, text_id)",
        )

    def _of_divided_blocks(self, thresholds: SimilarityThresholds) -> DataFrame:
        """Return the labelled entries of blocks that still contain multiple clusters."""
        labelled = self._labelled(thresholds)
        multi_cluster_blocks = aggregate(
            labelled, ["block_key"], is_divided="min(family) < max(family)"
        ).filter("is_divided")
        return materialize(
            Lookup.of(multi_cluster_blocks)
            .join(labelled, ["block_key"], "semi")
            .select("entry_no", "entry", "family")
        )

    def _with_hubs(self, iteration: int) -> DataFrame:
        """Pair each entry ``a`` with at most one hub ``b``, skipping pairs already in the same strong cluster.

        Texts are bucketed by MinHashes of their shingles. An entry's hub is the entry with the lowest hash
        rank across all of its buckets. Both the ranks and the buckets are reseeded on each iteration.
        """
        encoded_entries = with_columns_no_pushdown(
            self._labelled(STRONG),
            letters="encode(concat(entry.title, '|', entry.description), 'UTF-32')",
        )
        shingle_offsets = (
            f"sequence(1, greatest(length(letters) - {4 * _SHINGLE_SIZE - 1}, 1), 4)"
        )
        shingled_entries = with_columns_no_pushdown(
            encoded_entries,
            shingles=f"transform({shingle_offsets}, start -> xxhash64(substring(letters, start, {4 * _SHINGLE_SIZE})))",
        )
        buckets = array(
            f"xxhash64(block_key, entry.code, array_min(transform(shingles, one -> xxhash64(one, {iteration}, {hash_index}))))"
            for hash_index in range(_BUCKETS_PER_TEXT)
        )
        hash_rank = (
            f"struct(xxhash64(text_id, {iteration}) AS number, entry_no, family)"
        )
        bucket_members = materialize(
            select_columns(
                shingled_entries,
                "entry_no",
                "family",
                lot=hash_rank,
                bucket=f"explode({buckets})",
            )
        )
        bucket_hubs = aggregate(
            bucket_members, ["bucket"], hub="min(lot)", seated="count(*)"
        ).filter("seated > 1")
        entry_hubs = aggregate(
            Lookup.of(bucket_hubs).join(bucket_members, ["bucket"], "inner"),
            ["entry_no", "family"],
            hub="min(hub)",
        )
        pair_ids = materialize(
            select_columns(
                entry_hubs.filter("hub.family <> family"),
                "entry_no",
                hub_no="hub.entry_no",
            )
        )
        probe_entries = select_columns(self._entries, "entry_no", a="entry").join(
            pair_ids, "entry_no"
        )
        hub_entries = select_columns(self._entries, hub_no="entry_no", b="entry").join(
            pair_ids.select("hub_no").distinct(), "hub_no"
        )
        pairs = Lookup.of(hub_entries).join(probe_entries, ["hub_no"], "inner")
        return pairs.filter("a.block_key = b.block_key AND a.code <=> b.code")
