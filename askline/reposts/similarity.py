"""Near-duplicate detection for adverts in the same block with similar titles and descriptions.

Similarity is ``100 * (1 - edit distance / longer length)`` over the whole normalised text.
Edit distance is expensive, so comparisons are pruned wherever that cannot change the result:

* identical texts are deduplicated before any comparison;
* in large blocks, only texts that share enough rare chunks are compared, with no false negatives;
* pairs are filtered by length first, then by title, then by description;
* texts that need all-pairs comparison are screened in tiles with a cheaper bound, so no task gets an entire large group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from askline.functions.sql import all_of, case_when, struct
from askline.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    select_columns,
    union,
)
from askline.operators.lookup import Lookup
from askline.operators.tiles import join_tiles, tile_count
from askline.reposts.rules import (
    BALANCED,
    FIELDS,
    STRONG,
    SimilarityThresholds,
    match_rule,
)
from askline.reposts.signatures import candidate_pairs
from askline.session import run_concurrently
from askline.sources.workspace import materialize

# For blocks with up to this many distinct texts, all-pairs comparison is cheaper than indexing.
DIRECT_BLOCK_TEXTS = 128
_TILE_TEXTS = 32
_TILE_COPIES = 256
# A common prefix or suffix shorter than this is cheaper to compare than to measure and trim.
_MIN_SHARED_AFFIX_LENGTH = 16


@dataclass(frozen=True)
class DistinctTexts:
    """The deduplicated output of ``candidate_texts``, prepared for comparison.

    ``texts`` has one row per ``copy_key``: its ``text_id`` (the lowest ``source_order``), its number of
    ``copies`` and its ``best`` merit. A text that shares its block with other texts has one ``entry`` without a
    reference code, plus one per distinct code among its copies. ``direct`` holds the entries of small blocks
    and ``crowded`` those of large blocks (``None`` if there are no large blocks).
    """

    members: DataFrame
    texts: DataFrame
    direct: DataFrame
    crowded: DataFrame | None

    @classmethod
    def of(
        cls, members: DataFrame, direct_block_texts: int = DIRECT_BLOCK_TEXTS
    ) -> DistinctTexts:
        text_columns = ["copy_key", "block_key", "title_text", "description_text"]
        texts = materialize(
            aggregate(
                members,
                text_columns,
                text_id="min(source_order)",
                copies="count(*)",
                best="max(merit)",
            )
        )
        multi_text_blocks, text_ids = run_concurrently(
            members.sparkSession,
            lambda: Lookup.of(
                aggregate(texts, ["block_key"], rivals="count(*)").filter("rivals > 1")
            ),
            lambda: Lookup.stored(texts.selectExpr("copy_key", "text_id")),
        )
        texts_with_reference = (
            members.filter("specific_reference IS NOT NULL")
            .selectExpr(*text_columns, "specific_reference")
            .distinct()
        )
        text_variants = union(
            [
                texts.selectExpr("text_id", *text_columns),
                text_ids.join(texts_with_reference, ["copy_key"]),
            ]
        )
        entry_struct = struct(
            id="text_id",
            key="copy_key",
            block_key="block_key",
            code="specific_reference",
            **{field: f"{field}_text" for field in FIELDS},
            **{f"{field}_length": f"length({field}_text)" for field in FIELDS},
        )
        candidates = multi_text_blocks.join(text_variants, ["block_key"], "inner")
        entries = materialize(
            select_columns(
                candidates,
                "rivals",
                entry=entry_struct,
                entry_no="monotonically_increasing_id()",
            )
        )
        is_large_block = f"rivals > {direct_block_texts}"
        large_block_entries = (
            None
            if multi_text_blocks.frame.filter(is_large_block).isEmpty()
            else entries.filter(is_large_block).drop("rivals")
        )
        return cls(
            members, texts, entries.filter(f"NOT {is_large_block}"), large_block_entries
        )

    def direct_links(self, floors: SimilarityThresholds) -> DataFrame:
        """Return all links in small blocks. Each text is compared with fewer than ``direct_block_texts`` others."""
        last_tile = f"{tile_count('rivals', _TILE_TEXTS)} - 1"
        tiled = with_columns(
            self.direct, own=f"int(pmod(xxhash64(entry.id), {last_tile} + 1))"
        )
        join_keys = {"block": "entry.block_key", "code": "entry.code"}
        left = select_columns(
            tiled,
            **join_keys,
            a="entry",
            tile_a="own",
            tile_b=f"explode(sequence(own, {last_tile}))",
        )
        right = select_columns(
            tiled,
            **join_keys,
            b="entry",
            tile_a="explode(sequence(0, own))",
            tile_b="own",
        )
        pairs = join_tiles(left, right, [*join_keys, "tile_a", "tile_b"])
        return verify_candidate_pairs(
            pairs.filter("tile_a < tile_b OR a.id < b.id"), floors
        )


@dataclass(frozen=True)
class TextMatches:
    """Matches among the ``texts`` of ``DistinctTexts``.

    ``links`` has matching pairs ``left_text`` < ``right_text`` with both similarity scores and their
    ``match_rule``. A link with a ``shared_reference`` applies only to adverts with that reference code.
    """

    members: DataFrame
    texts: DataFrame
    links: DataFrame

    @classmethod
    def find(
        cls,
        members: DataFrame,
        floors: SimilarityThresholds = BALANCED,
        direct_block_texts: int = DIRECT_BLOCK_TEXTS,
    ) -> TextMatches:
        """Find every link that meets the thresholds in ``floors``. ``direct_block_texts`` only affects performance."""
        distinct_texts = DistinctTexts.of(members, direct_block_texts)
        links = [distinct_texts.direct_links(floors)]
        if distinct_texts.crowded is not None:
            links.append(
                find_cross_cluster_links(
                    with_columns(distinct_texts.crowded, family="entry.id"), floors
                )
            )
        return cls(members, distinct_texts.texts, union(links))

    def advert_pairs(self) -> DataFrame:
        """Return every matching advert pair (``left_order`` < ``right_order``), including exact duplicates."""
        match_columns = {
            "title_similarity": "100D",
            "description_similarity": "100D",
            "match_rule": "'exact'",
        }
        exact_links = select_columns(
            self.texts.filter("copies > 1"),
            left_key="copy_key",
            right_key="copy_key",
            **match_columns,
        )
        # An advert joins to its text's links that have either no reference code or the advert's own code.
        join_keys = ["copy_key", "shared_reference"]
        adverts = self.members.selectExpr(
            "copy_key", "source_order", "specific_reference"
        )
        keyed_adverts = with_columns(
            adverts,
            shared_reference="explode(array_distinct(array(NULL, specific_reference)))",
        )
        links, tile_counts = run_concurrently(
            keyed_adverts.sparkSession,
            lambda: materialize(
                union(
                    [
                        self.links.selectExpr(*exact_links.columns, "shared_reference"),
                        exact_links,
                    ]
                )
            ),
            lambda: _tile_counts(keyed_adverts, join_keys, _TILE_COPIES),
        )
        links = Lookup.of(
            tile_counts.renamed(copy_key="right_key").join(
                links, ["right_key", "shared_reference"]
            )
        )
        left = select_columns(
            links.renamed(left_key="copy_key").join(keyed_adverts, join_keys, "inner"),
            "shared_reference",
            *match_columns,
            copy_key="right_key",
            other_order="source_order",
            other_reference="specific_reference",
            tile="explode(sequence(0, coalesce(tiles, 1) - 1))",
        )
        right = with_columns(
            tile_counts.join(keyed_adverts, join_keys),
            tile="int(pmod(xxhash64(source_order), coalesce(tiles, 1)))",
        )
        # Emit each pair once: exact duplicates in one direction, and adverts sharing a code only via that code's link.
        is_applicable_link = "(shared_reference IS NOT NULL) = coalesce(specific_reference = other_reference, false)"
        dedup_predicate = f"IF(match_rule = 'exact', other_order < source_order, {is_applicable_link})"
        return (
            join_tiles(left, right, [*join_keys, "tile"])
            .filter(dedup_predicate)
            .selectExpr(
                "least(source_order, other_order) AS left_order",
                "greatest(source_order, other_order) AS right_order",
                *match_columns,
            )
        )


def find_cross_cluster_links(
    entries: DataFrame, floors: SimilarityThresholds
) -> DataFrame:
    """Return every link between large-block entries with different cluster IDs (``family``)."""
    return verify_candidate_pairs(
        candidate_pairs(entries, floors.routes), floors
    ).distinct()


def verify_candidate_pairs(pairs: DataFrame, floors: SimilarityThresholds) -> DataFrame:
    """Return the matching pairs as links. Entries ``a`` and ``b`` must share a block and a (possibly null) code."""
    similar_lengths = all_of(
        f"100L * least(a.{length}, b.{length}) >= {floors.one}L * greatest(a.{length}, b.{length})"
        for length in ("title_length", "description_length")
    )
    scored_pairs = _score(
        pairs.filter(f"a.code IS NOT NULL OR {similar_lengths}"), floors
    )
    return scored_pairs.filter(f"match_rule IN ('{STRONG.name}', '{floors.name}')")


def _score(pairs: DataFrame, floors: SimilarityThresholds) -> DataFrame:
    """Score the pairs that could satisfy the rule. Title similarity determines the description threshold."""
    has_reference = "a.code IS NOT NULL"
    pairs = _with_similarity(
        pairs, "title", floor=f"IF({has_reference}, 0, {floors.one})"
    )
    threshold_branches = {
        has_reference: f"IF(title_similarity >= {floors.coded}, 0, {floors.coded})",
        "title_similarity = 100": str(floors.one),
        f"title_similarity >= {floors.both}": str(floors.both),
    }
    description_threshold = case_when(threshold_branches.items(), "100")
    pairs = pairs.filter(
        f"{description_threshold} < 100 OR a.description = b.description"
    )
    # Skip the common prefix and suffix: they add no edit distance and make up most of a repost.
    min_length = "least(a.description_length, b.description_length)"
    pairs = with_columns_no_pushdown(
        pairs, head=_common_affix_length("left", min_length)
    )
    pairs = with_columns_no_pushdown(
        pairs, tail=_common_affix_length("right", f"{min_length} - head")
    )
    return select_columns(
        _with_similarity(
            pairs, "description", description_threshold, head="head", tail="tail"
        ),
        "a.block_key",
        "title_similarity",
        "description_similarity",
        left_text="least(a.id, b.id)",
        right_text="greatest(a.id, b.id)",
        left_key="IF(a.id < b.id, a.key, b.key)",
        right_key="IF(a.id < b.id, b.key, a.key)",
        shared_reference="a.code",
        match_rule=match_rule(has_reference),
    )


def _with_similarity(
    pairs: DataFrame, field: str, floor: str, head: str = "0", tail: str = "0"
) -> DataFrame:
    """Add ``<field>_similarity`` and keep pairs reaching ``floor``. ``head``/``tail`` are common prefix/suffix lengths."""
    max_length = f"greatest(a.{field}_length, b.{field}_length)"
    trimmed_args = ", ".join(
        f"substr({side}.{field}, {head} + 1, {side}.{field}_length - {head} - {tail})"
        for side in "ab"
    )
    max_edits = f"int((100L - {floor}) * {max_length} DIV 100)"
    distances = with_columns_no_pushdown(
        pairs,
        edits=f"IF(a.{field} = b.{field}, 0, levenshtein({trimmed_args}, {max_edits}))",
    )
    similarity = {
        f"{field}_similarity": f"100 * (1 - edits / greatest({max_length}, 1))"
    }
    return with_columns(distances.filter("edits >= 0"), **similarity).drop("edits")


def _common_affix_length(end: str, limit: str) -> str:
    """Build SQL for the descriptions' common prefix (left) or suffix (right) length, up to ``limit``; 0 if too short."""
    next_length = "found + shiftleft(1, bit)"
    is_common = f"{next_length} <= {limit} AND {end}(a.description, {next_length}) = {end}(b.description, {next_length})"
    binary_search = f"aggregate(sequence(int(log2({limit} + 1)), 0, -1), 0, (found, bit) -> IF({is_common}, {next_length}, found))"
    return f"IF({end}(a.description, {_MIN_SHARED_AFFIX_LENGTH}) = {end}(b.description, {_MIN_SHARED_AFFIX_LENGTH}), {binary_search}, 0)"


def _tile_counts(rows: DataFrame, keys: list[str], rows_per_tile: int) -> Lookup:
    """Return the number of ``tiles`` for each group that needs more than one."""
    return Lookup.of(
        aggregate(rows, keys, tiles=tile_count("count(*)", rows_per_tile)).filter(
            "tiles > 1"
        )
    )
