"""Signature-based candidate generation that avoids all-pairs comparison in large blocks, with no false negatives.

Each ``MatchCondition`` defines a *scope* within which one field must be similar: the description among
entries with equal titles, the title among entries with equal descriptions, and so on. When both fields must
be similar, it is enough to filter on the one that is more selective in that scope.

The longer of two similar strings is split into chunks. An edit affects at most one chunk, so with k edits, at
least t - k of any t chunks occur in the other string at a nearby position (Qin et al., "Efficient exact edit
similarity query processing with the asymmetric signature scheme", 2011). Each string probes an inverted n-gram
index with the width and the rarest chunks expected to yield the fewest candidates. A string with too few rare
chunks to prune on falls back to the empty chunk, which every string contains, and is screened by ``subsequences``.

Strings in the same cluster (``family``) are never paired, so chunks found in only one cluster count as unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from askline.functions.sql import all_of, array, struct, text
from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    select_columns,
    union,
)
from askline.operators.lookup import Lookup
from askline.operators.tiles import map_tiles, tiled_join
from askline.reposts.rules import FIELDS, MatchCondition
from askline.reposts.subsequences import SCREENED_PAIR_SCHEMA, screen_tile
from askline.session import shuffle_width, run_concurrently
from askline.sources.workspace import materialize

_NGRAM_WIDTHS = (0, 3, 4)
_TILE_TEXTS = 512
_TILE_CHUNKS = 1024
# The cost of comparing two texts, relative to joining one chunk to one posting.
_COMPARISON_COST = 32
_PASSTHROUGH_COLUMNS = ("entry_no", "family", "size")
_SIGNATURE_JOIN_KEYS = ("signature", "is_leading")


def candidate_pairs(
    entries: DataFrame, conditions: Sequence[MatchCondition]
) -> DataFrame:
    """Return candidate pairs (``a``, ``b``), including every cross-cluster pair that satisfies any of ``conditions``.

    ``entries`` must be materialized and have a unique ``entry_no``, a ``family`` and an ``entry`` struct with
    ``block_key``, ``code``, ``title`` and ``description``.
    """
    strings = _strings_in_multi_cluster_scopes(entries, conditions)
    postings = materialize(
        aggregate(
            _ngram_signatures(strings, step="1"),
            ["signature", "width", *_PASSTHROUGH_COLUMNS],
            first_place="min(place)",
            last_place="max(place)",
        )
    )
    signature_stats = _shared_signature_stats(postings)
    probes = materialize(
        _filter_to_selective_fields(
            materialize(_rarest_chunks(strings, signature_stats))
        )
    )
    # Probes from a signature's most frequent cluster join only to postings from other clusters.
    is_leading_expr = "explode(IF(family = leader, array(false), array(false, true)))"
    shared_postings = with_columns(
        signature_stats.join(postings, ["signature"], "inner"),
        is_leading=is_leading_expr,
    )
    pair_dfs = run_concurrently(
        entries.sparkSession,
        lambda: _pairs_by_shared_chunks(
            probes.filter("width > 0"), shared_postings.filter("width > 0")
        ),
        lambda: _pairs_by_tile_screening(
            probes.filter("width = 0"), shared_postings.filter("width = 0"), entries
        ),
    )
    pairs = union(pair_dfs).distinct()
    for side in "ab":
        texts = select_columns(entries, **{f"{side}_no": "entry_no", side: "entry"})
        pairs = pairs.repartition(
            shuffle_width(entries.sparkSession), f"{side}_no"
        ).join(texts, f"{side}_no")
    return pairs.select("a", "b").filter(
        "a.block_key = b.block_key AND a.code <=> b.code"
    )


def _strings_in_multi_cluster_scopes(
    entries: DataFrame, conditions: Sequence[MatchCondition]
) -> DataFrame:
    """Return one row per entry, condition and field, with the maximum ``edits``, for scopes with multiple clusters."""
    variants = (
        {
            "applies": (
                "entry.code IS NOT NULL"
                if condition.same == "code"
                else "entry.code IS NULL"
            ),
            "scope": f"xxhash64(entry.block_key, {condition_index}, entry.{condition.same or 'block_key'})",
            "both_differ": str(condition.same is None),
            "has_choice": str(len(condition.close) > 1),
            "field": text(field),
            "string": f"entry.{field}",
            "size": f"length(entry.{field})",
            "edits": f"INT(length(entry.{field}) * {100 - condition.floor}L DIV 100)",
        }
        for condition_index, condition in enumerate(conditions)
        for field in condition.close
    )
    strings = explode_variants(entries, ["entry_no", "family"], variants).filter(
        "applies"
    )
    multi_cluster_scopes = aggregate(
        strings, ["scope"], is_mixed="min(family) < max(family)"
    ).filter("is_mixed")
    candidate_strings = Lookup.of(multi_cluster_scopes).join(strings, ["scope"], "semi")
    return materialize(
        candidate_strings.repartition(shuffle_width(entries.sparkSession), "entry_no")
    )


def _ngram_signatures(strings: DataFrame, step: str) -> DataFrame:
    """Return the ``signature`` hash and offset (``place``) of the n-grams of each ``width``, with stride ``step``."""
    strings_by_width = with_columns(
        strings, width=f"explode({array(map(str, _NGRAM_WIDTHS))})"
    ).filter("width <= size")
    # UTF-32 is fixed-width, so an n-gram can be sliced without scanning the preceding characters.
    encoded_strings = with_columns(
        strings_by_width, letters="explode(array(encode(string, 'UTF-32')))"
    )
    offsets = with_columns(
        encoded_strings,
        place=f"explode(IF(width = 0, array(0), sequence(0, size - width, greatest({step}, 1))))",
    )
    ngram_expr = "substring(letters, 4 * place + 1, 4 * width)"
    return with_columns(
        offsets, signature=f"xxhash64(scope, field, {ngram_expr})"
    ).drop("string", "letters")


def _shared_signature_stats(postings: DataFrame) -> Lookup:
    """Return the total ``uses``, most frequent cluster (``leader``) and ``leader_uses`` of each multi-cluster signature."""
    cluster_counts = aggregate(
        postings, ["signature", "family"], leader_uses="count(*)"
    )
    signature_stats = aggregate(
        cluster_counts,
        ["signature"],
        uses="sum(leader_uses)",
        most="max((leader_uses, family AS leader))",
    )
    return Lookup.of(
        signature_stats.select("signature", "uses", "most.*").filter(
            "uses > leader_uses"
        )
    )


def _rarest_chunks(strings: DataFrame, signature_stats: Lookup) -> DataFrame:
    """Select each string's probe chunks and the minimum number that a match must share (``needed``).

    The rarest t chunks hit ``meetings`` postings, so at most meetings / needed candidates pass. Usually far
    fewer do, so the cost estimate divides by ``needed`` twice.
    """
    chunks = with_columns(
        signature_stats.join(_ngram_signatures(strings, step="width"), ["signature"]),
        is_leading="family <=> leader",
        rivals="coalesce(uses - IF(family = leader, leader_uses, 1), 0)",
    )
    partition_clause = "PARTITION BY entry_no, scope, field"
    rarity_window = f"OVER ({partition_clause}, width ORDER BY rivals, place)"
    ranked_chunks = with_columns(
        chunks.repartition("entry_no"),
        needed=f"row_number() {rarity_window} - edits",
        meetings=f"sum(rivals) {rarity_window}",
        all_rivals=f"max(IF(width = 0, rivals, 0)) OVER ({partition_clause})",
    )
    probe_plan = struct(
        rating="meetings / needed / needed", width="width", needed="needed"
    )
    is_selective = "needed > 0 AND 2 * meetings <= all_rivals * needed"
    chunks_with_plan = with_columns(
        ranked_chunks,
        best=f"min(IF({is_selective}, {probe_plan}, NULL)) OVER ({partition_clause})",
    )
    probes = chunks_with_plan.filter(
        "rivals > 0 AND IF(best IS NULL, width = 0, width = best.width AND needed <= best.needed)"
    )
    probe_columns = (
        "scope",
        "field",
        "both_differ",
        "has_choice",
        "width",
        "place",
        "edits",
        "rivals",
    )
    return select_columns(
        probes,
        *_SIGNATURE_JOIN_KEYS,
        *_PASSTHROUGH_COLUMNS,
        *probe_columns,
        needed="best.needed",
    )


def _filter_to_selective_fields(probes: DataFrame) -> DataFrame:
    """Keep only the cheaper field's probes in scopes that can be filtered on either field."""
    cost = f"rivals * IF(width = 0, {_COMPARISON_COST}, 1)"
    title_cost, description_cost = (
        f"sum(IF(field = {text(field)}, {cost}, 0))" for field in FIELDS
    )
    costlier_field = (
        f"IF({title_cost} > {description_cost}, {', '.join(map(text, FIELDS))})"
    )
    excluded_fields = Lookup.of(
        aggregate(probes.filter("has_choice"), ["scope"], field=costlier_field)
    )
    return excluded_fields.join(probes, ["scope", "field"], "anti")


def _pairs_by_shared_chunks(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the entry numbers of pairs that share at least the required number of chunks.

    A probe ``a`` joins to postings ``b`` from other clusters whose strings are at most ``a.edits`` characters shorter.
    """
    left = select_columns(
        probes,
        *_SIGNATURE_JOIN_KEYS,
        a=f"struct({', '.join(_PASSTHROUGH_COLUMNS)}, edits, scope, place, needed)",
    )
    right = select_columns(
        postings,
        *_SIGNATURE_JOIN_KEYS,
        b=f"struct({', '.join(_PASSTHROUGH_COLUMNS)}, first_place, last_place)",
    )
    length_diff = "(a.size - b.size)"
    # Position filter: edits before a chunk shift its offset, and edits after it must cover the remaining length difference.
    predicates = [
        "a.family <> b.family",
        f"{length_diff} BETWEEN IF(a.entry_no > b.entry_no, 0, 1) AND a.edits",
        f"2 * (b.last_place - a.place) + {length_diff} >= -a.edits",
        f"2 * (b.first_place - a.place) + {length_diff} <= a.edits",
    ]
    joined = tiled_join(
        left, right, _SIGNATURE_JOIN_KEYS, ("a.entry_no", "b.entry_no"), _TILE_CHUNKS
    )
    chunk_matches = joined.filter(all_of(predicates)).selectExpr(
        "a.scope", "a.needed", "a.entry_no AS a_no", "b.entry_no AS b_no"
    )
    overlap_counts = aggregate(
        chunk_matches, ["a_no", "b_no", "scope", "needed"], chunks="count(*)"
    )
    return overlap_counts.filter("chunks >= needed").select("a_no", "b_no")


def _pairs_by_tile_screening(
    probes: DataFrame, postings: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return candidate entry numbers for empty-chunk probes. Screens whole tiles, as a join would emit too many rows."""
    texts = entries.select("entry_no", *(f"entry.{field}" for field in FIELDS))
    sides = ((probes, ("field", "edits", "both_differ")), (postings, ()))
    left, right = (
        materialize(
            df.select(
                *_SIGNATURE_JOIN_KEYS, *_PASSTHROUGH_COLUMNS, *extra_columns
            ).join(texts, "entry_no")
        )
        for df, extra_columns in sides
    )
    return map_tiles(
        left,
        right,
        _SIGNATURE_JOIN_KEYS,
        ("entry_no", "entry_no"),
        _TILE_TEXTS,
        screen_tile,
        SCREENED_PAIR_SCHEMA,
    )
