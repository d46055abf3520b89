"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Stop words are frequent in prose and rare in menus, tables and other boilerplate. Each one anchors a
signature, made up of the anchor and the chain of content words that follows it. A fixed, hash-selected
fraction of all other words also act as anchors, so texts in any language get signatures. A document's
fingerprint is its set of signatures. This module uses only Spark built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from askline.functions.sql import is_in
from askline.llm.components import relabel
from askline.llm.heavy_hitters import with_group_totals
from askline.llm.jaccard_join import cluster_similar_sets
from askline.llm.scratch import store, stored
from askline.operators.frames import with_columns_no_pushdown, select_columns

# Articles, auxiliaries and the most common conjunctions and prepositions of English, French, German and Spanish.
COMMON_WORDS = (
    *"a an the is are was be and of to in that it for on with as by at from this or".split(),
    *"le la les un une des est et de du en que qui pour par sur au avec pas".split(),
    *"der die das den dem ein eine ist und von zu mit im auf für nicht sich als".split(),
    *"el los las una es y del por con para se su lo no".split(),
)


@dataclass(frozen=True)
class SpotRule:
    """Configuration for extracting spot signatures.

    A chain has ``chain_length`` content words, taking every ``spot_distance``-th one after its anchor.
    Anchors are the words in ``anchors``, one in ``hashed_anchors`` of all words, and the text's first word.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1
    hashed_anchors: int = 16


def signatures(text: str, rule: SpotRule = SpotRule()) -> str:
    """Build a SQL expression for the sorted, distinct 64-bit hashes of a text's spot signatures.

    Words are lowercased runs of letters and digits. Chains skip anchors and stop at the end of the
    text, which is never truncated. Nulls and texts without words all share a single signature.
    """
    words = (
        rf"array_remove(split(lower(coalesce({text}, '')), '[^\\p{{L}}\\p{{N}}]+'), '')"
    )
    is_anchor = f"({is_in('_word', rule.anchors)} OR xxhash64(_word) % {rule.hashed_anchors} = 0 OR _place = 0)"
    offsets = [
        position * rule.spot_distance for position in range(1, rule.chain_length + 1)
    ]
    # The n-th anchor, at word index p, is preceded by p - n content words.
    chain = ", ".join(
        f"get(_content, _place - _nth + {offset - 1})" for offset in offsets
    )
    spot_hashes = (
        f"transform(_anchors, (_place, _nth) -> xxhash64(_words[_place], {chain}))"
    )
    signatures_expr = _let(
        "_content", f"filter(_words, (_word, _place) -> NOT {is_anchor})", spot_hashes
    )
    anchor_positions = f"array_remove(transform(_words, (_word, _place) -> IF({is_anchor}, _place, -1)), -1)"
    hashes = _let(
        "_words",
        words,
        _let(
            "_anchors",
            anchor_positions,
            f"IF(size(_words) = 0, array(0L), {signatures_expr})",
        ),
    )
    return f"sort_array(array_distinct({hashes}))"


def signatures_to_hex(hashes: str) -> str:
    """Build a SQL expression that formats a signature set as space-separated hexadecimal values."""
    return f"array_join(transform({hashes}, _hash -> hex(_hash)), ' ')"


def jaccard_similarity(left: str, right: str) -> str:
    """Build a SQL expression for the Jaccard similarity of two signature sets."""
    overlap = f"size(array_intersect({left}, {right}))"
    return _let(
        "_overlap", overlap, f"_overlap / (size({left}) + size({right}) - _overlap)"
    )


def group_similar(
    documents: DataFrame, threshold: float = 0.8, rule: SpotRule = SpotRule()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Documents are linked when the Jaccard similarity of their signatures is at least ``threshold``, with no
    false negatives. Duplicate rows are preserved. Null ids are ignored when choosing ``class_id``, so it is
    null if all ids in the component are null. Empty input produces empty output.
    """
    with_signatures = with_columns_no_pushdown(
        documents.select("doc_id", "text"), elements=signatures("text", rule)
    )
    metadata = {
        "size": "size(elements)",
        "digest": f"sha1({signatures_to_hex('elements')})",
    }
    with stored(
        select_columns(
            with_signatures,
            "doc_id",
            "elements",
            node="monotonically_increasing_id()",
            **metadata,
        )
    ) as sets:
        groups = cluster_similar_sets(sets, threshold)
        labelled = store(
            relabel(
                select_columns(sets, "doc_id", component="node"), "component", groups
            )
        )
    return with_group_totals(labelled, "component", class_id="min(doc_id)").select(
        "doc_id", "class_id"
    )


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
