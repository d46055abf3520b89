"""Exact deduplication, with map-side handling of the most frequent texts.

A Misra-Gries summary finds frequent digests, which are verified with an exact count. The id to keep
for each is broadcast, so their duplicates are marked without a shuffle. All other digests are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askline.llm.heavy_hitters import aggregate_heavy_hitters, with_group_totals
from askline.llm.scratch import store, stored
from askline.operators.frames import select_columns
from askline.operators.ranking import top_n_single_shuffle

_DIGEST_EXPR = f"sha2(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), 256)"


def mark_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared after lowercasing A-Z, with null treated as an empty string. The largest id in
    each group is kept, and null ids rank last. Repeated rows each count towards the group size and get
    the same ``kept`` flag. Empty input returns an empty result. Texts are hashed in full regardless of
    length and are never shuffled.
    """
    digests = store(select_columns(documents, "doc_id", text_sha256=_DIGEST_EXPR))
    groups = with_group_totals(
        digests, "text_sha256", keep_id="max(doc_id)", group_size="count(*)"
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with all input columns. Repeated rows are returned once.

    Duplicates of frequent texts are filtered out before the shuffle.
    """
    hashed = select_columns(
        documents, "doc_id", text_sha256=_DIGEST_EXPR, document="struct(*)"
    )
    with stored(hashed.drop("document")) as digests:
        heavy_hitters = aggregate_heavy_hitters(
            digests, "text_sha256", keep_id="max(doc_id)"
        )
    candidates = hashed.join(F.broadcast(heavy_hitters), "text_sha256", "left").filter(
        "keep_id IS NULL OR doc_id = keep_id"
    )
    return top_n_single_shuffle(candidates, ["doc_id DESC"], 1, ["text_sha256"]).select(
        "document.*"
    )
