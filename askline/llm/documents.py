"""Helpers for computing per-document decisions on narrow projections and joining them back to the full rows.

A document is keyed by its id and a hash of its text, so null or reused ids are safe.
Rows with the same id and text hash are treated as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.operators.frames import select_columns

# Sorting by these columns orders documents by id, nulls last.
DOCUMENT_KEY = ("doc_order", "text_hash")


def select_with_document_key(
    documents: DataFrame, /, *columns: str, **named_exprs: str
) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, followed by ``columns`` and the named expressions."""
    order_expr = f"coalesce(doc_id, {2**63 - 1}L) AS doc_order"
    return select_columns(
        documents, order_expr, "xxhash64(text) AS text_hash", *columns, **named_exprs
    )


def join_decisions(
    documents: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Pack each row into a ``document`` struct and join it to ``decisions`` on ``DOCUMENT_KEY``.

    Uses a shuffle hash join, so the texts are shuffled once and never sorted.
    """
    return select_with_document_key(documents, document="struct(*)").join(
        decisions.hint("shuffle_hash"), list(DOCUMENT_KEY), how
    )
