"""Removal of placeholders and exact-text reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.functions.adverts import IS_PLACEHOLDER
from askline.functions.sql import case_when
from askline.operators.frames import aggregate, with_columns, select_columns
from askline.operators.lookup import Lookup
from askline.reposts.blocks import candidate_texts

OUTCOME_COLUMNS = ("outcome", "canonical_source_order", "canonical_listing_id")


def mark_reposts(scrape: DataFrame) -> DataFrame:
    """Add each advert's ``outcome`` (placeholder, repost or kept) and the IDs of its canonical advert.

    Adverts in the same block with the same normalised title and description form a duplicate group.
    The canonical advert is selected by an aggregation with a map-side combine, so groups can be
    arbitrarily large.
    """
    members = candidate_texts(scrape, ("copy_key", "merit")).drop("listing_id")
    duplicate_groups = aggregate(
        members, ["copy_key"], best="max(merit)", copies="count(*)"
    ).filter("copies > 1")
    canonical_ids = select_columns(
        duplicate_groups,
        "copy_key",
        _winner="best.source_order",
        _winner_listing="best.listing_id",
    )
    reposts = (
        Lookup.of(canonical_ids)
        .join(members, ["copy_key"], "inner")
        .filter("source_order <> _winner")
    )
    marked_adverts = Lookup.of(reposts.drop("copy_key", "merit")).sifted_join(
        scrape, "source_order", "left", balanced=True
    )

    def build_outcome_case(
        placeholder_expr: str, repost_expr: str, kept_expr: str
    ) -> str:
        return case_when(
            [(IS_PLACEHOLDER, placeholder_expr), ("_winner IS NOT NULL", repost_expr)],
            kept_expr,
        )

    return with_columns(
        marked_adverts,
        outcome=build_outcome_case("'placeholder'", "'repost'", "'kept'"),
        canonical_source_order=build_outcome_case("NULL", "_winner", "source_order"),
        canonical_listing_id=build_outcome_case(
            "NULL", "_winner_listing", "listing_id"
        ),
    ).drop("_winner", "_winner_listing")


def canonical_adverts(marked_adverts: DataFrame) -> DataFrame:
    """Return the canonical adverts from the output of ``mark_reposts``, with their original columns unchanged."""
    return marked_adverts.filter("outcome = 'kept'").drop(*OUTCOME_COLUMNS)


def removal_audit(marked_adverts: DataFrame) -> DataFrame:
    """Return the adverts that ``mark_reposts`` flagged for removal, without long text or PII columns."""
    return marked_adverts.filter("outcome <> 'kept'").selectExpr(
        "source_order",
        "listing_id",
        *OUTCOME_COLUMNS,
        "title",
        "price_egp",
        "detail_url",
    )
