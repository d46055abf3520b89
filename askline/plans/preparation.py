"""Deduplicate and clean a raw scrape into the analytical table, reconciling row counts at each step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from askline.config import DEFAULTS, CleaningRules, Settings
from askline.market.cleaning import (
    AREA_WAS_RECOVERED,
    build_clean_listings,
    count_exclusion_reasons,
    build_exclusion_audit,
    screen_adverts,
)
from askline.market.tiers import PRICE_GROUP_KEYS, rank_towns, build_tier_lookup
from askline.operators.frames import (
    aggregate,
    with_columns,
    collect_single_row,
    row_count,
)
from askline.operators.lookup import Lookup
from askline.reposts.exact import canonical_adverts, mark_reposts, removal_audit
from askline.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SCRAPE_SCHEMA
from askline.session import run_concurrently
from askline.sources.scrapes import export_scrape, read_scrape
from askline.sources.tables import Outputs
from askline.sources.workspace import stage

ANALYTICAL_COLUMNS = (
    "source_order",
    "listing_id",
    *CATEGORICAL_FEATURES,
    *NUMERIC_FEATURES,
    "price_egp",
    "price_per_sqm",
    "log_price",
    "area_original",
    "area_recovery_source",
    "split_group",
)
TIER_COLUMNS = ("tier_score", "market_tier", "luxury_location_indicator")
_EXTRA_STORED_COLUMNS = (
    "log_price_per_sqm",
    "market_region_original",
    "title",
    "detail_url",
    "listed_date",
)
_DEDUPLICATION_STATE_FILE = "deduplication.json"
_ROW_HASH = f"xxhash64({', '.join(SCRAPE_SCHEMA)})"
_FINGERPRINT_MEASURES = {"records": "count(*)", "digest": "bit_xor(_row_hash)"}


class RowCountMismatchError(RuntimeError):
    """Raised when a step's output and audit row counts do not add up to its input row count."""


def deduplicate(scrape: DataFrame, outputs: Outputs) -> DataFrame:
    """Publish ``deduplicated_listings`` and ``repost_audit``, and return the deduplicated listings.

    The scrape's fingerprint for ``deduplication.json`` is computed while writing the listings, to avoid an extra scan.
    """
    marked = mark_reposts(scrape)
    observation = Observation()
    measures = (
        F.expr(expr).alias(name) for name, expr in _FINGERPRINT_MEASURES.items()
    )
    observed = (
        with_columns(marked, _row_hash=_ROW_HASH)
        .observe(observation, *measures)
        .drop("_row_hash")
    )
    deduplicated, audit = run_concurrently(
        outputs.spark,
        lambda: outputs.write("deduplicated_listings", canonical_adverts(observed)),
        lambda: outputs.write("repost_audit", removal_audit(marked)),
    )
    _check_row_counts(
        "repost removal",
        *run_concurrently(outputs.spark, scrape.count, deduplicated.count, audit.count),
    )
    outputs.write_json(_DEDUPLICATION_STATE_FILE, observation.get)
    return deduplicated


def was_deduplicated(scrape: DataFrame, outputs: Outputs) -> bool:
    """Return whether the scrape matches the fingerprint last saved by ``deduplicate``. Requires a full scan."""
    fingerprint = collect_single_row(
        aggregate(with_columns(scrape, _row_hash=_ROW_HASH), **_FINGERPRINT_MEASURES)
    )
    return (
        outputs.read_json(_DEDUPLICATION_STATE_FILE, default={}) == fingerprint.asDict()
    )


def export_deduplicated(scrape: DataFrame, outputs: Outputs) -> DataFrame:
    """Export the canonical adverts to the output folder as a gzip CSV scrape source.

    Removed adverts are written to ``placeholder_audit`` and ``repost_audit``. The export is read back
    to verify that no rows were lost. Returns the scrape with every advert's outcome.
    """
    marked = mark_reposts(scrape)

    def write_export() -> int:
        export_scrape(canonical_adverts(marked), outputs.root, "deduplicated")
        return read_scrape(outputs.spark, outputs.root).count()

    def write_audit(outcome: str) -> int:
        return outputs.write(
            f"{outcome}_audit", removal_audit(marked).filter(f"outcome = '{outcome}'")
        ).count()

    steps = (
        scrape.count,
        write_export,
        lambda: write_audit("placeholder"),
        lambda: write_audit("repost"),
    )
    _check_row_counts("repost removal", *run_concurrently(outputs.spark, *steps))
    return marked


def prepare_listings(
    adverts: DataFrame, outputs: Outputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean deduplicated adverts, assign market tiers, and return the published ``cleaned_listings``.

    Also publishes ``exclusion_audit``, ``exclusion_summary`` and the row counts in ``preparation.json``.
    """
    spark, rules = outputs.spark, settings.cleaning
    screened = screen_adverts(adverts, rules)

    def publish_audit() -> tuple[int, int]:
        audit = outputs.write("exclusion_audit", build_exclusion_audit(screened, rules))
        summary = outputs.write_summary(
            "exclusion_summary",
            count_exclusion_reasons(audit),
            ["records DESC", "exclusion_reason"],
        )
        reason_counts = summary.collect()
        return sum(row["records"] for row in reason_counts), sum(
            row["recovered_area_rows"] for row in reason_counts
        )

    def publish_listings() -> DataFrame:
        listings = stage(
            build_clean_listings(screened, rules).selectExpr(
                *ANALYTICAL_COLUMNS, *_EXTRA_STORED_COLUMNS
            )
        )
        tier_lookup, town_lookup = run_concurrently(
            spark,
            lambda: build_tier_lookup(listings, settings.tiers),
            lambda: Lookup.of(
                rank_towns(listings, settings.tiers).selectExpr(
                    "town", "luxury_location_indicator"
                )
            ),
        )
        return outputs.write(
            "cleaned_listings",
            tier_lookup.join(town_lookup.join(listings, ["town"]), PRICE_GROUP_KEYS),
        )

    source_rows, (excluded_rows, excluded_recovered_rows), cleaned = run_concurrently(
        spark, adverts.count, publish_audit, publish_listings
    )
    final_rows, recovered_rows = collect_single_row(
        aggregate(
            cleaned, records="count(*)", recovered=f"count_if({AREA_WAS_RECOVERED})"
        )
    )
    _check_row_counts("cleaning", source_rows, final_rows, excluded_rows)
    counts = {
        "source_rows": source_rows,
        "final_rows": final_rows,
        "excluded_rows": excluded_rows,
        "recovered_area_rows": recovered_rows + excluded_recovered_rows,
    }
    outputs.write_json("preparation.json", counts)
    return cleaned


def reconcile_row_counts(
    scrape: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Count raw rows by outcome: placeholder, repost, each exclusion reason, or analytical listing."""
    outcomes = with_columns(
        screen_adverts(mark_reposts(scrape), rules),
        recovered=f"outcome = 'kept' AND {AREA_WAS_RECOVERED}",
        outcome="IF(outcome = 'kept', coalesce(exclusion_reason, 'analytical'), outcome)",
    )
    share_expr = f"count(*) / {max(row_count(scrape), 1)}"
    return aggregate(
        outcomes,
        ["outcome"],
        records="count(*)",
        share=share_expr,
        recovered_area_rows="count_if(recovered)",
    )


def _check_row_counts(step: str, input_count: int, *output_counts: int) -> None:
    if input_count != sum(output_counts):
        raise RowCountMismatchError(
            f"{step} was given {input_count} rows but wrote {' + '.join(map(str, output_counts))}"
        )
