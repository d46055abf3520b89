"""Batch valuation of subject properties using a saved model and published market data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, Settings
from askline.market.marts import convert_to_usd
from askline.models.boosting import BoostedModel
from askline.models.explain import explain, largest_contributions
from askline.models.fair_price import FairPriceModel
from askline.session import run_concurrently
from askline.sources.tables import Outputs
from askline.sources.workspace import materialize
from askline.valuation.comparables import nearest_listings, with_listing_details
from askline.valuation.facts import MarketStats
from askline.valuation.report import report_lines
from askline.valuation.subjects import (
    ESTIMATE_COLUMNS,
    complete,
    rejected_subjects,
    with_estimate,
    with_suggested_tier,
    with_warnings,
)

VALUATION_COLUMNS = (
    "subject_id",
    "town",
    "property_type",
    "area_sqm",
    *ESTIMATE_COLUMNS,
    "tier_score",
    "market_tier",
    "model_support_count",
    "model_confidence",
    "warnings",
)


class SubjectMatches(NamedTuple):
    """Model-independent valuation inputs: market statistics (``facts``) and the subjects' published ``comparables``."""

    facts: MarketStats
    comparables: DataFrame


def match_subjects(
    subjects: DataFrame,
    tiered_listings: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> SubjectMatches:
    """Run the model-independent steps of ``value_subjects``, so that they can overlap with training."""
    market_stats = MarketStats(tiered_listings)
    comparables, _ = run_concurrently(
        outputs.spark,
        lambda: _publish_comparables(
            materialize(complete(subjects, market_stats, settings)),
            market_stats,
            outputs,
            settings,
        ),
        lambda: market_stats.price_ranks,
    )
    return SubjectMatches(market_stats, comparables)


def value_subjects(
    subjects: DataFrame,
    tiered_listings: DataFrame,
    model_path: str,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    egp_per_usd: float | None = None,
    matches: SubjectMatches | None = None,
) -> DataFrame:
    """Publish and return ``valuations``. No model is fitted.

    ``tiered_listings`` is a persisted table of listings with tiers, such as a run's mart. Also publishes
    ``rejected_subjects``, ``comparables``, the ``valuation_report`` and, for a boosted
    model, each subject's largest ``contributions``. If ``egp_per_usd`` is set, the report is in US dollars.
    Pass ``matches`` to reuse the result of ``match_subjects`` for the same arguments.
    """
    spark, rules = outputs.spark, settings.valuation
    model, market_stats = run_concurrently(
        spark,
        lambda: FairPriceModel.load(spark, model_path),
        lambda: matches.facts if matches else MarketStats(tiered_listings),
    )
    estimates = materialize(
        with_estimate(complete(subjects, market_stats, settings), model)
    )

    def publish_valuations() -> DataFrame:
        valuations = with_warnings(
            with_suggested_tier(estimates, market_stats, settings.tiers),
            model.profile,
            settings.confidence,
        )
        return outputs.write("valuations", valuations.selectExpr(*VALUATION_COLUMNS))

    def publish_comparables_and_report() -> None:
        comparables = (
            matches.comparables
            if matches
            else _publish_comparables(estimates, market_stats, outputs, settings)
        )
        export_report(estimates, comparables, outputs, egp_per_usd)

    def publish_contributions() -> None:
        if isinstance(model.predictor, BoostedModel):
            contributions = explain(model.predictor, estimates, "subject_id")
            outputs.write(
                "contributions",
                largest_contributions(contributions, rules.explained_features),
            )

    def publish_rejected_subjects() -> None:
        outputs.write("rejected_subjects", rejected_subjects(subjects, rules))

    return run_concurrently(
        spark,
        publish_valuations,
        publish_comparables_and_report,
        publish_contributions,
        publish_rejected_subjects,
    )[0]


def export_report(
    estimates: DataFrame,
    comparables: DataFrame,
    outputs: Outputs,
    egp_per_usd: float | None = None,
) -> DataFrame:
    """Publish ``valuation_report`` as CSV and read it back. Each subject's lines are sorted within a single file."""
    lines = report_lines(estimates, comparables)
    if egp_per_usd is not None:
        lines = convert_to_usd(lines, egp_per_usd)
    outputs.write_csv(
        "valuation_report",
        lines.repartitionByRange("subject_id").sortWithinPartitions(
            "subject_id", "line_no"
        ),
    )
    return outputs.read_csv("valuation_report")


def _publish_comparables(
    completed_subjects: DataFrame,
    market_stats: MarketStats,
    outputs: Outputs,
    settings: Settings,
) -> DataFrame:
    nearest = nearest_listings(completed_subjects, market_stats, settings.valuation)
    return outputs.write(
        "comparables",
        with_listing_details(nearest, market_stats.listings, market_stats),
    )
