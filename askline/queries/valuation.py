"""Valuation queries for user-submitted subject properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askline.market.tiers import assign_tiers
from askline.models.explain import explain, largest_contributions
from askline.models.fair_price import (
    CalibratedModel,
    FairPriceModel,
    fit_calibrated_baseline,
    fit_final_boosted_model,
)
from askline.models.profile import TrainingProfile
from askline.models.split import IS_TRAIN_OR_VALIDATION, assign_split
from askline.plans.valuations import export_report, match_subjects, value_subjects
from askline.queries import inputs
from askline.schemas import FEATURES
from askline.session import run_concurrently
from askline.sources.workspace import stage
from askline.valuation import subjects
from askline.valuation.comparables import nearest_listings, with_listing_details
from askline.valuation.facts import MARKET_STATS_COLUMNS, MarketStats

# Additional columns used to match and display comparables.
_MATCH_COLUMNS = ("furnished", "payment_method")
_DISPLAY_COLUMNS = (
    "title",
    "district",
    "submarket_or_compound",
    "price_egp",
    "detail_url",
)


def complete_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine subjects with invalid sizes and impute missing model features for the rest."""
    requests = inputs.subjects(spark, data_dir)
    inputs.create_outputs(spark, "valuation").write(
        "rejected_subjects", subjects.rejected_subjects(requests)
    )
    return subjects.complete(
        requests, MarketStats(_load_market(spark, data_dir))
    ).selectExpr("subject_id", *FEATURES)


def subject_price_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subject's price and prediction interval with the baseline, and assign a market tier."""
    listings = _load_market(spark, data_dir, *inputs.BASELINE_INPUT_COLUMNS)
    stats, model = run_concurrently(
        spark, lambda: MarketStats(listings), lambda: _fit_baseline(listings)
    )
    estimates = subjects.with_estimate(
        subjects.complete(inputs.subjects(spark, data_dir), stats), model
    )
    tiered = subjects.with_suggested_tier(estimates, stats)
    return tiered.selectExpr(
        "subject_id", *subjects.ESTIMATE_COLUMNS, "tier_score", "market_tier"
    )


def subject_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confidence label, training support count and warnings for each subject's valuation."""
    listings = _load_market(spark, data_dir, *inputs.PROFILE_COLUMNS)
    stats, profile = run_concurrently(
        spark,
        lambda: MarketStats(listings),
        lambda: TrainingProfile.fit(
            assign_split(listings).filter(IS_TRAIN_OR_VALIDATION)
        ),
    )
    confidence_df = subjects.with_warnings(
        subjects.complete(inputs.subjects(spark, data_dir), stats), profile
    )
    return confidence_df.selectExpr(
        "subject_id", "model_support_count", "warnings", "model_confidence"
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the eight most similar listings for each subject using exact nearest-neighbour search."""
    return _impute_subjects_and_find_comparables(
        inputs.subjects(spark, data_dir),
        _load_market(spark, data_dir, *_MATCH_COLUMNS, *_DISPLAY_COLUMNS),
    )[1]


def approx_comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eight approximate nearest neighbours per subject, each within 0.05 of the optimal distance."""
    stats = MarketStats(_load_market(spark, data_dir, *_MATCH_COLUMNS))
    return nearest_listings(
        subjects.complete(inputs.subjects(spark, data_dir), stats), stats, slack=0.05
    )


def valuation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a CSV report with each subject's baseline estimate followed by its comparable listings."""
    listings = _load_market(
        spark,
        data_dir,
        *inputs.BASELINE_INPUT_COLUMNS,
        *_MATCH_COLUMNS,
        *_DISPLAY_COLUMNS,
    )
    requests = inputs.subjects(spark, data_dir)
    (imputed_subjects, comparables), model = run_concurrently(
        spark,
        lambda: _impute_subjects_and_find_comparables(requests, listings),
        lambda: _fit_baseline(listings),
    )
    estimates = subjects.with_estimate(imputed_subjects, model)
    return export_report(
        estimates, comparables, inputs.create_outputs(spark, "valuation")
    ).drop("source_order")


def value_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted model, then compute each subject's price, interval, tier and confidence."""
    listings = _load_market(
        spark, data_dir, *_DISPLAY_COLUMNS, *inputs.TRAINING_COLUMNS
    )
    dataset = assign_split(listings)
    outputs = inputs.create_outputs(spark, "valuation")
    requests = inputs.subjects(spark, data_dir)
    matches, _ = run_concurrently(
        spark,
        lambda: match_subjects(requests, stage(assign_tiers(listings)), outputs),
        lambda: FairPriceModel.fit_boosted(dataset).save(
            outputs.path("model"), dataset
        ),
    )
    return value_subjects(
        requests,
        matches.facts.listings,
        outputs.path("model"),
        outputs,
        matches=matches,
    )


def explain_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight largest feature contributions to the boosted model's estimate for each subject."""
    listings = _load_market(spark, data_dir, *inputs.TRAINING_COLUMNS)
    stats, model = run_concurrently(
        spark,
        lambda: MarketStats(listings),
        lambda: fit_final_boosted_model(assign_split(listings)),
    )
    return largest_contributions(
        explain(
            model,
            subjects.complete(inputs.subjects(spark, data_dir), stats),
            "subject_id",
        )
    )


def _load_market(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return inputs.market(spark, data_dir, *MARKET_STATS_COLUMNS, *columns)


def _fit_baseline(listings: DataFrame) -> CalibratedModel:
    return fit_calibrated_baseline(assign_split(listings))


def _impute_subjects_and_find_comparables(
    requests: DataFrame, listings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    stats = MarketStats(listings)
    imputed_subjects = subjects.complete(requests, stats)
    neighbours, tiered = run_concurrently(
        listings.sparkSession,
        lambda: nearest_listings(imputed_subjects, stats),
        lambda: assign_tiers(listings),
    )
    return imputed_subjects, with_listing_details(neighbours, tiered, stats)
