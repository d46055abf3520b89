"""Queries for advert cleaning, validation, feature engineering and tier assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askline.functions.adverts import has_payment_keywords
from askline.market import cleaning, tiers
from askline.operators.frames import select_columns
from askline.plans import preparation
from askline.queries import inputs
from askline.reposts.exact import canonical_adverts, mark_reposts, removal_audit
from askline.schemas import FEATURES
from askline.session import run_concurrently

_TIER_RESULT_COLUMNS = (
    "source_order",
    "price_per_sqm",
    "global_ppsqm_percentile",
    "segment_ppsqm_percentile",
    "tier_score",
    "market_tier",
)


def recover_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace implausibly small areas with the area parsed from the English or Arabic text."""
    adverts_with_area = inputs.scrape(spark, data_dir).filter(
        "area_value > 0 AND NOT isnan(area_value)"
    )
    return cleaning.repair_areas(adverts_with_area).selectExpr(
        "source_order", "area_value", "area_sqm", "area_recovery_source"
    )


def payment_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag adverts whose text mentions deposits or instalments."""
    scrape = inputs.scrape(spark, data_dir)
    return select_columns(
        scrape, "source_order", "listing_id", has_payment_wording=has_payment_keywords()
    )


def listing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each advert's listed and scraped timestamps and compute its age in days at scrape time."""
    adverts_with_age = cleaning.with_listing_age(inputs.scrape(spark, data_dir))
    return adverts_with_age.selectExpr(
        "source_order", "listed_time", "scraped_time", "listing_age_days"
    )


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an audit of out-of-scope or implausible adverts, with the first rule each one fails."""
    audit = cleaning.build_exclusion_audit(
        cleaning.screen_adverts(inputs.scrape(spark, data_dir))
    )
    return inputs.create_outputs(spark, "cleaning").write("exclusion_audit", audit)


def exclusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adverts excluded by each cleaning rule to show its impact."""
    return cleaning.count_exclusion_reasons(
        cleaning.build_exclusion_audit(
            cleaning.screen_adverts(inputs.scrape(spark, data_dir))
        )
    )


def clean_sale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid residential sale listings with normalized labels, repaired areas and numeric room counts."""
    return inputs.listings(spark, data_dir).selectExpr(
        "source_order",
        "listing_id",
        "property_type",
        "market_region_original",
        "market_region",
        "town",
        "district",
        "submarket_or_compound",
        "completion_status",
        "payment_method",
        "furnished",
        "listing_level",
        "price_egp",
        "area_original",
        "area_sqm",
        "area_recovery_source",
        "price_per_sqm",
        "bedrooms_num",
        "bathrooms_num",
        "lat",
        "lon",
        "title",
        "detail_url",
    )


def location_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's new-city indicator, compound status and the split group used to prevent leakage."""
    return inputs.listings(spark, data_dir).selectExpr(
        "source_order",
        "town",
        "district",
        "submarket_or_compound",
        "new_city_indicator",
        "compound_status",
        "split_group",
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 model features and two log-transformed targets for each listing."""
    return inputs.listings(spark, data_dir).selectExpr(
        "source_order", *FEATURES, "log_price", "log_price_per_sqm"
    )


def market_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing a tier from its exact market and segment percentiles."""
    return inputs.tiered_market(spark, data_dir).selectExpr(*_TIER_RESULT_COLUMNS)


def approx_market_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing a tier from approximate percentiles, accurate to within 0.01."""
    return tiers.assign_approximate_tiers(
        inputs.market(spark, data_dir, *tiers.PRICE_GROUP_KEYS)
    ).selectExpr(*_TIER_RESULT_COLUMNS)


def top_quartile_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top quartile of towns by median price per square metre as luxury locations."""
    return tiers.rank_towns(inputs.market(spark, data_dir, "town", "price_per_sqm"))


def prepare_analytical_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytical table: deduplicate reposts, clean, add features and tiers, and publish the audits."""
    flagged_adverts = mark_reposts(inputs.scrape(spark, data_dir))
    outputs = inputs.create_outputs(spark, "preparation")
    cleaned, _ = run_concurrently(
        spark,
        lambda: preparation.prepare_listings(
            canonical_adverts(flagged_adverts), outputs
        ),
        lambda: outputs.write("repost_audit", removal_audit(flagged_adverts)),
    )
    return cleaned.selectExpr(
        *preparation.ANALYTICAL_COLUMNS, *preparation.TIER_COLUMNS
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts by outcome: placeholder, repost, excluded (per rule) or analytical."""
    outcome_counts = preparation.reconcile_row_counts(inputs.scrape(spark, data_dir))
    return inputs.create_outputs(spark, "preparation").write_summary(
        "row_reconciliation", outcome_counts, ["records DESC", "outcome"]
    )
