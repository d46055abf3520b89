"""Queries for the dashboard's filter options and saved views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askline.market import charts, views
from askline.market.marts import opportunities
from askline.market.tiers import PRICE_GROUP_KEYS, assign_tiers, build_tier_lookup
from askline.models.profile import TrainingProfile
from askline.models.split import IS_TRAIN_OR_VALIDATION, assign_split
from askline.queries import inputs
from askline.session import run_concurrently
from askline.sources.workspace import stage


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cascading filter options: towns per region, and districts and submarkets per town."""
    return views.build_facets(inputs.listings(spark, data_dir))


def filtered_market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and medians of the listings matching each saved view."""
    listings = inputs.market(
        spark, data_dir, *PRICE_GROUP_KEYS, "price_egp", "area_sqm"
    )
    return views.compute_view_kpis(*_bounded_views_and_tiers(spark, data_dir, listings))


def filtered_price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of asking prices for each saved view."""
    return charts.view_price_distribution(_view_matches(spark, data_dir))


def filtered_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles and whiskers of price per square metre by saved view and property type."""
    return charts.view_rate_boxes(_view_matches(spark, data_dir))


def filtered_dearest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 highest-priced listings for each saved view."""
    listings = inputs.market(
        spark, data_dir, *PRICE_GROUP_KEYS, *inputs.PROFILE_COLUMNS, "title"
    )
    top_priced, profile = run_concurrently(
        spark,
        lambda: views.top_priced_listings_per_view(
            *_bounded_views_and_tiers(spark, data_dir, listings)
        ),
        lambda: TrainingProfile.fit(
            assign_split(listings).filter(IS_TRAIN_OR_VALIDATION)
        ),
    )
    return profile.with_confidence(top_priced).selectExpr(
        "filter_id",
        "list_rank",
        "source_order",
        "title",
        "market_region",
        "town",
        "district",
        "property_type",
        "area_sqm",
        "price_egp",
        "price_per_sqm",
        "market_tier",
        "model_confidence",
    )


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 3,000 evenly sampled geocoded listings and the map centre for each saved view."""
    listings = inputs.market(
        spark, data_dir, *PRICE_GROUP_KEYS, "lat", "lon", "area_sqm", "price_egp"
    )
    points, tier_lookup = run_concurrently(
        spark,
        lambda: views.sample_map_points(
            inputs.dashboard_filters(spark, data_dir), listings
        ),
        lambda: build_tier_lookup(listings),
    )
    return tier_lookup.join(points, PRICE_GROUP_KEYS).selectExpr(
        "filter_id",
        "source_order",
        "town",
        "lat",
        "lon",
        "area_sqm",
        "price_egp",
        "price_per_sqm",
        "market_tier",
        "centre_lat",
        "centre_lon",
    )


def compare_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the compounds selected in each saved view on price, type mix, luxury share and fair price."""
    listings = inputs.priced_tiered_market(spark, data_dir, "submarket_or_compound")
    return views.build_compound_comparison(
        inputs.dashboard_filters(spark, data_dir), listings
    )


def ranked_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all opportunities matching each saved view and return the 500 most mispriced per view."""
    all_opportunities = stage(
        opportunities(
            inputs.scored_market(spark, data_dir, "listing_id", "title", "detail_url")
        )
    )
    matches = views.matching_opportunities(
        inputs.dashboard_filters(spark, data_dir), all_opportunities
    )
    inputs.create_outputs(spark, "views").write_csv(
        "view_opportunities", matches, ["filter_id", *views.OPPORTUNITY_ORDER]
    )
    return views.top_opportunities_per_view(matches).selectExpr(
        "filter_id",
        "list_rank",
        "source_order",
        "title",
        "town",
        "district",
        "property_type",
        "area_sqm",
        "price_egp",
        "predicted_fair_price",
        "actual_vs_fair_pct",
        "opportunity_magnitude",
        "pricing_status",
        "model_confidence",
    )


def _view_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = inputs.market(
        spark, data_dir, *PRICE_GROUP_KEYS, "price_egp", "area_sqm"
    )
    return views.matching_listings(*_bounded_views_and_tiers(spark, data_dir, listings))


def _bounded_views_and_tiers(
    spark: SparkSession, data_dir: str, listings: DataFrame
) -> list[DataFrame]:
    saved_views = inputs.dashboard_filters(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: views.with_default_bounds(saved_views, listings),
        lambda: assign_tiers(listings),
    )
