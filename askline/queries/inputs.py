"""Input readers and shared base DataFrames for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askline.market.cleaning import clean_listings
from askline.market.tiers import PRICE_GROUP_KEYS, assign_tiers, build_tier_lookup
from askline.models.fair_price import FairPriceModel, fit_calibrated_baseline
from askline.models.profile import RANGED_FEATURES
from askline.models.split import assign_split
from askline.schemas import CATEGORICAL_FEATURES, FEATURES
from askline.session import run_concurrently
from askline.sources.tables import Outputs, read_input
from askline.sources.workspace import new_folder, stage

# Columns required to assign data splits, fit and apply the baseline, profile
# the training rows, and train the ML models, respectively.
SPLIT_COLUMNS = ("split_group", "property_type", "log_price")
BASELINE_INPUT_COLUMNS = (*SPLIT_COLUMNS, "town", "price_egp", "area_sqm")
PROFILE_COLUMNS = (*BASELINE_INPUT_COLUMNS, *RANGED_FEATURES, *CATEGORICAL_FEATURES)
TRAINING_COLUMNS = (*BASELINE_INPUT_COLUMNS, "log_price_per_sqm", *FEATURES)


def scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_listings")


def rescrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_rescrapes")


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "scrape_files")


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "valuation_subjects")


def dashboard_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "dashboard_filters")


def decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "decision_log")


def create_outputs(spark: SparkSession, purpose: str) -> Outputs:
    return Outputs(spark, new_folder(spark, purpose))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned listings without staging them, for single-pass queries."""
    return clean_listings(scrape(spark, data_dir))


def market(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean the listings once and stage ``source_order`` and ``columns`` for reuse across passes."""
    return stage(
        listings(spark, data_dir).selectExpr(*dict.fromkeys(("source_order", *columns)))
    )


def tiered_market(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``market`` with percentiles and tiers."""
    return assign_tiers(market(spark, data_dir, *PRICE_GROUP_KEYS, *columns))


def split_market(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``market`` with a ``data_split`` column."""
    return assign_split(market(spark, data_dir, *SPLIT_COLUMNS, *columns))


def priced_market(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``split_market`` with fair prices from the baseline model."""
    return _with_baseline_prices(
        market(spark, data_dir, *BASELINE_INPUT_COLUMNS, *columns)
    )


def priced_tiered_market(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return ``priced_market`` with tiers."""
    market_df = market(
        spark, data_dir, *BASELINE_INPUT_COLUMNS, *PRICE_GROUP_KEYS, *columns
    )
    tier_lookup, priced_df = run_concurrently(
        spark,
        lambda: build_tier_lookup(market_df),
        lambda: _with_baseline_prices(market_df),
    )
    return tier_lookup.join(priced_df, PRICE_GROUP_KEYS)


def scored_market(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``priced_market`` with the model confidence for each fair price."""
    split = split_market(spark, data_dir, *PROFILE_COLUMNS, *columns)
    return FairPriceModel.fit_baseline(split).score(split)


def _with_baseline_prices(market_df: DataFrame) -> DataFrame:
    split = assign_split(market_df)
    return fit_calibrated_baseline(split).price(split)
