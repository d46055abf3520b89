"""Queries that replay a table through a streaming job in batches, restarting the job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askline.models.fair_price import (
    CONFIDENCE_COLUMNS,
    FAIR_PRICE_COLUMNS,
    FairPriceModel,
)
from askline.queries import inputs
from askline.session import run_concurrently
from askline.streaming import jobs
from askline.streaming.feeds import split_by_period, split_by_range
from askline.valuation.facts import MARKET_STATS_COLUMNS


def stream_scrape_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV export once as it lands in a watched folder, and return data quality counts per file."""
    job = jobs.ExportIngestion(inputs.create_outputs(spark, "stream"))
    return job.replay(split_by_range(inputs.exports(spark, data_dir), "file_id"))


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming adverts, writing each to either the cleaned table or the audit table exactly once."""
    job = jobs.ListingCleaning(inputs.create_outputs(spark, "stream"))
    return job.replay(_rescrape_batches(spark, data_dir)).selectExpr(
        "rescrape_id",
        "listing_id",
        "outcome",
        "market_region",
        "town",
        "submarket_or_compound",
        "property_type",
        "price_egp",
        "area_sqm",
        "area_recovery_source",
        "price_per_sqm",
        "bedrooms_num",
        "bathrooms_num",
    )


def stream_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming adverts with the saved baseline and flag mispriced ones as opportunities."""
    outputs = inputs.create_outputs(spark, "stream")
    dataset = inputs.split_market(spark, data_dir, *inputs.PROFILE_COLUMNS)
    FairPriceModel.fit_baseline(dataset).save(outputs.path("model"), dataset)
    scored = jobs.ListingScoring(outputs, outputs.path("model")).replay(
        _rescrape_batches(spark, data_dir)
    )
    return scored.selectExpr(
        "rescrape_id",
        "listing_id",
        "town",
        "property_type",
        "price_egp",
        *FAIR_PRICE_COLUMNS,
        *CONFIDENCE_COLUMNS,
    )


def stream_remove_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming adverts, maintaining the canonical advert for each exact-text repost group."""
    return jobs.RepostRemoval(inputs.create_outputs(spark, "stream")).replay(
        _rescrape_batches(spark, data_dir)
    )


def stream_daily_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily listing counts and prices by town and type, updating earlier days with late-arriving data."""
    return jobs.DailyMarket(inputs.create_outputs(spark, "stream")).replay(
        _rescrape_batches(spark, data_dir)
    )


def stream_value_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process incoming valuation requests using the saved baseline and the published market table."""
    outputs = inputs.create_outputs(spark, "stream")
    dataset = inputs.split_market(
        spark, data_dir, *inputs.PROFILE_COLUMNS, *MARKET_STATS_COLUMNS
    )
    market, _ = run_concurrently(
        spark,
        lambda: outputs.write("market", dataset.selectExpr(*MARKET_STATS_COLUMNS)),
        lambda: FairPriceModel.fit_baseline(dataset).save(
            outputs.path("model"), dataset
        ),
    )
    job = jobs.SubjectValuation(outputs, outputs.path("model"), market)
    return job.replay(
        split_by_period(inputs.subjects(spark, data_dir), "requested_at")
    ).drop("rejection_reason")


def _rescrape_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_period(inputs.rescrapes(spark, data_dir), "received_at")
