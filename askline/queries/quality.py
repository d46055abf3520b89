"""Queries for ingesting and profiling raw scrape data before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askline.operators.frames import spread, union
from askline.plans.ingestion import ingest_exports
from askline.quality import issues, profile
from askline.queries import inputs
from askline.reposts.exact import canonical_adverts, mark_reposts
from askline.session import run_concurrently
from askline.sources.scrape_files import write_landing_files, split_records
from askline.sources.scrapes import export_scrape, read_scrape


def ingest_scrape_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV exports and parse them into typed records, flagging and quarantining malformed ones."""
    outputs = inputs.create_outputs(spark, "ingestion")
    write_landing_files(inputs.exports(spark, data_dir), outputs.path("landed"))
    return ingest_exports(outputs.path("landed"), outputs)


def read_preferred_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scrape to a raw-only folder and to one that also has a deduplicated copy, then read each back."""
    scrape = inputs.scrape(spark, data_dir)
    outputs = inputs.create_outputs(spark, "sources")
    run_concurrently(
        spark,
        lambda: export_scrape(scrape, outputs.path("raw_only"), "raw"),
        lambda: export_scrape(scrape, outputs.path("both"), "raw"),
        lambda: export_scrape(
            canonical_adverts(mark_reposts(scrape)),
            outputs.path("both"),
            "deduplicated",
        ),
    )
    return union(
        read_scrape(spark, outputs.path(folder)).selectExpr(
            f"'{folder}' AS folder",
            "source_order",
            "source_used",
            "listing_id",
            "title",
            "description",
            "town",
            "price_egp",
            "area_value",
            "lat",
            "bedrooms",
            "images_count",
            "is_premium",
            "agent_id",
            "scraped_at",
        )
        for folder in ("raw_only", "both")
    )


def inspect_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each advert column: missing-value rate, cardinality, length, examples and whether it is constant."""
    column_stats = profile.column_profile(inputs.scrape(spark, data_dir))
    return inputs.create_outputs(spark, "inspection").write_summary(
        "column_profile", column_stats, ["column_no"]
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each advert column with about 1% error, without shuffling the values."""
    return profile.approximate_cardinality(inputs.scrape(spark, data_dir))


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's data type from the raw strings in the CSV exports."""
    return profile.infer_types(
        split_records(spread(inputs.exports(spark, data_dir), "file_id"))
    )


def value_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw value counts for each categorical column."""
    return profile.value_counts(inputs.scrape(spark, data_dir))


def range_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and non-null count of each numeric and timestamp column."""
    return profile.value_ranges(inputs.scrape(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and the number of fully duplicated rows."""
    return profile.profile_duplicate_keys(inputs.scrape(spark, data_dir))


def scan_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placeholders, missing fields, non-numeric room counts, and invalid amounts, URLs and dates."""
    metrics = issues.quality_metrics(inputs.scrape(spark, data_dir))
    return inputs.create_outputs(spark, "quality").write_summary(
        "quality_metrics", metrics
    )


def issue_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the ten known data quality issues so that the team can prioritise fixes."""
    issues_df = issues.list_issues(inputs.scrape(spark, data_dir))
    inputs.create_outputs(spark, "quality").write_csv(
        "issue_inventory", issues_df, ["issue_id"]
    )
    return issues_df
