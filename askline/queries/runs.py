"""End-to-end market pipeline runs and incremental table updates between runs."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from askline.functions.values import parse_timestamp
from askline.market.marts import EGP_PER_USD, convert_to_usd
from askline.plans import decisions, refresh
from askline.plans.assurance import check_run, compute_control_totals
from askline.plans.market_run import run_from_exports, run_market
from askline.plans.price_history import PriceHistory
from askline.plans.promotion import retrain_and_promote
from askline.plans.valuations import value_subjects
from askline.queries import inputs
from askline.session import run_concurrently
from askline.sources.scrape_files import write_landing_files
from askline.sources.workspace import new_folder, stage
from askline.streaming.feeds import split_by_period

RETRAINING_CUTOFF = datetime(2025, 10, 15, tzinfo=UTC)


def market_run_with_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw scrape to boosted model training and reports, and return the market mart."""
    scrape = inputs.scrape(spark, data_dir)
    decision_log = inputs.decision_log(spark, data_dir)
    return run_market(scrape, new_folder(spark, "run"), decision_log=decision_log).read(
        "market_mart"
    )


def market_run_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with the median baseline model and return the fully reproducible market mart."""
    return run_market(
        inputs.scrape(spark, data_dir), new_folder(spark, "run"), model="baseline"
    ).read("market_mart")


def market_run_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model trained on the initial scrape, then build the mart from the latest rescrapes without retraining."""
    scrape = inputs.scrape(spark, data_dir)
    run_dir = new_folder(spark, "run")
    latest_rescrapes, _ = run_concurrently(
        spark,
        lambda: stage(
            refresh.get_latest_rescrapes(scrape, inputs.rescrapes(spark, data_dir))
        ),
        lambda: run_market(scrape, run_dir, benchmarks=False, stop_after="train"),
    )
    return (
        run_market(latest_rescrapes, run_dir, retrain=False)
        .read("market_mart")
        .withColumnRenamed("source_order", "rescrape_id")
    )


def market_run_from_scrape_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline pipeline on the scraper's CSV files and return the mart keyed by source file and record."""
    landing_dir = new_folder(spark, "exports")
    write_landing_files(inputs.exports(spark, data_dir), landing_dir)
    run_outputs = run_from_exports(
        spark, landing_dir, new_folder(spark, "run"), model="baseline"
    )
    return (
        run_outputs.read("record_origins")
        .join(run_outputs.read("market_mart"), "source_order")
        .drop("source_order")
    )


def market_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a baseline run after its model is saved, restart it, and return control totals for its tables."""
    run_pipeline = partial(
        run_market,
        inputs.scrape(spark, data_dir),
        new_folder(spark, "run"),
        model="baseline",
    )
    run_pipeline(stop_after="train")
    return compute_control_totals(run_pipeline())


def market_run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a baseline run, then reconcile its tables before downstream use."""
    scrape = inputs.scrape(spark, data_dir)
    return check_run(
        scrape, run_market(scrape, new_folder(spark, "run"), model="baseline")
    )


def published_mart_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a baseline run in EGP, then convert its mart, opportunities and location summary to USD."""
    run_outputs = run_market(
        inputs.scrape(spark, data_dir), new_folder(spark, "run"), model="baseline"
    )
    usd_outputs = inputs.create_outputs(spark, "dollars")
    run_concurrently(
        spark,
        lambda: usd_outputs.write(
            "opportunities", convert_to_usd(run_outputs.read("opportunities"))
        ),
        lambda: usd_outputs.write_csv(
            "location_summary",
            convert_to_usd(run_outputs.read_csv("location_summary")),
            ["list_rank"],
        ),
    )
    return convert_to_usd(run_outputs.read("market_mart")).selectExpr(
        "source_order",
        "listing_id",
        "market_region",
        "town",
        "property_type",
        "area_sqm",
        "price_usd",
        "price_per_sqm_usd",
        "predicted_fair_price_usd",
        "lower_fair_price_usd",
        "upper_fair_price_usd",
        "actual_vs_fair_pct",
        "market_tier",
        "pricing_status",
    )


def published_valuations_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with training, then export each subject's estimate and comparables from its mart in USD."""
    run_outputs = run_market(
        inputs.scrape(spark, data_dir), new_folder(spark, "run"), benchmarks=False
    )
    requests = inputs.subjects(spark, data_dir)
    outputs = inputs.create_outputs(spark, "valuation")
    value_subjects(
        requests,
        run_outputs.read("market_mart"),
        run_outputs.path("model"),
        outputs,
        egp_per_usd=EGP_PER_USD,
    )
    return outputs.read_csv("valuation_report")


def append_decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the run's decisions and affected listing counts to a copy of the log, unless already recorded."""
    dataset, screening_counts = run_concurrently(
        spark,
        lambda: inputs.split_market(spark, data_dir),
        lambda: decisions.screening_counts(inputs.scrape(spark, data_dir)),
    )
    counts = decisions.RunCounts.of(dataset, *screening_counts)
    decision_log = decisions.record_decisions(
        spark,
        new_folder(spark, "decisions"),
        counts,
        inputs.decision_log(spark, data_dir),
    )
    return decision_log.selectExpr(
        "decision_id", "affected_records", "resulting_shape", "appended"
    )


def upsert_rescrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rescrapes in batches into a table of each advert's most recently scraped state."""
    current_listings = refresh.CurrentListings(inputs.create_outputs(spark, "refresh"))
    current_listings.start(inputs.scrape(spark, data_dir))
    for batch in split_by_period(inputs.rescrapes(spark, data_dir), "received_at"):
        current_listings.merge(batch)
    return current_listings.read().selectExpr(
        "listing_id",
        "origin",
        "origin_id",
        f"{parse_timestamp('scraped_at')} AS scraped_time",
        "sightings",
        "category",
        "property_type",
        "town",
        "title",
        "price_egp",
        "area_value",
        "furnished",
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build each advert's asking price history, with validity periods and price changes."""
    history = PriceHistory(inputs.create_outputs(spark, "history"))
    history.start(inputs.scrape(spark, data_dir))
    for batch in split_by_period(inputs.rescrapes(spark, data_dir), "received_at"):
        history.merge(batch)
    return history.read()


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the baseline on rescrapes up to the cutoff, and promote it if it is more accurate on newer adverts."""
    scrape = inputs.scrape(spark, data_dir)
    run_dir = new_folder(spark, "run")
    run_market(scrape, run_dir, model="baseline", stop_after="train")
    return retrain_and_promote(
        scrape,
        inputs.rescrapes(spark, data_dir),
        run_dir,
        RETRAINING_CUTOFF,
        model="baseline",
    )


def append_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's rejected rescrapes to the exclusion audit log, skipping those already recorded."""
    exclusion_log = refresh.ExclusionLog(inputs.create_outputs(spark, "refresh"))
    exclusion_log.start(inputs.scrape(spark, data_dir))
    for batch in split_by_period(inputs.rescrapes(spark, data_dir), "received_at"):
        exclusion_log.append(batch)
    return exclusion_log.read().selectExpr(
        "origin", "origin_id", "listing_id", "run_date", "exclusion_reason"
    )


def refresh_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the published location summary and return the changes in each town's listing count and prices."""
    outputs = inputs.create_outputs(spark, "refresh")
    current_listings = refresh.CurrentListings(outputs)
    current_listings.start(inputs.scrape(spark, data_dir))
    previous_summary = refresh.publish_location_summary(current_listings, outputs)
    current_listings.merge(inputs.rescrapes(spark, data_dir))
    return refresh.location_changes(
        previous_summary, refresh.publish_location_summary(current_listings, outputs)
    )
