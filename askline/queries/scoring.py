"""Queries for scoring listings with the median baseline and evaluating its fair-price predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askline.market.marts import sort_by_confidence, opportunities
from askline.models import evaluation
from askline.models.fair_price import (
    CONFIDENCE_COLUMNS,
    FAIR_PRICE_COLUMNS,
    FairPriceModel,
    compute_baseline_calibration,
)
from askline.models.profile import TrainingProfile
from askline.models.split import IS_TEST, IS_TRAIN_OR_VALIDATION
from askline.plans.monitoring import report_drift
from askline.plans.training import publish_error_slices
from askline.queries import inputs


def calibrate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate and save the 90% prediction interval using the baseline's validation errors before refitting."""
    calibration = compute_baseline_calibration(
        inputs.split_market(spark, data_dir, *inputs.BASELINE_INPUT_COLUMNS)
    )
    return inputs.create_outputs(spark, "model").write(
        "calibration", calibration.table(spark)
    )


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's fair price and interval, and classify it as underpriced, fairly priced or overpriced."""
    predictions = inputs.priced_market(spark, data_dir, "listing_id")
    return predictions.selectExpr(
        "source_order", "listing_id", "data_split", "price_egp", *FAIR_PRICE_COLUMNS
    )


def listing_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each listing's prediction confidence based on training support and size outliers."""
    dataset = inputs.split_market(spark, data_dir, *inputs.PROFILE_COLUMNS)
    profile = TrainingProfile.fit(dataset.filter(IS_TRAIN_OR_VALIDATION))
    return profile.with_confidence(dataset).selectExpr(
        "source_order", *CONFIDENCE_COLUMNS
    )


def pricing_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish listings priced outside their prediction interval, with the price gap and confidence."""
    opportunities_df = opportunities(
        inputs.scored_market(spark, data_dir, "listing_id", "title", "detail_url")
    )
    return inputs.create_outputs(spark, "scoring").write(
        "opportunities", sort_by_confidence(opportunities_df)
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and interval coverage on the test set, alongside training and validation metrics."""
    return evaluation.error_metrics_by_split(inputs.priced_market(spark, data_dir))


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish test errors by property type, region, tier and town to show where the model underperforms."""
    test_df = inputs.priced_tiered_market(spark, data_dir).filter(IS_TEST)
    return publish_error_slices(test_df, inputs.create_outputs(spark, "evaluation"))


def worst_test_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten test listings with the largest prediction errors."""
    return evaluation.largest_errors(
        inputs.priced_market(spark, data_dir, "listing_id").filter(IS_TEST)
    ).selectExpr(
        "list_rank",
        "source_order",
        "listing_id",
        "property_type",
        "town",
        "area_sqm",
        "price_egp",
        "predicted_fair_price",
        "absolute_error",
        "absolute_percentage_error",
        "pricing_status",
    )


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of residuals and relative errors on the test set."""
    return evaluation.error_distribution(
        inputs.priced_market(spark, data_dir).filter(IS_TEST)
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asking and predicted test set prices for the calibration chart, excluding the top 1% by price."""
    trimmed_df = evaluation.trim_price_outliers(
        inputs.priced_market(spark, data_dir).filter(IS_TEST)
    )
    return trimmed_df.selectExpr(
        "source_order", "price_egp", "predicted_fair_price", "cap"
    )


def monitor_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor drift by comparing the saved baseline's weekly performance on rescrapes with its test metrics."""
    dataset = inputs.split_market(spark, data_dir, *inputs.TRAINING_COLUMNS)
    outputs = inputs.create_outputs(spark, "drift")
    FairPriceModel.fit_baseline(dataset).save(outputs.path("model"), dataset)
    return report_drift(
        outputs.path("model"),
        dataset.filter(IS_TEST),
        inputs.rescrapes(spark, data_dir),
        outputs,
    )
