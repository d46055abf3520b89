"""Queries for dataset splitting, feature preprocessing, and price model training, comparison and explanation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from askline.config import DEFAULTS
from askline.market.tiers import assign_tiers
from askline.models import explain
from askline.models.baseline import MedianBaseline
from askline.models.encoding import CategoryEncoder, RobustScaler
from askline.models.fair_price import (
    FairPriceModel,
    fit_with_early_stopping,
    fit_final_boosted_model,
    fit_refits_only,
)
from askline.models.manifest import Manifest
from askline.models.profile import TrainingProfile
from askline.models.selection import CANDIDATES, CrossValidation, Trial
from askline.models.split import (
    IS_TEST,
    IS_TRAIN,
    IS_TRAIN_OR_VALIDATION,
    IS_VALIDATION,
    assign_folds,
)
from askline.operators.frames import with_columns, select_columns, union
from askline.plans import training
from askline.queries import inputs
from askline.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from askline.session import run_concurrently
from askline.sources.tables import Outputs

_PREDICTION_COLUMNS = ("source_order", "log_price", "predicted_log_price")


def balanced_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split listings roughly 70/15/15 into training, validation and test sets, keeping each compound in one set."""
    return inputs.split_market(spark, data_dir).selectExpr(
        "source_order", "split_group", "data_split"
    )


def grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training and validation groups to two cross-validation folds of nearly equal size."""
    return assign_folds(
        inputs.split_market(spark, data_dir).filter(IS_TRAIN_OR_VALIDATION)
    )


def training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training data profile: central ranges, category levels, and row counts by town and type."""
    train_val_df = inputs.split_market(spark, data_dir, *inputs.PROFILE_COLUMNS).filter(
        IS_TRAIN_OR_VALIDATION
    )
    return inputs.create_outputs(spark, "model").write(
        "profile", TrainingProfile.fit(train_val_df).table()
    )


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and robust-scale the numeric features of all listings using training set statistics."""
    dataset = inputs.split_market(spark, data_dir, *NUMERIC_FEATURES)
    return select_columns(
        dataset,
        "source_order",
        "data_split",
        **RobustScaler.fit(dataset.filter(IS_TRAIN)).scaled(),
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordinal and one-hot encodings of each listing's categorical features, using training set vocabularies."""
    dataset = inputs.split_market(spark, data_dir, *CATEGORICAL_FEATURES)
    return CategoryEncoder.fit(dataset.filter(IS_TRAIN)).long_codes(dataset)


def median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices from medians by town and type, fitted both without and with the validation set."""
    dataset = inputs.split_market(spark, data_dir, "town")
    initial_model, final_model = run_concurrently(
        spark,
        *(
            partial(MedianBaseline.fit, dataset.filter(predicate))
            for predicate in (IS_TRAIN, IS_TRAIN_OR_VALIDATION)
        ),
    )
    predictions = final_model.predict(
        with_columns(
            initial_model.predict(dataset), train_fit_log_price="predicted_log_price"
        )
    )
    columns = ("source_order", "data_split", "train_fit_log_price")
    return select_columns(
        predictions,
        *columns,
        final_fit_log_price="predicted_log_price",
        final_fit_level="fit_level",
    )


def ridge_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression on the training set and predict on the validation set."""
    return _predict_validation_set("ridge", _load_model_dataset(spark, data_dir))


def forest_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and predict on the validation set."""
    return _predict_validation_set("forest", _load_model_dataset(spark, data_dir))


def boosted_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training set with early stopping and predict on the validation set."""
    dataset = _load_model_dataset(spark, data_dir)
    (model,) = fit_with_early_stopping(dataset)
    return select_columns(
        model.predict(dataset.filter(IS_VALIDATION)),
        *_PREDICTION_COLUMNS,
        best_rounds=str(model.trees.rounds),
    )


def boosted_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping, refit and save at the best round count, and return the log of leaves and errors."""
    dataset = _load_model_dataset(spark, data_dir)
    outputs = inputs.create_outputs(spark, "training")
    training.train_with_log(dataset, outputs).save(outputs.path("model"), dataset)
    return outputs.read("training_log")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four candidate models on the same validation set by error in EGP and runtime."""
    dataset = _load_model_dataset(spark, data_dir)
    trials = [Trial.run(name, dataset) for name in CANDIDATES]
    return training.publish_comparison(trials, inputs.create_outputs(spark, "model"))


def grouped_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check baseline and boosted model stability with two-fold cross-validation grouped by compound."""
    dataset = _load_model_dataset(spark, data_dir)
    cv = CrossValidation(dataset)
    fold_models = fit_refits_only(dataset, DEFAULTS.boosting, cv.refits())
    return training.publish_cross_validation(
        cv.errors(fold_models), inputs.create_outputs(spark, "model")
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, calibrate and save the boosted model, publish its evaluation, and return its test predictions."""
    return _publish_training_outputs(spark, data_dir).read("test_predictions")


def model_performance_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training and report validation and test errors in USD from the saved outputs."""
    return training.publish_performance_usd(
        _publish_training_outputs(spark, data_dir),
        inputs.create_outputs(spark, "dollars"),
    )


def describe_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the baseline and boosted models, and return the settings, split and metrics in their manifests."""
    dataset = _load_model_dataset(spark, data_dir)
    outputs = inputs.create_outputs(spark, "models")
    fit_functions = {
        "baseline": FairPriceModel.fit_baseline,
        "boosted": FairPriceModel.fit_boosted,
    }
    for name, fit in fit_functions.items():
        fit(dataset).save(outputs.path(name), dataset)
    return union(
        Manifest.load(spark, outputs.path(name)).table(spark) for name in fit_functions
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the final boosted model."""
    return explain.rank_features(
        spark, fit_final_boosted_model(_load_model_dataset(spark, data_dir))
    )


def explain_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature contributions to the final boosted model's prediction for each test listing."""
    return explain.explode_contributions(_explain_test_predictions(spark, data_dir))


def global_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their mean absolute contribution on the test set."""
    return explain.mean_contributions(_explain_test_predictions(spark, data_dir))


def _load_model_dataset(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return inputs.split_market(spark, data_dir, *inputs.TRAINING_COLUMNS, *columns)


def _publish_training_outputs(spark: SparkSession, data_dir: str) -> Outputs:
    dataset = _load_model_dataset(spark, data_dir, "listing_id", "price_per_sqm")
    outputs = inputs.create_outputs(spark, "training")
    model = training.train_with_benchmarks(dataset, outputs)
    run_concurrently(
        spark,
        lambda: training.evaluate_on_test_rows(model, assign_tiers(dataset), outputs),
        lambda: model.save(outputs.path("model"), dataset),
    )
    return outputs


def _predict_validation_set(model_name: str, dataset: DataFrame) -> DataFrame:
    return (
        CANDIDATES[model_name](dataset, DEFAULTS)
        .predict(dataset.filter(IS_VALIDATION))
        .selectExpr(*_PREDICTION_COLUMNS)
    )


def _explain_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = _load_model_dataset(spark, data_dir)
    return explain.explain(
        fit_final_boosted_model(dataset), dataset.filter(IS_TEST), "source_order"
    )
