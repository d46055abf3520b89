"""Train the fair-price model and publish its evaluation results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, Settings
from askline.functions.sql import text
from askline.market.marts import EGP_PER_USD, build_holdout_predictions, convert_to_usd
from askline.models.boosting import BoostedModel
from askline.models.evaluation import (
    SLICE_DIMENSIONS,
    compute_error_metrics,
    errors_by_slice,
)
from askline.models.explain import (
    explode_contributions,
    explain,
    mean_contributions,
    rank_features,
)
from askline.models.fair_price import (
    FairPriceModel,
    fit_with_early_stopping,
    final_fit_spec,
)
from askline.models.manifest import Manifest
from askline.models.selection import CANDIDATES, CrossValidation, Trial, compare_trials
from askline.models.split import IS_TEST
from askline.operators.frames import with_columns, union
from askline.schemas import FEATURES
from askline.session import run_concurrently
from askline.sources.tables import Outputs
from askline.sources.workspace import materialize


def train_with_benchmarks(
    split: DataFrame, outputs: Outputs, settings: Settings = DEFAULTS
) -> FairPriceModel:
    """Fit the boosted model and publish ``model_comparison``, ``cross_validation`` and ``training_log``.

    Candidates run sequentially so that each is timed in isolation. The final and per-fold models share
    the boosted candidate's training passes, so its ``fit_seconds`` covers all four models.
    """
    spark = outputs.spark
    cross_validation = CrossValidation(split)
    benchmark_trials = [
        Trial.run(name, split, settings)
        for name in CANDIDATES
        if name != BoostedModel.kind
    ]
    refits = [
        final_fit_spec(split, settings.boosting),
        *cross_validation.refits(settings.boosting),
    ]
    boosted_trial, (final_model, *fold_models) = Trial.run_boosted(
        split, refits, settings
    )
    early_stopped_model = boosted_trial.model
    model, *_ = run_concurrently(
        spark,
        lambda: FairPriceModel.from_fits(early_stopped_model, final_model, split),
        lambda: publish_cross_validation(cross_validation.errors(fold_models), outputs),
        lambda: publish_comparison([*benchmark_trials, boosted_trial], outputs),
        lambda: publish_training_log(early_stopped_model, final_model, outputs),
    )
    return model


def train_with_log(
    split: DataFrame, outputs: Outputs, settings: Settings = DEFAULTS
) -> FairPriceModel:
    """Fit the boosted model and publish only its ``training_log``."""
    early_stopped_model, final_model = fit_with_early_stopping(
        split, settings.boosting, [final_fit_spec(split, settings.boosting)]
    )
    publish_training_log(early_stopped_model, final_model, outputs)
    return FairPriceModel.from_fits(early_stopped_model, final_model, split)


def publish_training_log(
    early_stopped_model: BoostedModel, final_model: BoostedModel, outputs: Outputs
) -> DataFrame:
    """Publish per-round leaves and errors for the ``search`` and ``final`` fits. Empty if there are no training rows."""
    fits = (
        {"search": early_stopped_model, "final": final_model}
        if early_stopped_model.history
        else {"search": early_stopped_model}
    )
    log = union(
        model.training_log(outputs.spark).selectExpr(f"'{name}' AS fit", "*")
        for name, model in fits.items()
    )
    return outputs.write(
        "training_log",
        with_columns(log, best_rounds=str(early_stopped_model.trees.rounds)),
    )


def publish_comparison(trials: list[Trial], outputs: Outputs) -> DataFrame:
    return outputs.write_summary(
        "model_comparison", compare_trials(trials), ["list_rank"]
    )


def publish_cross_validation(errors: DataFrame, outputs: Outputs) -> DataFrame:
    return outputs.write_summary("cross_validation", errors, ["fold", "model"])


def publish_error_slices(predictions: DataFrame, outputs: Outputs) -> DataFrame:
    """Publish ``error_by_<dimension>`` for each dimension, largest group first, and return them as one table."""
    slices = materialize(errors_by_slice(predictions))
    write_tasks = (
        partial(
            outputs.write_csv,
            f"error_by_{name}",
            slices.filter(f"dimension = '{name}'"),
            ["sample_size DESC", "level_name"],
        )
        for name in SLICE_DIMENSIONS
    )
    run_concurrently(outputs.spark, *write_tasks)
    return slices


def evaluate_on_test_rows(
    model: FairPriceModel, tiered_split: DataFrame, outputs: Outputs
) -> DataFrame:
    """Publish ``test_predictions`` with their metrics and error slices, and return the predictions.

    For a boosted model, also publish ``feature_importance``, ``test_contributions`` and ``mean_contributions``.
    """
    spark = outputs.spark
    test_rows = tiered_split.filter(IS_TEST)

    def publish_predictions_and_metrics() -> DataFrame:
        predictions = outputs.write(
            "test_predictions", build_holdout_predictions(model.price(test_rows))
        )
        run_concurrently(
            spark,
            lambda: outputs.write_csv(
                "test_metrics", compute_error_metrics(predictions)
            ),
            lambda: publish_error_slices(predictions, outputs),
        )
        return predictions

    def publish_explanations() -> None:
        predictor = model.predictor
        if isinstance(predictor, BoostedModel):
            outputs.write_csv(
                "feature_importance", rank_features(spark, predictor), ["list_rank"]
            )
            contributions = materialize(
                explain(
                    predictor,
                    test_rows.selectExpr("source_order", *FEATURES),
                    "source_order",
                )
            )
            outputs.write("test_contributions", explode_contributions(contributions))
            outputs.write_summary(
                "mean_contributions", mean_contributions(contributions), ["list_rank"]
            )

    return run_concurrently(
        spark, publish_predictions_and_metrics, publish_explanations
    )[0]


def publish_performance_usd(
    training_outputs: Outputs, outputs: Outputs, egp_per_usd: float = EGP_PER_USD
) -> DataFrame:
    """Publish ``model_performance_usd`` and ``test_predictions_usd``, and return the former.

    The result holds validation errors for the candidates and test errors for the final model.
    ``training_outputs`` must come from a completed run. Its tables are only read, and no model is fitted.
    """
    model_kind = Manifest.load(
        training_outputs.spark, training_outputs.path("model")
    ).kind
    validation_metrics = with_columns(
        training_outputs.read_csv("model_comparison"),
        data_split="'validation'",
        records="validation_rows",
    )
    test_metrics = with_columns(
        training_outputs.read_csv("test_metrics"),
        data_split="'test'",
        model=text(model_kind),
    )
    output_columns = (
        "model",
        "data_split",
        "records",
        "mae_egp",
        "rmse_egp",
        "median_ae_egp",
        "r2",
        "mape",
    )
    errors = convert_to_usd(
        union([validation_metrics, test_metrics]).select(*output_columns), egp_per_usd
    )
    outputs.write(
        "test_predictions_usd",
        convert_to_usd(training_outputs.read("test_predictions"), egp_per_usd),
    )
    return outputs.write_summary(
        "model_performance_usd", errors, ["data_split DESC", "mae_usd"]
    )
