"""Model selection and cross-validation, without using the test set."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, BoostingSettings, Settings
from askline.functions.sql import map_value, number, text
from askline.models.baseline import MedianBaseline
from askline.models.boosting import BoostedModel, FitSpec
from askline.models.evaluation import compute_error_metrics
from askline.models.fair_price import fit_with_early_stopping
from askline.models.forest import ForestModel
from askline.models.ridge import RidgeModel
from askline.models.split import (
    IS_TRAIN,
    IS_TRAIN_OR_VALIDATION,
    IS_VALIDATION,
    assign_folds,
)
from askline.operators.frames import with_columns, select_columns, union
from askline.operators.lookup import Lookup
from askline.operators.ranking import number_rows
from askline.session import run_concurrently
from askline.sources.workspace import materialize

CANDIDATES: dict[str, Callable[[DataFrame, Settings], Any]] = {
    "baseline": lambda split, settings: MedianBaseline.fit(split.filter(IS_TRAIN)),
    "ridge": lambda split, settings: RidgeModel.fit(
        split.filter(IS_TRAIN), settings.ridge
    ),
    "forest": lambda split, settings: ForestModel.fit(
        split.filter(IS_TRAIN), settings.forest
    ),
    "boosted": lambda split, settings: fit_with_early_stopping(
        split, settings.boosting
    )[0],
}

_FOLDS = (1, 2)


@dataclass(frozen=True)
class Trial:
    """A model from ``CANDIDATES`` fitted on the training set, with its validation predictions.

    Timings are wall-clock and include preprocessing, so no other jobs should run concurrently.
    """

    name: str
    model: Any
    predictions: DataFrame
    fit_seconds: float
    predict_seconds: float

    @classmethod
    def run(cls, name: str, split: DataFrame, settings: Settings = DEFAULTS) -> Trial:
        fit_start = time.perf_counter()
        return cls._applied(name, CANDIDATES[name](split, settings), split, fit_start)

    @classmethod
    def run_boosted(
        cls,
        split: DataFrame,
        refit_specs: Sequence[FitSpec],
        settings: Settings = DEFAULTS,
    ) -> tuple[Trial, list[BoostedModel]]:
        """Run the boosted trial and fit ``refit_specs`` in the same passes. ``fit_seconds`` includes the refits."""
        fit_start = time.perf_counter()
        early_stopped_model, *refit_models = fit_with_early_stopping(
            split, settings.boosting, refit_specs
        )
        return (
            cls._applied(BoostedModel.kind, early_stopped_model, split, fit_start),
            refit_models,
        )

    @classmethod
    def _applied(
        cls, name: str, model: Any, split: DataFrame, fit_start: float
    ) -> Trial:
        fit_end = time.perf_counter()
        scored_df = model.predict(split.filter(IS_VALIDATION))
        predictions_df = materialize(
            scored_df.selectExpr(
                "source_order", "price_egp", "log_price", "predicted_log_price"
            )
        )
        return cls(
            name,
            model,
            predictions_df,
            fit_end - fit_start,
            time.perf_counter() - fit_end,
        )


def compare_trials(trials: list[Trial]) -> DataFrame:
    """Return each trial's validation metrics and timings, ranked by mean absolute error."""
    metrics_df = compute_error_metrics(
        union(_to_price_predictions(trial.predictions, trial.name) for trial in trials),
        ["model"],
    )
    comparison_df = with_columns(
        metrics_df.drop("smape").withColumnRenamed("records", "validation_rows"),
        fit_seconds=map_value(
            "model", {trial.name: number(trial.fit_seconds) for trial in trials}
        ),
        predict_seconds=map_value(
            "model", {trial.name: number(trial.predict_seconds) for trial in trials}
        ),
    )
    return number_rows(comparison_df, ["mae_egp", "model"], at_most=len(trials))


class CrossValidation:
    """Two-fold cross-validation on the training and validation sets, grouped so that no compound spans both folds.

    Each fold is scored by models fitted entirely on the other fold, including their encodings.
    """

    def __init__(self, split: DataFrame) -> None:
        train_val_df = split.filter(IS_TRAIN_OR_VALIDATION)
        fold_lookup = Lookup.of(assign_folds(train_val_df).drop("listings"))
        self.dealt = fold_lookup.join(train_val_df, ["split_group"], "inner")
        if fold_lookup.frame.filter("fold = 2").isEmpty():
            self.dealt = self.dealt.limit(0)

    def refits(self, settings: BoostingSettings = DEFAULTS.boosting) -> list[FitSpec]:
        """Return one ``FitSpec`` per fold for ``fit_with_early_stopping`` or ``refit_with_best_rounds``.

        Both fold models are then trained in the same passes over the data.
        """
        fold_settings = replace(
            settings,
            max_rounds=settings.max_fold_rounds,
            learning_rate=settings.fold_learning_rate,
        )
        return [
            FitSpec(
                self.dealt.filter(f"fold <> {n}"),
                replace(fold_settings, seed=settings.seed + n),
            )
            for n in _FOLDS
        ]

    def errors(self, boosted_models: Sequence[BoostedModel]) -> DataFrame:
        """Return per-fold error metrics for the baseline and the models fitted from ``refits``.

        The result is empty if there are fewer than two groups.
        """

        def predict_fold(fold: int, model: BoostedModel) -> DataFrame:
            baseline = MedianBaseline.fit(self.dealt.filter(f"fold <> {fold}"))
            holdout_df = self.dealt.filter(f"fold = {fold}")
            return materialize(
                union(
                    _to_price_predictions(m.predict(holdout_df), m.kind, "fold")
                    for m in (baseline, model)
                )
            )

        fold_dfs = run_concurrently(
            self.dealt.sparkSession,
            *(partial(predict_fold, *args) for args in zip(_FOLDS, boosted_models)),
        )
        return compute_error_metrics(union(fold_dfs), ["model", "fold"])


def _to_price_predictions(
    predictions_df: DataFrame, model: str, *extra_cols: str
) -> DataFrame:
    return select_columns(
        predictions_df,
        *extra_cols,
        "price_egp",
        model=text(model),
        predicted_fair_price="exp(predicted_log_price)",
    )
