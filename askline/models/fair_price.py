"""A deployable fair-price model: a predictor with a calibrated prediction interval and a training data profile."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from askline.config import DEFAULTS, BoostingSettings, ConfidenceRules, Settings
from askline.functions.pricing import difference, pricing_status
from askline.functions.sql import number
from askline.models.baseline import MedianBaseline
from askline.models.boosting import BoostedModel, FitSpec, fit_boosted_models
from askline.models.evaluation import compute_error_metrics
from askline.models.manifest import Manifest
from askline.models.profile import TrainingProfile
from askline.models.split import (
    IS_TEST,
    IS_TRAIN,
    IS_TRAIN_OR_VALIDATION,
    IS_VALIDATION,
)
from askline.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    collect_single_row,
)
from askline.operators.quantiles import Quantile, median, summarize
from askline.session import run_concurrently
from askline.sources.tables import Outputs

Predictor = MedianBaseline | BoostedModel
PREDICTORS = {predictor.kind: predictor for predictor in (BoostedModel, MedianBaseline)}

FAIR_PRICE_COLUMNS = (
    "predicted_fair_price",
    "lower_fair_price",
    "upper_fair_price",
    "predicted_fair_price_per_sqm",
    "actual_vs_fair_pct",
    "pricing_status",
)
CONFIDENCE_COLUMNS = (
    "model_support_count",
    "out_of_distribution_flags",
    "model_confidence",
)


@dataclass(frozen=True)
class Calibration:
    """Quantiles of held-out log-price residuals that define a 90% prediction interval."""

    q05: float | None
    q95: float | None
    median_abs_percentage_error: float | None
    validation_rows: int

    @classmethod
    def measure(cls, predictions_df: DataFrame) -> Calibration:
        residual_expr = "log_price - predicted_log_price"
        stats_df = summarize(
            predictions_df,
            q05=Quantile(residual_expr, 0.05),
            q95=Quantile(residual_expr, 0.95),
            median_abs_percentage_error=median(
                "abs(price_egp - exp(predicted_log_price)) / price_egp"
            ),
            validation_rows="count(*)",
        )
        return cls(*collect_single_row(stats_df))

    def price_range(self) -> tuple[str, str, str]:
        """Return SQL expressions over ``predicted_log_price`` for the price and its lower and upper bounds."""
        lower, upper = (
            f"exp(predicted_log_price + {number(offset)})"
            for offset in (self.q05, self.q95)
        )
        return "exp(predicted_log_price)", lower, upper

    def table(self, spark: SparkSession) -> DataFrame:
        schema = "q05 double, q95 double, median_abs_percentage_error double, validation_rows bigint"
        return create_local_df(spark, [astuple(self)], schema)


@dataclass(frozen=True)
class CalibratedModel:
    """A predictor and its prediction interval, calibrated before the refit that includes the validation set."""

    predictor: Predictor
    calibration: Calibration

    def price(self, listings_df: DataFrame) -> DataFrame:
        """Add ``predicted_log_price`` and the ``FAIR_PRICE_COLUMNS``."""
        fair_price, lower, upper = self.calibration.price_range()
        predictions_df = self.predictor.predict(listings_df)
        return with_columns(
            with_columns(
                predictions_df,
                predicted_fair_price=fair_price,
                lower_fair_price=lower,
                upper_fair_price=upper,
            ),
            predicted_fair_price_per_sqm="predicted_fair_price / area_sqm",
            actual_vs_fair_pct=f"{difference('price_egp', 'predicted_fair_price')} / predicted_fair_price",
            pricing_status=pricing_status(),
        )


@dataclass(frozen=True)
class FairPriceModel(CalibratedModel):
    """A calibrated model bundled with the training data profile needed for scoring."""

    profile: TrainingProfile

    @classmethod
    def fit_baseline(cls, split_df: DataFrame) -> FairPriceModel:
        """Fit the median baseline on listings with a ``data_split`` column."""
        model, profile = run_concurrently(
            split_df.sparkSession,
            lambda: fit_calibrated_baseline(split_df),
            lambda: TrainingProfile.fit(split_df.filter(IS_TRAIN_OR_VALIDATION)),
        )
        return cls(model.predictor, model.calibration, profile)

    @classmethod
    def fit_boosted(
        cls, split_df: DataFrame, settings: BoostingSettings = DEFAULTS.boosting
    ) -> FairPriceModel:
        """Fit the boosted model on listings with a ``data_split`` column."""
        train_only_predictor, final_predictor = fit_with_early_stopping(
            split_df, settings, [final_fit_spec(split_df, settings)]
        )
        return cls.from_fits(train_only_predictor, final_predictor, split_df)

    @classmethod
    def from_fits(
        cls,
        train_only_predictor: Predictor,
        final_predictor: Predictor,
        split_df: DataFrame,
    ) -> FairPriceModel:
        """Combine ``final_predictor`` with a training profile and an interval calibrated on ``train_only_predictor``."""
        calibration, profile = run_concurrently(
            split_df.sparkSession,
            lambda: Calibration.measure(
                train_only_predictor.predict(split_df.filter(IS_VALIDATION))
            ),
            lambda: TrainingProfile.fit(split_df.filter(IS_TRAIN_OR_VALIDATION)),
        )
        return cls(final_predictor, calibration, profile)

    def score(
        self, listings_df: DataFrame, rules: ConfidenceRules = DEFAULTS.confidence
    ) -> DataFrame:
        """Apply ``price`` and add the ``CONFIDENCE_COLUMNS``."""
        return self.profile.with_confidence(self.price(listings_df), rules)

    def save(
        self, path: str, split_df: DataFrame, settings: Settings = DEFAULTS
    ) -> None:
        """Save the model with a manifest describing the ``split_df`` and ``settings`` used to fit it.

        The manifest is invalidated first and written last, so a partially written model cannot be loaded.
        """
        spark = split_df.sparkSession
        predictor = self.predictor
        model_dir = Outputs(spark, path)
        split_conditions = {
            "train_rows": IS_TRAIN,
            "validation_rows": IS_VALIDATION,
            "test_rows": IS_TEST,
        }
        log_rmse_expr = "sqrt(avg(pow(log_price - predicted_log_price, 2)))"
        Manifest.void(model_dir)
        split_sizes, test_metrics, *_ = run_concurrently(
            spark,
            lambda: collect_single_row(
                aggregate(
                    split_df,
                    **{
                        name: f"count_if({condition})"
                        for name, condition in split_conditions.items()
                    },
                )
            ),
            lambda: collect_single_row(
                compute_error_metrics(
                    self.price(split_df.filter(IS_TEST)), rmse_log=log_rmse_expr
                )
            ),
            lambda: predictor.save(model_dir),
            lambda: model_dir.write("calibration", self.calibration.table(spark)),
            lambda: model_dir.write("profile", self.profile.table()),
        )
        Manifest(
            kind=predictor.kind,
            target="log_price",
            features=list(predictor.features),
            rounds=(
                predictor.trees.rounds if isinstance(predictor, BoostedModel) else None
            ),
            settings=asdict(settings),
            split_sizes=split_sizes.asDict(),
            calibration=asdict(self.calibration),
            test_metrics=test_metrics.asDict(),
        ).save(model_dir)

    @classmethod
    def is_saved_at(cls, spark: SparkSession, path: str) -> bool:
        """Return whether a complete, loadable model exists at ``path``."""
        try:
            cls.load(spark, path)
        except (
            FileNotFoundError,
            KeyError,
            ValueError,
            PySparkException,
            Py4JJavaError,
        ):
            return False
        return True

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FairPriceModel:
        model_dir = Outputs(spark, path)
        manifest = Manifest.load(spark, path)
        if manifest.features != list(PREDICTORS[manifest.kind].features):
            raise ValueError(f"the model at {path} was trained on other features")
        load_steps = (
            lambda: PREDICTORS[manifest.kind].load(model_dir),
            lambda: Calibration(*collect_single_row(model_dir.read("calibration"))),
            lambda: TrainingProfile.from_table(model_dir.read("profile")),
        )
        return cls(*run_concurrently(spark, *load_steps))


def compute_baseline_calibration(split_df: DataFrame) -> Calibration:
    """Fit the baseline on the training set only and calibrate it on the validation set."""
    return Calibration.measure(
        MedianBaseline.fit(split_df.filter(IS_TRAIN)).predict(
            split_df.filter(IS_VALIDATION)
        )
    )


def fit_calibrated_baseline(split_df: DataFrame) -> CalibratedModel:
    """Fit the baseline on the training and validation sets, with the interval from ``compute_baseline_calibration``."""
    final_predictor, calibration = run_concurrently(
        split_df.sparkSession,
        lambda: MedianBaseline.fit(split_df.filter(IS_TRAIN_OR_VALIDATION)),
        lambda: compute_baseline_calibration(split_df),
    )
    return CalibratedModel(final_predictor, calibration)


def fit_with_early_stopping(
    split_df: DataFrame,
    settings: BoostingSettings = DEFAULTS.boosting,
    refit_specs: Sequence[FitSpec] = (),
) -> list[BoostedModel]:
    """Fit on the training set with early stopping on the validation set, and return that model followed by the refits.

    The refits match those of ``refit_with_best_rounds``, but train alongside the first model and share its data passes.
    """
    return fit_boosted_models(
        [FitSpec(split_df.filter(IS_TRAIN), settings, split_df.filter(IS_VALIDATION))],
        refit_specs,
    )


def fit_refits_only(
    split_df: DataFrame, settings: BoostingSettings, refit_specs: Sequence[FitSpec]
) -> list[BoostedModel]:
    """Return only the refits of ``fit_with_early_stopping``, ending the search once no refit can gain more rounds."""
    max_refit_rounds = max(spec.settings.max_rounds for spec in refit_specs)
    return fit_boosted_models(
        [
            FitSpec(
                split_df.filter(IS_TRAIN),
                settings,
                split_df.filter(IS_VALIDATION),
                max_refit_rounds,
            )
        ],
        refit_specs,
    )[1:]


def refit_with_best_rounds(
    early_stopped_model: BoostedModel, refit_specs: Sequence[FitSpec]
) -> list[BoostedModel]:
    """Fit each spec with the best number of rounds, clamped between its ``min_refit_rounds`` and ``max_rounds``."""

    def with_best_rounds(settings: BoostingSettings) -> BoostingSettings:
        rounds = min(
            max(early_stopped_model.trees.rounds, settings.min_refit_rounds),
            settings.max_rounds,
        )
        return replace(settings, max_rounds=rounds)

    return fit_boosted_models(
        [FitSpec(spec.train, with_best_rounds(spec.settings)) for spec in refit_specs]
    )


def final_fit_spec(
    split_df: DataFrame, settings: BoostingSettings = DEFAULTS.boosting
) -> FitSpec:
    """Return the spec for the deployed model, which is refitted on the training and validation sets."""
    return FitSpec(split_df.filter(IS_TRAIN_OR_VALIDATION), settings)


def fit_final_boosted_model(
    split_df: DataFrame, settings: BoostingSettings = DEFAULTS.boosting
) -> BoostedModel:
    """Fit the same predictor as ``FairPriceModel.fit_boosted``, without the calibration or training profile."""
    return fit_with_early_stopping(
        split_df, settings, [final_fit_spec(split_df, settings)]
    )[1]
