"""Retrain on later scrapes and promote the new model only if it outperforms the active one."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Row

from askline.config import DEFAULTS, CleaningRules, Settings
from askline.market.cleaning import clean_listings
from askline.models.boosting import BoostedModel
from askline.models.evaluation import COVERAGE, compute_error_metrics
from askline.models.fair_price import FairPriceModel
from askline.models.manifest import Manifest
from askline.operators.frames import create_local_df, collect_single_row
from askline.operators.ranking import number_rows
from askline.plans.market_run import activate_model, active_model, run_market
from askline.plans.refresh import CurrentListings
from askline.reposts.blocks import filter_to_matching_blocks
from askline.reposts.exact import canonical_adverts, mark_reposts
from askline.schemas import FEATURES, SCRAPE_SCHEMA
from askline.session import run_concurrently
from askline.sources import files
from askline.sources.tables import Outputs
from askline.sources.workspace import stage

# Relative improvements below this threshold are treated as rounding noise.
_MIN_IMPROVEMENT = 1e-9
_PROMOTION_METRICS = ("median_ae_egp", "mape")
_COMPARISON_SCHEMA = (
    "model string, fitted_rows bigint, q05 double, q95 double, trial_rows bigint,"
    " mae_egp double, median_ae_egp double, mape double, coverage double, is_active boolean"
)


def retrain_and_promote(
    scrape: DataFrame,
    rescrapes: DataFrame,
    root: str,
    cutoff: datetime,
    model: str = BoostedModel.kind,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare a ``retrained`` model with the ``saved`` model under ``root`` and publish ``model_trial``.

    The new model is trained on the scrape and the rescrapes received before ``cutoff``. Both models are then
    reloaded and evaluated on properties first seen afterwards. The new model becomes the active model, used by
    runs without training, only if its median absolute error and MAPE are both lower. It is saved to a
    separate folder and activation is the final write, so a failure at any point leaves the saved model active.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    spark = scrape.sparkSession
    outputs = Outputs(scrape.sparkSession, root)
    active_name = active_model(outputs)
    Manifest.load(spark, outputs.path(active_name))
    folder = next(
        name
        for n in count(1)
        if not files.exists(spark, outputs.path(name := f"retraining-{n}"))
    )

    is_before_cutoff = f"received_at < TIMESTAMP '{cutoff.isoformat()}'"
    current = CurrentListings(Outputs(spark, outputs.path(folder)))
    current.start(scrape)
    current.merge(rescrapes.filter(is_before_cutoff))
    cutoff_snapshot = current.read()

    def build_trial_listings() -> DataFrame:
        current.merge(rescrapes.filter(f"NOT {is_before_cutoff}"))
        latest = current.read()
        # Only blocks with a new advert can yield trial listings, so most blocks can be skipped.
        candidates = stage(
            filter_to_matching_blocks(
                latest,
                latest.join(cutoff_snapshot.select("listing_id"), "listing_id", "anti"),
            )
        )
        return unseen_listings(
            _as_scrape(candidates), cutoff_snapshot, settings.cleaning
        )

    options = {
        "model": model,
        "settings": settings,
        "benchmarks": False,
        "stop_after": "train",
    }
    trial, _ = run_concurrently(
        spark,
        build_trial_listings,
        lambda: run_market(
            _as_scrape(cutoff_snapshot), outputs.path(folder), **options
        ),
    )
    model_names = {"saved": active_name, "retrained": f"{folder}/model"}
    old_metrics, new_metrics = run_concurrently(
        spark,
        *(
            partial(_evaluate_saved_model, outputs.path(name), trial)
            for name in model_names.values()
        ),
    )
    winner = "retrained" if is_better(new_metrics, old_metrics) else "saved"
    rows = (
        (role, *metrics, role == winner)
        for role, metrics in zip(model_names, (old_metrics, new_metrics))
    )
    comparison = create_local_df(spark, rows, _COMPARISON_SCHEMA)
    outputs.write_csv("model_trial", comparison, ["model DESC"])
    activate_model(outputs, model_names[winner])
    return comparison


def unseen_listings(
    scrape: DataFrame, known: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Return the scrape's cleaned listings, excluding any ``listing_id`` in ``known`` and its reposts."""
    marked = mark_reposts(scrape)
    seen = marked.select("listing_id", "canonical_source_order").join(
        known.select("listing_id"), "listing_id", "semi"
    )
    listings = clean_listings(canonical_adverts(marked), rules).select(
        "source_order", "price_egp", *FEATURES
    )
    seen_groups = seen.selectExpr("canonical_source_order AS source_order").distinct()
    return stage(listings.join(seen_groups, "source_order", "anti"))


def is_better(challenger: Row, holder: Row) -> bool:
    """Return whether every promotion metric is non-null for both models and lower for the challenger.

    The relative improvement must exceed ``_MIN_IMPROVEMENT``.
    """
    errors = [(challenger[name], holder[name]) for name in _PROMOTION_METRICS]
    return all(
        None not in (new, old) and new < old * (1 - _MIN_IMPROVEMENT)
        for new, old in errors
    )


def _as_scrape(listings: DataFrame) -> DataFrame:
    """Convert listings to the scrape schema, assigning ``source_order`` by ``listing_id``. Only the IDs are sorted."""
    numbered_ids = number_rows(
        listings.select("listing_id"), ["listing_id"], name="source_order"
    )
    return stage(listings.join(numbered_ids, "listing_id").select(*SCRAPE_SCHEMA))


def _evaluate_saved_model(path: str, trial: DataFrame) -> Row:
    """Return the training row count, calibration quantiles and trial error metrics of the model at ``path``."""
    model = FairPriceModel.load(trial.sparkSession, path)
    manifest = Manifest.load(trial.sparkSession, path)
    metrics = collect_single_row(
        compute_error_metrics(
            model.price(trial),
            coverage=f"IF(count(predicted_fair_price) > 0, {COVERAGE}, NULL)",
        )
    )
    return Row(
        fitted_rows=manifest.split_sizes["train_rows"]
        + manifest.split_sizes["validation_rows"],
        q05=model.calibration.q05,
        q95=model.calibration.q95,
        **{
            name: metrics[name]
            for name in ("records", "mae_egp", *_PROMOTION_METRICS, "coverage")
        },
    )
