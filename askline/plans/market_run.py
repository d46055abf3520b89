"""Run the end-to-end pipeline from a raw scrape to the scored market mart, summaries and report."""

from __future__ import annotations

import json
import warnings
from dataclasses import dataclass, field
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame, Row, SparkSession

from askline.config import DEFAULTS, Settings
from askline.market.marts import market_mart, sort_by_confidence, opportunities
from askline.models.baseline import MedianBaseline
from askline.models.boosting import BoostedModel
from askline.models.fair_price import PREDICTORS, FairPriceModel
from askline.models.manifest import Manifest
from askline.models.split import build_split_expr
from askline.operators.frames import with_columns
from askline.plans.decisions import RunCounts, record_decisions
from askline.plans.ingestion import ingest_exports, with_source_order
from askline.plans.preparation import deduplicate, prepare_listings, was_deduplicated
from askline.plans.publishing import write_report, write_summaries
from askline.plans.training import (
    evaluate_on_test_rows,
    train_with_benchmarks,
    train_with_log,
)
from askline.schemas import SCRAPE_SCHEMA, require_columns
from askline.session import preferring, run_concurrently
from askline.sources.tables import Outputs

STAGES = ("deduplicate", "prepare", "train", "publish")
# Listing-level tables published by a run that includes training.
LISTING_TABLES = (
    "deduplicated_listings",
    "repost_audit",
    "exclusion_audit",
    "cleaned_listings",
    "market_mart",
    "test_predictions",
    "opportunities",
)

_STATE_FILE = "run_state.json"
_ACTIVE_MODEL_FILE = "active_model.json"
# The JVM does not JIT-compile methods above this size, which whole-stage codegen over all scrape columns exceeds.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": 8_000}


def run_market(
    scrape: DataFrame,
    root: str,
    *,
    model: str = BoostedModel.kind,
    retrain: bool = True,
    benchmarks: bool = True,
    decision_log: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    stop_after: str = STAGES[-1],
) -> Outputs:
    """Run the ``STAGES`` on a scrape and publish all outputs under ``root``.

    ``model`` is "boosted" or "baseline". If ``retrain`` is false, training is skipped and the ``active_model``
    under ``root`` scores the new scrape. ``benchmarks`` adds model comparison and cross-validation
    for a boosted model. ``decision_log`` seeds the run's own decision log.

    Each completed stage is recorded with its output tables. An unfinished run that is restarted
    with the same scrape and options resumes from the first stage with missing or incomplete outputs;
    any other run starts from scratch. A run without training warns if the cleaning rules have changed.
    """
    if model not in PREDICTORS or stop_after not in STAGES:
        raise ValueError(
            f"model must be one of {list(PREDICTORS)} and stop_after one of {list(STAGES)}"
        )
    outputs = Outputs(scrape.sparkSession, root)
    run = _PipelineRun(
        require_columns(scrape, SCRAPE_SCHEMA),
        outputs,
        model,
        retrain,
        benchmarks,
        decision_log,
        settings,
    )
    if not retrain:
        # Fail fast if there is no saved model, before any output is overwritten.
        run.model = run.saved_model()
        if changed := run.manifest().changed_cleaning(settings):
            warnings.warn(
                f"the saved model was trained under other cleaning rules: {', '.join(changed)}",
                stacklevel=2,
            )

    with preferring(outputs.spark, _CODEGEN_CONF):
        request = run.request()
        run.resume(request)
        run.record(request)
        steps = dict(
            zip(STAGES, (run.deduplicate, run.prepare, run.train, run.publish))
        )
        for stage in STAGES[len(run.finished) : STAGES.index(stop_after) + 1]:
            prior_table_count = len(outputs.written)
            steps[stage]()
            run.finished[stage] = sorted(outputs.written[prior_table_count:])
            run.record(request)
    return outputs


def run_from_exports(
    spark: SparkSession, exports: str, root: str, **options
) -> Outputs:
    """Ingest a scraper CSV export, or a folder of them, and call ``run_market``. Source files are not modified.

    Also publishes ``adverts``, ``quarantine`` (malformed records) and ``record_origins``,
    which maps each ``source_order`` to its ``file_id`` and ``record_no``.
    """
    outputs = Outputs(spark, root)
    ingest_exports(exports, outputs)
    adverts = with_source_order(outputs.read("adverts"))
    outputs.write(
        "record_origins", adverts.select("source_order", "file_id", "record_no")
    )
    return run_market(adverts.select(*SCRAPE_SCHEMA), root, **options)


def active_model(outputs: Outputs) -> str:
    """Return the path, relative to the run's root, of the most recently trained or promoted model."""
    return outputs.read_json(_ACTIVE_MODEL_FILE, default={}).get("model", "model")


def activate_model(outputs: Outputs, name: str) -> None:
    """Set the active model for subsequent runs. The model must already be fully saved."""
    if name != active_model(outputs):
        outputs.write_json(_ACTIVE_MODEL_FILE, {"model": name})


def tables_of_last_run(outputs: Outputs) -> list[str]:
    """List the tables written by the last run's stages. Other tables under this root are from earlier runs."""
    return [
        name
        for names in outputs.read_json(_STATE_FILE, default={})
        .get("tables", {})
        .values()
        for name in names
    ]


def is_complete(outputs: Outputs) -> bool:
    """Return whether the last run under this root wrote all its outputs."""
    return outputs.read_json(_STATE_FILE, default={}).get("status") == "complete"


@dataclass
class _PipelineRun:
    """Stages and state of a run. Each stage reads published upstream outputs, so a run can resume at any stage."""

    scrape: DataFrame
    outputs: Outputs
    kind: str
    retrain: bool
    benchmarks: bool
    decision_log: DataFrame | None
    settings: Settings
    model: FairPriceModel | None = None
    finished: dict[str, list[str]] = field(default_factory=dict)
    split: str | None = None

    def request(self) -> dict:
        """Return the options and settings that must match, along with the scrape's content, to resume a run."""
        options = {
            "model": self.kind,
            "retrain": self.retrain,
            "benchmarks": self.benchmarks,
        }
        return {**options, "settings": json.loads(self.settings.to_json())}

    def resume(self, request: dict) -> None:
        """Restore the completed stages of a matching interrupted run, stopping at the first with missing outputs."""
        outputs = self.outputs
        state = outputs.read_json(_STATE_FILE, default={})
        tables = (
            state.get("tables", {})
            if state.get("status") == "unfinished" and state["request"] == request
            else {}
        )
        if tables and not was_deduplicated(self.scrape, outputs):
            tables = {}

        def has_all_outputs(stage: str) -> bool:
            has_model = stage != "train" or FairPriceModel.is_saved_at(
                outputs.spark, outputs.path("model")
            )
            return has_model and all(map(outputs.has, tables[stage]))

        self.finished = {
            stage: tables[stage] for stage in takewhile(has_all_outputs, tables)
        }
        self.split = state.get("split") if "train" in self.finished else None

    def record(self, request: dict) -> None:
        status = "complete" if len(self.finished) == len(STAGES) else "unfinished"
        state = {
            "status": status,
            "tables": self.finished,
            "split": self.split,
            "request": request,
        }
        self.outputs.write_json(_STATE_FILE, state)

    def manifest(self) -> Manifest:
        return Manifest.load(
            self.outputs.spark, self.outputs.path(active_model(self.outputs))
        )

    def saved_model(self) -> FairPriceModel:
        return FairPriceModel.load(
            self.outputs.spark, self.outputs.path(active_model(self.outputs))
        )

    @cached_property
    def listings(self) -> DataFrame:
        """The cleaned listings with their ``data_split``. A run that resumes after training reuses the saved split."""
        cleaned = self.outputs.read("cleaned_listings")
        self.split = self.split or (
            build_split_expr(cleaned, self.settings) if self.retrain else "string(NULL)"
        )
        return with_columns(cleaned, data_split=self.split)

    def deduplicate(self) -> None:
        deduplicate(self.scrape, self.outputs)

    def prepare(self) -> None:
        prepare_listings(
            self.outputs.read("deduplicated_listings"), self.outputs, self.settings
        )

    def train(self) -> None:
        if not self.retrain:
            return
        if self.kind == MedianBaseline.kind:
            self.model = FairPriceModel.fit_baseline(self.listings)
        elif self.benchmarks:
            self.model = train_with_benchmarks(
                self.listings, self.outputs, self.settings
            )
        else:
            self.model = train_with_log(self.listings, self.outputs, self.settings)
        self.model.save(self.outputs.path("model"), self.listings, self.settings)
        activate_model(self.outputs, "model")

    def publish(self) -> None:
        outputs = self.outputs
        listings = self.listings
        model = self.model or self.saved_model()

        def write_marts() -> None:
            mart = outputs.write(
                "market_mart",
                market_mart(model.score(listings, self.settings.confidence)),
            )
            outputs.write("opportunities", sort_by_confidence(opportunities(mart)))

        def log_decisions() -> None:
            prep_counts = outputs.read_json("preparation.json")
            counts = RunCounts.of(
                listings,
                prep_counts["excluded_rows"],
                prep_counts["recovered_area_rows"],
            )
            record_decisions(
                outputs.spark, outputs.path("decision_log"), counts, self.decision_log
            )

        steps = [lambda: write_summaries(listings, outputs), write_marts]
        if self.retrain:
            steps += [
                lambda: evaluate_on_test_rows(model, listings, outputs),
                log_decisions,
            ]
        tables, *_ = run_concurrently(outputs.spark, *steps)
        write_report(listings, tables, outputs, self.model_sections())

    def model_sections(self) -> dict[str, list[Row]]:
        """What the report says about the model in use. Nothing comes from a table of an earlier run."""
        manifest = self.manifest()
        sections = {"test_metrics": [Row(**manifest.test_metrics)]}
        if "model_comparison" in self.finished["train"]:
            sections["model_comparison"] = self.outputs.read_csv(
                "model_comparison"
            ).collect()
        if changed := manifest.changed_cleaning(self.settings):
            rules = (
                Row(rule=name, in_training=str(saved), now=str(current))
                for name, (saved, current) in changed.items()
            )
            sections["changed_cleaning_rules"] = list(rules)
        return sections
