"""Command-line interface: ``python -m askline --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from askline.config import DEFAULTS, Settings
from askline.market.marts import convert_to_usd
from askline.models.fair_price import PREDICTORS
from askline.models.manifest import Manifest
from askline.plans.assurance import check_run
from askline.plans.ingestion import ingest_exports, with_source_order
from askline.plans.market_run import (
    active_model,
    is_complete,
    run_from_exports,
    run_market,
)
from askline.plans.price_history import PriceHistory
from askline.plans.promotion import retrain_and_promote
from askline.plans.valuations import value_subjects
from askline.schemas import SCRAPE_SCHEMA, MissingColumnsError
from askline.session import build_session
from askline.sources import files
from askline.sources.scrapes import read_scrape
from askline.sources.tables import Outputs


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        return options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (FileNotFoundError, MissingColumnsError) as exc:
        raise SystemExit(f"askline: {exc}") from exc


def ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest a folder of the scraper's CSV exports into a scrape table, quarantining malformed records."""
    outputs = Outputs(spark, options.output)
    ingest_exports(options.exports, outputs)
    row_count = outputs.write(
        "scrape", with_source_order(outputs.read("adverts")).select(*SCRAPE_SCHEMA)
    ).count()
    print(
        f"read {row_count:,} adverts into {outputs.path('scrape')}; quarantined {outputs.read('quarantine').count():,}"
    )
    return 0


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the market pipeline on a scrape to produce scored listings, summaries and a report."""
    run_kwargs = {
        "model": options.model,
        "retrain": options.retrain,
        "settings": _load_settings(spark, options),
    }
    if options.exports:
        published = run_from_exports(spark, options.exports, options.root, **run_kwargs)
    else:
        published = run_market(_load_scrape(spark, options), options.root, **run_kwargs)
    print(published.read_text("report.md"))
    return 0


def check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate the tables of a completed run against its scrape and each other."""
    results = check_run(
        _load_scrape(spark, options), _load_published_outputs(spark, options)
    ).collect()
    for result in results:
        status = "ok" if result.passed else "FAILED"
        print(
            f"{status:6} {result.check_name} ({result.failures:,} of {result.checked:,} fail)"
        )
    return 0 if all(result.passed for result in results) else 1


def value(spark: SparkSession, options: argparse.Namespace) -> int:
    """Value a table of properties using the model and market data of a completed run."""
    published = _load_published_outputs(spark, options)
    outputs = Outputs(spark, options.output)
    subjects_df = spark.read.parquet(options.subjects)
    market_df = published.read("market_mart")
    model_path = published.path(active_model(published))
    settings = _load_settings(spark, options)
    valuations_df = value_subjects(
        subjects_df, market_df, model_path, outputs, settings, options.egp_per_usd
    )
    print(f"valued {valuations_df.count():,} subjects into {options.output}")
    return 0


def describe(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the training metadata and evaluation metrics of a run's saved model."""
    published = Outputs(spark, options.root)
    manifest_df = Manifest.load(spark, published.path(active_model(published))).table(
        spark
    )
    display_df = (
        manifest_df
        if options.egp_per_usd is None
        else convert_to_usd(manifest_df, options.egp_per_usd)
    )
    for name, field_value in display_df.first().asDict().items():
        print(f"{name:16} {'' if field_value is None else field_value}")
    return 0


def promote(spark: SparkSession, options: argparse.Namespace) -> int:
    """Retrain on later scrapes, and promote the new model if it performs better on the latest listings."""
    rescrapes_df = spark.read.parquet(options.rescrapes)
    cutoff = options.cutoff.replace(tzinfo=options.cutoff.tzinfo or UTC)
    settings = _load_settings(spark, options)
    retrain_and_promote(
        _load_scrape(spark, options),
        rescrapes_df,
        options.root,
        cutoff,
        options.model,
        settings,
    ).show()
    return 0


def history(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge later scrapes into the asking-price history, which is initialised from the first scrape."""
    price_history = PriceHistory(Outputs(spark, options.root))
    price_history.start(_load_scrape(spark, options))
    price_history.merge(spark.read.parquet(options.rescrapes))
    print(
        f"the history under {options.root} has {price_history.read().count():,} price periods"
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="askline", description="Asking-price analytics for property listings."
    )
    subparsers = parser.add_subparsers(required=True)
    commands = (ingest, run, check, value, describe, promote, history)
    parsers = {
        command: subparsers.add_parser(command.__name__, help=command.__doc__)
        for command in commands
    }
    for command, subparser in parsers.items():
        subparser.set_defaults(command=command)
        if command is not ingest:
            subparser.add_argument(
                "--root", required=True, help="the run's output folder"
            )
        if command in (run, check, promote, history):
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument("--parquet", help="the scrape as a Parquet table")
            source_group.add_argument(
                "--csv", help="a folder with the scrape as CSV in deduplicated/ or raw/"
            )
            if command is run:
                source_group.add_argument(
                    "--exports", help="the scraper's own CSV file, or a folder of them"
                )
        if command in (value, describe):
            subparser.add_argument(
                "--egp-per-usd",
                type=float,
                help="give amounts in US dollars, at this rate",
            )
        if command in (run, value, promote):
            subparser.add_argument(
                "--settings", help="a JSON file that overrides default settings"
            )
        if command in (ingest, value):
            subparser.add_argument(
                "--output", required=True, help="the folder for the results"
            )
        if command in (promote, history):
            subparser.add_argument(
                "--rescrapes",
                required=True,
                help="the later sightings, as a Parquet table",
            )
        if command in (run, promote):
            subparser.add_argument(
                "--model", choices=list(PREDICTORS), default="boosted"
            )
    parsers[promote].add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="learn from what came before then; UTC by default",
    )
    parsers[ingest].add_argument(
        "--exports", required=True, help="the folder of CSV files"
    )
    parsers[run].add_argument(
        "--no-retrain",
        dest="retrain",
        action="store_false",
        help="score with the saved model",
    )
    parsers[value].add_argument(
        "--subjects", required=True, help="the properties to value, as a Parquet table"
    )
    return parser


def _load_scrape(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.parquet:
        return spark.read.parquet(options.parquet)
    return read_scrape(spark, options.csv).drop("source_used")


def _load_settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    return (
        Settings.from_json(files.read_text(spark, options.settings))
        if options.settings
        else DEFAULTS
    )


def _load_published_outputs(
    spark: SparkSession, options: argparse.Namespace
) -> Outputs:
    published = Outputs(spark, options.root)
    if not is_complete(published):
        raise FileNotFoundError(f"{options.root} holds no complete run")
    return published


if __name__ == "__main__":
    raise SystemExit(main())
