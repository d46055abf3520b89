"""Command-line interface: ``python -m askline.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from askline.llm import queries
from askline.llm.scratch import write_table
from askline.session import build_session
from askline.sources import files

JOBS = (
    queries.archived_pages,
    queries.predicted_languages,
    queries.personal_data_spans,
    queries.exact_duplicates,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.language_model_scores,
    queries.source_mix,
    queries.packed_sequences,
    queries.benchmark_matches,
    queries.collapsed_loops,
    queries.formatted_chats,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and write its result as a new Parquet table. Fail fast if the output path already exists."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if files.exists(spark, options.output):
        raise SystemExit(f"askline.llm: {options.output} already exists")
    result_df = write_table(options.job(spark, options.data), options.output)
    print(f"wrote {result_df.count():,} rows to {options.output}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="askline.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder of input tables, such as documents.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    raise SystemExit(main())
