"""Maintain the decision log, a partly hand-edited record of data processing decisions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from askline.config import DEFAULTS, CleaningRules
from askline.market.cleaning import AREA_WAS_RECOVERED, screen_adverts
from askline.models.split import IS_TEST, IS_TRAIN_OR_VALIDATION
from askline.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    collect_single_row,
    union,
)
from askline.sources import files
from askline.sources.incremental import exclude_existing_keys
from askline.sources.tables import read_csv_files, write_csv
from askline.sources.workspace import materialize

LOG_COLUMNS = (
    "decision_id",
    "phase",
    "decided_on",
    "issue",
    "options_presented",
    "recommended_option",
    "selected_option",
    "selection_reason",
    "affected_records",
    "work_done",
    "resulting_shape",
    "reversibility",
    "notes",
)
_SCHEMA = ", ".join(f"{name} string" for name in LOG_COLUMNS)
_REWRITE_PREFIX = "_rewrite-"


@dataclass(frozen=True)
class RunCounts:
    """Counts of the rows affected by a run's decisions."""

    final_rows: int
    excluded_rows: int
    recovered_area_rows: int
    fitted_rows: int
    test_rows: int

    @classmethod
    def of(
        cls, split_df: DataFrame, excluded_rows: int, recovered_area_rows: int
    ) -> RunCounts:
        split_counts = aggregate(
            split_df,
            final="count(*)",
            fitted=f"count_if({IS_TRAIN_OR_VALIDATION})",
            test=f"count_if({IS_TEST})",
        )
        final_rows, fitted_rows, test_rows = collect_single_row(split_counts)
        return cls(
            final_rows, excluded_rows, recovered_area_rows, fitted_rows, test_rows
        )


def screening_counts(
    adverts: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> tuple[int, int]:
    """Count the adverts excluded by cleaning and the adverts with a recovered area, excluded or not."""
    counts = aggregate(
        screen_adverts(adverts, rules),
        excluded="count(exclusion_reason)",
        recovered=f"count_if({AREA_WAS_RECOVERED})",
    )
    return tuple(collect_single_row(counts))


def proposed_decisions(spark: SparkSession, counts: RunCounts) -> DataFrame:
    """Build log rows for the twelve decisions that every run applies, D008 to D019."""
    all_rows_label = "All analytical rows"
    decisions = (
        (
            "Cleaning",
            "Advertiser codes repeat",
            "Keep them, but never as a key",
            "Agents reuse their codes",
            0,
        ),
        (
            "Cleaning",
            "Which adverts form the market",
            "Residential sales in EGP",
            "Only these compare",
            counts.excluded_rows,
        ),
        (
            "Cleaning",
            "Impossibly small areas",
            "Read the area from the text",
            "It often states it",
            counts.recovered_area_rows,
        ),
        (
            "Cleaning",
            "Deposits and absurd prices",
            "Exclude and audit them",
            "They are no sale prices",
            "See exclusion summary",
        ),
        (
            "Features",
            "What a model may see",
            "Structured facts only",
            "Text and ids give the price away",
            "All model rows",
        ),
        (
            "Tiers",
            "How to rank a price",
            "Blend market and segment",
            "A dear town alone is no luxury",
            all_rows_label,
        ),
        (
            "Model",
            "What to predict",
            "The logarithm of the price",
            "Errors grow with the price",
            all_rows_label,
        ),
        (
            "Model",
            "How to hold out rows",
            "By compound or district",
            "Neighbours are near copies",
            all_rows_label,
        ),
        (
            "Model",
            "What the final fit learns from",
            "Train and validation rows",
            "Tuning is over",
            counts.fitted_rows,
        ),
        (
            "Scoring",
            "When a price is unfair",
            "Outside the 90% range",
            "It reflects measured errors",
            counts.test_rows,
        ),
        (
            "Valuation",
            "What is comparable",
            "Nearest of its type and place",
            "It is easy to explain",
            "Dashboard inputs",
        ),
        (
            "Publishing",
            "How results are delivered",
            "Parquet and CSV tables",
            "Any dashboard reads them",
            "N/A",
        ),
    )
    today = datetime.now(UTC).date().isoformat()
    common_values = (
        "Applied by the run",
        f"{counts.final_rows:,} analytical rows",
        "Rerun from the raw scrape",
        "",
    )
    rows = (
        (
            f"D{decision_no:03}",
            phase,
            today,
            issue,
            choice,
            choice,
            choice,
            reason,
            str(affected),
            *common_values,
        )
        for decision_no, (phase, issue, choice, reason, affected) in enumerate(
            decisions, start=8
        )
    )
    return create_local_df(spark, rows, _SCHEMA)


def record_decisions(
    spark: SparkSession, path: str, counts: RunCounts, seed_log: DataFrame | None = None
) -> DataFrame:
    """Append missing decisions to the CSV log at ``path`` and return all its rows with an ``appended`` flag.

    A new log is initialized from ``seed_log`` if given, and otherwise starts empty. Existing rows are
    never modified, except that missing columns are filled with empty strings. Extra columns are preserved.
    """
    _commit_pending_rewrites(spark, path)
    stored_parts = read_csv_files(spark, path)
    parts = stored_parts or [
        create_local_df(spark, [], _SCHEMA) if seed_log is None else seed_log
    ]
    columns = list(
        dict.fromkeys(
            [*LOG_COLUMNS, *(name for part in parts for name in part.columns)]
        )
    )
    log = materialize(union(_select_log_columns(part, columns) for part in parts))
    missing = exclude_existing_keys(
        proposed_decisions(spark, counts), log, "decision_id"
    ).orderBy("decision_id")
    new_rows = materialize(_select_log_columns(missing, columns))
    if not stored_parts or any(part.columns != columns for part in stored_parts):
        write_csv(log.coalesce(1), f"{path}/{_REWRITE_PREFIX}{uuid4().hex}")
        _commit_pending_rewrites(spark, path)
    if not new_rows.isEmpty():
        write_csv(new_rows, path, mode="append")
    return union(
        [with_columns(log, appended="false"), with_columns(new_rows, appended="true")]
    )


def _select_log_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns``, filling missing ones with empty strings.

    Columns are referenced by position because hand-edited headers can contain any characters.
    """
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    exprs = (
        f"c{df.columns.index(name)}" if name in df.columns else "''" for name in columns
    )
    return positional_df.selectExpr(*exprs).toDF(*columns)


def _commit_pending_rewrites(spark: SparkSession, path: str) -> None:
    """Replace the log's files with any completed rewrite, archiving the superseded files.

    The new log is a single file and is moved last, so a later run can finish an interrupted commit.
    """
    for rewrite_dir in (
        f"{path}/{name}"
        for name in files.list_folder(spark, path)
        if name.startswith(_REWRITE_PREFIX)
    ):
        if files.is_committed(spark, rewrite_dir) and (
            new_files := files.list_data_files(spark, rewrite_dir)
        ):
            for name in files.list_data_files(spark, path):
                files.move(spark, f"{path}/{name}", f"{rewrite_dir}/_superseded")
            files.move(spark, f"{rewrite_dir}/{new_files[0]}", path)
