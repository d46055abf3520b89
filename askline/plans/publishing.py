"""Publish the market summary tables and the Markdown report."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from askline.functions.sql import text
from askline.market import summaries
from askline.operators.frames import explode_variants, collect_single_row, union
from askline.session import run_concurrently
from askline.sources.tables import Outputs
from askline.sources.workspace import materialize


class SummarySpec(NamedTuple):
    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    order: str = "list_rank"


SUMMARIES = {
    "summary_statistics": SummarySpec(
        summaries.describe, ("measure",), order="measure"
    ),
    "property_type_summary": SummarySpec(
        summaries.by_property_type, ("property_type",)
    ),
    "location_summary": SummarySpec(summaries.by_location, ("market_region", "town")),
    "submarket_summary": SummarySpec(
        summaries.by_submarket, ("town", "submarket_or_compound")
    ),
    "tier_summary": SummarySpec(summaries.by_tier, ("market_tier",)),
    "feature_missingness": SummarySpec(summaries.missing_features, ("feature",)),
}


def write_summaries(
    tiered_listings: DataFrame, outputs: Outputs
) -> dict[str, DataFrame]:
    """Publish all ``SUMMARIES`` as CSV, each in its configured sort order, and return them by name."""

    def publish(name: str, spec: SummarySpec) -> DataFrame:
        return outputs.write_summary(name, spec.build(tiered_listings), [spec.order])

    return dict(
        zip(
            SUMMARIES,
            run_concurrently(
                outputs.spark,
                *(partial(publish, *entry) for entry in SUMMARIES.items()),
            ),
        )
    )


def read_summary_cells(outputs: Outputs) -> DataFrame:
    """Read the published ``SUMMARIES`` from CSV, as a dashboard would, and unpivot them to one value per row."""

    def unpivot_summary(name: str, keys: tuple[str, ...]) -> DataFrame:
        table = outputs.read_csv(name)
        key_1, key_2 = (*keys, "''")[:2]
        cell_exprs = (
            {"column_name": text(column), "cell_value": f"double({column})"}
            for column in table.columns
            if column not in keys
        )
        return explode_variants(
            table,
            [f"{text(name)} AS table_name", f"{key_1} AS key_1", f"{key_2} AS key_2"],
            cell_exprs,
        )

    return union(unpivot_summary(name, spec.keys) for name, spec in SUMMARIES.items())


def write_report(
    tiered_listings: DataFrame,
    tables: dict[str, DataFrame],
    outputs: Outputs,
    extra_sections: Mapping[str, list[Row]] | None = None,
) -> DataFrame:
    """Write ``report.md`` and return its headline figures.

    ``tables`` holds the location, property type and tier summaries. ``extra_sections`` maps each
    additional section name, such as ``model_comparison``, to a small list of rows.
    """
    overview = materialize(
        summaries.overview(
            tiered_listings, tables["location_summary"], tables["property_type_summary"]
        )
    )
    sections = {
        "headline_figures": [
            Row(figure=name, value=value)
            for name, value in collect_single_row(overview).asDict().items()
        ],
        "market_tiers": tables["tier_summary"].collect(),
        **(extra_sections or {}),
    }
    paragraphs = [
        "# Market report",
        "Amounts are asking prices in EGP, not the prices of completed sales.",
    ]
    for name, rows in sections.items():
        paragraphs += [
            f"## {name.replace('_', ' ').capitalize()}",
            _to_markdown_table(rows),
        ]
    outputs.write_text("report.md", "\n\n".join(paragraphs) + "\n")
    return overview


def _to_markdown_table(rows: list[Row]) -> str:
    if not rows:
        return "Nothing to show."
    columns = list(rows[0].asDict())
    sorted_rows = (
        sorted(rows, key=lambda row: row["list_rank"])
        if "list_rank" in columns
        else rows
    )
    lines = [
        columns,
        ["---"] * len(columns),
        *(map(_format_cell, row) for row in sorted_rows),
    ]
    return "\n".join(f"| {' | '.join(line)} |" for line in lines)


def _format_cell(value: str | float | None) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return " ".join(value.split()).replace("|", r"\|")
    return (
        f"{value:.3f}"
        if isinstance(value, float) and abs(value) < 100
        else f"{value:,.0f}"
    )
