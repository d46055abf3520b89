"""Ingest a folder of the scraper's CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.operators.frames import aggregate, with_columns, select_columns, union
from askline.operators.lookup import Lookup
from askline.operators.ranking import RunningTotal, running_totals
from askline.schemas import ADVERT_SCHEMA
from askline.session import run_concurrently, whole_file_bytes
from askline.sources.scrape_files import (
    parse_landing_records,
    quarantined,
    read_landing_files,
    cast_records,
    filter_well_formed,
)
from askline.sources.tables import Outputs
from askline.sources.workspace import stage


def ingest_exports(folder: str, outputs: Outputs) -> DataFrame:
    """Write well-formed records to ``adverts`` and malformed records to ``quarantine``.

    The source files are not modified. Returns all stored records, with null advert columns for malformed ones.
    """
    raw_df = read_landing_files(
        outputs.spark.read, folder, whole_file_bytes(outputs.spark)
    )
    typed_df = stage(cast_records(parse_landing_records(raw_df)))
    adverts, quarantine = run_concurrently(
        outputs.spark,
        lambda: outputs.write("adverts", filter_well_formed(typed_df)),
        lambda: outputs.write("quarantine", quarantined(typed_df)),
    )
    records = union(
        [
            with_columns(adverts, malformed="false"),
            with_columns(quarantine, malformed="true", bad_cells="0"),
        ]
    )
    return records.selectExpr(
        "file_id", "record_no", "malformed", "bad_cells", *ADVERT_SCHEMA
    )


def with_source_order(adverts: DataFrame) -> DataFrame:
    """Add a global ``source_order`` to ingested ``adverts``, ordered by file and record number."""
    file_lengths = aggregate(adverts, ["file_id"], length="max(record_no)")
    offsets = select_columns(
        running_totals(file_lengths, "file_id", places=RunningTotal("length")),
        "file_id",
        start="places_upto - length",
    )
    return with_columns(
        Lookup.of(offsets).join(adverts, ["file_id"]), source_order="start + record_no"
    )
