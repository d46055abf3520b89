"""Read and write a full scrape as CSV, preferring the deduplicated export to the raw one when reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askline.functions.sql import text
from askline.functions.values import strip_float_suffix
from askline.operators.frames import create_local_df, select_columns, union
from askline.schemas import DIGIT_COLUMNS, SCRAPE_SCHEMA, to_ddl, require_columns
from askline.session import task_rows
from askline.sources import files
from askline.sources.tables import read_csv_files, write_csv

# Compression codec for each source that a folder may hold, in order of read preference.
SOURCE_COMPRESSION = {"deduplicated": "gzip", "raw": "none"}
_FILES_PER_TASK = 4


def export_scrape(scrape_df: DataFrame, folder: str, source: str) -> None:
    """Write ``source_order`` and the advert columns as one of the sources in ``SOURCE_COMPRESSION``.

    Multiline CSV files are not splittable across tasks, so the number of records per file is capped.
    """
    export_df = require_columns(scrape_df, SCRAPE_SCHEMA).selectExpr(*SCRAPE_SCHEMA)
    max_records_per_file = max(task_rows(scrape_df.sparkSession) // _FILES_PER_TASK, 1)
    write_csv(
        export_df,
        f"{folder}/{source}",
        compression=SOURCE_COMPRESSION[source],
        maxRecordsPerFile=max_records_per_file,
    )


def read_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first fully written source in ``SOURCE_COMPRESSION`` and record its name in ``source_used``.

    Lines may end in LF or CRLF. Empty strings and NaN become null, and a trailing ``.0`` is stripped from
    IDs and phone numbers. A record that does not match the schema fails the read instead of being dropped.
    """
    options = {
        "mode": "FAILFAST",
        "positiveInf": "Infinity",
        "negativeInf": "-Infinity",
    }
    for source in SOURCE_COMPRESSION:
        path = f"{folder}/{source}"
        if files.list_folder(spark, path) and not files.is_partially_written(
            spark, path
        ):
            scrape_df = union(
                read_csv_files(spark, path, to_ddl(SCRAPE_SCHEMA), **options)
                or [create_local_df(spark, [], to_ddl(SCRAPE_SCHEMA))]
            )
            return select_columns(
                scrape_df,
                **{name: _clean_column_expr(name) for name in SCRAPE_SCHEMA},
                source_used=text(source),
            )
    raise FileNotFoundError(
        f"{folder} holds none of the sources {', '.join(SOURCE_COMPRESSION)}"
    )


def _clean_column_expr(name: str) -> str:
    if SCRAPE_SCHEMA[name] == "double":
        return f"nanvl({name}, NULL)"
    if SCRAPE_SCHEMA[name] == "string":
        null_if_empty = f"nullif({name}, '')"
        return (
            strip_float_suffix(null_if_empty)
            if name in DIGIT_COLUMNS
            else null_if_empty
        )
    return name
