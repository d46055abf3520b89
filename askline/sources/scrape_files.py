"""Write the scraper's CSV exports to a landing folder and parse them into records.

Spark's CSV reader does not report a row's record number within its file, nor distinguish
a wrong cell count from an invalid value. Quarantining needs both, so the files are read as
text and parsed by ``csv_records``: small files whole and without a shuffle, large files
in parallel across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from askline.functions.adverts import IS_PLACEHOLDER, IS_SALE
from askline.functions.sql import array, case_when, string_array
from askline.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    strip_float_suffix,
    full_match,
)
from askline.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    select_columns,
    union,
)
from askline.operators.lookup import Lookup
from askline.schemas import ADVERT_SCHEMA, DIGIT_COLUMNS
from askline.session import shuffle_width
from askline.sources.csv_records import (
    csv_cells_expr,
    assemble_records,
    csv_records_expr,
)
from askline.sources.workspace import stage

# Spark runs one listing task per top-level folder, so keep the shard count low.
_NUM_SHARDS = 61
# On a mounted disk, Hadoop would write a checksum file per export, which costs as much as the export itself.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_FILE_QUALITY_METRICS = {
    "records": "count(record_no)",
    "malformed_records": "count_if(malformed)",
    "bad_cells": "sum(bad_cells)",
    "placeholder_rows": f"count_if({IS_PLACEHOLDER})",
    "sale_rows": f"count_if({IS_SALE})",
    "missing_price": "count_if(NOT malformed AND price_egp IS NULL)",
}
FILE_QUALITY_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("file_id", *_FILE_QUALITY_METRICS)
)


def write_landing_files(exports_df: DataFrame, folder: str) -> None:
    """Write each row's ``csv_text`` as a separate file under ``<folder>/shard=<n>/file_id=<id>``.

    Each shard has a single writer, so it commits with one rename. Multiple writers would need a rename per file.
    """
    # The writer appends a line feed to every file, so avoid duplicating it or merging it with a trailing CR.
    body = case_when(
        [
            (r"endswith(csv_text, '\n')", "left(csv_text, length(csv_text) - 1)"),
            (r"endswith(csv_text, '\r')", r"concat(csv_text, '\r')"),
        ],
        "csv_text",
    )
    spark = exports_df.sparkSession
    num_shards = max(_NUM_SHARDS, spark.sparkContext.defaultParallelism)
    text_df = select_columns(
        exports_df, "file_id", shard=f"pmod(file_id, {num_shards})", value=body
    )
    partitioned_df = text_df.repartitionById(
        min(num_shards, shuffle_width(spark)), F.expr("INT(coalesce(shard, 0))")
    )
    partitioned_df.write.mode("append").options(**_NO_CHECKSUM_OPTIONS).partitionBy(
        "shard", "file_id"
    ).text(folder)


def read_landing_files(
    reader: DataFrameReader | DataStreamReader, folder: str, max_whole_file_bytes: int
) -> DataFrame:
    """Read all files under a folder as text, for ``parse_landing_records``.

    A file of up to ``max_whole_file_bytes`` produces one row. A larger file produces one row per
    line, with its ``block`` offset. Files from ``write_landing_files`` have their ID in the path;
    any other file is identified by a hash of its path.
    """
    explicit_id = r"try_cast(regexp_extract(_metadata.file_path, r'file_id=(-?\d+)/[^/]*$') AS BIGINT)"
    path_hash = "xxhash64(_metadata.file_path)"
    file_struct = (
        f"struct(coalesce({explicit_id}, {path_hash}) AS id, {path_hash} AS path)"
    )

    def read_text_files(wholetext: bool) -> DataFrame:
        return reader.schema("value string").text(
            folder, wholetext=wholetext, lineSep="\n", recursiveFileLookup=True
        )

    small_files_df = read_text_files(wholetext=True).filter(
        f"_metadata.file_size <= {max_whole_file_bytes}"
    )
    large_files_df = read_text_files(wholetext=False).filter(
        f"_metadata.file_size > {max_whole_file_bytes}"
    )
    lines_df = select_columns(
        large_files_df, "value", file=file_struct, block="_metadata.file_block_start"
    )
    return union([select_columns(small_files_df, "value", file=file_struct), lines_df])


def parse_landing_records(landing_df: DataFrame) -> DataFrame:
    """Parse ``read_landing_files`` output as ``split_records`` does. File size affects the plan, not the result."""
    terminated_text = r"IF(endswith(value, '\n'), value, concat(value, '\n'))"
    small_file_records_df = split_records(
        select_columns(
            landing_df.filter("block IS NULL"),
            file_id="file.id",
            csv_text=terminated_text,
        )
    )
    lines_df = select_columns(
        landing_df.filter("block IS NOT NULL"), "file", "block", line="value"
    )
    return (
        small_file_records_df
        if lines_df.isEmpty()
        else union([small_file_records_df, _records_from_lines(lines_df)])
    )


def split_records(exports_df: DataFrame) -> DataFrame:
    """Return one row per record, with ``record_no``, ``record_text``, unquoted ``cells`` and ``malformed``.

    A record is malformed if it has the wrong number of cells or an unclosed quote, or if its
    file has an unexpected header. A file without records produces one row with a null ``record_no``.
    """
    text_without_bom = (
        r"IF(startswith(csv_text, '\uFEFF'), substr(csv_text, 2), csv_text)"
    )
    split_df = with_columns_no_pushdown(
        exports_df, lines=csv_records_expr(text_without_bom)
    )
    files_df = with_columns_no_pushdown(
        split_df, known_header=_is_header("get(lines, 0)")
    )
    records_df = files_df.selectExpr(
        "file_id",
        "known_header",
        "posexplode_outer(slice(lines, 2, size(lines))) AS (place, record_text)",
    )
    return _with_cells(with_columns(records_df, record_no="place + 1L"))


def cast_records(records_df: DataFrame) -> DataFrame:
    """Replace the ``cells`` from ``split_records`` with typed advert columns, and count ``bad_cells``.

    A cell that cannot be cast becomes null. All advert columns of a malformed record are null.
    """
    passthrough_columns = [name for name in records_df.columns if name != "cells"]
    normalized_df = with_columns(
        records_df,
        cells="IF(malformed, NULL, transform(cells, cell -> nullif(cell, '')))",
    )
    cell_exprs = {
        name: f"get(cells, {index})" for index, name in enumerate(ADVERT_SCHEMA)
    }
    cast_exprs = {
        name: _cast_cell(cell_exprs[name], sql_type)
        for name, sql_type in ADVERT_SCHEMA.items()
        if sql_type != "string"
    }
    cast_failures = array(
        f"{cell_exprs[name]} IS NOT NULL AND {name} IS NULL" for name in cast_exprs
    )
    output_exprs = (
        cell_exprs
        | {name: strip_float_suffix(cell_exprs[name]) for name in DIGIT_COLUMNS}
        | {name: name for name in cast_exprs}
    )
    return select_columns(
        with_columns(normalized_df, **cast_exprs),
        *passthrough_columns,
        bad_cells=f"size(filter({cast_failures}, bad -> bad))",
        **output_exprs,
    )


def filter_well_formed(typed_df: DataFrame) -> DataFrame:
    return typed_df.filter("NOT malformed").drop("malformed", "record_text")


def quarantined(typed_df: DataFrame) -> DataFrame:
    """Return the raw text of each malformed record, with its file ID and record number."""
    return typed_df.filter("malformed").selectExpr(
        "file_id", "record_no", "record_text"
    )


def file_quality(typed_df: DataFrame) -> DataFrame:
    """Compute data quality metrics per file, including files without records."""
    return aggregate(typed_df, ["file_id"], **_FILE_QUALITY_METRICS)


def _records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into records. A file without records keeps one row, from its header or else its empty lines."""
    records_df = stage(assemble_records(lines_df))
    known_header = f"bool_or(IF(number = 0, {_is_header('record_text')}, false))"
    file_lookup = Lookup.of(
        aggregate(records_df, ["file"], known_header=known_header, last="max(number)")
    )
    filtered_df = file_lookup.join(records_df, ["file"]).filter(
        "number > 0 OR number <=> last"
    )
    record_text = "IF(number > 0, record_text, NULL)"
    return _with_cells(
        with_columns(
            filtered_df,
            file_id="file.id",
            record_no="nullif(number, 0)",
            record_text=record_text,
        )
    )


def _is_header(record: str) -> str:
    return f"{csv_cells_expr(record)} <=> {string_array(ADVERT_SCHEMA)}"


def _with_cells(records_df: DataFrame) -> DataFrame:
    cells_df = with_columns_no_pushdown(records_df, cells=csv_cells_expr("record_text"))
    malformed = f"IF(record_no IS NULL, NULL, NOT (known_header AND array_size(cells) <=> {len(ADVERT_SCHEMA)}))"
    return select_columns(
        cells_df, "file_id", "record_text", "cells", "record_no", malformed=malformed
    )


def _cast_cell(cell: str, sql_type: str) -> str:
    patterns = {
        "double": DECIMAL_PATTERN,
        "int": INTEGER_PATTERN,
        "boolean": "(?i)true|false",
    }
    return f"IF({full_match(cell, patterns[sql_type])}, try_cast({cell} AS {sql_type}), NULL)"
