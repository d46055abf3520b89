"""Read and write Parquet and CSV tables, and publish them by name in a job's output folder."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askline.operators.frames import sort_keys
from askline.sources import files
from askline.sources.workspace import materialize

# RFC 4180 quoting. An explicit line separator stops the parser from normalizing line breaks inside cells.
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
    files.mark_committed(df.sparkSession, path)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    compression: str = "none",
    **options: object,
) -> None:
    """Write UTF-8 CSV with a header, preserving values exactly, including surrounding whitespace."""
    df.write.options(**_CSV_DIALECT, **options).csv(
        path,
        mode=mode,
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    files.mark_committed(df.sparkSession, path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read CSV written by ``write_csv``. An empty cell is null and a quoted empty cell is an empty string.

    The header is validated against the schema. Without a schema all columns are strings.
    """
    dialect = {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\0null\0",
        **options,
    }
    return spark.read.options(**dialect).csv(path, schema=schema)


def read_csv_files(
    spark: SparkSession, folder: str, schema: str | None = None, **options
) -> list[DataFrame]:
    """Read CSV files that may come from outside Spark, returning one DataFrame per header and line ending.

    Part files from the same Spark write share both, so only one file per write is inspected.
    """
    paths_by_write: dict[str, list[str]] = {}
    for name in files.list_data_files(spark, folder):
        paths_by_write.setdefault(
            re.sub(r"^part-\d+-(.*?)(-c\d+\..*)?$", r"part-\1", name), []
        ).append(f"{folder}/{name}")
    paths_by_header: dict[str, list[str]] = {}
    for paths in paths_by_write.values():
        if header := spark.read.text(paths, lineSep="\n").first():
            paths_by_header.setdefault(header["value"], []).extend(paths)
    return [
        read_csv(
            spark,
            paths,
            schema,
            lineSep="\r\n" if header.endswith("\r") else "\n",
            **options,
        )
        for header, paths in paths_by_header.items()
    ]


@dataclass(frozen=True)
class Outputs:
    """The tables and documents that jobs publish under one root folder.

    Writing to an existing name overwrites it. Uncommitted tables cannot be read.
    ``written`` lists only the tables published through this instance, not others already in the folder.
    """

    spark: SparkSession
    root: str
    written: list[str] = field(default_factory=list, compare=False)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return files.is_committed(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a Parquet table and return a DataFrame backed by the written files."""
        write_parquet(df, self.path(name))
        self.written.append(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._finished(name))

    def write_csv(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Publish a CSV table with its schema. Rows are sorted by ``order`` across part files in filename order."""
        write_csv(df.orderBy(*sort_keys(order)) if order else df, self.path(name))
        self.write_json(f"{name}/_schema.json", df.schema.jsonValue())
        self.written.append(name)

    def write_summary(
        self, name: str, df: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize an expensive result to avoid recomputing it, publish it with ``write_csv`` and return it."""
        materialized_df = materialize(df)
        self.write_csv(name, materialized_df, order)
        return materialized_df

    def read_csv(self, name: str) -> DataFrame:
        path = self._finished(name)
        return read_csv(
            self.spark,
            path,
            StructType.fromJson(self.read_json(f"{name}/_schema.json")),
        )

    def write_text(self, name: str, content: str) -> None:
        files.write_text(self.spark, self.path(name), content)

    def read_text(self, name: str) -> str:
        if not files.exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"{self.path(name)} does not exist")
        return files.read_text(self.spark, self.path(name))

    def write_json(self, name: str, document: dict) -> None:
        self.write_text(name, json.dumps(document, indent=2))

    def read_json(self, name: str, default: dict | None = None) -> dict:
        """Read a JSON document, falling back to ``default``, if given, when the file is missing or truncated."""
        try:
            return json.loads(self.read_text(name))
        except (FileNotFoundError, json.JSONDecodeError):
            if default is None:
                raise
            return default

    def _finished(self, name: str) -> str:
        if not self.has(name):
            raise FileNotFoundError(f"there is no finished table at {self.path(name)}")
        return self.path(name)
