"""Helpers for applying SQL expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askline.functions.sql import array, struct

_ROW_COUNTS: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def with_columns_no_pushdown(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns through a generator so that predicate pushdown does not recompute them."""
    return df.selectExpr("*", f"inline(array({struct(**columns)}))")


def select_columns(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns followed by the named expressions."""
    return df.selectExpr(
        *kept, *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def aggregate(df: DataFrame, by: Sequence[str] = (), /, **measures: str) -> DataFrame:
    """Compute the named aggregates per group, or globally if ``by`` is empty."""
    return df.groupBy(*map(F.expr, by)).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in measures.items())
    )


def explode_variants(
    df: DataFrame, kept: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per variant, where a variant maps new column names to expressions."""
    return df.selectExpr(
        *kept, f"inline({array(struct(**variant) for variant in variants)})"
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sort_keys(order: Sequence[str]) -> list[Column]:
    """Convert terms such as ``"listings DESC"`` to sort columns."""
    return [
        (
            F.expr(term.removesuffix(" DESC")).desc()
            if term.endswith(" DESC")
            else F.expr(term)
        )
        for term in order
    ]


def collect_single_row(df: DataFrame) -> Row:
    """Collect the only row of a DataFrame, such as the result of a global aggregation."""
    (row,) = df.collect()
    return row


def row_count(df: DataFrame) -> int:
    """Return the row count, cached per DataFrame object."""
    if df not in _ROW_COUNTS:
        _ROW_COUNTS[df] = df.count()
    return _ROW_COUNTS[df]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that can be read without a Python worker. Short rows are padded with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that has too few partitions so that expensive per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism, key)
    )
