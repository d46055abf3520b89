"""Grouped summaries with exact, linearly interpolated quantiles, for groups of any size.

Spark's ``percentile`` collects all values of a group in one task, so it is used only when
the row count shows that the table fits in one. Larger tables take two passes. The first
counts values in narrow logarithmic buckets to locate the buckets containing the
target ranks. The second ranks the distinct values in those buckets only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from askline.functions.sql import array, number
from askline.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    row_count,
    union,
)
from askline.operators.lookup import Lookup
from askline.operators.ranking import RunningTotal, running_totals
from askline.session import task_rows
from askline.sources.workspace import materialize

# Number of numeric values that fit in a task's memory budget for one row.
_VALUES_PER_ROW = 4
# Buckets are 0.4% wide, so fewer than 400,000 cover the full range of doubles.
_BUCKET_EXPR = "floor(signum(_value) * least(log1p(abs(_value)), 710D) * 256)"


@dataclass(frozen=True)
class Quantile:
    """The value at position ``share * (n - 1)`` among the n sorted non-null values of an expression."""

    value: str
    share: float


def median(expr: str) -> Quantile:
    return Quantile(expr, 0.5)


def summarize(
    df: DataFrame, by: Sequence[str] = (), /, **measures: str | Quantile
) -> DataFrame:
    """Compute quantiles and standard SQL aggregates, returning one row per group.

    ``df`` is scanned more than once, so it should be materialized or cheap to recompute.
    """
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    sql_aggs = {
        name: measure for name, measure in measures.items() if name not in quantiles
    }
    if not quantiles or row_count(df) <= _VALUES_PER_ROW * task_rows(df.sparkSession):
        summary = _single_pass_quantiles(df, by, quantiles, sql_aggs)
    else:
        partial_results = union(
            [
                aggregate(df, by, _records="count(*)", **sql_aggs),
                _bucketed_quantiles(df, by, quantiles),
            ]
        )
        summary = aggregate(
            partial_results, by, **{name: f"max({name})" for name in measures}
        )
    return summary.selectExpr(*by, *measures)


def _probabilities_by_expr(quantiles: Mapping[str, Quantile]) -> dict[str, list[float]]:
    probabilities: dict[str, list[float]] = {}
    for quantile in quantiles.values():
        probabilities.setdefault(quantile.value, []).append(quantile.share)
    return probabilities


def _single_pass_quantiles(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    sql_aggs: Mapping[str, str],
) -> DataFrame:
    probabilities = _probabilities_by_expr(quantiles)
    aliases = {expr: f"_quantiles_{index}" for index, expr in enumerate(probabilities)}
    percentile_aggs = {
        aliases[expr]: f"percentile({expr}, {array(map(number, probabilities[expr]))})"
        for expr in probabilities
    }
    quantile_exprs = {
        name: f"get({aliases[q.value]}, {probabilities[q.value].index(q.share)})"
        for name, q in quantiles.items()
    }
    return with_columns(
        aggregate(df, by, **sql_aggs, **percentile_aggs), **quantile_exprs
    )


def _bucketed_quantiles(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    value_exprs = list(_probabilities_by_expr(quantiles))
    doubles = array(f"CAST({expr} AS DOUBLE)" for expr in value_exprs)
    values = df.selectExpr(*by, f"posexplode({doubles}) AS (_series, _value)").filter(
        "_value IS NOT NULL"
    )
    values = with_columns(values, _bucket=_BUCKET_EXPR)
    bucket_keys = [*by, "_series", "_bucket"]

    partition_clause = f"PARTITION BY {', '.join([*by, '_series'])}"
    buckets = with_columns(
        aggregate(values, bucket_keys, _records="count(*)"),
        _below=f"sum(_records) OVER ({partition_clause} ORDER BY _bucket) - _records",
        _last=f"sum(_records) OVER ({partition_clause}) - 1",
    )
    series_filters = {
        name: f"_series = {value_exprs.index(q.value)}" for name, q in quantiles.items()
    }
    positions = {name: f"({number(q.share)} * _last)" for name, q in quantiles.items()}
    contains_target_rank = " OR ".join(
        f"({series_filters[name]} AND _below <= ceil({positions[name]}) AND floor({positions[name]}) < _below + _records)"
        for name in quantiles
    )
    target_buckets = Lookup.of(buckets.filter(contains_target_rank).drop("_records"))

    if target_buckets.small:
        candidates = target_buckets.join(values, bucket_keys, "inner")
        value_counts = aggregate(
            candidates, [*bucket_keys, "_below", "_last", "_value"], _copies="count(*)"
        )
    else:
        # The join requires a shuffle, so pre-aggregate duplicate values into one row.
        value_counts = target_buckets.join(
            materialize(
                aggregate(values, [*bucket_keys, "_value"], _copies="count(*)")
            ),
            bucket_keys,
            "inner",
        )
    ranked = running_totals(
        value_counts, "_value", bucket_keys, _rank=RunningTotal("_copies")
    )
    bound_aggs, quantile_exprs = {}, {}
    for name in quantiles:
        pos = f"_at_{name}"
        low = f"_low_{name}"
        high = f"_high_{name}"
        bound_aggs[pos] = f"max(IF({series_filters[name]}, {positions[name]}, NULL))"
        for bound, round_func in ((low, "floor"), (high, "ceil")):
            reaches_rank = f"{series_filters[name]} AND _below + _rank_upto > {round_func}({positions[name]})"
            bound_aggs[bound] = f"min(IF({reaches_rank}, _value, NULL))"
        quantile_exprs[name] = (
            f"IF({low} = {high}, {low}, (ceil({pos}) - {pos}) * {low} + ({pos} - floor({pos})) * {high})"
        )
    return select_columns(aggregate(ranked, by, **bound_aggs), *by, **quantile_exprs)
