"""Add per-group aggregates to every row when the grouping key may be heavily skewed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askline.functions.sql import text
from askline.operators.frames import aggregate, with_columns, collect_single_row
from askline.session import shuffle_width
from askline.sources.workspace import materialize

_MIN_COUNTERS = 256
_MAX_COUNTERS = 10_000
_COUNTERS_PER_TASK = 4


def aggregate_heavy_hitters(
    rows: DataFrame, key: str, /, **agg_exprs: str
) -> DataFrame:
    """Compute exact aggregates for keys with more than roughly a quarter of the average rows per task.

    A Misra-Gries summary with k counters (Spark's ``freqItems``) finds every key with more than
    1/k of the rows, plus some false positives, which an exact count then removes. The number of
    counters, and therefore of result rows, is capped at 10,000.
    """
    num_counters = min(
        max(_COUNTERS_PER_TASK * shuffle_width(rows.sparkSession), _MIN_COUNTERS),
        _MAX_COUNTERS,
    )
    (candidates,) = collect_single_row(rows.stat.freqItems([key], 1 / num_counters))
    aggregated = aggregate(
        rows.filter(key_in(key, candidates)), [key], _rows="count(*)", **agg_exprs
    )
    return materialize(
        aggregated.filter(F.col("_rows") > max(rows.count() / num_counters, 1)).drop(
            "_rows"
        )
    )


def with_group_totals(rows: DataFrame, key: str, /, **agg_exprs: str) -> DataFrame:
    """Add the named aggregates to each row, grouped by ``key``, which must be a non-null string or integer.

    Heavy-hitter rows use a broadcast join and are not shuffled. The remaining groups are known
    to be small and are shuffled by key. ``rows`` is scanned several times.
    """
    heavy_hitters = F.broadcast(aggregate_heavy_hitters(rows, key, **agg_exprs))
    window_exprs = {
        name: f"{expr} OVER (PARTITION BY {key})" for name, expr in agg_exprs.items()
    }
    return rows.join(heavy_hitters, key).unionByName(
        with_columns(rows.join(heavy_hitters, key, "anti"), **window_exprs)
    )


def key_in(key: str, values: Iterable[str | int]) -> str:
    """Build a SQL ``IN`` predicate for a bounded list of values, or ``false`` if the list is empty."""
    literals = ", ".join(
        text(value) if isinstance(value, str) else f"{value}L" for value in values
    )
    return f"{key} IN ({literals})" if literals else "false"
