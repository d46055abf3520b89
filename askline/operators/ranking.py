"""Exact ranks, running totals, top-N rows and samples that never sort a large group in one task.

A window over a whole table, or over a skewed group, runs in a single task. These operators
range-partition the rows into slices of roughly equal size, apply the window within each
slice, then add the totals of the preceding slices as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from askline.operators.frames import aggregate, with_columns, select_columns, sort_keys
from askline.operators.lookup import Lookup
from askline.session import shuffle_width, task_rows, run_concurrently
from askline.sources.workspace import materialize

_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class RunningTotal:
    """A cumulative sum of ``weight``, partitioned by the ``within`` columns."""

    weight: str = "1"
    within: tuple[str, ...] = ()


def number_rows(
    frame: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    name: str = "list_rank",
    at_most: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 1. ``order`` must have no ties within a group.

    ``at_most`` is a known upper bound on the row count of ``frame``; a small bound skips the count.
    """
    sliced, has_multiple_slices = _slice(frame, [*by, *order], at_most)
    row_number_expr = (
        f"CAST(row_number() OVER ({_window(['_slice', *by], order)}) AS BIGINT)"
    )
    numbered = with_columns(sliced, **{name: row_number_expr})
    if has_multiple_slices:
        numbered = _compute_slice_offsets(sliced, by, "1").join(
            numbered, ["_slice", *by]
        )
        numbered = with_columns(numbered, **{name: f"{name} + _earlier"})
    return numbered.drop("_slice", "_earlier", "_whole")


def running_totals(
    frame: DataFrame, value: str, by: Sequence[str] = (), /, **specs: RunningTotal
) -> DataFrame:
    """Compute running totals for each group in ascending order of ``value``.

    A spec named ``t`` adds three columns: ``t_upto``, the weight at or below the row's value;
    ``t_tied``, the weight at exactly that value; and ``t_total``. All specs share one shuffle.
    """
    sliced, has_multiple_slices = _slice(frame, [*by, value])
    totals = sliced.repartition("_slice", *by) if has_multiple_slices else sliced
    for name, spec in specs.items():
        window = _window(["_slice", *by, *spec.within], [value])
        window_frames = {
            "upto": "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
            "tied": "RANGE BETWEEN CURRENT ROW AND CURRENT ROW",
            "total": "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
        }
        sums = {
            f"{name}_{suffix}": f"sum({spec.weight}) OVER ({window} {bounds})"
            for suffix, bounds in window_frames.items()
        }
        totals = with_columns(totals, **sums)
    if has_multiple_slices:
        offset_jobs = (
            partial(_compute_slice_offsets, sliced, [*by, *spec.within], spec.weight)
            for spec in specs.values()
        )
        for (name, spec), offsets in zip(
            specs.items(), run_concurrently(frame.sparkSession, *offset_jobs)
        ):
            totals = offsets.join(totals, ["_slice", *by, *spec.within])
            totals = with_columns(
                totals,
                **{
                    f"{name}_upto": f"{name}_upto + _earlier",
                    f"{name}_total": "_whole",
                },
            )
            totals = totals.drop("_earlier", "_whole")
    return totals.drop("_slice")


def percentile_rank_expr(prefix: str) -> str:
    """Build a percentile rank expression from ``running_totals`` columns; ties get their average rank."""
    return (
        f"(({prefix}_upto - {prefix}_tied + ({prefix}_tied + 1) / 2D) / {prefix}_total)"
    )


def top_n_per_group(
    frame: DataFrame, order: Sequence[str], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in ``list_rank``.

    The last term of ``order`` must be unique within a group. Each group is salted and first
    reduced to its top rows per salt, so the final sort processes a bounded number of rows.
    """
    if not by:
        return number_rows(
            frame.orderBy(*sort_keys(order)).limit(limit), order, at_most=limit
        )
    salt = f"pmod(xxhash64({order[-1].removesuffix(' DESC')}), {shuffle_width(frame.sparkSession)})"
    candidates = top_n_single_shuffle(frame, order, limit, [*by, salt]).drop(
        "list_rank"
    )
    return top_n_single_shuffle(candidates, order, limit, by)


def top_n_single_shuffle(
    frame: DataFrame, order: Sequence[str], limit: int, by: Sequence[str]
) -> DataFrame:
    """Compute ``top_n_per_group`` in a single shuffle, for small groups or a small limit.

    For limits up to 1,000, Spark applies the per-group limit in every task before the shuffle.
    """
    numbered = with_columns(
        frame, list_rank=f"row_number() OVER ({_window(by, order)})"
    ).filter(f"list_rank <= {limit}")
    return with_columns(numbered, list_rank="CAST(list_rank AS BIGINT)")


def sample_rows(
    frame: DataFrame, size: int, row_id: str, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows per group, or all rows of a smaller group.

    The rows with the lowest ID hashes are selected, so the sample does not depend on
    how the input is ordered or partitioned.
    """
    hashed = with_columns(
        frame, _lot=f"shiftrightunsigned(xxhash64({row_id}, {seed}), 1)"
    )
    order = ["_lot", row_id]
    if not by:
        return hashed.orderBy(*order).limit(size).drop("_lot")
    # Count hashes by bit length to prune each group to about 2 x size rows before sorting.
    hashed = with_columns(hashed, _bits="floor(log2(_lot + 1D))")
    counts = with_columns(
        aggregate(hashed, [*by, "_bits"], _lots="count(*)"),
        _lower=f"sum(_lots) OVER ({_window(by, ['_bits'])}) - _lots",
    )
    cutoffs = Lookup.of(
        aggregate(counts.filter(f"_lower < {size}"), by, _reach="max(_bits)")
    )
    candidates = cutoffs.join(hashed, by, "inner").filter("_bits <= _reach")
    return top_n_single_shuffle(candidates, order, size, by).selectExpr(*frame.columns)


def _slice(
    frame: DataFrame, order: Sequence[str], at_most: int | None = None
) -> tuple[DataFrame, bool]:
    """Add the range partition ID as ``_slice``; return the DataFrame and whether it has multiple slices."""
    spark = frame.sparkSession
    max_task_rows = task_rows(spark)
    if at_most is None or at_most > max_task_rows:
        frame = materialize(frame)
        at_most = frame.count()
    if at_most <= max_task_rows:
        return with_columns(frame.repartition(1), _slice="spark_partition_id()"), False
    partitioned = frame.repartitionByRange(
        _SLICES_PER_TASK * shuffle_width(spark), *sort_keys(order)
    )
    # Range bounds are sampled, so materialize to ensure that every consumer sees the same slices.
    return materialize(with_columns(partitioned, _slice="spark_partition_id()")), True


def _compute_slice_offsets(sliced: DataFrame, by: Sequence[str], weight: str) -> Lookup:
    """For each group and slice, sum the group's weight over the preceding slices and over all slices."""
    weights = aggregate(sliced, ["_slice", *by], _weight=f"sum({weight})")
    return Lookup.of(
        select_columns(
            weights,
            "_slice",
            *by,
            _earlier=f"sum(_weight) OVER ({_window(by, ['_slice'])}) - _weight",
            _whole=f"sum(_weight) OVER ({_window(by)})",
        )
    )


def _window(by: Sequence[str], order: Sequence[str] = ()) -> str:
    clauses = (("PARTITION BY", by), ("ORDER BY", order))
    return " ".join(
        f"{keyword} {', '.join(terms)}" for keyword, terms in clauses if terms
    )
