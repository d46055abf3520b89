"""Grouped holdout splits and cross-validation folds that keep each compound together.

Flats in the same compound are near duplicates, so training on some and evaluating on the
others would leak data and overstate model performance.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from askline.config import DEFAULTS, Settings, SplitRules
from askline.functions.sql import case_when, text
from askline.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    create_local_df,
    collect_single_row,
    select_columns,
)
from askline.operators.lookup import Lookup
from askline.operators.ranking import number_rows
from askline.session import shuffle_width, task_rows, run_concurrently
from askline.sources.workspace import materialize

IS_TRAIN = "data_split = 'train'"
IS_VALIDATION = "data_split = 'validation'"
IS_TEST = "data_split = 'test'"
IS_TRAIN_OR_VALIDATION = "data_split <> 'test'"


def assign_split(listings_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a ``data_split`` column that labels each row as train, validation or test."""
    return with_columns(listings_df, data_split=build_split_expr(listings_df, settings))


def build_split_expr(listings_df: DataFrame, settings: Settings = DEFAULTS) -> str:
    """Build a SQL expression that maps ``split_group`` to its split, so it can be applied without a join.

    Each holdout is chosen from many pseudo-random samples of groups to best match the target size and the
    overall market's mean log price and property type distribution. Samples are scored on per-group aggregates.
    """
    rules = settings.split
    spark = listings_df.sparkSession
    type_aggs = {
        f"type_{index}": f"count_if(property_type = {text(name)})"
        for index, name in enumerate(settings.cleaning.property_types)
    }
    agg_exprs = {"records": "count(*)", "log_total": "sum(log_price)", **type_aggs}

    def compute_group_stats() -> tuple[DataFrame, int]:
        stats_df = materialize(aggregate(listings_df, ["split_group"], **agg_exprs))
        return stats_df, stats_df.count()

    def compute_market_stats() -> Row:
        return collect_single_row(
            aggregate(
                listings_df, **agg_exprs, spread="coalesce(stddev_samp(log_price), 0)"
            )
        )

    (groups_df, num_remaining), market_stats = run_concurrently(
        spark, compute_group_stats, compute_market_stats
    )
    if num_remaining * rules.draws > task_rows(spark):
        groups_df = groups_df.repartition(shuffle_width(spark), "split_group")
    cases = []
    for name, fraction, first_seed in (
        ("test", rules.test_group_share, rules.first_test_seed),
        ("validation", rules.validation_group_share, rules.first_validation_seed),
    ):
        if sample_size := math.ceil(Fraction(str(fraction)) * num_remaining):
            samples = draw_groups(
                groups_df,
                num_remaining,
                sample_size,
                range(first_seed, first_seed + rules.draws),
            )
            best = min(
                samples,
                key=lambda sample: (
                    _imbalance_score(sample, market_stats, list(type_aggs), rules),
                    sample["seed"],
                ),
            )
            predicate = (
                f"{_group_hash_expr(best['seed'])} <= {text(best['last_digest'])}"
            )
            cases.append((predicate, text(name)))
            groups_df = groups_df.filter(f"NOT {predicate}")
            num_remaining = num_remaining - sample_size
    return case_when(cases, "'train'")


def draw_groups(
    groups_df: DataFrame,
    num_groups: int,
    sample_size: int,
    seeds: range,
    num_stddevs: float = 6.0,
) -> list[Row]:
    """For each seed, return the totals and ``last_digest`` of the first ``sample_size`` groups in hash order.

    Hashes are uniformly distributed, so the cutoff is close to ``sample_size / num_groups``. Groups well
    below it are just summed, and only about sqrt(num_groups) groups near it are sorted. If the counts
    show that a seed's cutoff falls outside that range, retry with a wider margin.
    """
    margin = num_stddevs * (math.sqrt(sample_size) + 1) / num_groups
    low = _hash_threshold(sample_size / num_groups - margin)
    high = _hash_threshold(sample_size / num_groups + margin)
    sum_exprs = {
        name: f"sum({name})" for name in groups_df.columns if name != "split_group"
    }
    hashed_df = with_columns_no_pushdown(
        with_columns(groups_df, seed=f"explode(sequence({seeds[0]}, {seeds[-1]}))"),
        digest=_group_hash_expr("seed"),
    )
    candidates_df = with_columns(
        hashed_df.filter(f"left(digest, 12) <= {high}"),
        digest=f"IF(digest < {low}, '', digest)",
    )
    cumulative_df = with_columns(
        aggregate(candidates_df, ["seed", "digest"], drawn="count(*)", **sum_exprs),
        drawn="sum(drawn) OVER (PARTITION BY seed ORDER BY digest)",
    )
    samples_df = aggregate(
        cumulative_df.filter(f"drawn <= {sample_size}"),
        ["seed"],
        drawn="max(drawn)",
        last_digest="max(digest)",
        **sum_exprs,
    )
    exact_samples = samples_df.filter(
        f"drawn = {sample_size} AND last_digest <> ''"
    ).collect()
    return (
        exact_samples
        if len(exact_samples) == len(seeds) or margin >= 1
        else draw_groups(groups_df, num_groups, sample_size, seeds, 4 * num_stddevs)
    )


def assign_folds(listings_df: DataFrame) -> DataFrame:
    """Greedily assign each group, largest first, to the fold (1 or 2) that currently has fewer rows.

    The assignment is sequential, but equal-sized groups are interchangeable, and n rows yield fewer than sqrt(2n)
    distinct sizes. The driver therefore iterates over the sizes only, and the groups stay distributed.
    """
    groups_df = materialize(
        aggregate(listings_df, ["split_group"], listings="count(*)")
    )
    size_counts = sorted(
        aggregate(groups_df, ["listings"], groups="count(*)").collect(), reverse=True
    )
    plan_rows, imbalance = [], 0
    for size, count in size_counts:
        # ``imbalance`` is fold 1's row count minus fold 2's. Fill the smaller fold until it catches up, then alternate.
        smaller_fold, run_length = (
            (1, -imbalance // size + 1)
            if imbalance <= 0
            else (2, -(-imbalance // size))
        )
        plan_rows.append((size, smaller_fold, run_length))
        net_groups = min(count, run_length) - max(count - run_length, 0) % 2
        imbalance += size * net_groups * (1 if smaller_fold == 1 else -1)
    plan_lookup = Lookup.stored(
        create_local_df(
            listings_df.sparkSession,
            plan_rows,
            "listings bigint, lighter int, streak bigint",
        )
    )
    ranked_df = number_rows(
        groups_df,
        ["split_group"],
        ["listings"],
        "turn",
        at_most=sum(count for _, count in size_counts),
    )
    fold_expr = "IF(turn <= streak OR (turn - streak) % 2 = 0, lighter, 3 - lighter)"
    return select_columns(
        plan_lookup.join(ranked_df, ["listings"]),
        "split_group",
        "listings",
        fold=fold_expr,
    )


def _group_hash_expr(seed: int | str) -> str:
    return f"md5(concat(string({seed}), ':', split_group))"


def _hash_threshold(fraction: float) -> str:
    """Return a SQL literal of the 12-digit hex prefix below which ``fraction`` of all hashes fall."""
    return text(f"{min(max(int(fraction * 16**12), 0), 16**12 - 1):012x}")


def _imbalance_score(
    sample: Row, market_stats: Row, type_cols: list[str], rules: SplitRules
) -> float:
    """Score a sample's deviation from the target size and from the market's mean log price and type distribution."""

    def abs_mean_diff(col_name: str) -> float:
        return abs(
            sample[col_name] / sample["records"]
            - market_stats[col_name] / market_stats["records"]
        )

    type_diffs = [abs_mean_diff(name) for name in type_cols if market_stats[name]]
    size_diff = abs(
        sample["records"] / market_stats["records"] - rules.target_row_share
    )
    # Round so that floating-point summation order cannot break ties between samples.
    price_diff = round(abs_mean_diff("log_total"), 11) / max(
        market_stats["spread"], 1e-9
    )
    return round(
        rules.size_penalty * size_diff
        + price_diff
        + sum(type_diffs) / max(len(type_diffs), 1),
        9,
    )
