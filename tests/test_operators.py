import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from askline.operators.components import connected_components
from askline.operators.frames import create_local_df
from askline.operators.histogram import BinSpec, compute_histograms
from askline.operators.lookup import Lookup
from askline.operators.quantiles import Quantile, summarize
from askline.operators.ranking import (
    RunningTotal,
    percentile_rank_expr,
    number_rows,
    running_totals,
    sample_rows,
    top_n_per_group,
)
from tests.builders import collect_column, rows


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows: about half share a hot key, a third share a value, and some have a null key."""
    rng = random.Random(5)
    keys = rng.choices(["hot", "a", "b", None], [10, 5, 4, 1], k=600)
    values = [
        rng.choice([7.0, rng.gauss(0, 1e6), 30 + rng.random() / 1e6]) for _ in keys
    ]
    return [
        (i, key, value)
        for i, (key, value) in enumerate([*zip(keys, values), ("single", -0.5)])
    ]


@pytest.fixture
def frame(spark, skewed):
    return create_local_df(spark, skewed, "id bigint, key string, value double")


def test_quantiles_are_exact(spark, skewed, either_size):
    df = create_local_df(
        spark,
        [*skewed, (-1, "void", None), (-2, "hot", None)],
        "id bigint, key string, value double",
    )
    probabilities = [0, 0.01, 0.25, 0.5, 0.8, 0.99, 1]
    measures = {
        f"q{i}": Quantile("value", probability)
        for i, probability in enumerate(probabilities)
    }
    actual = {
        row[0]: row[1:]
        for row in summarize(df, ["key"], **measures, records="count(value)").collect()
    }
    assert actual.pop("void") == (*[None] * len(probabilities), 0)
    assert len(actual) == 5
    for key, result in actual.items():
        values = [value for _, row_key, value in skewed if row_key == key]
        assert result == pytest.approx(
            (*np.quantile(values, probabilities), len(values)), rel=1e-12
        )


def test_summarize_returns_one_row_for_empty_input(frame, either_size):
    assert rows(
        summarize(frame.limit(0), records="count(*)", middle=Quantile("value", 0.5))
    ) == [(0, None)]


def test_row_numbers(frame, skewed, either_size):
    numbered_df = number_rows(frame, ["value DESC", "id"], by=["key"])
    expected = (
        pd.DataFrame(skewed)
        .groupby(1, dropna=False)[2]
        .rank(method="first", ascending=False)
    )
    assert collect_column(numbered_df, "list_rank", "id") == expected.tolist()


def test_ties_get_average_rank(frame, skewed, either_size):
    ranked_df = running_totals(
        frame, "value", overall=RunningTotal(), own=RunningTotal(within=("key",))
    )
    pdf = pd.DataFrame(skewed)
    assert (
        collect_column(ranked_df, percentile_rank_expr("overall"), "id")
        == pdf[2].rank(pct=True).tolist()
    )
    assert (
        collect_column(ranked_df, percentile_rank_expr("own"), "id")
        == pdf.groupby(1, dropna=False)[2].rank(pct=True).tolist()
    )


def test_top_n_per_group(frame, skewed):
    expected = sorted(
        (row for row in skewed if row[1] == "hot"), key=lambda row: (-row[2], row[0])
    )[:5]
    top_df = top_n_per_group(frame, ["value DESC", "id"], 5, by=["key"])
    assert collect_column(top_df.where("key = 'hot'"), "id", "list_rank") == [
        row[0] for row in expected
    ]
    assert top_df.count() == 4 * 5 + 1


def test_samples_have_exact_sizes_and_ignore_partitioning(frame, skewed, either_size):
    sample = rows(sample_rows(frame, 40, "id", 42, by=["key"]))
    group_sizes = Counter(key for _, key, _ in skewed)
    assert Counter(key for _, key, _ in sample) == {
        key: min(size, 40) for key, size in group_sizes.items()
    }
    assert (
        rows(sample_rows(frame.repartition(5, "value"), 40, "id", 42, by=["key"]))
        == sample
    )
    assert rows(sample_rows(frame.where("key = 'hot'"), 40, "id", 42)) == [
        row for row in sample if row[1] == "hot"
    ]
    assert rows(sample_rows(frame, 40, "id", 43, by=["key"])) != sample


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_null_safe_join(spark, frame, either_size, how):
    notes_df = create_local_df(
        spark,
        [("hot", "x" * 900), ("hot", "y"), ("a", "z"), (None, "n")],
        "key string, note string",
    )
    expected_df = frame.join(notes_df, frame.key.eqNullSafe(notes_df.key), how).drop(
        notes_df.key
    )
    assert rows(Lookup.of(notes_df).join(frame, ["key"], how)) == rows(expected_df)


def test_large_lookup_is_not_broadcast_and_spreads_hot_key_across_partitions(
    spark, frame, tight_limits
):
    lookup = Lookup.of(
        create_local_df(spark, [("hot", "x" * 900)], "key string, note string")
    )
    assert not lookup.small
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_ids = (
            lookup.join(frame, ["key"], "inner")
            .selectExpr("spark_partition_id()")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(set(partition_ids)) >= 3


def test_connected_components_handles_long_chains_and_stars(spark, either_size):
    chain = [("g", 1, n, n + 1) for n in range(120)]
    star = [("g", 1, 500, n) for n in range(501, 580)]
    others = [("g", 2, 900, 901), ("g", 2, 901, 900), ("h", 1, 0, 500)]
    edges_df = create_local_df(
        spark,
        chain + star + others,
        "graph string, zone int, left_node bigint, right_node bigint",
    )
    members: dict[tuple, list] = {}
    for graph, node, component in rows(
        connected_components(edges_df, "zone", ["graph"])
    ):
        members.setdefault((graph, component), []).append(node)
    assert sorted(members.values()) == [
        list(range(121)),
        [0, 500],
        list(range(500, 580)),
        [900, 901],
    ]
    assert all(component in nodes for (_, component), nodes in members.items())


def test_histograms_match_numpy(frame, skewed):
    result_df = compute_histograms(
        frame,
        {
            "value": BinSpec("value", 9),
            "constant": BinSpec("2D", 4),
            "void": BinSpec("NULL", 3),
        },
    )
    for name, values, bins in (
        ("value", [row[2] for row in skewed], 9),
        ("constant", [2] * len(skewed), 4),
    ):
        counts, edges = np.histogram(values, bins)
        histogram_df = result_df.where(f"measure = '{name}'")
        assert collect_column(histogram_df, "listings", "bin_no") == counts.tolist()
        assert collect_column(histogram_df, "bin_high", "bin_no") == pytest.approx(
            edges[1:]
        )
    assert result_df.count() == 9 + 4
