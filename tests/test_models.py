import hashlib
import math
import pickle
import random
from itertools import combinations
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from askline.config import BoostingSettings, ForestSettings, RidgeSettings
from askline.market.cleaning import clean_listings
from askline.models import crown, groves
from askline.models.baseline import MedianBaseline
from askline.models.boosting import BoostedModel
from askline.models.encoding import TargetEncoder
from askline.models.fair_price import FairPriceModel, fit_with_early_stopping
from askline.models.forest import ForestModel
from askline.models.ridge import NotConvergedError, RidgeModel
from askline.models.selection import CrossValidation
from askline.models.split import (
    IS_TEST,
    IS_TRAIN,
    assign_split,
    assign_folds,
    draw_groups,
)
from askline.models.subtrees import grow_subtree
from askline.models.trees import Trees
from askline.operators.frames import with_columns, create_local_df
from askline.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from askline.session import BROADCAST_BYTES, TASK_ROWS, preferring
from askline.sources.workspace import stage
from tests.builders import collect_column, rows, scrape, generate_advert_overrides

FAST_SETTINGS = BoostingSettings(
    max_rounds=8, min_refit_rounds=4, max_fold_rounds=4, patience=3, min_leaf_rows=10
)


@pytest.fixture(scope="module")
def split(spark):
    return stage(
        assign_split(
            stage(clean_listings(scrape(spark, generate_advert_overrides(700))))
        )
    )


def log_rmse(predictions) -> float:
    return predictions.selectExpr(
        "sqrt(avg(pow(log_price - predicted_log_price, 2)))"
    ).first()[0]


def test_split_keeps_groups_together_and_is_independent_of_partitioning(
    split, either_size
):
    resplit_df = assign_split(split.repartition(3, "price_egp"))
    assert rows(resplit_df, "source_order", "data_split") == rows(
        split, "source_order", "data_split"
    )
    assert len(set(rows(split, "split_group", "data_split"))) == len(
        set(rows(split, "split_group"))
    )
    assert split.where(IS_TEST).count() / split.count() == pytest.approx(0.15, abs=0.03)


@pytest.mark.parametrize("deviations", [6, 0.1])
def test_group_sampling_is_exact_even_when_hash_range_is_too_narrow(spark, deviations):
    groups = create_local_df(
        spark,
        ((f"é{n}", n) for n in range(3_000)),
        "split_group string, records bigint",
    )
    samples = {
        sample.seed: sample
        for sample in draw_groups(groups, 3_000, 450, range(40, 50), deviations)
    }
    for seed in range(40, 50):
        expected = sorted(
            (hashlib.md5(f"{seed}:é{n}".encode()).hexdigest(), n) for n in range(3_000)
        )[:450]
        assert (samples[seed].last_digest, samples[seed].records) == (
            expected[-1][0],
            sum(n for _, n in expected),
        )


@pytest.mark.parametrize("groups", range(4))
def test_holdout_splits_are_assigned_before_train(spark, groups):
    listings = assign_split(
        clean_listings(
            scrape(spark, ({"subdistrict": f"Park {n}"} for n in range(groups)))
        )
    )
    assert set(collect_column(listings, "data_split")) == set(
        ["test", "validation", "train"][:groups]
    )


@pytest.mark.parametrize("giant", [1, 90, 2_000])
def test_folds_match_sequential_greedy_assignment(spark, either_size, giant):
    rng = random.Random(giant)
    group_sizes = {
        "giant": giant,
        **{f"group {n}": rng.choice([1, 1, 2, 3, 3, 7, 12]) for n in range(60)},
    }
    fold_sizes, expected = {1: 0, 2: 0}, {}
    for name in sorted(group_sizes, key=lambda name: (-group_sizes[name], name)):
        expected[name] = 1 if fold_sizes[1] <= fold_sizes[2] else 2
        fold_sizes[expected[name]] += group_sizes[name]
    listings = create_local_df(
        spark,
        ([name] for name, size in group_sizes.items() for _ in range(size)),
        "split_group string",
    )
    assert dict(rows(assign_folds(listings), "split_group", "fold")) == expected


def test_baseline_falls_back_from_town_to_type_to_global_median(spark, either_size):
    apartments = [
        {"price_egp": 1e6},
        {"price_egp": 4e6},
        {"price_egp": 8e6, "town": "Brook"},
    ]
    model = MedianBaseline.fit(
        clean_listings(
            scrape(
                spark,
                [*apartments, *[{"price_egp": 9e6, "property_type": "Villa"}] * 2],
            )
        )
    )
    predictions = model.predict(
        clean_listings(
            scrape(spark, [{}, {"town": "Cliff"}, {"property_type": "Chalet"}])
        )
    )
    assert collect_column(predictions, "exp(predicted_log_price)") == pytest.approx(
        [2e6, 4e6, 8e6]
    )
    assert collect_column(predictions, "fit_level") == ["town_type", "type", "global"]


def closed_form_ridge(split_df, min_level_rows: int) -> np.ndarray:
    pdf = (
        split_df.orderBy("source_order")
        .select(*FEATURES, "data_split", "log_price")
        .toPandas()
    )
    is_train = pdf["data_split"] == "train"
    numeric_pdf = pdf[list(NUMERIC_FEATURES)].astype(float)
    medians = (
        numeric_pdf[is_train]
        .dropna(axis=1, how="all")
        .median()
        .reindex(numeric_pdf.columns)
        .fillna(0)
    )
    imputed = numeric_pdf.fillna(medians)
    blocks = [
        (imputed - medians)
        / (imputed[is_train].quantile(0.75) - imputed[is_train].quantile(0.25)).replace(
            0, 1
        )
    ]
    for name in CATEGORICAL_FEATURES:
        level_counts = pdf[name].map(pdf.loc[is_train, name].value_counts())
        levels = (
            pdf[name]
            .where(level_counts >= min_level_rows, "rare")
            .where(level_counts.notna())
        )
        blocks.append(pd.get_dummies(levels, dtype=float))
    features = np.hstack(blocks)
    features -= features[is_train].mean(axis=0)
    target = pdf.loc[is_train, "log_price"].to_numpy()
    weights = np.linalg.solve(
        features[is_train].T @ features[is_train] + 10 * np.eye(features.shape[1]),
        features[is_train].T @ target,
    )
    return target.mean() + features @ weights


def test_ridge_matches_closed_form(split):
    predictions = collect_column(
        RidgeModel.fit(split.where(IS_TRAIN)).predict(split), "predicted_log_price"
    )
    assert predictions == pytest.approx(closed_form_ridge(split, 20), abs=1e-9)


def test_high_dimensional_ridge_converges_to_closed_form_or_raises(spark):
    adverts = (
        {**advert, "district": f"D{n}", "subdistrict": f"S{n}"}
        for n, advert in enumerate(generate_advert_overrides(2_060))
    )
    train_df = stage(
        with_columns(clean_listings(scrape(spark, adverts)), data_split="'train'")
    )
    model = RidgeModel.fit(train_df, RidgeSettings(min_level_rows=1))
    assert sum(model.indicators.values()) > 4_096
    assert collect_column(
        model.predict(train_df), "predicted_log_price"
    ) == pytest.approx(closed_form_ridge(train_df, 1), abs=1e-5)
    with pytest.raises(NotConvergedError):
        RidgeModel.fit(train_df, RidgeSettings(min_level_rows=1, max_iterations=5))


def test_ridge_converges_in_few_iterations_with_high_cardinality_features(spark):
    adverts = (
        {**advert, "district": f"D{n}", "subdistrict": f"S{n}"}
        for n, advert in enumerate(generate_advert_overrides(2_060))
    )
    train_df = stage(
        with_columns(clean_listings(scrape(spark, adverts)), data_split="'train'")
    )
    model = RidgeModel.fit(train_df, RidgeSettings(min_level_rows=1, max_iterations=25))
    assert collect_column(
        model.predict(train_df), "predicted_log_price"
    ) == pytest.approx(closed_form_ridge(train_df, 1), abs=1e-8)


def test_subtree_matches_recursive_split_search():
    rng = np.random.default_rng(2)
    features = np.column_stack(
        [rng.integers(0, 256, 90), rng.integers(0, 4, 90), np.ones(90)]
    ).astype(np.uint8)
    target = 1_000 * features[:, 0].astype(int) * features[:, 1] + rng.integers(
        0, 100_000, 90
    )
    weights = rng.integers(1, 4, 90)
    expected = np.zeros(90)

    def squared_error(indices):
        return np.sum(
            weights[indices]
            * (target[indices] - np.average(target[indices], weights=weights[indices]))
            ** 2
        )

    def split_node(indices, depth):
        expected[indices] = np.average(target[indices], weights=weights[indices])
        splits = [
            (indices[values <= cutoff], indices[values > cutoff])
            for values in features[indices].T
            for cutoff in set(values)
        ]
        valid_splits = [pair for pair in splits if depth and min(map(len, pair)) >= 3]
        for child_indices in min(
            valid_splits, key=lambda pair: sum(map(squared_error, pair)), default=()
        ):
            split_node(child_indices, depth - 1)

    split_node(np.arange(90), 5)
    subtree = grow_subtree(
        features, target, weights, 1, 5, 3, lambda nodes: np.ones((len(nodes), 3), bool)
    )
    assert subtree.predict(features) == pytest.approx(np.floor(expected))


def test_forest_is_accurate_bounded_and_independent_of_size_limits(split, request):
    train_df = split.where(IS_TRAIN)
    holdout_df = split.where(f"NOT {IS_TRAIN}")
    settings = ForestSettings(trees=12)
    predictions = stage(ForestModel.fit(train_df, settings).predict(holdout_df))
    assert log_rmse(predictions) < 0.95 * log_rmse(
        MedianBaseline.fit(train_df).predict(holdout_df)
    )
    predicted_values = collect_column(predictions, "predicted_log_price")
    targets = collect_column(train_df, "log_price")
    assert min(targets) <= min(predicted_values) and max(predicted_values) <= max(
        targets
    )
    request.getfixturevalue("tight_limits")
    distributed_model = ForestModel.fit(train_df.repartition(3), settings)
    assert len(distributed_model.crown.numbers) > 10 * settings.trees
    assert (
        collect_column(distributed_model.predict(holdout_df), "predicted_log_price")
        == predicted_values
    )


@pytest.mark.parametrize(("limit", "most_copies"), [(10_000, 16), (300, 35)])
def test_trees_share_shuffled_rows(spark, split, tight_limits, limit, most_copies):
    spark.conf.set(TASK_ROWS, str(limit))
    spark.conf.unset(BROADCAST_BYTES)
    with patch.object(groves, "visits", wraps=groves.visits) as visits_spy:
        with patch.object(type(spark.sparkContext), "defaultParallelism", 8):
            ForestModel.fit(split, ForestSettings(max_depth=5))
    ((shuffled_bytes,),) = rows(
        groves.visits(*visits_spy.call_args.args), "sum(length(visitors))"
    )
    # Shuffling separately for each tree would replicate each 36-byte row 63 times.
    assert shuffled_bytes / 36 / split.count() < most_copies


def test_task_emits_one_histogram_per_node_regardless_of_batch_size(
    spark, split, tight_limits
):
    spark.conf.unset(BROADCAST_BYTES)
    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        with patch.object(
            crown, "_histograms", wraps=crown._histograms
        ) as histograms_spy:
            ForestModel.fit(split, ForestSettings(trees=3, max_depth=1))
        histogram_count = crown._histograms(
            *histograms_spy.call_args_list[0].args
        ).count()
    assert 0 < histogram_count <= 3 * spark.sparkContext.defaultParallelism


def test_forest_prediction_broadcasts_model_in_chunks_within_size_limit(
    spark, split, request
):
    model = ForestModel.fit(split, ForestSettings(trees=12))
    predictions = model.predict(split)
    assert (
        "hashpartitioning"
        not in predictions._jdf.queryExecution().executedPlan().toString()
    )
    expected = collect_column(predictions, "predicted_log_price")
    request.getfixturevalue("tight_limits")
    spark.conf.set(BROADCAST_BYTES, "10000")
    with patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        assert collect_column(model.predict(split), "predicted_log_price") == expected
    broadcast_sizes = [
        len(pickle.dumps(call.args[0])) for call in broadcast_spy.call_args_list
    ]
    assert len(broadcast_sizes) > 2 and max(broadcast_sizes) < 11_000


def test_forest_respects_max_depth(spark, split, tight_limits):
    spark.conf.set(TASK_ROWS, "100")
    model = ForestModel.fit(split, ForestSettings(trees=4, max_depth=3))
    depths = []
    for subtree in model.subtrees.collect():
        depth_by_node = {0: model.crown.depth_of(subtree.branch)}
        for node, child in enumerate(subtree.child):
            depth_by_node |= (
                {}
                if child == node
                else dict.fromkeys((child, child + 1), depth_by_node[node] + 1)
            )
        depths += depth_by_node.values()
    assert max(depths) == 3


def test_forest_keeps_splitting_when_a_third_of_rows_are_duplicates(
    spark, tight_limits
):
    listings = stage(
        clean_listings(scrape(spark, [*generate_advert_overrides(600), *[{}] * 300]))
    )
    model = ForestModel.fit(listings, ForestSettings(trees=12))
    predictions = stage(model.predict(listings))
    assert set(
        collect_column(
            predictions.where("source_order >= 600"), "round(predicted_log_price, 1)"
        )
    ) == {14.9}
    assert log_rmse(predictions) < 0.5 * log_rmse(
        MedianBaseline.fit(listings).predict(listings)
    )


def test_target_encoding_does_not_leak_own_compound_into_training_rows(split):
    train_df = split.where(
        f"{IS_TRAIN} AND compound_status = 'Named submarket/compound'"
    )
    encoder = TargetEncoder.fit(train_df)
    premium_expr = f"inputs[{FEATURES.index('submarket_or_compound')}]"
    assert set(
        collect_column(encoder.with_inputs(train_df, training=True), premium_expr)
    ) == {0}
    assert any(collect_column(encoder.with_inputs(train_df), premium_expr))


def test_contributions_match_brute_force_shapley_values():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(500, 5))
    trees = Trees.blank(3, 4)
    trees.feature[:] = rng.integers(0, 4, trees.feature.shape)
    for tree, node in np.ndindex(trees.threshold.shape):
        depth = (node + 1).bit_length() - 1
        node_rows = features[
            (list(trees.leaves(features))[tree] + 16) >> (4 - depth) == node + 1
        ]
        if len(node_rows) > 8 and rng.random() < 0.85:
            trees.threshold[tree, node] = np.quantile(
                node_rows[:, trees.feature[tree, node]], rng.uniform(0.2, 0.8)
            )
    trees.cover[:] = [
        np.bincount(leaf, minlength=16) for leaf in trees.leaves(features)
    ]
    trees.value[:] = rng.normal(size=trees.value.shape)

    def conditional_expectation(row, coalition, tree, node=0, start=0, width=16):
        if width == 1:
            return trees.value[tree, start]
        feature = trees.feature[tree, node]
        half = width // 2
        right_prob = (
            trees.cover[tree, start + half : start + width].sum()
            / trees.cover[tree, start : start + width].sum()
        )
        right_prob = (
            float(row[feature] > trees.threshold[tree, node])
            if feature in coalition
            else right_prob
        )
        branch_probs = enumerate([1 - right_prob, right_prob])
        return sum(
            prob
            * conditional_expectation(
                row, coalition, tree, 2 * node + 1 + n, start + n * half, half
            )
            for n, prob in branch_probs
            if prob
        )

    def coalition_value(row, coalition):
        return sum(conditional_expectation(row, coalition, tree) for tree in range(3))

    for row, contributions in zip(features[:6], trees.contributions(features[:6])):
        for feature in range(5):
            coalitions = [
                c
                for size in range(5)
                for c in combinations(set(range(5)) - {feature}, size)
            ]
            gains = [
                (coalition_value(row, {*c, feature}) - coalition_value(row, c))
                / 5
                / math.comb(4, len(c))
                for c in coalitions
            ]
            assert contributions[feature] == pytest.approx(sum(gains), abs=1e-12)
    assert trees.mean_output() + trees.contributions(features).sum(
        axis=1
    ) == pytest.approx(trees.predict(features))
    assert not trees.contributions(features)[:, 4].any() and trees.gains(5)[4] == 0


@pytest.mark.parametrize(
    "fit",
    [
        FairPriceModel.fit_baseline,
        lambda df: FairPriceModel.fit_boosted(df, FAST_SETTINGS),
    ],
)
def test_model_ignores_test_rows_and_round_trips_through_save_and_load(
    spark, split, tmp_path, fit
):
    columns = (
        "source_order",
        "predicted_fair_price",
        "lower_fair_price",
        "model_support_count",
        "model_confidence",
    )
    test_row_overrides = {
        name: f"IF({IS_TEST}, 1, {name})"
        for name in ("price_egp", "log_price", "log_price_per_sqm", "area_sqm")
    }
    fit(with_columns(split, **test_row_overrides)).save(str(tmp_path), split)
    assert rows(
        FairPriceModel.load(spark, str(tmp_path)).score(split), *columns
    ) == rows(fit(split).score(split), *columns)
    Path(tmp_path, "calibration", "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="calibration"):
        FairPriceModel.load(spark, str(tmp_path))


@pytest.mark.parametrize("train_rows", [0, 1, 3])
def test_models_handle_empty_and_tiny_training_sets(spark, train_rows):
    train_df = clean_listings(scrape(spark, [{}] * train_rows))
    test_df = clean_listings(scrape(spark, [{"town": "Elsewhere"}]))
    expected = pytest.approx(math.log(3e6), abs=1e-4) if train_rows else None
    for model in (
        RidgeModel.fit(train_df),
        ForestModel.fit(train_df, ForestSettings(trees=20)),
        BoostedModel.fit(train_df, FAST_SETTINGS),
    ):
        assert collect_column(model.predict(test_df), "predicted_log_price") == [
            expected
        ]


def test_one_group_cannot_be_cross_validated(spark):
    split_df = assign_split(
        clean_listings(
            scrape(spark, [{"subdistrict": "Elm Park"}, {"subdistrict": "Oak Park"}])
        )
    )
    cv = CrossValidation(split_df)
    assert cv.errors(
        fit_with_early_stopping(split_df, FAST_SETTINGS, cv.refits(FAST_SETTINGS))[1:]
    ).isEmpty()
