import gc
import weakref
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD
from pyspark.serializers import CloudPickleSerializer

from askline.config import BoostingSettings, Settings
from askline.market.cleaning import clean_listings
from askline.models import boosting_rounds
from askline.models.binning import NUM_BINS, to_bin_indices, compute_bin_edges
from askline.models.boosting import BoostedModel, FitSpec, fit_boosted_models
from askline.models.boosting_rounds import Booster, Progress
from askline.models.explain import explain
from askline.models.fair_price import (
    FairPriceModel,
    fit_with_early_stopping,
    final_fit_spec,
    refit_with_best_rounds,
    fit_refits_only,
)
from askline.models.residual_trees import NO_SPLIT, Grower, Rows, Tree
from askline.models.selection import CrossValidation
from askline.models.split import IS_TRAIN, IS_VALIDATION, assign_split
from askline.operators.frames import with_columns, create_local_df
from askline.plans.training import train_with_benchmarks, train_with_log
from askline.session import TASK_ROWS
from askline.sources.workspace import shared_folder, stage
from tests.builders import rows, scrape, generate_advert_overrides

FAST_SETTINGS = BoostingSettings(
    max_rounds=8, min_refit_rounds=4, max_fold_rounds=5, patience=3, min_leaf_rows=10
)


@pytest.fixture(scope="module")
def split(spark):
    return stage(
        assign_split(
            stage(clean_listings(scrape(spark, generate_advert_overrides(700))))
        )
    )


@pytest.fixture(scope="module")
def searched(split):
    return fit_with_early_stopping(split, FAST_SETTINGS)[0]


def same_trees(first: BoostedModel, second: BoostedModel) -> bool:
    return all(map(np.array_equal, first.trees, second.trees))


def reference_boosting_round(
    features: np.ndarray, residual: np.ndarray, settings: BoostingSettings, depth: int
) -> np.ndarray:
    """Return one tree's prediction for each row, using an exhaustive split search at every node."""

    def node_score(node_residual: np.ndarray) -> float:
        return node_residual.sum() ** 2 / (len(node_residual) + settings.leaf_penalty)

    split_masks = (
        [values > threshold for values in features.T for threshold in np.unique(values)]
        if depth
        else []
    )
    valid_masks = [
        right
        for right in split_masks
        if min(right.sum(), (~right).sum()) >= settings.min_leaf_rows
    ]
    gains = [
        node_score(residual[right])
        + node_score(residual[~right])
        - node_score(residual)
        for right in valid_masks
    ]
    predictions = np.full(
        len(residual),
        settings.learning_rate
        * residual.sum()
        / (len(residual) + settings.leaf_penalty),
    )
    if max(gains, default=0) > 0:
        for mask in (right := valid_masks[np.argmax(gains)], ~right):
            predictions[mask] = reference_boosting_round(
                features[mask], residual[mask], settings, depth - 1
            )
    return predictions


def test_each_tree_matches_exhaustive_search_on_residuals(split):
    train_df = split.filter(f"source_order < {NUM_BINS}")
    settings = replace(
        FAST_SETTINGS, learning_rate=0.4, min_leaf_rows=4, leaf_penalty=0.5
    )
    model = BoostedModel.fit(train_df, settings)
    examples = model.encoder.with_inputs(train_df, training=True).collect()
    features = np.array([row.inputs for row in examples])
    target = np.array([row.log_price for row in examples])
    residual = target - target.mean()
    assert (
        model.mean_log_price == pytest.approx(target.mean(), abs=1e-12)
        and model.trees.rounds == 8
    )
    for output, leaves, cover, round_log in zip(
        model.trees.outputs(features),
        model.trees.leaves(features),
        model.trees.cover,
        model.history,
    ):
        assert output == pytest.approx(
            reference_boosting_round(features, residual, settings, settings.max_depth),
            abs=1e-8,
        )
        assert np.array_equal(cover, np.bincount(leaves, minlength=len(cover)))
        residual -= output
        assert round_log.fit_rmse == pytest.approx(np.sqrt(np.mean(residual**2)))
    assert np.isfinite(model.trees.threshold[:, 63:]).any()


@pytest.mark.parametrize("limit", [25, 250])
def test_trees_are_independent_of_partitioning(
    spark, split, searched, tight_limits, limit
):
    spark.conf.set(TASK_ROWS, str(limit))
    with patch.object(
        Booster, "_finish", autospec=True, side_effect=Booster._finish
    ) as finish_spy:
        (repartitioned_model,) = fit_with_early_stopping(
            split.repartition(5), FAST_SETTINGS
        )
    assert same_trees(repartitioned_model, searched)
    assert [round_log[2:] for round_log in repartitioned_model.history] == [
        round_log[2:] for round_log in searched.history
    ]
    branch_sizes = [
        request.tree.sizes(request.level).max()
        for call in finish_spy.call_args_list
        for request in call.args[1].values()
    ]
    assert max(branch_sizes, default=0) <= limit and bool(branch_sizes) == (limit > 25)


def test_branch_grows_once_training_rows_are_read_and_still_evaluates_later_rows():
    rng = np.random.default_rng(8)
    grower = Grower(np.array([20, 20]), 4, 5, 5, 0.5)
    train_flags = (True, False, True, False)
    blocks = [
        Rows(rng.integers(0, 20, (2, 300), np.uint8), rng.normal(size=300), is_train)
        for is_train in train_flags
    ]
    blocks = [
        block._replace(residual=block.residual + 3 * (block.bins[0] > 9))
        for block in blocks
    ]
    expected, tree = Tree.unsplit(4), Tree.unsplit(4)
    grower.finish(blocks, expected, 0, 0)
    grower.split(tree, 0, grower.totals(blocks)[0])
    requests = {0: boosting_rounds._Request(grower, [], tree, 1)}
    branch_blocks = list(
        boosting_rounds._by_branch(requests, [(0, tuple(block)) for block in blocks])
    )
    grown_before_read, totals = [], {}

    def iter_branch_blocks(branch_index):
        for branch_block in branch_blocks[branch_index::2]:
            grown_before_read.append(finish_spy.call_count > branch_index)
            yield branch_block

    with patch.object(
        Grower, "finish", autospec=True, side_effect=Grower.finish
    ) as finish_spy:
        for branch_index in (0, 1):
            ((_, arrays, branch_totals),) = boosting_rounds._finish_branches(
                requests, iter_branch_blocks(branch_index)
            )
            tree.graft(Tree(*arrays), 1, branch_index)
            totals = boosting_rounds._added(totals, branch_totals)
    assert grown_before_read == [False, False, False, True] * 2
    assert all(map(np.array_equal, tree, expected))
    assert all(
        map(np.array_equal, totals[0], grower.totals(blocks, unapplied=[expected]))
    )


def test_cache_eviction_does_not_change_trees(split, searched):
    original_grow = Booster._grow

    def unpersist_then_grow(booster, root_histograms):
        booster._blocks.unpersist(blocking=True)
        return original_grow(booster, root_histograms)

    with (
        patch.object(Booster, "_grow", unpersist_then_grow),
        patch.object(boosting_rounds, "_TREES_WORTH_A_CHECKPOINT", 2),
    ):
        assert same_trees(fit_with_early_stopping(split, FAST_SETTINGS)[0], searched)


def test_concurrent_fits_use_separate_partitions(split):
    fits_by_partition = []

    def capture_partitions(booster):
        fits_by_partition.extend(map(set, booster._blocks.keys().glom().collect()))
        booster._blocks.unpersist()

    with patch.object(Booster, "run", capture_partitions):
        fit_boosted_models([FitSpec(split, FAST_SETTINGS)] * 2)
    assert fits_by_partition == [{0}, {1}]


def test_active_fit_is_repartitioned_after_other_fits_finish(spark):
    rng = np.random.default_rng(5)
    grower = Grower(np.array([20, 20]), 2, 5, 5, 0.5)
    blocks = [
        (n // 4, (rng.integers(0, 20, (2, 50), np.uint8), rng.normal(size=50), True))
        for n in range(8)
    ]

    def run_booster(task_rows):
        fits = {
            n: Progress(grower, replace(FAST_SETTINGS, max_rounds=rounds))
            for n, rounds in enumerate((4, 1))
        }
        booster = Booster(
            spark.sparkContext.parallelize(blocks, 2), 400, fits, task_rows
        )
        booster.run()
        return booster._blocks.keys().glom().collect(), [
            round_log.leaf_values.tolist() for round_log in fits[0].rounds
        ]

    shared_folder(spark)
    (repartitioned_keys, leaves), (original_keys, expected) = run_booster(
        task_rows=100
    ), run_booster(task_rows=200)
    assert (
        repartitioned_keys == [[0, 0], [0, 0]]
        and original_keys == [[0] * 4, [1] * 4]
        and leaves == expected
    )


def test_blocks_are_always_persisted_deserialized(spark):
    rng = np.random.default_rng(6)
    grower = Grower(np.array([20, 20]), 2, 5, 5, 0.5)
    blocks = [
        (0, (rng.integers(0, 20, (2, 50), np.uint8), rng.normal(size=50), True))
        for _ in range(2)
    ]
    fits = {0: Progress(grower, replace(FAST_SETTINGS, max_rounds=3))}
    shared_folder(spark)
    with (
        patch.object(
            RDD, "persist", autospec=True, side_effect=RDD.persist
        ) as persist_spy,
        patch.object(boosting_rounds, "_TREES_WORTH_A_CHECKPOINT", 2),
    ):
        Booster(spark.sparkContext.parallelize(blocks, 2), 100, fits, 200).run()
    storage_levels = [call.args[1] for call in persist_spy.call_args_list]
    assert len(storage_levels) == 2 and all(
        level.deserialized and level.useDisk for level in storage_levels
    )


@pytest.mark.parametrize("level", range(10))
def test_node_assignment_matches_reference_traversal_and_frees_rows_without_gc(level):
    rng = np.random.default_rng(7)
    tree = Tree.unsplit(9)
    bins = rng.integers(0, NUM_BINS, (6, 3_000), np.uint8)
    nodes = np.zeros(3_000, int)
    tree.feature[:], tree.threshold[:] = rng.integers(0, 6, 511), rng.integers(
        60, 200, 511
    )
    for unsplit_node in (4, 9, 10, 19, 20, 21, 22):
        tree.threshold[unsplit_node] = NO_SPLIT
    for _ in range(level):
        nodes = (
            2 * nodes
            + 1
            + (bins[tree.feature[nodes], np.arange(3_000)] > tree.threshold[nodes])
        )
    bins_ref = weakref.ref(bins)
    gc.disable()
    try:
        node_offsets = tree.places(Rows(bins, np.zeros(3_000), True), level)
        del bins
        assert bins_ref() is None
    finally:
        gc.enable()
    assert np.array_equal(node_offsets, nodes - (2**level - 1))


def test_refit_is_not_finished_while_waiting_for_early_stopping_search():
    search = Progress(Grower(np.ones(1), 1, 1, 5, 0.1), FAST_SETTINGS)
    refit = Progress(search.grower, replace(FAST_SETTINGS, min_refit_rounds=1), search)
    for fit in (refit, search, search, search, search):
        assert not refit.is_finished()
        fit.record(Tree.unsplit(1), np.array([[1, 0, 0], [1, 1, 0]]))
    assert refit.is_finished()


def test_bundled_feature_histograms_match_per_feature_histograms():
    rng = np.random.default_rng(3)
    bin_counts = np.array([2, NUM_BINS, 1, 7, 3, 40, 2, 6])
    bins = rng.integers(0, bin_counts, (500, 8)).T.astype(np.uint8)
    residual = rng.integers(-99, 99, 500) / 64
    blocks = [Rows(bins, residual, True), Rows(bins, residual, False)]
    histogram, _ = Grower(bin_counts, 7, 1, 5, 0.1).totals(blocks)
    for bin_totals, weights in zip(histogram[:, 0], (None, residual)):
        assert np.array_equal(
            bin_totals,
            np.concatenate(
                [
                    np.bincount(feature_bins, weights, n)
                    for feature_bins, n in zip(bins, bin_counts)
                ]
            ),
        )


def test_serialized_closures_exclude_tree_growing_code(split, searched):
    original_dumps = CloudPickleSerializer.dumps
    commands = []

    def capture_dumps(serializer, command):
        commands.append(original_dumps(serializer, command))
        return commands[-1]

    with patch.object(CloudPickleSerializer, "dumps", capture_dumps):
        assert same_trees(fit_with_early_stopping(split, FAST_SETTINGS)[0], searched)
    assert len(commands) > FAST_SETTINGS.max_rounds and not any(
        b"_Tally" in command for command in commands
    )


def test_deeper_levels_update_residuals_only_for_aggregated_rows():
    rng = np.random.default_rng(4)
    grower = Grower(np.array([9, NUM_BINS, 30]), 3, 5, 5, 0.5)
    stale_block = Rows(
        rng.integers(0, grower.bin_counts, (900, 3)).T.astype(np.uint8),
        rng.normal(size=900),
        True,
    )
    previous_tree = Tree.unsplit(3)
    current_tree = Tree.unsplit(3)
    grower.finish([stale_block], previous_tree, 0, 0)
    grower.finish(
        [updated_block := grower.advanced(stale_block, [previous_tree])],
        current_tree,
        0,
        0,
    )
    with patch.object(
        Grower, "advanced", autospec=True, side_effect=Grower.advanced
    ) as update_spy:
        totals = grower.totals([stale_block], current_tree, 2, [previous_tree])
    assert all(
        map(np.array_equal, totals, grower.totals([updated_block], current_tree, 2))
    )
    assert (
        0 < sum(len(call.args[1].residual) for call in update_spy.call_args_list) <= 450
    )


def test_explain_uses_one_partition_per_core_for_small_inputs(spark, split, searched):
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 10 * cores)
    try:
        with patch.object(
            BoostedModel,
            "with_contributions",
            lambda _, repartitioned_df: repartitioned_df,
        ):
            num_partitions = explain(
                searched, split.crossJoin(spark.range(2 * cores)), "source_order"
            ).rdd.getNumPartitions()
    finally:
        spark.conf.set(conf_key, original_value)
    assert num_partitions == cores


def test_concurrent_refits_match_sequential_refits(split, searched):
    refits = [
        final_fit_spec(split, FAST_SETTINGS),
        *CrossValidation(split).refits(FAST_SETTINGS),
    ]
    search_model, *refit_models = fit_with_early_stopping(split, FAST_SETTINGS, refits)
    assert same_trees(search_model, searched) and [
        model.trees.rounds for model in refit_models
    ] == [8, 5, 5]
    assert same_trees(
        refit_models[0], *refit_with_best_rounds(search_model, refits[:1])
    )
    assert same_trees(
        refit_models[2], *refit_with_best_rounds(search_model, refits[2:])
    )


def test_fold_only_search_stops_once_round_counts_are_determined(split, searched):
    refits = CrossValidation(split).refits(FAST_SETTINGS)
    with patch.object(
        Booster, "_grow", autospec=True, side_effect=Booster._grow
    ) as grow_spy:
        fold_models = fit_refits_only(split, FAST_SETTINGS, refits)
    assert (
        grow_spy.call_count <= FAST_SETTINGS.max_fold_rounds + 1 < len(searched.history)
    )
    assert (
        sum(0 in call.args[1] for call in grow_spy.call_args_list)
        == FAST_SETTINGS.max_fold_rounds
    )
    assert len(fold_models) == 2 and all(
        map(same_trees, fold_models, refit_with_best_rounds(searched, refits))
    )


def test_train_with_benchmarks_fits_all_boosted_models_in_one_run(
    split, searched, outputs
):
    with patch.object(
        Booster, "run", autospec=True, side_effect=Booster.run
    ) as run_spy:
        model = train_with_benchmarks(split, outputs, Settings(boosting=FAST_SETTINGS))
    assert run_spy.call_count == 1
    assert same_trees(
        model.predictor,
        *refit_with_best_rounds(searched, [final_fit_spec(split, FAST_SETTINGS)]),
    )
    assert (
        outputs.read_csv("model_comparison").count()
        == outputs.read_csv("cross_validation").count()
        == 4
    )


def test_folds_share_passes_and_use_fold_learning_rate(split):
    pass_counts = []
    for refits in (fold_specs := CrossValidation(split).refits(FAST_SETTINGS))[
        :1
    ], fold_specs:
        with patch.object(
            RDD, "collect", autospec=True, side_effect=RDD.collect
        ) as collect_spy:
            models = fit_boosted_models(refits)
        pass_counts.append(collect_spy.call_count)
    assert pass_counts[0] == pass_counts[1]
    for tree, leaf_values, *_ in (model.history[0] for model in models):
        assert leaf_values == pytest.approx(
            0.06 * tree.residual_sum / (tree.records + 5)
        )


@pytest.mark.parametrize(
    ("errors", "best", "grown"),
    [
        ([5, 4, 4, 6, 3, 3, 2, 2, 1], 7, 8),
        ([5, 4, 4, 6, 7, 1], 2, 5),
        ([1, 1, 1, 1, 0], 1, 4),
    ],
)
def test_early_stopping_respects_patience(errors, best, grown):
    search = Progress(Grower(np.ones(1), 1, 1, 5, 0.1), FAST_SETTINGS)
    while search.wants_round():
        search.record(
            Tree.unsplit(1), np.array([[1, 0, 0], [1, errors[len(search.rounds)], 0]])
        )
    assert (search.best_rounds, len(search.rounds)) == (best, grown)


def test_no_trees_are_grown_past_early_stop_or_refit_round_limit(split, searched):
    first_round_df = BoostedModel.fit(
        split.filter(IS_TRAIN), replace(FAST_SETTINGS, max_rounds=1)
    ).predict(split)
    early_stop_df = stage(
        with_columns(
            first_round_df,
            log_price=f"IF({IS_VALIDATION}, predicted_log_price, log_price)",
        )
    )
    with patch.object(
        Booster, "_grow", autospec=True, side_effect=Booster._grow
    ) as grow_spy:
        search_model, final_model = fit_with_early_stopping(
            early_stop_df,
            replace(FAST_SETTINGS, patience=5),
            [FitSpec(split, FAST_SETTINGS)],
        )
    assert (
        search_model.trees.rounds,
        len(search_model.history),
        final_model.trees.rounds,
    ) == (1, 6, FAST_SETTINGS.min_refit_rounds)
    assert (
        sum(len(call.args[1]) for call in grow_spy.call_args_list)
        == 6 + FAST_SETTINGS.min_refit_rounds
    )
    for actual, expected in zip(search_model.history, searched.history):
        assert np.array_equal(actual.leaf_values, expected.leaf_values)


def test_saved_model_matches_logged_leaves_and_retraining_overwrites_log(
    spark, split, outputs
):
    settings = Settings(boosting=FAST_SETTINGS)
    train_with_log(split, outputs, settings).save(
        outputs.path("model"), split, settings
    )
    trees = FairPriceModel.load(spark, outputs.path("model")).predictor.trees
    logged_leaves = rows(
        outputs.read("training_log").filter("fit = 'final'"),
        "round_no",
        "leaf_no",
        "leaf_value",
    )
    assert [value for *_, value in logged_leaves] == trees.value[
        trees.cover > 0
    ].tolist()
    train_with_log(split.filter(IS_VALIDATION), outputs, settings)
    assert outputs.read("training_log").isEmpty()


def test_bins_are_exact_quantiles_and_keep_equal_values_together(spark):
    features = np.column_stack(
        [np.arange(2_560.0), np.minimum(np.arange(2_560.0) // 100, 3)]
    )
    (edges,) = compute_bin_edges(
        create_local_df(spark, zip(features.tolist()), "inputs array<double>")
    ).values()
    bins = to_bin_indices(features, edges)
    assert np.bincount(bins[:, 0]).tolist() == [10] * NUM_BINS and np.array_equal(
        bins[:, 1], features[:, 1]
    )
