import math
from itertools import combinations

import numpy as np
import pytest

from askline.models.trees import Trees, _bottom_subtree_tables

NUM_FEATURES = 3
EDGE_CASE_INPUTS = np.array(
    [
        [np.nan, 2, np.inf],
        [-np.inf, np.nan, 4],
        [0, 0, 0],
        [3, 3, 3],
        [1.5, 9, 2],
        [5, 1, 4],
    ]
)


def random_trees(num_trees: int, depth: int) -> Trees:
    rng = np.random.default_rng(depth)
    split_shape = (num_trees, 2**depth - 1)
    leaves = (
        rng.normal(size=(num_trees, 2**depth)),
        rng.integers(1, 9, (num_trees, 2**depth)).astype(float),
    )
    return Trees(
        rng.integers(0, NUM_FEATURES, split_shape),
        rng.integers(0, 5, split_shape).astype(float),
        *leaves
    )


def expected_output(trees: Trees, row: np.ndarray, known_features: set[int]) -> float:
    """Return the ensemble output, using the cover-weighted mean at splits on features not in ``known_features``."""

    def evaluate_subtree(tree: Trees, node: int) -> tuple[float, float]:
        if node >= len(tree.feature):
            return (
                tree.value[node - len(tree.feature)],
                tree.cover[node - len(tree.feature)],
            )
        values, covers = zip(
            evaluate_subtree(tree, 2 * node + 1), evaluate_subtree(tree, 2 * node + 2)
        )
        if tree.feature[node] in known_features:
            return values[int(row[tree.feature[node]] > tree.threshold[node])], sum(
                covers
            )
        return (values[0] * covers[0] + values[1] * covers[1]) / sum(covers), sum(
            covers
        )

    return sum(
        evaluate_subtree(Trees(*tree_arrays), 0)[0] for tree_arrays in zip(*trees)
    )


@pytest.mark.parametrize("distinct_thresholds", [False, True])
def test_predictions_match_recursive_tree_traversal(distinct_thresholds):
    trees = random_trees(9, 7)
    trees.threshold[:] += distinct_thresholds * np.random.default_rng(0).random(
        trees.threshold.shape
    )
    trees.threshold[:, 5] = np.inf
    expected = [
        expected_output(trees, row, set(range(NUM_FEATURES)))
        for row in EDGE_CASE_INPUTS
    ]
    assert trees.predict(EDGE_CASE_INPUTS) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(("depth", "tables"), [(1, 1), (2, 1), (3, 2), (7, 32)])
def test_four_leaf_subtree_tables_give_exact_shapley_values(depth, tables):
    trees = random_trees(2, depth)
    assert len(_bottom_subtree_tables(depth)[0]) == tables
    for row, contributions in zip(
        EDGE_CASE_INPUTS, trees.contributions(EDGE_CASE_INPUTS)
    ):
        for feature in range(NUM_FEATURES):
            weighted_marginals = (
                (
                    expected_output(trees, row, {*coalition, feature})
                    - expected_output(trees, row, set(coalition))
                )
                / (NUM_FEATURES * math.comb(NUM_FEATURES - 1, size))
                for size in range(NUM_FEATURES)
                for coalition in combinations(
                    set(range(NUM_FEATURES)) - {feature}, size
                )
            )
            assert contributions[feature] == pytest.approx(
                sum(weighted_marginals), abs=1e-10
            )
