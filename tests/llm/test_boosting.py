"""Compare histogram-based gradient boosting with an exhaustive split search at every node."""

import math

import numpy as np
import pytest

from ringwatch.llm.boosting import BoostingSettings, fit_boosted_trees


def brute_force_newton_steps(matrix, rows, gradients, hessians, depth, settings):
    """Return each row's Newton step from a greedy tree that evaluates every split value of every feature."""

    def score(indices):
        return gradients[indices].sum() ** 2 / (hessians[indices].sum() + settings.l2)

    splits = [
        (rows[column <= value], rows[column > value])
        for column in matrix[rows].T
        for value in np.unique(column)[:-1]
    ]
    valid_splits = [
        split
        for split in splits
        if min(hessians[child].sum() for child in split) >= settings.min_leaf_hessian
    ]
    best_split = max(valid_splits, key=lambda split: sum(map(score, split)), default=())
    if not depth or sum(map(score, best_split)) <= score(rows):
        step = (
            -settings.learning_rate
            * gradients[rows].sum()
            / (hessians[rows].sum() + settings.l2)
        )
        return dict.fromkeys(rows, step)
    left, right = (
        brute_force_newton_steps(
            matrix, child, gradients, hessians, depth - 1, settings
        )
        for child in best_split
    )
    return left | right


@pytest.mark.parametrize("min_leaf_hessian", [0.5, 15.0])
def test_boosting_matches_exhaustive_split_search(min_leaf_hessian):
    rng = np.random.default_rng(31)
    # Cardinality is low enough for each value to get its own bin, so binning is lossless.
    matrix = np.column_stack([rng.integers(0, 12, (400, 3)), np.zeros(400)]).astype(
        float
    )
    labels = (
        ((matrix[:, 0] > 4) & (matrix[:, 1] < 8)) ^ (rng.random(400) < 0.15)
    ).astype(float)
    settings = BoostingSettings(n_trees=6, depth=3, min_leaf_hessian=min_leaf_hessian)
    trees = fit_boosted_trees(matrix, labels, settings)

    margins = np.full(400, trees.bias)
    for _ in range(settings.n_trees):
        predicted = 1 / (1 + np.exp(-margins))
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        for row, step in brute_force_newton_steps(
            matrix, np.arange(400), gradients, hessians, settings.depth, settings
        ).items():
            margins[row] += step
    assert trees.probability(matrix) == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )
