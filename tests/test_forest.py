"""Test random forest computations, batch scoring and training."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ringwatch import schema
from ringwatch.models.forest import Forest
from ringwatch.operators import features, forest
from ringwatch.operators.forest import ForestSettings
from ringwatch.plans.inputs import InputTables
from ringwatch.sources import catalog
from tests import brute_force, builders

SMALL_FOREST = ForestSettings(n_trees=12, max_depth=4)


def make_random_forest_case(
    depths: list[int], n_rows: int
) -> tuple[list[dict], Forest, np.ndarray]:
    """Return random trees, their Forest model, and feature rows at or just above the split thresholds."""
    rng = random.Random(len(depths))
    trees = [
        builders.make_random_tree(tree_id, rng, depth)
        for tree_id, depth in enumerate(depths)
    ]
    model = Forest.from_arrow(pa.Table.from_pylist(trees))
    rows = [
        [
            rng.choice(builders.SPLIT_THRESHOLDS[name]) + rng.choice([0, 0.1])
            for name in model.features
        ]
        for _ in range(n_rows)
    ]
    return trees, model, np.array(rows).reshape(n_rows, len(model.features))


@pytest.mark.parametrize("depths", [[0], [1, 2, 5], [12, 12, 12, 3]])
def test_predictions_match_reference(depths):
    trees, model, rows = make_random_forest_case(depths, 200)
    assert (max(len(tree.weight) for tree in model.trees) > 256) == (12 in depths)
    expected = [
        brute_force.forest_expected_value(
            trees, dict(zip(model.features, row, strict=True))
        )
        for row in rows
    ]
    assert model.predict(rows) == pytest.approx(expected, abs=1e-14)


@pytest.mark.parametrize("depths", [[0], [1], [2, 3, 4, 7], [12, 12]])
def test_shapley_values_match_reference(depths):
    trees, model, rows = make_random_forest_case(depths, 6)
    shap_values = model.shapley_values(rows)
    for row, actual in zip(rows, shap_values, strict=True):
        expected = brute_force.shapley_values(
            trees, dict(zip(model.features, row, strict=True))
        )
        assert dict(zip(model.features, actual, strict=True)) == pytest.approx(
            expected, abs=1e-13
        )
    assert model.base_value + shap_values.sum(axis=1) == pytest.approx(
        model.predict(rows), abs=1e-13
    )
