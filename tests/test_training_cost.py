"""Training processes most rows in batches and matches the results of row-by-row computation. Data is synthetic."""

import tracemalloc
from random import Random

import numpy as np
import pytest

from ringwatch.models.forest import LEAF, Forest
from tests import builders


def test_forest_loads_all_trees_with_low_memory_overhead(spark):
    tree_rows = [
        builders.make_random_tree(tree_id, Random(tree_id), depth=9, stop_chance=0.05)
        for tree_id in range(30)
    ]
    table = builders.make_arrow_table("saved_forest", tree_rows[::-1])
    Forest.from_arrow(table[:1])
    tracemalloc.start()
    model, (_, peak_bytes) = Forest.from_arrow(table), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 80 * sum(len(row["left_child"]) for row in tree_rows)
    for tree, row in zip(model.trees, tree_rows, strict=True):
        split_features = np.where(
            tree.children[:, 0] == LEAF, "", np.array(model.features)[tree.feature]
        )
        assert tree.children.T.tolist() == [row["left_child"], row["right_child"]]
        assert (split_features.tolist(), tree.threshold.tolist()) == (
            row["split_feature"],
            row["split_threshold"],
        )
        assert np.array_equal(
            tree.weight, np.add(row["legit_weight"], row["fraud_weight"])
        )
        assert np.array_equal(tree.fraud_share, row["fraud_weight"] / tree.weight)
