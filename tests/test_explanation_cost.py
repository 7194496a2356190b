"""Test that explaining a few payments avoids per-node calls and materializing the full ledger. Data is synthetic."""

import cProfile

import numpy as np
import pyarrow as pa
import pytest

from ringwatch.functions import vectors
from ringwatch.models.forest import LEAF, Forest, Tree
from ringwatch.operators import attribution
from ringwatch.operators.matrix import Matrix
from ringwatch.sources import catalog


def make_full_tree(depth: int, n_features: int, rng: np.random.Generator) -> Tree:
    n_splits = 2**depth - 1
    n_nodes = 2 ** (depth + 1) - 1
    children = np.full((n_nodes, 2), LEAF)
    weight = 1 + rng.random(n_nodes)
    children[:n_splits], fraud_weight = np.arange(1, n_nodes).reshape(
        -1, 2
    ), rng.random(n_nodes)
    for node in reversed(range(n_splits)):
        weight[node], fraud_weight[node] = (
            weight[children[node]].sum(),
            fraud_weight[children[node]].sum(),
        )
    return Tree(
        children,
        rng.integers(n_features, size=n_nodes),
        rng.random(n_nodes),
        weight,
        fraud_weight / weight,
    )


def test_small_batch_shap_avoids_per_node_calls_and_matches_full_batch():
    rng = np.random.default_rng(0)
    model = Forest(tuple("abcdefg"), (make_full_tree(11, 7, rng),))
    rows = rng.random((1_000, 7))
    with cProfile.Profile() as profile:
        model.shapley_values(rows[:3])
    assert (
        max(entry.callcount for entry in profile.getstats())
        < len(model.trees[0].weight) / 2
    )

    small_batch_shap = model.shapley_values(rows[:50])
    assert small_batch_shap == pytest.approx(model.shapley_values(rows)[:50], abs=1e-13)
    assert model.base_value + small_batch_shap.sum(axis=1) == pytest.approx(
        model.predict(rows[:50]), abs=1e-13
    )


def test_importance_report_traverses_each_tree_of_large_forest_once(spark, monkeypatch):
    class SpyTree(Tree):
        def add_shapley_values(self, columns, totals):
            n_traversals.add(1)
            Tree.add_shapley_values(self, columns, totals)

    monkeypatch.setattr(attribution, "_LARGE_FOREST_NODES", 100, raising=False)
    rng = np.random.default_rng(1)
    n_traversals = spark.sparkContext.accumulator(0)
    model = Forest(tuple("abcde"), tuple(make_full_tree(4, 5, rng) for _ in range(11)))
    spy_model = Forest(
        model.features, tuple(SpyTree(**vars(tree)) for tree in model.trees)
    )
    values = rng.random((60, 5))
    ids = [*range(56), 7, 7, None, None]
    df = spark.createDataFrame(
        pa.table({"transactionid": ids, "features": vectors.to_lists(values)})
    )
    report = attribution.build_importance_report(
        Matrix.of_vectors(df, model.features), spy_model
    ).collect()
    expected = dict(
        zip(
            model.features,
            np.abs(model.shapley_values(values)).mean(axis=0).round(6),
            strict=True,
        )
    )
    assert {row.feature: row.mean_abs_shap for row in report} == pytest.approx(
        expected, abs=1e-12
    )
    assert n_traversals.value == len(model.trees)
