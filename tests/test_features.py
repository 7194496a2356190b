"""Test dataset splits, feature statistics and preprocessing."""

import random
import statistics as plain
from fractions import Fraction

import numpy as np
import pytest

from ringwatch.execution import create_literal_df
from ringwatch.operators import features, splits, statistics
from ringwatch.operators.categories import CategoryCodes
from ringwatch.operators.feature_table import FeatureTable
from ringwatch.operators.features import (
    FOREST_PREPROCESSING,
    NETWORK_PREPROCESSING,
    ClassBalance,
    Preparation,
)
from tests.support import assert_same_rows, index_by_key, collect_rows

TIME_GENERATORS = {
    "spread": lambda rng: rng.randrange(-(10**6), 10**6),
    "tied": lambda rng: rng.choice([5, 5, 5, 6]),
    "mostly null": lambda rng: rng.choice([None, None, 3]),
    "beyond double precision": lambda rng: 2**62 + rng.randrange(3_000),
}


@pytest.mark.parametrize(
    "n_rows, times",
    [
        (0, "spread"),
        (1, "spread"),
        (7, "tied"),
        *((30_010, kind) for kind in TIME_GENERATORS),
    ],
)
def test_split_boundaries_are_exact(scattered, n_rows, times):
    rng = random.Random(n_rows)
    labelled = [
        (txn_id, TIME_GENERATORS[times](rng), txn_id % 2)
        for txn_id in rng.sample(range(10**6), n_rows)
    ]
    payments_df = create_literal_df(
        scattered,
        [*labelled, (-1, 0, None)],
        "transactionid bigint, transactiondt bigint, isfraud int",
    )
    cutoffs = {"train": Fraction(7, 10), "val": Fraction(8, 10)}
    splits_df = payments_df.select(
        "transactionid", splits.build_split_column(payments_df, cutoffs).alias("split")
    )

    sorted_ids = [
        row[0]
        for row in sorted(
            labelled, key=lambda row: (row[1] is None, row[1] or 0, row[0])
        )
    ]
    expected = dict.fromkeys(sorted_ids[: 8 * n_rows // 10], "val") | dict.fromkeys(
        sorted_ids[: 7 * n_rows // 10], "train"
    )
    assert dict(splits_df.where("split is not null").collect()) == expected


def test_medians_and_moments_are_exact_on_edge_case_columns(scattered):
    rng = random.Random(6)
    columns = {
        "spread": [
            rng.lognormvariate(0, 9) * rng.choice([-1, 1]) for _ in range(1_000)
        ],
        "crowded": [1e15 + rng.randrange(10_000) for _ in range(1_000)],
        "tiny": [
            rng.choice([-1, 1, 1]) * 10.0 ** -rng.randrange(4, 60) for _ in range(1_000)
        ],
        "two_values": [1.0, 2.0] * 500,
        "zeros": [0.0, -0.0, None, 0.0] * 250,
        "constant": [0.1, None] * 500,
        "single": [-3.5] + [None] * 999,
        "empty": [None] * 1_000,
    }
    df = create_literal_df(
        scattered,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )
    profile = statistics.FeatureProfile(FeatureTable.pack(df))
    assert (
        profile.medians.keys() == profile.moments.keys() == columns.keys() - {"empty"}
    )
    for name, actual in profile.medians.items():
        values = [value for value in columns[name] if value is not None]
        assert actual == statistics.Median(
            len(values), 1_000 - len(values), plain.median(values)
        ), name
        imputed = values + [actual.median] * actual.n_missing
        assert profile.moments[name].mean == pytest.approx(
            plain.mean(imputed), rel=1e-12
        ), name
        assert profile.moments[name].scale == pytest.approx(
            plain.pstdev(imputed) or 1, rel=1e-12
        ), name


@pytest.mark.parametrize(
    "wrong_brackets", [None, {0: (50.0, 60.0), 1: (0.0, 0.0), 2: (-9.0, -8.0)}]
)
def test_median_bounds_reduce_shuffle_size_without_changing_results(
    spark, monkeypatch, wrong_brackets
):
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "exp(randn(1)) as smooth",
        "double(id % 2) as halves",
        "if(id % 5 = 0, null, 1e9 + rand(2)) as gappy",
    )
    if wrong_brackets:
        monkeypatch.setattr(statistics, "_brackets", lambda _: wrong_brackets)
    profile = statistics.FeatureProfile(FeatureTable.pack(df))
    assert wrong_brackets or profile.counts.count() < 0.08 * 360_000
    for name, column in df.toArrow().to_pandas().items():
        assert profile.medians[name] == statistics.Median(
            column.count(), column.isna().sum(), column.median()
        )
        deviations = column.fillna(column.median()) - column.median()
        assert profile.moments[name].mean == pytest.approx(
            column.median() + deviations.mean(), rel=1e-12
        )
        assert profile.moments[name].scale == pytest.approx(
            deviations.std(ddof=0), rel=1e-12
        )


def test_approximate_medians_have_bounded_rank_error(spark):
    columns = (
        "exp(id / 9e3) as rising",
        "xxhash64(id) / 7 as shuffled",
        "if(id % 3 = 0, 4d, null) as constant",
    )
    df = spark.range(0, 120_000, 1, 6).selectExpr(*columns, "double(null) as empty")
    medians = index_by_key(
        statistics.approximate_medians(FeatureTable.pack(df)), "feature"
    )
    assert medians.keys() == {"rising", "shuffled", "constant"}
    arrow_table = df.toArrow()
    for name, row in medians.items():
        values = arrow_table[name].drop_null().to_numpy()
        assert row["n_filled"] == len(values)
        n_below = np.sum(values < row["approx_median"])
        n_above = np.sum(values > row["approx_median"])
        assert max(n_below, n_above) <= 0.501 * len(values) + 1


def test_approximate_medians_use_single_scan_for_many_features(spark):
    names = tuple(f"f{index}" for index in range(250))
    df = spark.range(3).selectExpr(
        "transform(sequence(0, 249), slot -> double(10 * slot + id)) as numbers"
    )
    medians_df = statistics.approximate_medians(FeatureTable(df, names))
    assert medians_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert set(medians_df.collect()) == {
        (name, 3, 10 * index + 1) for index, name in enumerate(names)
    }


@pytest.fixture
def payments(scattered) -> FeatureTable:
    rows = [
        (1, "train", 1.0, None, "b"),
        (2, "train", 5.0, None, None),
        (3, "train", None, None, "B"),
    ]
    rows += [(4, "test", None, 2.0, "new"), (5, None, 9.0, None, "nan")]
    schema = (
        "transactionid bigint, split string, c1 double, c2 double, productcd string"
    )
    return FeatureTable.pack(create_literal_df(scattered, rows, schema))


def test_preprocessing_is_fitted_on_training_rows_only(payments):
    preprocessor, matrix = features.prepare_features(payments, FOREST_PREPROCESSING)
    assert preprocessor.names == matrix.names == ("c1", "productcd")
    vectors = dict(matrix.with_vectors().select("transactionid", "features").collect())
    assert vectors == {1: [1, 1], 2: [5, 2], 3: [3, 0], 4: [3, -1], 5: [9, 2]}
    assert matrix.aligned(["productcd", "unknown", "c1"]).part(
        "test"
    ).with_vectors().first().features == [-1, 0, 3]


def test_restored_preprocessor_produces_identical_vectors(payments):
    preprocessor, matrix = features.prepare_features(payments, NETWORK_PREPROCESSING)
    saved_tables = (
        preprocessor.inputs_table(payments.rows.sparkSession),
        preprocessor.codes.table,
    )
    restored_matrix = Preparation.from_tables(
        *saved_tables, NETWORK_PREPROCESSING
    ).apply(payments)
    assert_same_rows(restored_matrix.with_vectors(), matrix.with_vectors(), tolerance=0)


def test_join_encoding_of_large_vocabulary_matches_inline_encoding(scattered):
    categories = ["a", "B", "", " a", "é", "Ｗ", "😀", "it's", "\\", None]
    rows = [
        (txn_id, categories[txn_id % 10], categories[txn_id % 3])
        for txn_id in range(40)
    ] + [(99, "unseen", "unseen")]
    df = create_literal_df(
        scattered, rows, "transactionid bigint, card4 string, card6 string"
    )
    inline_encoder = CategoryCodes.fit(
        df.where("transactionid < 99"), ["card4", "card6"], "nan"
    )
    join_encoder = CategoryCodes(inline_encoder.table, "nan", max_inline=2)
    encoded_rows = collect_rows(join_encoder.encode(df, ["card4", "card6"]))
    assert_same_rows(encoded_rows, inline_encoder.encode(df, ["card4", "card6"]))
    assert {row["card4"] for row in encoded_rows} == set(range(-1, 10))


def test_class_weights_without_frauds():
    balance = ClassBalance(n_legit=9, n_fraud=0)
    assert (balance.balanced_weights, balance.softened_weights) == ((0.5, None), (1, 3))
