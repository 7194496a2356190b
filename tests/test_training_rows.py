"""Training-split statistics do not shuffle or materialize wide rows from other splits. Data is synthetic."""

import pytest

from ringwatch import execution
from ringwatch.operators import keyed
from ringwatch.operators.splits import TRAIN_VAL_TEST
from ringwatch.plans import features, inputs
from tests import builders
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> str:
    """Write 40 labelled and two unlabelled payments, each duplicated, on cards that appear in every split.

    Every eighth labelled payment has a null timestamp.
    """
    payments = [
        builders.make_payment(n, n if n % 8 else None, card=n % 3, v7=n / 2)
        for n in range(40)
    ]
    payments += [builders.make_payment(n, card=1, isfraud=None) for n in (40, 41)]
    devices = [builders.device(n, "phone") for n in range(0, 42, 4)]
    return builders.write_tables(
        tmp_path_factory.mktemp("feeds"),
        raw_transactions=payments * 2,
        raw_identity=devices,
    )


@pytest.fixture(autouse=True)
def large_table(monkeypatch):
    monkeypatch.setattr(execution, "SORT_BYTES_PER_TASK", 100_000)


def test_single_split_matches_rows_and_graph_features_in_full_table(spark, feeds):
    tables = inputs.InputTables(spark, feeds)
    full_table = tables.feature_table(TRAIN_VAL_TEST)
    train_table = tables.feature_table(TRAIN_VAL_TEST, part="train")
    assert train_table.numeric == full_table.numeric
    assert_same_rows(
        *(
            table.cells("* except (numbers)")
            for table in (train_table, full_table.part("train"))
        )
    )


@pytest.mark.parametrize(
    ("query", "n_train"),
    [
        (features.feature_catalog, 32),
        (features.train_medians, 32),
        (features.train_medians_approx, 32),
        (features.train_moments, 28),
    ],
)
def test_shuffles_wide_rows_only_for_training_split(
    spark, feeds, monkeypatch, query, n_train
):
    def spread_copies_spy(rows, keys, n_partitions):
        if "numbers" in rows.columns:
            shuffled_row_counts.append(rows.count())
        return keyed.spread_copies(rows, keys, n_partitions)

    shuffled_row_counts = []
    monkeypatch.setattr(inputs, "spread_copies", spread_copies_spy)
    assert query(spark, feeds).where("feature = 'v7'").count() == 1
    assert shuffled_row_counts == [2 * n_train]
