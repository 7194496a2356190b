"""Check queries against hand-computed results for a synthetic ledger of six payments and a log of three runs.

Card 10 links payments 1, 2 and 3 in the first week; payment 5 uses the same card in the second week. Device A also
links 1 and 2, and device B links 3 and 4. Payment 6 has a null timestamp and conflicting device rows, and payment 7
has a fractional code.
"""

import pytest

from tests.builders import (
    DAY,
    NOON,
    device,
    make_payment,
    make_metric_point,
    run,
    write_tables,
)
from tests.support import assert_same_rows

BASELINE_MODEL = "rf_with_graph_features"
EXPECTED_RESULTS = {
    "ingest_summary": [(8, 7, 6, 5, 4, 5, 2, 0.4)],
    "ledger_violations": [
        ("raw_transactions", 1, "repeated", 2),
        ("raw_transactions", 7, "fractional_code", 1),
        ("raw_identity", 6, "conflict", 2),
        ("raw_identity", 9, "orphan", 1),
    ],
    "entity_groups": [
        ("card1", "10", 0, 3, [1, 2, 3]),
        ("device_key", "mobile_A", 0, 2, [1, 2]),
        ("device_key", "mobile_B", 0, 2, [3, 4]),
    ],
    "graph_edges": [
        (1, 2, ["card1", "device_key"]),
        (1, 3, ["card1"]),
        (2, 3, ["card1"]),
        (3, 4, ["device_key"]),
    ],
    "graph_features": [
        (1, 2, 1.0, 1, 4),
        (2, 2, 1.0, 1, 4),
        (3, 3, 1 / 3, 1, 4),
        (4, 1, 0.0, 1, 4),
        (5, 0, 0.0, 5, 1),
        (6, 0, 0.0, 6, 1),
    ],
    "graph_summary": [(6, 4, 1, 2, 0)],
    "degree_by_class": [(0, 3, 2, 1.0, 3), (1, 2, 0, 2.0, 2)],
    "fraud_rings": [(1, 0, 4, 2, 0.5, 2, 2, 150.0)],
    "sliding_window_degree": [
        (1, 3, 1, 3),
        (2, 3, 1, 3),
        (3, 3, 1, 4),
        (4, 0, 1, 1),
        (5, 3, 0, 3),
        (6, 0, 0, 0),
    ],
    "all_time_components": [
        *((transaction_id, 1, 5, 7, 2) for transaction_id in range(1, 6)),
        (6, 6, 1, None, 0),
    ],
    "entity_diagnosis": [
        ("card1", 1, 2.0, 2 / 3, 3.0, 50.0, 1 / 3),
        ("device_key", 2, 1.0, 1 / 3, 3.0, 100 / 3, 1 / 3),
        ("addr1", 0, 0.0, 0.0, None, 100.0, 1 / 3),
        ("p_emaildomain", 1, 3.0, 1.0, 3.0, 100 / 3, 1 / 3),
    ],
    "split_train_test": [
        (1, 0, "train"),
        (2, 1, "train"),
        (3, 2, "train"),
        (5, 3, "train"),
        (6, 4, "test"),
    ],
    "class_weights": [
        ("forest", 0, 2, 1.0, 1.0),
        ("forest", 1, 2, 1.0, 1.0),
        ("network", 0, 1, 0.5, 1.0),
        ("network", 1, 2, 0.5, 0.5**0.5),
    ],
    "fraud_by_device": [
        ("mobile", "A", 2, 2, 1, 1.0, 150.0),
        ("mobile", "B", 2, 0, 2, 0.0, 0.0),
    ],
    "fraud_card_history": [
        (1, 10, None, "unknown", 0, 100.0, 1, 2),
        (2, 10, None, "unknown", 1, 50.0, 1, 2),
        (3, 10, None, "unknown", 6, 10.0, 0, 2),
        (5, 10, None, "unknown", 7, 20.0, 0, 2),
    ],
    "stream_card_bursts": [(10, 0, 3, 2, 160.0, 6 * DAY, False)],
    "best_checkpoints": [("net", 6, 0.9, None, None, 6)],
    "early_stop_replay": [("net", True, 5, 2, 0.5, 1)],
    "lr_plateau_replay": [
        ("net", 1, True, 0.01),
        ("net", 2, True, 0.01),
        ("net", 3, False, 0.01),
        ("net", 4, False, 0.005),
        ("net", 5, False, 0.005),
        ("net", 6, True, 0.005),
    ],
    "model_comparison": [
        ("late", 1, BASELINE_MODEL, "", 0.875, None),
        ("net", 2, "trial", "4-gnn", 0.75, None),
        ("old", 3, BASELINE_MODEL, "", 0.5, None),
    ],
    "runs_against_baseline": [("net", "fraud-detection", "old", 0.25, None)],
    "stream_run_monitor": [
        ("net", 6, NOON, 7, 6, 0.9),
        ("old", 0, NOON, 1, None, None),
        ("late", 0, NOON, 1, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(results, tmp_path_factory) -> str:
    payments = [
        *[make_payment(1, 0, 10, isfraud=1, transactionamt=100.0)] * 2,
        make_payment(2, DAY, 10, isfraud=1, transactionamt=50.0),
        make_payment(3, 6 * DAY, 10, transactionamt=10.0),
        make_payment(4, 6 * DAY, 20, isfraud=None, transactionamt=5.0),
        make_payment(5, 7 * DAY, 10, transactionamt=20.0),
        make_payment(6, None, 30),
        make_payment(7, 0, 10, card2=1.5),
    ]
    metric_points = [
        make_metric_point("net", "val_pr_auc", step, value)
        for step, value in enumerate((0.2, 0.5, 0.5, 0.4, 0.3, 0.9), 1)
    ]
    metric_points += [
        make_metric_point(run_id, "test_auc", 0, value)
        for run_id, value in (("old", 0.5), ("net", 0.75), ("late", 0.875))
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"),
        raw_transactions=payments,
        raw_identity=map(device, (1, 2, 3, 4, 6, 6, 9), "AABBCDE"),
        experiment_runs=[
            run("old", BASELINE_MODEL, None, 1),
            run("net", hour=2),
            run("late", BASELINE_MODEL, None, 3),
        ],
        run_metrics=metric_points,
    )
    results.start(EXPECTED_RESULTS, input_dir)
    return input_dir


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_results(results, data_dir, name):
    actual = results(name, data_dir)
    assert_same_rows(
        actual,
        [dict(zip(actual[0], row, strict=True)) for row in EXPECTED_RESULTS[name]],
    )
