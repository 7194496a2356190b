import math
import random

import pytest

from ringwatch.execution import create_literal_df
from ringwatch.operators import metrics
from tests import brute_force
from tests.support import assert_same_rows, index_by_key

SCORE_SCHEMA = "part string, isfraud int, fraud_probability double"


def brute_force_metrics(rows: list[tuple]) -> list[dict]:
    labelled = [row for row in rows if row[1] is not None]
    return [
        {"part": group}
        | brute_force.ranking_metrics(
            *zip(*(row[1:] for row in labelled if row[0] == group), strict=True)
        )
        for group in {row[0] for row in labelled}
    ]


def test_ranking_metrics_with_ties_and_single_classes(scattered):
    rng = random.Random(8)
    rows = [
        (
            "tied",
            rng.choice([0, 0, 1, None]),
            rng.randrange(12) / 11 + rng.choice([0, 1e-13]),
        )
        for _ in range(500)
    ]
    rows += [
        ("distinct", label, rng.betavariate(1 + label, 2))
        for label in rng.choices([0, 0, 0, 1], k=900)
    ]
    rows += [
        ("no fraud", 0, 0.3),
        ("only fraud", 1, 0.3),
        ("all equal", 0, 0.5),
        ("all equal", 1, 0.5),
    ]
    assert_same_rows(
        metrics.compute_ranking_metrics(
            create_literal_df(scattered, rows, SCORE_SCHEMA), ["part"]
        ),
        brute_force_metrics(rows),
    )


def test_approximate_metrics_are_accurate_across_score_distributions(spark):
    rng = random.Random(9)
    labels = rng.choices([0, 1], k=12_000)
    rows = [("narrow", label, 0.5 + rng.gauss(label, 1) * 1e-6) for label in labels]
    rows += [("tied", label, rng.randrange(4 + label) / 4) for label in labels[:300]]
    actual = index_by_key(
        metrics.approximate_ranking_metrics(
            create_literal_df(spark, rows, SCORE_SCHEMA), "part", ["narrow", "tied"]
        ),
        "part",
    )
    for expected in brute_force_metrics(rows):
        assert actual[expected["part"]] == pytest.approx(expected, abs=0.002)


def test_score_equal_to_threshold_is_flagged(spark):
    scores = [
        score
        for pct in range(101)
        for score in (pct / 100, max(0.0, math.nextafter(pct / 100, -1)))
    ]
    scored_df = create_literal_df(
        spark,
        [(1, score, 1.0) for score in scores],
        "isfraud int, fraud_probability double, transactionamt double",
    )
    true_positives = dict(
        metrics.sweep_thresholds(scored_df)
        .select("threshold_pct", "true_positives")
        .collect()
    )
    assert true_positives == {
        pct: sum(score >= pct / 100 for score in scores) for pct in range(101)
    }


def test_score_of_one_falls_in_last_bin(spark):
    histogram_df = metrics.compute_score_histogram(
        create_literal_df(spark, [("", 1, 1.0)], SCORE_SCHEMA)
    )
    assert histogram_df.where("n_rows > 0").collect() == [(19, 1, 1, 1.0)]
    assert histogram_df.where("label_share is null").count() == 20


def test_weighted_loss_is_finite_for_extreme_logits(spark):
    scored_df = create_literal_df(
        spark, [(1, -5_000.0), (0, -5_000.0)], "isfraud int, log_odds double"
    )
    assert scored_df.agg(metrics.weighted_loss((1.0, 3.0))).first()[0] == pytest.approx(
        3_750
    )
