"""Test Shapley values, the sampling used to estimate them, and local linear models."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from ringwatch.operators import attribution
from ringwatch.schema import CATEGORICAL_FEATURES, GRAPH_FEATURES


def group_by_case(rows: list[dict], order_by: str) -> dict[int, list[dict]]:
    cases = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        cases[row["transactionid"]].append(row)
    return cases


def test_sample_payments_is_uniform_and_deterministic(spark):
    payments_df = spark.range(7_100_000_000, 7_100_050_000).toDF("transactionid")
    sample_ids, repartitioned_sample_ids = (
        {row[0] for row in attribution.sample_payments(df).collect()}
        for df in (payments_df, payments_df.repartition(5))
    )
    assert sample_ids == repartitioned_sample_ids and len(sample_ids) == 2_000
    assert all(
        140 < count < 260
        for count in Counter(txn_id // 5_000 for txn_id in sample_ids).values()
    )
