"""Tests for sampling model training data."""

import pytest

from ringwatch.execution import create_literal_df
from ringwatch.functions.randomness import lot
from ringwatch.llm.examples import bottom_k_sample


@pytest.mark.parametrize("size", [0, 1, 700, 20_000, 20_001])
def test_sample_contains_rows_with_smallest_sampling_keys(spark, size):
    df = spark.range(0, 20_000, 1, 16).withColumn("lot", lot(3, "id"))
    sample_df = bottom_k_sample(df, size)
    assert set(sample_df.collect()) == set(
        sorted(df.collect(), key=lambda row: row.lot)[:size]
    )
    assert size == 0 or sample_df.rdd.getNumPartitions() == 16


def test_handles_extreme_keys_ties_and_empty_input(spark):
    sampling_keys = [-(2**63), -(2**63) + 1, 0, 0, 2**63 - 2, 2**63 - 1]
    df = create_literal_df(spark, zip(sampling_keys), "lot bigint")
    for size, expected_count in {1: 1, 2: 2, 3: 4, 5: 5}.items():
        assert (
            sorted(row.lot for row in bottom_k_sample(df, size).collect())
            == sampling_keys[:expected_count]
        )
    assert bottom_k_sample(df.limit(0), 3).collect() == []
