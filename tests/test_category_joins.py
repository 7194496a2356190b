"""Tests for join-based category encoding, used when a vocabulary is too large to inline in the query plan."""

from ringwatch.operators.categories import CategoryCodes
from tests.support import get_query_plan


def test_encoding_join_does_not_broadcast_payments(spark):
    vocabulary_df = spark.range(2).selectExpr(
        "'card4' as feature", "string(id) as category"
    )
    payments_df = spark.range(6).selectExpr(
        "id as transactionid", "string(id % 3) as card4"
    )
    encoded_df = CategoryCodes(vocabulary_df, "missing", max_inline=1).encode(
        payments_df, ["card4"]
    )
    assert "BroadcastHashJoin [transactionid" not in get_query_plan(encoded_df)
    assert sorted(encoded_df.collect()) == list(enumerate([0, 1, -1] * 2))
