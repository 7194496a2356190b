"""Test that tables that grow with the ledger stay off the driver and wide rows are sorted in bounded partitions.

All test tables are small enough to be auto-broadcast, which also happens to large tables when Spark underestimates
their size.
"""

import re
import threading
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from ringwatch import execution
from ringwatch.jobs import ingest
from ringwatch.operators import keyed
from ringwatch.operators.matrix import Matrix
from ringwatch.plans.inputs import InputTables
from ringwatch.sources import catalog, layout
from ringwatch.sources.warehouse import parse_bucket_count
from tests import builders
from tests.support import get_query_plan


def get_sorts_and_shuffles(plan: str) -> list[str]:
    """Return the Sort and Exchange operators above the plan's first file scan, in execution order."""
    return re.findall(r"- (Sort|Exchange) ", plan.partition("FileScan")[0])[::-1]


def write_feeds_with_duplicates(output_dir: Path, n_payments: int) -> str:
    """Write feeds in which every tenth payment is duplicated and every fourth has a device record."""
    ids = [*range(n_payments), *range(0, n_payments, 10)]
    return builders.write_tables(
        output_dir,
        raw_transactions=[builders.make_payment(n, v7=n / 2) for n in ids],
        raw_identity=[builders.device(n, "phone") for n in range(0, n_payments, 4)],
    )


def make_linked_pair(spark) -> tuple[Matrix, DataFrame]:
    """Return the feature matrix and adjacency lists for two payments linked only to each other."""
    ids_df = spark.range(2, numPartitions=1).toDF("transactionid")
    nodes_df = ids_df.selectExpr(
        "*",
        "'train' as split",
        "0 as isfraud",
        "array(double(transactionid)) as features",
    )
    adjacency_df = ids_df.selectExpr(
        "*",
        "array(1 - transactionid) as neighbors",
        "0L as anchor",
        "array(0L) as anchors",
    )
    return Matrix.of_vectors(nodes_df, ["x"]), adjacency_df


def test_skew_join_broadcasts_only_hot_keys(spark):
    df = spark.range(100).selectExpr("id % 10 as key")
    summary_df = spark.range(10).selectExpr("id as key", "id + 1 as n")
    assert (
        get_query_plan(keyed.skew_join_summary(df, summary_df, ["key"], "n")).count(
            "SortMergeJoin"
        )
        == 1
    )


def test_wide_rows_are_sorted_after_single_shuffle_into_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "SORT_BYTES_PER_TASK", 12_000)
    max_partition_sizes = []
    for n_payments in (1_000, 3_000):
        df = (
            InputTables(
                spark,
                write_feeds_with_duplicates(tmp_path / str(n_payments), n_payments),
            )
            .candidates(only=["v7"])
            .rows
        )
        assert get_sorts_and_shuffles(get_query_plan(df)) == ["Exchange", "Sort"]
        rows = df.selectExpr(
            "transactionid", "numbers", "devicetype", "spark_partition_id() as task"
        ).collect()
        assert sorted((row.transactionid, *row.numbers) for row in rows) == [
            (n, n / 2) for n in range(n_payments)
        ]
        max_partition_sizes.append(max(Counter(row.task for row in rows).values()))
    assert max(max_partition_sizes) < 150


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_hot_key_is_partially_deduplicated_before_shuffle(spark, hot_key):
    df = spark.range(2_000).selectExpr(f"if(id < 50, 100 + id div 2, {hot_key}) as key")
    deduplicated_df = keyed.get_first_per_key(
        keyed.spread_copies(df, ["key"], n_partitions=8), ["key"]
    )
    assert "row_number(), 1, Partial" in get_query_plan(deduplicated_df)
    assert Counter(deduplicated_df.collect()) == Counter(set(df.collect()))


def test_wide_table_is_shuffled_once_with_size_based_bucket_count(
    spark, warehouse, tmp_path, monkeypatch
):
    plans = {}
    original_write_bucketed = layout.write_bucketed

    def spy_write_bucketed(df, path, keys, n_buckets):
        plans[n_buckets] = get_query_plan(df.repartition(n_buckets, *keys))
        original_write_bucketed(df, path, keys, n_buckets)

    monkeypatch.setattr(layout, "write_bucketed", spy_write_bucketed)
    monkeypatch.setattr(execution, "SORT_BYTES_PER_TASK", 40_000)
    inputs = InputTables(spark, write_feeds_with_duplicates(tmp_path / "feeds", 100))
    ingest.ingest_feeds(warehouse, inputs.raw_transactions, inputs.raw_identity)

    assert [
        parse_bucket_count(folder)
        for folder in warehouse.folders(catalog.TRANSACTIONS_FULL)
    ] == [10]
    assert get_sorts_and_shuffles(plans[10]) == ["Exchange", "Sort"]
    stored_df = warehouse.read(catalog.TRANSACTIONS_FULL).select(
        "transactionid", "v7", "deviceinfo"
    )
    assert sorted(stored_df.collect()) == [
        (n, n / 2, None if n % 4 else "phone") for n in range(100)
    ]


def test_graph_cleans_and_joins_payments_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "SORT_BYTES_PER_TASK", 12_000)
    for n_payments in (1_000, 3_000):
        keys_df = InputTables(
            spark, write_feeds_with_duplicates(tmp_path / str(n_payments), n_payments)
        ).graph.keys
        rows = keys_df.selectExpr(
            "transactionid", "device_key", "spark_partition_id() as task"
        ).collect()
        assert sorted(row[:2] for row in rows) == [
            (n, None if n % 4 else "mobile_phone") for n in range(n_payments)
        ]
        assert max(Counter(row.task for row in rows).values()) < 150
