"""Test lookup results and data skipping on the stored core tables. All payments are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ringwatch import cli, schema
from ringwatch.jobs import ingest, lookup
from ringwatch.operators import lookups
from ringwatch.plans.ledger import case_lookup
from ringwatch.sources import catalog, layout
from ringwatch.sources.warehouse import Warehouse
from tests import builders
from tests.support import assert_same_rows, index_by_key, count_scanned_rows

N_PAYMENTS = 200_000


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse with one high-volume week and a few earlier payments. Card 0 has a third of all payments."""
    column_exprs = dict.fromkeys(schema.LEDGER_COLUMNS, "null") | {
        "transactionid": "id",
        "isfraud": "int(id % 9001 = 0)",
        "transaction_day": "if(id < 100, id, 700 + id % 7)",
        "card1": "if(id % 3 = 0, 0, pmod(hash(id, 1), 5000))",
        "addr1": "pmod(hash(id, 2), 300)",
        "p_emaildomain": "concat('mail', pmod(hash(id, 3), 60), '.example')",
    }
    cast_exprs = [
        f"cast({column_exprs[name]} as {dtype}) as {name}"
        for name, dtype in schema.LEDGER_COLUMNS.items()
    ]
    devices_df = spark.range(0, N_PAYMENTS, 2).selectExpr(
        "id transactionid", "'mobile' devicetype", "hex(id) deviceinfo"
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("ledger")))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "ROWS_PER_GROUP", 500)
        ingest.publish_core_tables(
            warehouse, spark.range(N_PAYMENTS).selectExpr(*cast_exprs), devices_df
        )
    return warehouse


@pytest.mark.parametrize(
    ("key", "values"),
    [
        ("card1", [7, 1234, 4999]),
        ("addr1", [0, 150, 299]),
        ("p_emaildomain", ["mail0.example", "mail33.example"]),
    ],
)
def test_single_key_lookup_skips_most_row_groups(ledger, key, values):
    for value in values:
        matched_df = ledger.read(catalog.TRANSACTIONS).where(
            lookups.is_any_of({key: [value]})
        )
        assert (
            0
            < count_scanned_rows(matched_df.select("transactionid"))
            < 0.3 * N_PAYMENTS
        )


def test_multi_key_filter_is_pushed_down(ledger):
    keys_df = ledger.spark.range(0, N_PAYMENTS, 10_000).toDF("transactionid")
    assert (
        count_scanned_rows(
            lookups.prefilter_by_keys(
                ledger.read(catalog.IDENTITY), keys_df, "transactionid"
            )
        )
        <= 20 * 500
    )


def test_multi_entity_lookup_returns_unique_payments_with_devices(ledger):
    joined_df = ledger.read(catalog.TRANSACTIONS).join(
        ledger.read(catalog.IDENTITY), "transactionid", "left"
    )
    expected_df = joined_df.where(
        "abs(card1) = 7 or abs(addr1) = 5 or upper(p_emaildomain) = 'MAIL1.EXAMPLE'"
    )
    assert_same_rows(
        lookup.find_payments(
            ledger, [7, 7, None], [5], ["mail1.example", "x' or true --"]
        ),
        expected_df,
    )
    assert_same_rows(
        lookup.find_payments(ledger, cards=[7]), joined_df.where("abs(card1) = 7")
    )
    assert lookup.find_payments(ledger).isEmpty()


@pytest.mark.parametrize(
    "bounds", [{}, {"MAX_PUSHED_KEYS": 2}, {"MAX_BROADCAST_BYTES": 0}]
)
def test_card_history_matches_across_pushdown_broadcast_and_shuffle_join(
    ledger, monkeypatch, bounds
):
    for name, value in bounds.items():
        monkeypatch.setattr(lookups, name, value)
    payments_df = ledger.read(catalog.TRANSACTIONS)
    card_counts_df = payments_df.groupBy("card1").agg(
        F.expr("count_if(isfraud = 1 and transaction_day >= 700) as n_recent_frauds"),
        F.count("*").alias("count"),
    )
    actual_df = (
        lookup.fraud_card_history(ledger).groupBy("card1", "n_recent_frauds").count()
    )
    assert_same_rows(actual_df, card_counts_df.where("n_recent_frauds > 0"))


def test_recent_payments_prune_older_weekly_partitions(ledger):
    recent_df = lookup.get_recent_payments(ledger, days=30)
    assert {Path(file).parent.name for file in recent_df.inputFiles()} == {"part=100"}
    assert recent_df.count() == N_PAYMENTS - 100


def test_lookup_command_writes_matching_payments(spark, ledger, tmp_path):
    args = [
        "--cards",
        "7",
        "--domains",
        "MAIL1.example",
        "--output",
        str(tmp_path / "found"),
    ]
    assert cli.main(["lookup", "--warehouse", ledger.root, *args], spark) == 0
    assert_same_rows(
        spark.read.parquet(args[-1]),
        lookup.find_payments(ledger, [7], [], ["mail1.example"]),
    )


def test_case_history_includes_only_strictly_earlier_payments(spark, tmp_path):
    payments = [
        builders.make_payment(1, 10, 5, transactionamt=2.5),
        builders.make_payment(2, 10, 5, isfraud=1, addr1=9.0),
        builders.make_payment(
            3, 20, 5, isfraud=1, transactionamt=1.0, p_emaildomain="Own.example"
        ),
        builders.make_payment(4, None, 5, isfraud=1),
        builders.make_payment(5, 20, 5),
    ]
    devices = [
        builders.device(1, "pad"),
        builders.device(2, "pad"),
        builders.device(5, "phone"),
    ]
    data_dir = builders.write_tables(
        tmp_path, raw_transactions=2 * payments, raw_identity=devices
    )
    rows = index_by_key(case_lookup(spark, data_dir), "transactionid", "entity")
    histories = {key: tuple(row.values())[2:] for key, row in rows.items()}
    assert histories.pop((3, "card1")) == ("5", 2, 1, 1, 2.5, 2)
    assert (
        histories[3, "addr1"][0],
        histories[3, "p_emaildomain"][0],
        histories[2, "addr1"][0],
    ) == (None, "own.example", "9")
    assert [history[1:] for history in histories.values()] == [(0, 0, 0, 0.0, None)] * 8
