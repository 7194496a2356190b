"""Test the jobs that publish the ledger, upsert incoming batches and refresh the graph."""

import pytest

from ringwatch import schema
from ringwatch.errors import InvalidDataError, MissingInputError
from ringwatch.execution import create_literal_df
from ringwatch.jobs import ingest
from ringwatch.operators import cleaning
from ringwatch.operators.deliveries import CORE_IDENTITY_FEED, CORE_TRANSACTION_FEED
from ringwatch.operators.linking import LinkRules
from ringwatch.plans.inputs import InputTables
from ringwatch.sources import catalog
from ringwatch.sources.tables import conform_to_schema, read_table
from ringwatch.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_duckdb_query,
    expected_rows,
)


@pytest.fixture
def feeds(spark):
    """Return unlabelled transaction and identity feeds with mixed-case column names and a shared non-key column."""
    payments = [
        (1, 10, 1.0, 0.5),
        (1, 10, 1.0, 0.5),
        (2, -1, None, None),
        (3, 10, 1.5, None),
    ]
    devices = [(1, None, 0.7), (2, "a", 0.1), (2, "a", 0.2)]
    return (
        conform_to_schema(
            create_literal_df(
                spark,
                payments,
                "TransactionID int, TransactionDT int, card2 double, risk double",
            ),
            "raw_transactions",
        ),
        conform_to_schema(
            create_literal_df(
                spark, devices, "TransactionID bigint, DeviceInfo string, risk double"
            ),
            "raw_identity",
        ),
    )


def expected_merged_ledger(data_dir: str) -> tuple[dict, dict, dict]:
    """Return the existing payments, incoming payments and merged devices, each keyed by transaction ID."""
    lines = run_duckdb_query("FROM landing_lines", data_dir)
    existing, devices = (
        index_by_key(expected_rows(name, data_dir), "transactionid")
        for name in ("clean_transactions", "clean_identity")
    )
    incoming = brute_force.get_latest_records(lines, CORE_TRANSACTION_FEED)
    return (
        existing,
        incoming,
        devices | brute_force.get_latest_records(lines, CORE_IDENTITY_FEED),
    )


def expected_merged_neighbors(data_dir: str, rules: LinkRules) -> dict:
    existing, incoming, devices = expected_merged_ledger(data_dir)
    device_keys = {
        txn_id: f"{row['devicetype']}_{row['deviceinfo']}"
        for txn_id, row in devices.items()
    }
    device_keys = {txn_id: key for txn_id, key in device_keys.items() if key != "_"}
    payments = [
        row | {"device_key": device_keys.get(txn_id)}
        for txn_id, row in (existing | incoming).items()
    ]
    return brute_force.build_adjacency(
        payments, rules.entities, rules.window_days, rules.max_group_size
    )


def test_ingest_publishes_tables_and_quarantine(warehouse, feeds):
    ingest.ingest_feeds(warehouse, *feeds)
    wide_df = warehouse.read(catalog.TRANSACTIONS_FULL)
    actual_df = wide_df.select(
        "transactionid", "isfraud", "transaction_day", "risk", "risk_id", "deviceinfo"
    )
    assert sorted(actual_df.collect()) == [
        (1, None, 0, 0.5, 0.7, "unknown"),
        (2, None, -1, None, None, None),
    ]
    assert_same_rows(
        warehouse.read(catalog.TRANSACTIONS), wide_df.select(*schema.LEDGER_COLUMNS)
    )
    assert warehouse.read(catalog.IDENTITY).collect() == [(1, "unknown", "unknown")]
    quarantined = [
        warehouse.read(table).select("transactionid", "reason").collect()
        for table in (catalog.QUARANTINED_TRANSACTIONS, catalog.QUARANTINED_IDENTITY)
    ]
    assert quarantined == [[(3, "fractional_code")], [(2, "conflict")] * 2]
    assert (
        warehouse.finished("ingest")["n_transactions"],
        warehouse.finished("ingest")["fraud_rate"],
    ) == (2, None)


def test_code_overflowing_bigint_becomes_null(spark):
    codes = {
        -(2.0**63): -(2**63),
        2.0**63 - 1024: 2**63 - 1024,
        2.0**63: None,
        -1e19: None,
    }
    raw_df = conform_to_schema(
        create_literal_df(
            spark, enumerate(codes), "transactionid bigint, card2 double"
        ),
        "raw_transactions",
    )
    assert [
        row.card2 for row in sorted(cleaning.clean_transactions(raw_df).collect())
    ] == list(codes.values())


def test_identity_rows_with_same_value_in_different_columns_conflict(spark):
    rows = [(1, 5.0, None), (1, None, 5.0), (2, 0.0, None), (2, -0.0, None)]
    raw_df = conform_to_schema(
        create_literal_df(
            spark, rows, "transactionid bigint, id_01 double, id_02 double"
        ),
        "raw_identity",
    )
    assert [row.transactionid for row in cleaning.clean_identity(raw_df).collect()] == [
        2
    ]


def test_duplicate_id_fails_ingest_without_publishing(warehouse, feeds, monkeypatch):
    monkeypatch.setattr(cleaning, "clean_transactions", cleaning.normalize_transactions)
    with pytest.raises(InvalidDataError, match="transactionid is not a key"):
        ingest.ingest_feeds(warehouse, *feeds)
    assert Warehouse(warehouse.spark, warehouse.root).locations() == {}


def test_missing_or_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw_identity"):
        read_table(spark, str(tmp_path), "raw_identity")
    with pytest.raises(InvalidDataError, match="no column transactionid"):
        conform_to_schema(spark.range(1), "raw_transactions")
    with pytest.raises(InvalidDataError, match="transactionamt has type string"):
        conform_to_schema(
            create_literal_df(spark, [], "transactionid bigint, transactionamt string"),
            "raw_transactions",
        )
