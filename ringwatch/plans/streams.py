"""Queries that replay the input tables through the streaming jobs and return the final stored output."""

from pyspark.sql import DataFrame, SparkSession

from ringwatch import schema
from ringwatch.execution import run_concurrently, materialize_columnar
from ringwatch.operators.features import FOREST_PREPROCESSING, Preparation
from ringwatch.plans.inputs import InputTables
from ringwatch.sources import catalog
from ringwatch.sources.streams import replay_as_stream
from ringwatch.sources.warehouse import Warehouse
from ringwatch.streaming import alerts, graph, ledger, monitoring


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the core transaction table from the transaction stream."""
    job = ledger.LedgerStream(Warehouse.scratch(spark))
    job.drain(replay_as_stream(InputTables(spark, data_dir).raw_core))
    return job.warehouse.read(catalog.TRANSACTIONS)


def stream_identity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive link keys by joining the transaction and identity streams."""
    inputs = InputTables(spark, data_dir)
    job = ledger.LinkKeyStream(Warehouse.scratch(spark))
    transactions, identity = run_concurrently(
        spark,
        lambda: replay_as_stream(inputs.raw_core),
        lambda: replay_as_stream(inputs.raw_identity),
    )
    job.drain(job.interleave(transactions, identity))
    return job.warehouse.read(ledger.LINK_KEYS)


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly activity for cards with multiple transactions in a week."""
    job = ledger.CardBurstStream(Warehouse.scratch(spark))
    job.drain(replay_as_stream(InputTables(spark, data_dir).raw_core))
    return job.bursts()


def stream_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the graph's edges from the transaction stream."""
    inputs = InputTables(spark, data_dir)
    identity, stream = run_concurrently(
        spark,
        lambda: materialize_columnar(inputs.identity),
        lambda: replay_as_stream(inputs.raw_core),
    )
    job = graph.EdgeStream(Warehouse.scratch(spark), identity)
    job.drain(stream)
    return job.edges()


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each incoming transaction that the deployed forest flags."""
    inputs = InputTables(spark, data_dir)
    required_columns = {
        *schema.CORE_TRANSACTION,
        *schema.CATEGORICAL_FEATURES,
        *inputs.forest.features,
    }
    transactions_df, identity_df = (
        df.selectExpr(*(column for column in df.columns if column in required_columns))
        for df in (inputs.raw_transactions, inputs.wide_identity)
    )
    feature_table, identity_lookup, stream = run_concurrently(
        spark,
        lambda: inputs.feature_table(for_forest=True),
        lambda: materialize_columnar(identity_df),
        lambda: replay_as_stream(transactions_df),
    )
    preparation = Preparation.fit(feature_table.part("train"), FOREST_PREPROCESSING)
    job = alerts.AlertStream(
        Warehouse.scratch(spark),
        inputs.forest,
        preparation,
        identity_lookup,
        feature_table.rows,
    )
    job.drain(stream)
    return job.warehouse.read(alerts.ALERTS)


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the progress and best validation score of each training run."""
    job = monitoring.RunMonitorStream(Warehouse.scratch(spark))
    job.drain(replay_as_stream(InputTables(spark, data_dir).table("run_metrics")))
    return job.warehouse.read(monitoring.RUN_PROGRESS)


def stream_guard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SQL requests and analysts per day and verdict."""
    job = monitoring.GuardStream(Warehouse.scratch(spark))
    job.drain(replay_as_stream(InputTables(spark, data_dir).table("sql_requests")))
    return job.warehouse.read(monitoring.VERDICT_COUNTS)
