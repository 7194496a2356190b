"""Queries that clean, validate and publish the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch import schema
from ringwatch.execution import materialize
from ringwatch.jobs import ingest, lookup
from ringwatch.operators import cleaning
from ringwatch.operators.keyed import combine_counts
from ringwatch.plans.inputs import InputTables
from ringwatch.sources import catalog
from ringwatch.sources.warehouse import Warehouse


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feeds into the core and wide tables, and summarize the stored wide table per transaction."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_feeds(warehouse, inputs.raw_transactions, inputs.raw_identity)
    return cleaning.summarize_wide_table(warehouse.read(catalog.TRANSACTIONS_FULL))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned core transaction table, quarantining rows with non-integer codes."""
    inputs = InputTables(spark, data_dir)
    with Warehouse.scratch(spark).draft() as draft:
        draft.replace(
            catalog.QUARANTINED_TRANSACTIONS,
            cleaning.get_fractional_code_transactions(inputs.raw_core),
        )
    return inputs.transactions


def clean_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned core identity table, quarantining conflicting rows."""
    raw_df = InputTables(spark, data_dir).raw_identity
    digest_bounds = materialize(cleaning.compute_identity_digest_bounds(raw_df))
    with Warehouse.scratch(spark).draft() as draft:
        draft.replace(
            catalog.QUARANTINED_IDENTITY,
            cleaning.get_conflicting_identity(raw_df, digest_bounds),
        )
    return cleaning.get_consistent_identity(digest_bounds).select(*schema.CORE_IDENTITY)


def ledger_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs in the raw feeds with duplicate, conflicting or orphaned records, or non-integer codes."""
    inputs = InputTables(spark, data_dir)
    return cleaning.find_rule_violations(inputs.raw_core, inputs.raw_identity)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after cleaning, device coverage and the fraud rate."""
    inputs = InputTables(spark, data_dir)
    counts = combine_counts(
        inputs.raw_core.agg(F.count("*").alias("n_raw_transactions")),
        inputs.raw_identity.agg(F.count("*").alias("n_raw_identity")),
        cleaning.compute_ledger_counts(inputs.transactions, inputs.identity),
    )
    return cleaning.with_fraud_rate(counts)


def fraud_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all transactions for cards with recent fraud in the stored core table."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.draft() as draft:
        ingest.replace_transactions(draft, InputTables(spark, data_dir).transactions)
    return lookup.fraud_card_history(warehouse)


def case_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the ten most recent frauds, look up earlier stored transactions by card, region and email domain."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.publish_core_tables(warehouse, inputs.transactions, inputs.identity)
    return lookup.get_case_histories(warehouse)
