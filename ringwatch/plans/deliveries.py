"""Queries that read, validate and merge delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.execution import materialize
from ringwatch.functions.wide import string_array_literal
from ringwatch.jobs import feeds, ingest, merge
from ringwatch.operators import cleaning, deliveries, discovery, features, splits
from ringwatch.operators.feature_table import FeatureTable, to_feature_name
from ringwatch.plans.inputs import InputTables
from ringwatch.sources import catalog
from ringwatch.sources.csv_folder import read_deliveries
from ringwatch.sources.warehouse import Warehouse


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered files into the core and wide tables. Return one row per transaction in the wide table.

    ``data_dir`` contains either the ``landing_lines`` table or the CSV files themselves.
    """
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_deliveries(warehouse, read_deliveries(spark, data_dir))
    return cleaning.summarize_wide_table(warehouse.read(catalog.TRANSACTIONS_FULL))


def ingest_discovered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered files into the ledger with schema discovery. Return one row per non-core column.

    ``is_feature`` marks columns selected by the feature catalog. See :func:`ingest_files` for ``data_dir``.
    """
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_discovering(warehouse, read_deliveries(spark, data_dir))
    wide_df = warehouse.read(catalog.TRANSACTIONS_FULL)
    split_column = splits.build_split_column(
        warehouse.read(catalog.TRANSACTIONS), splits.TRAIN_TEST
    )
    feature_catalog = features.build_feature_catalog(
        FeatureTable.of_ledger(wide_df).with_split(split_column).part("train")
    )
    selected_features = {
        row.feature
        for row in feature_catalog.where("kept and kind = 'numeric'").collect()
    }
    feature_columns = string_array_literal(
        [name for name in wide_df.columns if to_feature_name(name) in selected_features]
    )
    report_df = discovery.column_report(wide_df, *feeds.stored_feeds(warehouse))
    return report_df.withColumn(
        "is_feature", F.array_contains(feature_columns, F.col("column_name"))
    )


def csv_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed core columns of every accepted transaction line. Rejected lines are quarantined."""
    return _read_accepted_lines(spark, data_dir, deliveries.CORE_TRANSACTION_FEED)


def csv_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed core columns of every accepted identity line. Rejected lines are quarantined."""
    return _read_accepted_lines(spark, data_dir, deliveries.CORE_IDENTITY_FEED)


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line outcomes and missing core columns for each delivered file."""
    return deliveries.build_file_report(read_deliveries(spark, data_dir))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its rejection reason, to send back to the data provider."""
    lines = read_deliveries(spark, data_dir)
    feeds = (deliveries.CORE_TRANSACTION_FEED, deliveries.CORE_IDENTITY_FEED)
    return deliveries.get_rejected_lines(
        *(deliveries.parse_lines(lines, feed) for feed in feeds)
    )


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the stored core table. Return every transaction with its merge outcome."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with warehouse.draft() as draft:
        pre_merge_df = ingest.replace_transactions(draft, inputs.transactions)
    changes = merge.merge_deliveries(warehouse, inputs.table("landing_lines"))
    return merge.merge_outcomes(
        pre_merge_df, warehouse.read(catalog.TRANSACTIONS), changes
    )


def _read_accepted_lines(
    spark: SparkSession, data_dir: str, feed: deliveries.Feed
) -> DataFrame:
    parsed_df = materialize(
        deliveries.parse_lines(read_deliveries(spark, data_dir), feed)
    )
    with Warehouse.scratch(spark).draft() as draft:
        draft.replace(
            catalog.QUARANTINED_LINES, deliveries.get_rejected_lines(parsed_df)
        )
    return deliveries.get_accepted_lines(parsed_df).drop("delivered_at")
