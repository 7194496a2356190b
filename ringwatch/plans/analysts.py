"""Queries that answer analysts' questions and validate that their SQL is read-only."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch import schema
from ringwatch.execution import (
    run_concurrently,
    materialize,
    materialize_columnar,
    create_literal_df,
)
from ringwatch.jobs.saved_queries import answer_questions, run_saved_queries
from ringwatch.operators import cleaning, questions, translation
from ringwatch.operators import sql_audit as audit
from ringwatch.operators.keyed import get_first_per_key
from ringwatch.operators.sql_guard import SqlGuard
from ringwatch.plans.inputs import InputTables
from ringwatch.sources import catalog
from ringwatch.sources.tables import read_table
from ringwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def guarded_queries_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the safe saved queries on the core tables and reject the rest. Return one row per result cell."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_saved_queries(
        warehouse, _build_sql_guard(inputs), inputs.table("saved_queries")
    )
    return warehouse.read(catalog.QUERY_RESULTS)


def questions_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate pending questions, then validate and run the SQL on the core tables. Return one row per result cell."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    guard, filler_words = run_concurrently(
        spark,
        lambda: _build_sql_guard(inputs),
        lambda: translation.learn_filler_words(inputs.table("checked_questions")),
    )
    answer_questions(
        warehouse,
        guard,
        translation.translate(inputs.table("analyst_questions"), guard, filler_words),
    )
    return warehouse.read(catalog.ANSWERS)


def sql_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged request is a single read-only query, with the rejection reason if not."""
    audit_df = materialize(
        audit.audit_requests(read_table(spark, data_dir, "sql_requests"))
    )
    counts = audit.count_by_reason(audit_df).select("reason", "n_requests").collect()
    log.info("Requests per reason: %s", dict(sorted(counts)))
    return audit_df


def sql_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged requests that are allowed and those blocked for each reason."""
    return audit.count_by_reason(
        audit.audit_requests(read_table(spark, data_dir, "sql_requests"))
    )


def sql_grammar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully parse each logged request and return its validation result with the statement type or parse error."""
    return audit.audit_grammar(read_table(spark, data_dir, "sql_requests"))


def question_to_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each logged question to SQL that parses and resolves against the core tables, or report why not."""
    questions_df = get_first_per_key(
        read_table(spark, data_dir, "sql_requests").select("request_id", "question"),
        ["request_id"],
    )
    table_schemas = {
        "transactions": schema.LEDGER_COLUMNS,
        "identity": schema.CORE_IDENTITY,
    }
    guard = SqlGuard(
        {
            name: create_literal_df(spark, [], schema.to_ddl(columns))
            for name, columns in table_schemas.items()
        }
    )
    return translation.translate(materialize(questions_df), guard).withColumn(
        "allowed", F.col("status") == "ok"
    )


def recent_risky_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent fraudulent transactions."""
    return _run_fraud_query(spark, data_dir, questions.RECENT_RISKY_TRANSACTIONS)


def fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fraudulent transactions."""
    return _run_fraud_query(spark, data_dir, questions.FRAUD_COUNT)


def top_fraud_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five purchaser email domains with the most fraudulent transactions."""
    return _run_fraud_query(spark, data_dir, questions.TOP_FRAUD_DOMAINS)


def large_recent_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fraudulent transactions over 500 dollars in the last 30 days."""
    raw_df = InputTables(spark, data_dir).raw_core
    # Duplicates affect neither the latest day nor the filter, so deduplicate after filtering, when few rows remain.
    normalized_df = cleaning.normalize_transactions(
        raw_df.where(~cleaning.has_fractional_code())
    )
    return questions.large_recent_frauds(normalized_df).distinct()


def fraud_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction volume, card count and fraud rate for each device."""
    inputs = InputTables(spark, data_dir)
    return SqlGuard(
        {"transactions": inputs.transactions, "identity": inputs.identity}
    ).query(questions.FRAUD_BY_DEVICE)


def _build_sql_guard(inputs: InputTables) -> SqlGuard:
    transactions, identity = run_concurrently(
        inputs.spark,
        lambda: materialize_columnar(inputs.transactions),
        lambda: materialize_columnar(inputs.identity),
    )
    return SqlGuard({"transactions": transactions, "identity": identity})


def _run_fraud_query(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    transactions = cleaning.clean_transactions(
        InputTables(spark, data_dir).raw_core, filtered_on=["isfraud"]
    )
    return SqlGuard({"transactions": transactions}).query(statement)
