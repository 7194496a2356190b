"""Test text-to-SQL translation and query execution. All questions and malicious inputs are synthetic."""

import pytest

from ringwatch.execution import materialize_columnar, create_literal_df
from ringwatch.jobs.saved_queries import answer_questions
from ringwatch.operators import translation
from ringwatch.operators.sql_guard import SqlGuard
from ringwatch.plans import sql
from ringwatch.plans.inputs import InputTables
from ringwatch.sources import catalog
from ringwatch.sources.tables import read_table
from tests.support import index_by_key, connect, run_duckdb_query, expected_rows

UNANSWERABLE_QUESTIONS = [
    None,
    " ",
    "Delete the frauds of day 3",
    "Show the 3 newest frauds'; DELETE FROM identity; --",
    "Volume from x.example' OR '1'='1",
    "How many payments were not fraudulent?",
    "Top 5 merchants among frauds",
    "Volume and fraud rate per product",
    "Top cards",
    "Show the frauds from 2019",
    "Show payments of 500",
    "Top cards of 2019",
    "List two hundred payments",
    "x" * 100_000,
]


def make_sql_guard(spark, data_dir) -> SqlGuard:
    inputs = InputTables(spark, data_dir)
    return SqlGuard(
        {
            name: materialize_columnar(getattr(inputs, name))
            for name in ("transactions", "identity")
        }
    )


def make_questions_df(spark, questions):
    return create_literal_df(
        spark, enumerate(questions), "question_id bigint, question string"
    )


def connect_to_core_tables(data_dir):
    connection = connect(data_dir)
    for table in ("transactions", "identity"):
        connection.execute(f"CREATE TABLE {table} AS {sql.statement(f'clean_{table}')}")
    return connection


def test_translates_paraphrased_standard_questions(spark, results, tiny_dir, small_dir):
    results.start(["questions_answered"], tiny_dir)
    guard = make_sql_guard(spark, small_dir)
    paraphrases = {
        "Please give me the ten latest high risk payments.": "recent_risky_transactions",
        "COUNT ALL FRAUDS": "fraud_count",
        "Which five domains had the most fraudulent payments?": "top_fraud_domains",
        " Find frauds of more than $500.00 over the last thirty days ": "large_recent_frauds",
    }
    translated = index_by_key(
        translation.translate(
            make_questions_df(spark, [*paraphrases, *UNANSWERABLE_QUESTIONS]), guard
        ),
        "question",
    )
    for question, query_name in paraphrases.items():
        actual = guard.query(translated[question]["sql_text"]).collect()
        expected = sorted(
            expected_rows(query_name, small_dir), key=lambda row: row.get("position", 0)
        )
        values = [
            tuple(value for column, value in row.items() if column != "position")
            for row in expected
        ]
        assert values and (
            actual == values
            if "position" in expected[0]
            else set(actual) == set(values)
        )
    assert {
        (translated[text]["status"], translated[text]["sql_text"])
        for text in UNANSWERABLE_QUESTIONS
    } == {("declined", None)}


def test_learns_only_filler_words_that_never_affect_sql(spark):
    count_sql = "SELECT COUNT(*) AS payments FROM transactions"
    verified_examples = [
        (
            "Kindly count our payments for product w",
            f"{count_sql} WHERE productcd = 'W'",
        ),
        ("Count our refunds", ""),
        ("Count the weekend payments", f"{count_sql} WHERE transaction_day % 7 > 4"),
    ]
    filler_words = translation.learn_filler_words(
        create_literal_df(
            spark, verified_examples, "question string, checked_sql string"
        )
    )
    assert set(filler_words) - set(translation.FILLER_WORDS) == {"kindly"}


def test_supported_logged_questions_translate_to_valid_sql(results, small_dir):
    translated = index_by_key(results("question_to_sql", small_dir), "request_id")
    connection = connect_to_core_tables(small_dir)
    assert translated.keys() == {
        row["request_id"] for row in run_duckdb_query("FROM sql_requests", small_dir)
    }
    supported_prefixes = (
        "Latest payments on card",
        "Biggest payments of day",
        "Fraud share by product since day",
        "Volume from",
    )
    assert all(
        row["allowed"] == (row["question"] or "").startswith(supported_prefixes)
        for row in translated.values()
    )
    for statement in {row["sql_text"] for row in translated.values() if row["allowed"]}:
        connection.sql(statement).fetchall()
