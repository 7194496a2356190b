"""Bulk validation of untrusted SQL. Statements are treated as data and are never executed."""

import re
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.errors import RejectedStatementError
from ringwatch.execution import (
    run_concurrently,
    iter_row_batches,
    materialize,
    create_literal_df,
)
from ringwatch.functions import sql_text
from ringwatch.operators.keyed import get_first_per_key, skew_join_summary, union_all

SHAPES_PER_BATCH = 5_000
# Write statement types that can follow a WITH clause, keyed by Spark logical plan node name.
_WRITE_NODES = {
    "DeleteFromTable": "DELETE",
    "InsertIntoDir": "INSERT",
    "InsertIntoStatement": "INSERT",
    "MergeIntoTable": "MERGE",
    "OverwriteByExpression": "INSERT",
    "UpdateTable": "UPDATE",
}
# Restrict Spark to standard SQL, with no variable substitution or direct queries on files.
_SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.operatorPipeSyntaxEnabled": "false",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}


class SqlParser:
    """Spark's SQL parser, run in a ``session`` isolated from the caller's views, functions and configuration."""

    def __init__(self, spark: SparkSession):
        self._caller = spark
        self.session = spark.newSession()
        for key, value in _SESSION_SETTINGS.items():
            self.session.conf.set(key, value)

    def parse(self, statement: str):
        """Parse one statement into an unresolved logical plan, or raise :class:`RejectedStatementError`."""
        # The parser reads its configuration from the calling thread's active session.
        jvm_session_cls = self.session._jvm.org.apache.spark.sql.SparkSession
        jvm_session_cls.setActiveSession(self.session._jsparkSession)
        try:
            return (
                self.session._jsparkSession.sessionState()
                .sqlParser()
                .parsePlan(statement)
            )
        except (PySparkException, Py4JJavaError) as error:
            raise RejectedStatementError("syntax", get_error_summary(error)) from error
        finally:
            jvm_session_cls.setActiveSession(self._caller._jsparkSession)


def get_error_summary(error: Exception) -> str:
    return str(error).strip().partition("\n")[0]


def with_verdict(statements: DataFrame) -> DataFrame:
    """Validate ``sql_text`` against the lexical rules and add the ``allowed`` and ``reason`` columns."""
    text = F.col("sql_text")
    stripped_df = statements.withColumn(
        "_code",
        F.when(
            sql_text.has_closed_delimiters(text),
            sql_text.strip_comments_and_literals(text),
        ),
    )
    validated_df = stripped_df.withColumn(
        "reason", sql_text.verdict(text, F.col("_code"))
    )
    return validated_df.select(
        *statements.columns, (F.col("reason") == sql_text.OK).alias("allowed"), "reason"
    )


def audit_requests(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one verdict per request. Validation runs before deduplication to avoid shuffling the SQL text."""
    return get_first_per_key(
        with_verdict(requests).select(
            "request_id", *passthrough_cols, "allowed", "reason"
        ),
        ["request_id"],
    )


def count_by_reason(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("allowed", "reason").agg(F.count("*").alias("n_requests"))


def evaluate_by_shape(
    statements: DataFrame, evaluate_fn: Callable[[str], tuple], result_schema: str
) -> DataFrame:
    """Replace ``shape`` with the ``result_schema`` columns returned by ``evaluate_fn``, treating null as empty.

    Spark's parser and analyzer are unavailable on executors. Query logs repeat a few shapes with different literals,
    so the shapes are deduplicated and evaluated in batches on the driver, and the results are joined back.
    """
    spark = statements.sparkSession
    statements = materialize(statements.fillna({"shape": ""}))
    schema = f"shape string, n_alike bigint, {result_schema}"
    result_dfs = [create_literal_df(spark, [], schema)]
    for batch in iter_row_batches(
        statements.groupBy("shape").count(), SHAPES_PER_BATCH
    ):
        results = run_concurrently(
            spark, *(partial(evaluate_fn, row.shape) for row in batch)
        )
        rows = [(*row, *result) for row, result in zip(batch, results, strict=True)]
        result_dfs.append(materialize(create_literal_df(spark, rows, schema)))
    return skew_join_summary(
        statements, union_all(*result_dfs), ["shape"], "n_alike"
    ).drop("shape", "n_alike")


def audit_grammar(requests: DataFrame) -> DataFrame:
    """Validate each request with Spark's parser and return its verdict, ``statement_type`` and ``n_statements``.

    The type comes from the first non-SELECT statement, if any: either its leading keyword or the statement type parsed
    after a WITH clause. SQL that parses as a single query must still pass the lexical rules.
    """
    parser = SqlParser(requests.sparkSession)

    def get_statement_type(statement: str) -> str:
        plan = parser.parse(statement.replace("\\", "\\\\"))
        keyword = re.search(r"\w+", statement).group().upper()
        if keyword != "WITH":
            return keyword
        return _WRITE_NODES.get(
            (plan.child() if plan.nodeName() == "UnresolvedWith" else plan).nodeName(),
            "SELECT",
        )

    def parse_shape(shape: str) -> tuple[str | None, int | None, str | None]:
        try:
            statement_types = list(
                map(get_statement_type, sql_text.split_statements(shape))
            )
        except RejectedStatementError as error:
            return None, None, error.detail
        return (
            min(
                statement_types,
                key=lambda statement_type: statement_type == "SELECT",
                default=None,
            ),
            len(statement_types),
            None,
        )

    shape = sql_text.shape(F.col("sql_text")).alias("shape")
    shapes_df = get_first_per_key(
        with_verdict(requests).select("request_id", "reason", shape), ["request_id"]
    )
    parsed_df = evaluate_by_shape(
        shapes_df,
        parse_shape,
        "statement_type string, n_statements int, parse_error string",
    )
    reason_sql = """case when parse_error is not null then 'parse_error'
                     when n_statements = 0 then 'empty'
                     when n_statements > 1 then 'multiple'
                     when statement_type != 'SELECT' then 'not_select'
                     else reason end"""
    allowed_sql = f"{reason_sql} = '{sql_text.OK}' as allowed"
    return parsed_df.selectExpr(
        "request_id",
        allowed_sql,
        f"{reason_sql} as reason",
        "* except (request_id, reason)",
    )
