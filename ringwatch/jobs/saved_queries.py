"""Validate analysts' saved SQL and translated questions, run the safe statements, and record rejection reasons."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ringwatch.errors import RejectedStatementError, TimeLimitError
from ringwatch.execution import (
    run_concurrently,
    iter_row_batches,
    materialize,
    create_literal_df,
    time_limit,
)
from ringwatch.operators.keyed import union_all
from ringwatch.operators.ordering import number_rows
from ringwatch.operators.sql_audit import get_error_summary
from ringwatch.operators.sql_guard import SqlGuard
from ringwatch.sources import catalog
from ringwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATEMENTS_PER_BATCH = 200
_CELL_SCHEMA = (
    "id bigint, row_no bigint, column_no int, number_value double, text_value string"
)
_OUTCOME_SCHEMA = "id bigint, n_rows bigint, refusal string, detail string"


def run_saved_queries(
    warehouse: Warehouse,
    guard: SqlGuard,
    saved_queries: DataFrame,
    max_seconds: float | None = None,
) -> None:
    """Run the saved queries and overwrite the results table (one row per cell) and the refusals table.

    A rejected statement or an empty result gets one placeholder row, with row and column number 0. There is no timeout
    unless ``max_seconds`` is given; a statement that exceeds it is rejected with the reason 'timeout'.
    """
    cells, outcomes = _run_statements(
        guard, saved_queries.select("query_id", "sql_text"), max_seconds
    )
    statuses = outcomes.selectExpr(
        "id", "if(refusal is null, 'ok', 'refused') as status", "n_rows"
    )
    refusals = outcomes.where("refusal is not null").selectExpr(
        "id as query_id", "refusal as reason", "detail"
    )
    results = _build_results(cells, statuses, "query_id")
    with warehouse.draft() as draft:
        draft.replace_all(
            {catalog.QUERY_RESULTS: results, catalog.QUERY_REFUSALS: refusals}
        )
        draft.finish("saved-queries")


def answer_questions(
    warehouse: Warehouse,
    guard: SqlGuard,
    translated: DataFrame,
    max_seconds: float | None = None,
) -> None:
    """Run the SQL produced by :func:`translation.translate` for questions that have a ``question_id``.

    Overwrites the answers table, which has the same layout as the saved query results, and the question log, which
    records each question's SQL and its row count or failure reason.
    """
    translated = materialize(translated.withColumnRenamed("question_id", "id"))
    cells, outcomes = _run_statements(
        guard, translated.where("status = 'ok'").select("id", "sql_text"), max_seconds
    )
    question_log = translated.join(outcomes, "id", "left").withColumns(
        {
            "status": F.expr("if(refusal is null, status, 'failed')"),
            "reason": F.coalesce("refusal", "reason"),
        }
    )
    with warehouse.draft() as draft:
        draft.replace_all(
            {
                catalog.ANSWERS: _build_results(cells, question_log, "question_id"),
                catalog.QUESTION_LOG: question_log.drop("refusal").withColumnRenamed(
                    "id", "question_id"
                ),
            }
        )
        draft.finish("questions")


def _run_statements(
    guard: SqlGuard, statements: DataFrame, max_seconds: float | None
) -> tuple[DataFrame, DataFrame]:
    """Run any number of ``(id, SQL text)`` rows in batches and return their result cells and outcomes."""
    spark = statements.sparkSession
    cells = [create_literal_df(spark, [], _CELL_SCHEMA)]
    outcomes = [create_literal_df(spark, [], _OUTCOME_SCHEMA)]
    for batch in iter_row_batches(statements, STATEMENTS_PER_BATCH):
        results = run_concurrently(
            spark,
            *(
                partial(_try_run_statement, guard, *statement, max_seconds)
                for statement in batch
            ),
        )
        cells.append(
            materialize(
                union_all(cells[0], *(df for df, _ in results if df is not None))
            )
        )
        outcomes.append(
            create_literal_df(
                spark, [outcome for _, outcome in results], _OUTCOME_SCHEMA
            )
        )
    return union_all(*cells), union_all(*outcomes)


def _try_run_statement(
    guard: SqlGuard, number: int, text: str | None, max_seconds: float | None
) -> tuple[DataFrame | None, tuple]:
    """Run one statement to completion. The SQL is untrusted, so any error is caught and fails only this statement."""
    try:
        result = guard.query(text)
        with time_limit(result.sparkSession, max_seconds):
            rows = number_rows(_to_cells(result), "row_no", start=1)
        return rows.selectExpr(f"{number}L as id", "row_no", "inline(cells)"), (
            number,
            rows.count(),
            None,
            None,
        )
    except RejectedStatementError as error:
        rejection = error
    except Exception as error:
        rejection = RejectedStatementError(
            "timeout" if isinstance(error, TimeLimitError) else "failed",
            get_error_summary(error),
        )
    log.info("Statement %d is refused: %s", number, rejection)
    return None, (number, None, rejection.reason, rejection.detail)


def _to_cells(result: DataFrame) -> DataFrame:
    names = [f"column_{column_no}" for column_no in range(1, len(result.columns) + 1)]
    cells = []
    for column_no, (name, field) in enumerate(
        zip(names, result.schema, strict=True), 1
    ):
        number_value, text_value = (
            (name, "null")
            if isinstance(field.dataType, NumericType)
            else ("null", name)
        )
        values = f"double({number_value}) as number_value, string({text_value}) as text_value"
        cells.append(f"struct({column_no} as column_no, {values})")
    return result.toDF(*names).selectExpr(f"array({', '.join(cells)}) as cells")


def _build_results(cells: DataFrame, statuses: DataFrame, id_column: str) -> DataFrame:
    """Return all result cells, plus one placeholder cell for each statement without result rows."""
    placeholders = statuses.where("coalesce(n_rows, 0) = 0").selectExpr(
        "id", "0L as row_no", "0 as column_no", "status"
    )
    return union_all(
        placeholders, cells.withColumn("status", F.lit("ok"))
    ).withColumnRenamed("id", id_column)
