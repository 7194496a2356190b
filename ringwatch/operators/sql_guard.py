"""Run untrusted SQL read-only against a fixed set of tables.

A statement must pass three independent checks before execution: lexical validation, validation of the parsed plan
produced by Spark's own parser, and validation of the analyzed plan. Parsing and analysis use an isolated session, so
the caller's views, functions and configuration are inaccessible. A statement that is safe must then also pass the
cost checks in :mod:`admission`.
"""

import re
import uuid
from collections.abc import Iterator, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ringwatch.errors import RejectedStatementError
from ringwatch.execution import create_literal_df
from ringwatch.functions import sql_text
from ringwatch.operators.admission import DEFAULT_LIMITS, CostLimits, admit, items
from ringwatch.operators.sql_audit import SqlParser, get_error_summary, with_verdict

ROW_LIMIT = 100

# Allowlist of read-only parsed plan nodes. A statement containing any other node is rejected.
_QUERY_NODES = frozenset(
    """Aggregate Distinct Except Filter Generate GlobalLimit Intersect Join LateralJoin LocalLimit LocalRelation
    Offset OneRowRelation Pivot Project ResolvedInlineTable Sample Sort SubqueryAlias Union Unpivot UnresolvedHaving
    UnresolvedInlineTable UnresolvedRelation UnresolvedSubqueryColumnAliases UnresolvedWith
    WithWindowDefinition""".split()
)
_SUBQUERIES = frozenset(
    "Exists FunctionTableSubqueryArgumentExpression LateralSubquery ListQuery ScalarSubquery".split()
)
# Built-in functions that execute code on the host or expose information about it.
_HOST_FUNCTIONS = frozenset(
    """java_method reflect try_reflect input_file_name input_file_block_start input_file_block_length
    current_user session_user user version""".split()
)
# Analyzed plan leaves that only contain data defined by the statement itself.
_LITERAL_LEAVES = frozenset(
    "CTERelationRef LocalRelation OneRowRelation ResolvedInlineTable UnionLoopRef".split()
)
# Analyzed plan nodes that can appear between the root of a query and its aggregation.
_WRAPPER_NODES = frozenset(
    "Distinct Filter GlobalLimit LocalLimit Offset Project Sort Window WithCTE".split()
)
_SET_OPERATIONS = frozenset("Except Intersect Union".split())


class SqlGuard:
    """Runs read-only queries on ``tables`` and rejects everything else. ``limits=None`` disables cost checks."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        row_limit: int = ROW_LIMIT,
        limits: CostLimits | None = DEFAULT_LIMITS,
    ):
        self._caller = next(iter(tables.values())).sparkSession
        self._row_limit = row_limit
        self._limits = limits
        self._tables = frozenset(name.lower() for name in tables)
        self._reader = SqlParser(self._caller)
        self._session = self._reader.session
        for name, df in tables.items():
            _rebind_to_session(df, self._session).createTempView(name)
        builtin_functions = self._session.sql("show system functions").collect()
        self._functions = {row.function for row in builtin_functions} - _HOST_FUNCTIONS

    def query(self, text: str | None) -> DataFrame:
        """Validate the statement and return its result as a lazy DataFrame, or raise :class:`RejectedStatementError`.

        The result is limited to ``row_limit`` rows unless the outermost query groups or aggregates. A set operation
        counts as an aggregation if all of its branches do.
        """
        reason = (
            with_verdict(create_literal_df(self._caller, [(text,)], "sql_text string"))
            .first()
            .reason
        )
        if reason != sql_text.OK:
            raise RejectedStatementError(reason)
        statement = _normalize_sql(text)
        self._check_parsed(self._reader.parse(statement))
        try:
            result_df = self._session.sql(statement)
        except (PySparkException, Py4JJavaError) as error:
            raise RejectedStatementError("invalid", get_error_summary(error)) from error
        analyzed_plan = result_df._jdf.queryExecution().analyzed()
        self._check_analyzed(analyzed_plan)
        if self._limits is not None:
            self._check_cost(result_df)
        return _rebind_to_session(
            (
                result_df
                if _is_aggregate_query(analyzed_plan)
                else result_df.limit(self._row_limit)
            ),
            self._caller,
        )

    def _check_cost(self, result_df: DataFrame) -> None:
        """Check the query's cost as written. The row limit would mask a Cartesian product, not make it meaningful."""
        try:
            admit(result_df, self._limits)
        except (PySparkException, Py4JJavaError) as error:
            raise RejectedStatementError("invalid", get_error_summary(error)) from error

    def _check_parsed(self, plan) -> None:
        stack = [(plan, self._tables)]
        while stack:
            stack += self._check_parsed_node(*stack.pop())

    def _check_parsed_node(
        self, node, scope: frozenset[str]
    ) -> Iterator[tuple[object, frozenset[str]]]:
        """Validate a node against the table names in ``scope``, and yield each subplan with its own scope."""
        node_type = node.nodeName()
        if node_type not in _QUERY_NODES:
            raise RejectedStatementError("not_a_query", node_type)
        if node_type == "UnresolvedRelation":
            *qualifiers, table = items(node.multipartIdentifier())
            if qualifiers or table.lower() not in scope:
                raise RejectedStatementError("other_table", node.tableName())
        if node_type == "UnresolvedWith":
            for cte in items(node.cteRelations()):
                extended_scope = scope | {cte._1().lower()}
                yield cte._2(), extended_scope if node.allowRecursion() else scope
                scope = extended_scope

        # Named window definitions are the only expressions that node.expressions() does not return.
        is_window_definition = node_type == "WithWindowDefinition"
        expressions = (
            node.windowDefinitions().values().toList()
            if is_window_definition
            else node.expressions()
        )
        for name, expression in _walk_expressions(expressions):
            if name == "ExpressionWithUnresolvedIdentifier":
                raise RejectedStatementError("function", "a computed name")
            if (
                name == "UnresolvedFunction"
                and expression.nameParts().mkString(".").lower() not in self._functions
            ):
                raise RejectedStatementError(
                    "function", expression.nameParts().mkString(".")
                )
            if name in _SUBQUERIES:
                yield expression.plan(), scope
        for child in items(node.children()):
            yield child, scope

    def _check_analyzed(self, plan) -> None:
        """Check that the plan only reads the guard's views and calls no host function, even indirectly."""
        stack = [plan]
        while stack:
            node = stack.pop()
            node_type = node.nodeName()
            children = list(items(node.children()))
            if node_type == "View" and self._is_own(node):
                continue
            if node_type == "View" or not (children or node_type in _LITERAL_LEAVES):
                raise RejectedStatementError("other_table", node_type)
            for name, expression in _walk_expressions(node.expressions()):
                if expression.prettyName().lower() in _HOST_FUNCTIONS:
                    raise RejectedStatementError("function", expression.prettyName())
                if name in _SUBQUERIES:
                    stack.append(expression.plan())
            stack += children

    def _is_own(self, view) -> bool:
        return (
            view.isTempView()
            and view.desc().identifier().unquotedString().lower() in self._tables
        )


def _normalize_sql(text: str) -> str:
    """Strip comments and semicolons and escape backslashes, so Spark reads the SQL as lexical validation did."""

    def rewrite_token(match: re.Match) -> str:
        token = match.group()
        return {"'": token.replace("\\", "\\\\"), '"': token}.get(token[0], " ")

    return re.sub(
        f"{sql_text.COMMENT_PATTERN}|{sql_text.QUOTED_PATTERN}|;", rewrite_token, text
    )


def _is_aggregate_query(plan) -> bool:
    stack = [plan]
    while stack:
        node = stack.pop()
        if node.nodeName() in _WRAPPER_NODES:
            stack.append(node.children().last())
        elif node.nodeName() in _SET_OPERATIONS:
            stack += items(node.children())
        elif node.nodeName() != "Aggregate":
            return False
    return True


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return ``df`` bound to another session of the same Spark application."""
    view_name = f"ringwatch_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _walk_expressions(expressions) -> Iterator[tuple[str, object]]:
    """Yield ``(name, node)`` for every node in a sequence of expression trees."""
    stack = list(items(expressions))
    while stack:
        expression = stack.pop()
        yield expression.nodeName(), expression
        stack.extend(items(expression.children()))
