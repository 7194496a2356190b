"""Shared test helpers for computing expected results with DuckDB and comparing rows."""

import io
import math
from collections import defaultdict
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from ringwatch.plans import sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_duckdb_query(query: str, data_dir: str) -> list[dict]:
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table().to_pylist()


_shared_connection = cache(connect)


def expected_rows(query_name: str, data_dir: str) -> list[dict]:
    """Return the rows of the library's SQL query ``query_name``, materializing its steps as tables for reuse."""
    connection = _shared_connection(data_dir)
    for step_name, step_sql in sql.resolve_sql_steps(query_name).items():
        connection.execute(f"CREATE TABLE IF NOT EXISTS {step_name} AS {step_sql}")
    return connection.table(query_name).to_arrow_table().to_pylist()


def expected_feature_values(
    query_name: str, data_dir: str
) -> dict[int, dict[str, float]]:
    """Pivot the ``forest_cells`` or ``network_cells`` query result into ``{transactionid: {feature: value}}``."""
    feature_values = defaultdict(dict)
    for row in expected_rows(query_name, data_dir):
        feature_values[row["transactionid"]][row["feature"]] = row["value"]
    return dict(feature_values)


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows in the scanned row groups. The plan must have no shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def index_by_key(rows: DataFrame | Iterable[dict], *keys: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {expected_row}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value:.6e}" for value in values if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    if (
        isinstance(actual, list)
        and isinstance(expected, list)
        and actual
        and isinstance(actual[0], float)
    ):
        return len(actual) == len(expected) and np.allclose(
            actual, expected, rtol=tolerance, atol=tolerance
        )
    return actual == expected
