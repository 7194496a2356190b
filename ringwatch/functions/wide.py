"""Helpers for building expressions over hundreds of columns with a single call into Spark per expression."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array_literal(values: Sequence[str]) -> Column:
    """Return a string array expression that the optimizer constant-folds into a literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def array_literal_sql(values: Sequence[float | None], sql_type: str) -> str:
    """Return SQL for a constant array of these exact values. It is a single plan node regardless of length."""
    return f"from_json('{json.dumps(list(values))}', 'array<{sql_type}>')"


def double_array_sql(element_exprs: Sequence[str]) -> str:
    """Return SQL that builds an ``array<double>`` from the given SQL expressions."""
    return f"cast(array({', '.join(element_exprs)}) as array<double>)"


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that the optimizer cannot inline it into every downstream reference."""
    return F.explode_outer(F.array(expr))
