"""Aggregate and metric expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringwatch.schema import GRAPH_FEATURES

ALERT_THRESHOLD = 0.5
# Scores are compared at this precision so that floating-point summation order cannot affect ties.
SCORE_DECIMALS = 9


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def fraud_count() -> Column:
    return F.expr("count_if(isfraud = 1)")


def fraud_amount() -> Column:
    """Return the total amount of the transactions labelled as fraud."""
    return total(F.expr("if(isfraud = 1, transactionamt, null)"))


def pair_count(size_col: str) -> Column:
    """Return the number of unordered pairs (n choose 2) for the group size in ``size_col``."""
    return F.expr(f"bigint({size_col}) * ({size_col} - 1) div 2")


def predicted_fraud(probability_col: str = "fraud_probability") -> Column:
    return (F.col(probability_col) >= ALERT_THRESHOLD).cast("int")


def rounded_score() -> Column:
    return F.round("fraud_probability", SCORE_DECIMALS)


def is_graph_feature() -> Column:
    return F.col("feature").isin(*GRAPH_FEATURES)
