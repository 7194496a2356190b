"""Day and week bucketing for transaction timestamps, which are seconds since an unspecified epoch."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7


def floor_div(column: str, divisor: int | str) -> Column:
    """Floor-divide an integer column by a positive divisor. Exact for all 64-bit values, including negative ones."""
    return F.expr(f"{column} div {divisor} - if({column} % {divisor} < 0, 1, 0)")


def transaction_day() -> Column:
    return floor_div("transactiondt", SECONDS_PER_DAY)


def time_bucket(window_days: int | str = DAYS_PER_WEEK) -> Column:
    """Return the index of the tumbling window that contains ``transaction_day``. Window 0 starts on day 0."""
    return floor_div("transaction_day", window_days)
