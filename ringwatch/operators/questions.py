"""Common fraud analysis queries on the core ``transactions`` and ``identity`` tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = 30
LARGE_AMOUNT = 500

RECENT_RISKY_TRANSACTIONS = """
    SELECT transactionid, transaction_day, transactionamt, productcd, card1, p_emaildomain,
           ROW_NUMBER() OVER (ORDER BY transactiondt DESC NULLS LAST, transactionid DESC) AS position
    FROM (SELECT * FROM transactions
          WHERE isfraud = 1
          ORDER BY transactiondt DESC NULLS LAST, transactionid DESC
          LIMIT 10) newest
"""

FRAUD_COUNT = "SELECT COUNT(*) AS n_fraud FROM transactions WHERE isfraud = 1"

TOP_FRAUD_DOMAINS = """
    SELECT p_emaildomain, ROW_NUMBER() OVER (ORDER BY n_fraud DESC, p_emaildomain) AS position, n_fraud
    FROM (SELECT p_emaildomain, COUNT(*) AS n_fraud
          FROM transactions
          WHERE isfraud = 1
          GROUP BY p_emaildomain
          ORDER BY n_fraud DESC, p_emaildomain
          LIMIT 5) leaders
"""

FRAUD_BY_DEVICE = """
    SELECT devicetype, deviceinfo,
           COUNT(*) AS n_transactions,
           COUNT_IF(isfraud = 1) AS n_fraud,
           COUNT(DISTINCT card1) AS n_cards,
           AVG(isfraud) AS fraud_rate,
           SUM(CASE WHEN isfraud = 1 THEN COALESCE(transactionamt, 0) ELSE 0 END) AS fraud_amount
    FROM transactions JOIN identity USING (transactionid)
    GROUP BY devicetype, deviceinfo
"""


def large_recent_frauds(
    transactions: DataFrame,
    amount_threshold: float = LARGE_AMOUNT,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return fraudulent transactions above ``amount_threshold`` from the last ``days`` days of the data."""
    large_frauds_df = transactions.where(
        _is_recent_fraud(transactions, days)
        & (F.col("transactionamt") > amount_threshold)
    )
    return large_frauds_df.select(
        "transactionid",
        "transaction_day",
        "transactionamt",
        "productcd",
        "card1",
        "p_emaildomain",
    )


def _is_recent_fraud(transactions: DataFrame, days: int) -> Column:
    latest_day = transactions.agg(F.max("transaction_day")).scalar()
    return (F.col("isfraud") == 1) & (F.col("transaction_day") > latest_day - days)
