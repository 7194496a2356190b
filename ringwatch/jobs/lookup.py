"""Investigator lookups on the stored core tables, by card, billing region or purchaser email domain."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import materialize_columnar, create_literal_df
from ringwatch.functions.periods import DAYS_PER_WEEK
from ringwatch.operators import linking, lookups
from ringwatch.operators.questions import RECENT_DAYS
from ringwatch.sources import catalog
from ringwatch.sources.warehouse import Warehouse, slot_of

N_CASES = 10


def find_payments(
    warehouse: Warehouse,
    cards: Collection[int] = (),
    regions: Collection[int] = (),
    domains: Collection[str] = (),
) -> DataFrame:
    """Return one row per payment matching any of the cards, regions or domains, left-joined to its identity record.

    Domains are stored in lower case. The filters are pushed down into a single scan. If few payments match, their ids
    are also pushed down into the identity scan.
    """
    predicate = lookups.is_any_of(
        {"card1": cards, "addr1": regions, "p_emaildomain": domains}
    )
    payments = materialize_columnar(
        warehouse.read(catalog.TRANSACTIONS).where(predicate)
    )
    identity = lookups.prefilter_by_keys(
        warehouse.read(catalog.IDENTITY), payments, "transactionid"
    )
    return payments.join(identity, "transactionid", "left")


def get_case_histories(warehouse: Warehouse, n_cases: int = N_CASES) -> DataFrame:
    """Summarize prior activity on the card, region and domain of each of the ``n_cases`` most recent frauds."""
    entity_columns = catalog.TRANSACTIONS.lookups
    payments = warehouse.read(catalog.TRANSACTIONS)
    frauds = payments.where("isfraud = 1").select(
        "transactionid", "transactiondt", *entity_columns
    )
    cases = frauds.orderBy(
        F.desc_nulls_last("transactiondt"), F.desc("transactionid")
    ).take(n_cases)
    related = find_payments(
        warehouse, *([case[column] for case in cases] for column in entity_columns)
    )
    keyed = related.withColumn("device_key", linking.device_key())
    return lookups.summarize_prior_activity(
        keyed, create_literal_df(warehouse.spark, cases, frauds.schema), entity_columns
    )


def fraud_card_history(warehouse: Warehouse, days: int = RECENT_DAYS) -> DataFrame:
    """Return all payments of cards with a fraud in the ledger's last ``days`` days, with their recent fraud count."""
    frauds = get_recent_payments(warehouse, days).where(
        "isfraud = 1 and card1 is not null"
    )
    fraud_counts = materialize_columnar(
        frauds.groupBy("card1").agg(F.count("*").alias("n_recent_frauds"))
    )
    columns = (
        "transactionid",
        "card1",
        "addr1",
        "p_emaildomain",
        "transaction_day",
        "transactionamt",
        "isfraud",
    )
    return lookups.lookup_join(
        warehouse.read(catalog.TRANSACTIONS), fraud_counts, "card1"
    ).select(*columns, "n_recent_frauds")


def get_recent_payments(warehouse: Warehouse, days: int) -> DataFrame:
    """Return the payments from the ledger's last ``days`` days, reading only the relevant week partitions."""
    last_day = (
        warehouse.read(catalog.TRANSACTIONS).agg(F.max("transaction_day")).first()[0]
    )
    if last_day is None:
        return warehouse.read(catalog.TRANSACTIONS, ())
    weeks = range((last_day - days + 1) // DAYS_PER_WEEK, last_day // DAYS_PER_WEEK + 1)
    return warehouse.read(catalog.TRANSACTIONS, set(map(slot_of, weeks))).where(
        F.col("transaction_day") > last_day - days
    )
