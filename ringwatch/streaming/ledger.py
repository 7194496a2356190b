"""Streaming jobs for the payment and device feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch import schema
from ringwatch.execution import run_concurrently, materialize
from ringwatch.functions.measures import fraud_count, total
from ringwatch.operators import cleaning, linking
from ringwatch.operators.deliveries import TRANSACTION_FEED
from ringwatch.operators.keyed import union_all
from ringwatch.operators.linking import DEFAULT_RULES
from ringwatch.sources import catalog
from ringwatch.sources.warehouse import Table
from ringwatch.streaming.base import PAYMENT_BUCKET, StreamJob

PAYMENT_KEY = ("transactionid",)

JOIN_STATE = Table(
    "join_state",
    "stream link-keys",
    key=PAYMENT_KEY,
    period=PAYMENT_BUCKET,
    lookups=PAYMENT_KEY,
)
LINK_KEYS = Table("link_keys", "stream link-keys", key=PAYMENT_KEY)
COUNTED_PAYMENTS = Table("counted_payments", "stream card-bursts", period="time_bucket")
CARD_WEEKS = Table(
    "card_weeks",
    "stream card-bursts",
    key=("card1", "time_bucket"),
    period="time_bucket",
)


class LedgerStream(StreamJob):
    """Appends deduplicated payments to the core table and, if present, the wide table; quarantines fractional codes."""

    name = "ledger"

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        cleaned = cleaning.clean_transactions(batch).select(*schema.LEDGER_COLUMNS)
        accepted, rejected = run_concurrently(
            batch.sparkSession,
            lambda: self.unseen(catalog.TRANSACTIONS, cleaned, PAYMENT_KEY),
            lambda: self.unseen(
                catalog.QUARANTINED_TRANSACTIONS,
                cleaning.get_fractional_code_transactions(batch),
                PAYMENT_KEY,
            ),
        )
        if self.warehouse.has(
            delivery_table := catalog.DELIVERED_LINES_BY_FEED[TRANSACTION_FEED.name]
        ):
            # A delivered correction may have moved a payment to another weekly partition, which deduplication skips.
            corrected = self.stored_matches(delivery_table, accepted, PAYMENT_KEY)
            accepted = materialize(
                accepted.join(corrected, "transactionid", "left_anti")
            )
        changes = {
            catalog.TRANSACTIONS: accepted,
            catalog.QUARANTINED_TRANSACTIONS: rejected,
        }
        if self.warehouse.has(catalog.TRANSACTIONS_FULL):
            changes[catalog.TRANSACTIONS_FULL] = self._widened(batch, accepted)
        if self.warehouse.finished("graph"):
            changes[catalog.STALE_DAYS] = accepted.select("transaction_day").distinct()
        return changes

    def _widened(self, batch: DataFrame, accepted: DataFrame) -> DataFrame:
        """Return the ``accepted`` payments conformed to the schema of the stored wide table."""
        identity = self.stored_matches(catalog.IDENTITY_FULL, accepted)
        schema_template = cleaning.narrow(
            self.warehouse.read(catalog.TRANSACTIONS_FULL), identity
        ).limit(0)
        payments = cleaning.clean_transactions(batch).join(
            accepted, "transactionid", "left_semi"
        )
        return cleaning.build_wide_table(
            union_all(schema_template, payments).select(
                *map(schema.quoted, schema_template.columns)
            ),
            identity,
        )


class LinkKeyStream(StreamJob):
    """Joins payments with device records, regardless of arrival order or delay.

    The state for each ID holds its payment, its device, and the min and max digest of its device rows. Merging state
    is order-independent. Conflicting device rows make the two digests differ, which retracts the device key.
    """

    name = "link-keys"

    @staticmethod
    def interleave(payments: DataFrame, devices: DataFrame) -> DataFrame:
        """Union the payment and device feeds into this job's input stream."""
        return union_all(
            payments.selectExpr("struct(*) as payment"),
            devices.selectExpr("struct(*) as device"),
        )

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        payments = cleaning.clean_transactions(
            batch.where("payment is not null").select("payment.*")
        ).select(
            "transactionid",
            F.struct("card1", DEFAULT_RULES.time_bucket().alias("time_bucket")).alias(
                "payment"
            ),
        )
        devices = cleaning.compute_identity_digest_bounds(
            batch.where("device is not null").select("device.*")
        )
        updates = materialize(
            union_all(
                payments, devices.select(*schema.CORE_IDENTITY, "lowest", "highest")
            )
        )
        max_exprs = [
            F.max(column).alias(column)
            for column in ("payment", *schema.DEVICE_COLUMNS, "highest")
        ]
        state = materialize(
            union_all(updates, self.stored_matches(JOIN_STATE, updates))
            .groupBy("transactionid")
            .agg(F.min("lowest").alias("lowest"), *max_exprs)
        )
        link_keys = (
            state.where("payment is not null")
            .join(
                linking.get_device_keys(cleaning.get_consistent_identity(state)),
                "transactionid",
                "left",
            )
            .select(
                "transactionid", "payment.card1", "device_key", "payment.time_bucket"
            )
        )
        return {JOIN_STATE: state, LINK_KEYS: link_keys}


class CardBurstStream(StreamJob):
    """Maintains weekly payment aggregates for each card."""

    name = "card-bursts"

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        payments = (
            cleaning.clean_transactions(batch)
            .withColumn("time_bucket", DEFAULT_RULES.time_bucket())
            .select(
                "transactionid",
                *CARD_WEEKS.key,
                "isfraud",
                "transactionamt",
                "transactiondt",
            )
        )
        new_payments = self.unseen(
            COUNTED_PAYMENTS, payments.dropna(subset=CARD_WEEKS.key), PAYMENT_KEY
        )
        increments = new_payments.groupBy(*CARD_WEEKS.key).agg(
            F.count("*").alias("n_transactions"),
            fraud_count().alias("n_fraud"),
            total("transactionamt").alias("total_amount"),
            F.min("transactiondt").alias("first_time"),
            F.max("transactiondt").alias("last_time"),
        )
        increments = materialize(increments)
        weekly_stats = (
            union_all(increments, self.stored_matches(CARD_WEEKS, increments))
            .groupBy(*CARD_WEEKS.key)
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in ("n_transactions", "n_fraud", "total_amount")
                ),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
        )
        return {
            COUNTED_PAYMENTS: new_payments.select("transactionid", "time_bucket"),
            CARD_WEEKS: weekly_stats,
        }

    def bursts(self) -> DataFrame:
        """Return card-week groups with at least two payments, flagging those too large to link as ``is_hub``."""
        weekly_stats = self.warehouse.read(CARD_WEEKS).where("n_transactions >= 2")
        return weekly_stats.selectExpr(
            "* except (first_time, last_time)",
            "last_time - first_time as span_seconds",
            f"n_transactions > {DEFAULT_RULES.max_group_size} as is_hub",
        )
