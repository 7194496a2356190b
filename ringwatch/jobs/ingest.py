"""Publish the ledger: the narrow core tables for linking and lookups, and the wide table for modelling."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from ringwatch import schema
from ringwatch.execution import run_concurrently, materialize, estimate_sort_partitions
from ringwatch.jobs import feeds
from ringwatch.operators import cleaning, corrections, deliveries, discovery
from ringwatch.operators.deliveries import IDENTITY_FEED, TRANSACTION_FEED, Feed
from ringwatch.operators.keyed import require_unique, spread_copies
from ringwatch.sources import catalog
from ringwatch.sources.warehouse import Draft, Table, Warehouse

log = logging.getLogger(__name__)

# Input metadata for a ledger built from delivered files. Changes to the raw feeds do not invalidate such a ledger.
FILE_INPUT_METADATA = {"inputs": "delivered files"}


def ingest_feeds(
    warehouse: Warehouse, raw_transactions: DataFrame, raw_identity: DataFrame
) -> None:
    """Rebuild the ledger from the cleaned raw transaction and identity feeds, reapplying all merged deliveries."""
    identity_partitions = estimate_sort_partitions(
        raw_identity, len(raw_identity.columns)
    )
    digest_bounds = materialize(
        cleaning.compute_identity_digest_bounds(raw_identity, identity_partitions)
    )
    n_partitions = estimate_sort_partitions(
        raw_transactions, len(raw_transactions.columns) + len(raw_identity.columns)
    )
    transactions = cleaning.clean_transactions(
        spread_copies(raw_transactions, ["transactionid"], n_partitions)
    )
    quarantine = {
        catalog.QUARANTINED_TRANSACTIONS: cleaning.get_fractional_code_transactions(
            raw_transactions
        ),
        catalog.QUARANTINED_IDENTITY: cleaning.get_conflicting_identity(
            raw_identity, digest_bounds
        ),
    }

    def apply_corrections(df: DataFrame, feed: Feed) -> DataFrame:
        if not warehouse.has(lines_table := catalog.DELIVERED_LINES_BY_FEED[feed.name]):
            return df
        return corrections.overlay(
            df, corrections.fold_lines(warehouse.read(lines_table), feed), feed
        )

    known_feeds = transaction_feed, identity_feed = feeds.stored_feeds(warehouse)
    identity = apply_corrections(
        cleaning.get_consistent_identity(digest_bounds), identity_feed
    )
    _publish_ledger(
        warehouse,
        apply_corrections(transactions, transaction_feed),
        identity,
        quarantine,
        known_feeds,
        n_partitions,
    )


def ingest_deliveries(warehouse: Warehouse, lines: DataFrame) -> None:
    """Rebuild the ledger from ``lines`` only, keeping the latest version of each transaction and identity record."""
    parsed_transactions, parsed_identity = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            deliveries.parse_lines(
                lines, TRANSACTION_FEED, list(TRANSACTION_FEED.features)
            )
        ),
        lambda: materialize(
            deliveries.parse_lines(lines, IDENTITY_FEED, list(IDENTITY_FEED.features))
        ),
    )
    audit_tables = {
        catalog.QUARANTINED_LINES: deliveries.get_rejected_lines(
            parsed_transactions, parsed_identity
        )
    }
    for feed, parsed in (
        (TRANSACTION_FEED, parsed_transactions),
        (IDENTITY_FEED, parsed_identity),
    ):
        audit_tables[catalog.DELIVERED_LINES_BY_FEED[feed.name]] = (
            corrections.decisive_lines(corrections.with_layout(parsed, feed))
        )
    helper_columns = (*deliveries.VERSION_COLUMNS, "texts")
    n_partitions = estimate_sort_partitions(lines, len(parsed_transactions.columns))
    transactions = deliveries.get_latest_transactions(
        parsed_transactions, n_partitions
    ).drop(*helper_columns)
    identity = deliveries.get_latest_identity(parsed_identity, n_partitions).drop(
        *helper_columns
    )
    with warehouse.based_on("ingest", FILE_INPUT_METADATA):
        _publish_ledger(
            warehouse,
            transactions,
            identity,
            audit_tables,
            feeds.DECLARED_FEEDS,
            n_partitions,
        )


def ingest_discovering(warehouse: Warehouse, lines: DataFrame) -> None:
    """Rebuild the ledger from ``lines`` only, extending the core schema with the columns found in the headers.

    The latest line for each id replaces the entire record. Later merges follow the same rule and continue to evolve
    the schema.
    """

    def load_feed(base_feed: Feed) -> tuple[Feed, DataFrame, DataFrame]:
        feed, parsed = feeds.parse_delivery(
            lines, discovery.with_header_columns(base_feed, lines)
        )
        return (
            feed,
            parsed,
            materialize(
                corrections.decisive_lines(corrections.with_layout(parsed, feed))
            ),
        )

    loaded = run_concurrently(
        warehouse.spark,
        *(partial(load_feed, base_feed) for base_feed in feeds.OPEN_FEEDS),
    )
    audit_tables = {
        catalog.DELIVERED_LINES_BY_FEED[feed.name]: latest_lines
        for feed, _, latest_lines in loaded
    }
    audit_tables[catalog.QUARANTINED_LINES] = deliveries.get_rejected_lines(
        *(parsed for _, parsed, _ in loaded)
    )
    tables = [
        corrections.as_records(corrections.fold_lines(latest_lines, feed), feed)
        for feed, _, latest_lines in loaded
    ]
    with warehouse.based_on("ingest", FILE_INPUT_METADATA):
        _publish_ledger(
            warehouse, *tables, audit_tables, tuple(feed for feed, _, _ in loaded)
        )


def publish_core_tables(
    warehouse: Warehouse, transactions: DataFrame, identity: DataFrame
) -> None:
    """Overwrite only the two core tables, which are all that the graph and analyst queries need."""
    with warehouse.draft() as draft:
        run_concurrently(
            warehouse.spark,
            lambda: replace_transactions(draft, transactions),
            lambda: _replace_identity(draft, identity),
        )


def replace_transactions(
    draft: Draft, transactions: DataFrame, weeks: set[int] | None = None
) -> DataFrame:
    """Overwrite the core transaction table, or the given week partitions, and check the written keys are unique."""
    written = draft.replace(
        catalog.TRANSACTIONS, transactions.select(*schema.LEDGER_COLUMNS), weeks
    )
    require_unique(written, "transactionid", catalog.TRANSACTIONS.name)
    return written


def _replace_identity(draft: Draft, identity: DataFrame) -> DataFrame:
    """Overwrite the core identity table and check the written keys are unique."""
    written = draft.replace(catalog.IDENTITY, identity.select(*schema.CORE_IDENTITY))
    require_unique(written, "transactionid", catalog.IDENTITY.name)
    return written


def _publish_ledger(
    warehouse: Warehouse,
    transactions: DataFrame,
    identity: DataFrame,
    audit_tables: dict[Table, DataFrame],
    known_feeds: tuple[Feed, Feed],
    n_partitions: int | None = None,
) -> None:
    """Commit the core and wide tables together with ``audit_tables`` (quarantined rows and delivered lines).

    ``n_partitions`` is the partition count used to clean the transactions. Reusing it as the wide table's bucket count
    avoids a shuffle.
    """
    with warehouse.draft() as draft:

        def write_transactions() -> DataFrame:
            wide_df = cleaning.build_wide_table(transactions, identity)
            return replace_transactions(
                draft,
                draft.replace(
                    catalog.TRANSACTIONS_FULL, wide_df, n_buckets=n_partitions
                ),
            )

        core_transactions, core_identity, _ = run_concurrently(
            warehouse.spark,
            write_transactions,
            lambda: _replace_identity(draft, identity),
            lambda: draft.replace_all(
                {catalog.IDENTITY_FULL: identity, **audit_tables}
            ),
        )
        counts = (
            cleaning.with_fraud_rate(
                cleaning.compute_ledger_counts(core_transactions, core_identity)
            )
            .first()
            .asDict()
        )
        feeds.record_feeds(draft, known_feeds)
        draft.finish("ingest", **counts)
    log.info("Published the ledger to %s: %s", warehouse.root, counts)
