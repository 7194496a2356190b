"""Base class and shared helpers for streaming jobs.

Rows may be duplicated or arrive arbitrarily late, so no watermark can safely expire state. Jobs therefore keep
their state in warehouse tables instead of executor memory. Each micro-batch looks up the matching stored rows,
writes only new or changed rows, and commits all its tables atomically. Replaying a batch is idempotent, which
gives every job exactly-once semantics, even if its stream checkpoint is lost.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringwatch.execution import MAX_BROADCAST_BYTES, run_concurrently, materialize
from ringwatch.functions.measures import total
from ringwatch.sources.compaction import compact_tables
from ringwatch.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# State is partitioned by key range. Payment IDs are roughly chronological, so a batch touches few partitions.
PAYMENT_BUCKET = "floor(transactionid / 65536)"
_BYTES_PER_KEY = 32


class StreamJob(ABC):
    """Applies each micro-batch of a stream to ``warehouse``."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        """Return the rows to append to each table for ``batch``. Rows for keyed tables are upserted."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and trigger every ``interval``; if unset, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(lambda batch, _: self.process(batch))
            .option(
                "checkpointLocation", self.warehouse.files.uri(f"_streams/{self.name}")
            )
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> None:
        """Process all currently available input."""
        self.start(stream).awaitTermination()

    def process(self, batch: DataFrame) -> None:
        changes = self.changes(batch)
        with self.warehouse.draft() as draft:
            draft.append_all(changes)
        log.info(
            "The stream %s has committed a batch to %s.",
            self.name,
            ", ".join(table.name for table in changes),
        )
        compact_tables(self.warehouse, changes)

    def stored_matches(
        self, table: Table, df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return stored rows matching the keys in ``df``, reading only their partitions. Materialize ``df`` first."""
        if not self.warehouse.has(table):
            return df.limit(0)
        partitions, key_filter = run_concurrently(
            df.sparkSession,
            lambda: table.partitions_of(df) if table.period else None,
            lambda: build_key_filter(df, keys or table.key),
        )
        return key_filter(self.warehouse.read(table, partitions))

    def unseen(self, table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Materialize and return the rows of ``df`` whose ``keys`` are not yet in ``table``."""
        df = materialize(df)
        if not self.warehouse.has(table):
            return df
        return materialize(
            df.join(self.stored_matches(table, df, keys), list(keys), "left_anti")
        )


def build_key_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the rows whose ``keys`` occur in ``batch``.

    The batch's min/max range for the first key is pushed down to the scan. If the batch's keys are small enough
    to broadcast, the semi join also avoids shuffling the table.
    """
    batch_keys = batch.select(*keys)
    size_estimate = total(
        F.octet_length(F.concat_ws("", *keys)) + _BYTES_PER_KEY * len(keys)
    )
    min_key, max_key, n_bytes = batch_keys.agg(
        F.min(keys[0]), F.max(keys[0]), size_estimate
    ).first()
    in_range = F.col(keys[0]).between(F.lit(min_key), F.lit(max_key))
    batch_keys = (
        F.broadcast(batch_keys) if n_bytes <= MAX_BROADCAST_BYTES else batch_keys
    )
    return lambda df: df.where(in_range).join(batch_keys, list(keys), "left_semi")
