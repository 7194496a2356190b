"""Spark execution helpers: checkpointing, scratch tables, bounded collects and concurrent actions."""

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import islice
from typing import Any, Self

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringwatch.errors import InvalidDataError, RingwatchError, TimeLimitError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Controls whether Spark's shuffle file cleanup is temporarily enabled while scratch tables are written.
SHUFFLE_CLEANUP_KEY = "spark.ringwatch.releaseScratchShuffles"
_SPARK_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_PARALLEL_ACTIONS = 8
# A table that grows with the input is broadcast only if its measured size is within this limit.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Target uncompressed bytes per task when sorting a wide table.
SORT_BYTES_PER_TASK = 128 * 1024 * 1024
_BYTES_PER_VALUE = 8
# Up to this partition count, Spark's bypass-merge shuffle streams rows to disk instead of buffering them.
_BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"
# To stay within that threshold, a task may sort up to this multiple of SORT_BYTES_PER_TASK.
_MAX_PARTITIONS_PER_TASK = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must be accessible to all executors.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RingwatchError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="ringwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which survives executor loss.

    The result retains Spark's size estimate, which is far too low for data derived from a few columns of a wide
    Parquet table. Joins with tables that grow with the input therefore use a ``merge`` hint to prevent a broadcast.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_columnar(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that reads of wide tables benefit from column pruning."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "table"))


class ScratchDir:
    """Context manager for a directory of temporary tables under the shared directory.

    The directory is deleted on exit, so results must be written elsewhere before the block ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a Parquet table, which survives executor loss.

        If :data:`SHUFFLE_CLEANUP_KEY` is enabled, Spark deletes the upstream shuffle files immediately instead of at
        the next garbage collection. During the write, this also applies to other threads using the session.
        """
        conf = self._spark.conf
        if (
            conf.get(SHUFFLE_CLEANUP_KEY, "false") != "true"
            or conf.get(_SPARK_SHUFFLE_CLEANUP_KEY) == "true"
        ):
            return _write_and_reload(rows, self.new_path())
        conf.set(_SPARK_SHUFFLE_CLEANUP_KEY, True)
        try:
            return _write_and_reload(rows, self.new_path())
        finally:
            conf.set(_SPARK_SHUFFLE_CLEANUP_KEY, False)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(rows: DataFrame, n_values: int) -> int | None:
    """Estimate the partition count needed to sort ``rows``, with ``n_values`` values per row, without spilling.

    Return None if the data fits in one task. Spark sizes tasks by compressed bytes, but sparse features are many times
    larger in memory. This triggers a count, so ``rows`` should already be materialized.
    """
    return estimate_partitions_for_size(rows.sparkSession, rows.count() * n_values)


def estimate_partitions_for_size(spark: SparkSession, n_values: int) -> int | None:
    """Like :func:`estimate_sort_partitions`, for a table with a known total of ``n_values`` values.

    Above the bypass-merge threshold, each scan task buffers its entire split uncompressed, which uses far more memory
    than the sort. Partitions are therefore enlarged first, before their count is allowed to exceed the threshold.
    """
    required_partitions = math.ceil(n_values * _BYTES_PER_VALUE / SORT_BYTES_PER_TASK)
    if required_partitions <= 1:
        return None
    sc = spark.sparkContext
    target_partitions = max(required_partitions, get_shuffle_partitions(spark))
    bypass_threshold = int(sc.getConf().get(_BYPASS_MERGE_THRESHOLD_KEY, "200"))
    can_bypass = (
        sc.defaultParallelism <= bypass_threshold
        and required_partitions <= _MAX_PARTITIONS_PER_TASK * bypass_threshold
    )
    return min(target_partitions, bypass_threshold) if can_bypass else target_partitions


def has_too_few_splits(scan_df: DataFrame) -> bool:
    """Return whether a file scan has fewer input splits than the cluster's default parallelism."""
    return (
        scan_df.select(F.lit(0)).rdd.getNumPartitions()
        < scan_df.sparkSession.sparkContext.defaultParallelism
    )


def collect_if_small(rows: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``max_rows``."""
    head = rows.take(max_rows + 1)
    return head if len(head) <= max_rows else None


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising :class:`InvalidDataError` if there are more than ``max_rows``."""
    collected = collect_if_small(rows, max_rows)
    if collected is None:
        raise InvalidDataError(f"Expected at most {max_rows} {description}.")
    return collected


def iter_row_batches(rows: DataFrame, size: int) -> Iterator[list[Row]]:
    """Yield batches of up to ``size`` rows for driver-side processing, fetching one partition at a time."""
    row_iter = rows.toLocalIterator()
    while batch := list(islice(row_iter, size)):
        yield batch


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """After ``seconds``, cancel the jobs that this thread starts within the block and raise :class:`TimeLimitError`."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    done = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = seconds
        while not done.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)
            wait_seconds = 1

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeLimitError(
                f"The work was cancelled after {seconds:g} seconds."
            ) from error
        raise
    finally:
        done.set()
        sc.removeJobTag(job_tag)
