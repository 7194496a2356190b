"""An index of previously seen lines, stored as levelled, sorted runs of line hashes (like an LSM tree).

Each run is a Parquet table of ``(line_hash, n_docs, keeper)``, bucketed and sorted by hash. All runs use the same
bucketing, so Spark can sort-merge join them with a batch without shuffling the runs.
"""

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.errors import ConcurrentWriteError
from ringwatch.execution import get_shuffle_partitions
from ringwatch.sources.filesystem import FileSystem

RUNS_PER_LEVEL = 3
_RUN_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"


class LineIndex:
    """A line index stored in ``index_dir``, loaded if it already exists. Supports a single writer at a time.

    Live runs are listed in an atomically written manifest, so an interrupted write leaves the index unchanged.
    Runs replaced by compaction stay on disk for readers that still use them.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, runs_per_level: int = RUNS_PER_LEVEL
    ):
        if runs_per_level < 2:
            raise ValueError("Compaction needs at least 2 runs per level.")
        self._spark = spark
        self._files = FileSystem(spark, index_dir)
        self._runs_per_level = runs_per_level
        self._state = {
            "n_buckets": get_shuffle_partitions(spark),
            "batches": [],
            "levels": [],
        }
        if manifests := [
            name for name in self._files.names("manifests") if name.endswith(".json")
        ]:
            self._state = json.loads(
                self._files.read_text(f"manifests/{manifests[-1]}")
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of runs in each level, newest level first."""
        return [len(level) for level in self._state["levels"]]

    def add(self, batch_id: str, lines_df: DataFrame) -> None:
        """Add a batch of ``lines_df(doc_id, line_hash)``, skipping it if ``batch_id`` is already committed.

        The documents must not appear in any other batch. New hashes are found by a sort-merge anti join against every
        run, and their ``keeper`` is the largest doc_id in the batch that contains the line. Existing hashes only have
        their counts increased. A full level is compacted into a single run in the next level.
        """
        if batch_id in self._state["batches"]:
            return
        pairs = (
            lines_df.select("line_hash", F.col("doc_id").cast("bigint"))
            .where("line_hash is not null")
            .distinct()
        )
        counts = pairs.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        new_df = reduce(
            lambda acc, run: acc.join(run.hint("merge"), "line_hash", "left_anti"),
            self._runs(),
            counts,
        )
        entries_df = counts.drop("keeper").join(
            new_df.drop("n_docs").hint("merge"), "line_hash", "left"
        )

        levels = []
        pending_runs = [self._write(entries_df)]
        for level in self._state["levels"]:
            runs = level + pending_runs
            is_full = len(runs) >= self._runs_per_level
            pending_runs = (
                [self._write(_merge_runs(*map(self._read, runs)))] if is_full else []
            )
            levels.append([] if is_full else runs)
        self._commit(batch_id, [*levels, pending_runs] if pending_runs else levels)

    def entries(self) -> DataFrame:
        """Return one row per ``line_hash`` with its document count (``n_docs``) and retaining doc_id (``keeper``)."""
        return _merge_runs(
            *(self._runs() or [self._spark.createDataFrame([], _RUN_SCHEMA)])
        )

    def _runs(self) -> list[DataFrame]:
        return [
            self._read(run_name)
            for level in self._state["levels"]
            for run_name in level
        ]

    def _commit(self, batch_id: str, levels: list[list[str]]) -> None:
        state = self._state | {
            "batches": [*self._state["batches"], batch_id],
            "levels": levels,
        }
        if not self._files.create_if_absent(
            f"manifests/{len(state['batches']):010d}.json", json.dumps(state)
        ):
            raise ConcurrentWriteError("Another writer has added to the line index.")
        self._state = state

    def _write(self, df: DataFrame) -> str:
        # Spark only supports bucketing for catalog tables. The table is external, so dropping it keeps the files.
        run_name = f"line_run_{uuid.uuid4().hex}"
        n_buckets = self._state["n_buckets"]
        writer = (
            df.repartition(n_buckets, "line_hash")
            .write.bucketBy(n_buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.saveAsTable(run_name, format="parquet", path=self._files.uri(run_name))
        self._spark.sql(f"DROP TABLE {run_name}")
        return run_name

    def _read(self, run_name: str) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        location = self._files.uri(run_name).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {self._state['n_buckets']} BUCKETS LOCATION '{location}'"
        )
        run_df = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return run_df


def _merge_runs(*runs: DataFrame) -> DataFrame:
    """Merge runs into one row per hash using sort-merge joins.

    A union followed by a groupBy would give wrong results: Spark 4.1 treats a union of bucketed scans as still
    bucketed, but processes each scan's buckets in separate partitions.
    """

    def merge_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        renamed_right = right.selectExpr(
            "line_hash", "n_docs as other_docs", "keeper as other_keeper"
        )
        return left.join(renamed_right.hint("merge"), "line_hash", "full").selectExpr(
            "line_hash",
            "coalesce(n_docs, 0) + coalesce(other_docs, 0) as n_docs",
            "coalesce(keeper, other_keeper) as keeper",
        )

    return reduce(merge_pair, runs)
