"""A folder of Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. The change becomes visible once a numbered JSON file in
``_commits`` lists that folder, so a job that fails midway leaves the last committed state readable, and
nothing is ever overwritten or deleted. Jobs may run concurrently as long as they write to different tables.
"""

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringwatch.errors import ConcurrentWriteError, MissingInputError
from ringwatch.execution import (
    run_concurrently,
    new_scratch_path,
    get_shuffle_partitions,
    create_literal_df,
)
from ringwatch.operators.keyed import get_first_per_key
from ringwatch.sources import layout
from ringwatch.sources.filesystem import FileSystem

# Periods map to partition IDs modulo this value, which bounds the size of every partition list.
PARTITION_SLOTS = 1024
_NO_PERIOD = -1
_SPLITS_PER_PERIOD = 8


@dataclass(frozen=True)
class Table:
    """Storage configuration for a table.

    Attributes:
        name: The table name, also used as its folder name.
        made_by: The job that writes the table, used in error messages.
        key: Upsert key. If set, an appended row supersedes earlier rows with the same key.
        period: SQL expression for the week number or key bucket that the table is partitioned by.
        lookups: Columns that files are clustered by, so that a filter on any one of them reads few row groups.
        rarely_changed: Whether upserts affect few rows. If so, the oldest folder is bucketed by the key, so its rows
            need no shuffle when merging upserts or joining on that key.
        compression: Parquet codec for non-bucketed files. Defaults to the session's codec.
    """

    name: str
    made_by: str
    key: tuple[str, ...] = ()
    period: str | None = None
    lookups: tuple[str, ...] = ()
    rarely_changed: bool = False
    compression: str | None = None

    def partition(self) -> Column:
        return F.expr(
            f"int(coalesce(pmod({self.period}, {PARTITION_SLOTS}), {_NO_PERIOD}))"
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition IDs of the rows in ``df``."""
        return {row[0] for row in df.select(self.partition()).distinct().collect()}


class Warehouse:
    """A snapshot of the tables under ``root``, as of this object's creation or its last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.files = FileSystem(spark, root)
        self.bases: dict[str, dict] = {}
        self._state = self._latest_state()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def finished(self, job: str) -> dict | None:
        """Return the metadata from the last completed run of ``job``, including its commit ``version``."""
        return self._state["finished"].get(job)

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data folders, relative to the root and ordered oldest first."""
        return list(self._entry(table)["folders"])

    def columns(self, table: Table) -> dict[str, str]:
        """Return the table's column names and types. A column reads as null in files written before it was added."""
        fields = StructType.fromJson(self._entry(table)["schema"])
        return {
            field.name: field.dataType.simpleString()
            for field in fields
            if field.name != "_version"
        }

    def locations(self) -> dict[str, list[str]]:
        """Return the full paths of every table's current folders. Readers need no other data folders."""
        return {
            name: list(map(self.files.uri, entry["folders"]))
            for name, entry in self._state["tables"].items()
        }

    def read(
        self,
        table: Table,
        partitions: Collection[int] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table's current rows, optionally filtered to ``partitions`` or to the keys in ``matching``."""
        folders = self.folders(table)
        if partitions is not None:
            folders = [
                folder for folder in folders if parse_partition_id(folder) in partitions
            ]
        if table.rarely_changed and len(folders) > 1:
            base, updates = (
                self.read_folders(table, paths, matching=matching)
                for paths in (folders[:1], folders[1:])
            )
            if n_buckets := parse_bucket_count(folders[0]):
                updates = updates.repartition(n_buckets, *table.key)
            return updates.unionByName(
                base.join(updates.hint("shuffle_hash"), list(table.key), "left_anti")
            )
        return self.read_folders(table, folders, matching=matching)

    def read_folders(
        self,
        table: Table,
        folders: list[str],
        schema: StructType | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given folders of a table. For a keyed table, return only the latest row per key."""
        schema = schema or StructType.fromJson(self._entry(table)["schema"])
        if not folders:
            return create_literal_df(self.spark, [], schema).drop("_version")
        if len(folders) == 1 and (n_buckets := parse_bucket_count(folders[0])):
            df = layout.read_bucketed(
                self.spark,
                self.files.full_uri(folders[0]),
                schema,
                table.key,
                n_buckets,
            )
        else:
            df = self.spark.read.schema(schema).parquet(*map(self.files.uri, folders))
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if table.key and len({parse_partition_id(folder) for folder in folders}) < len(
            folders
        ):
            df = get_first_per_key(df, table.key, [F.desc("_version")])
        return df.drop("_version") if table.key else df

    @contextmanager
    def based_on(self, job: str, basis: dict) -> Iterator[None]:
        """If ``job`` finishes within this block, record ``basis`` in the same commit."""
        self.bases[job] = {"basis": basis}
        try:
            yield
        finally:
            del self.bases[job]

    @contextmanager
    def draft(self) -> Iterator["Draft"]:
        """Stage changes and commit them atomically if the block exits without an error."""
        state = copy.deepcopy(self._state) | {"version": self._state["version"] + 1}
        yield Draft(self, state)
        while not self.files.create_if_absent(
            _commit_file_path(state["version"]), json.dumps(state)
        ):
            state = self._on_top_of_latest(state)
        self._state = state

    def _latest_state(self) -> dict:
        """Load the latest commit. Versions are contiguous, so an exponential search avoids listing every commit."""
        version, step = 0, 1
        while step:
            if self.files.exists(_commit_file_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == 0:
            return {"version": 0, "tables": {}, "finished": {}}
        return json.loads(self.files.read_text(_commit_file_path(version)))

    def _on_top_of_latest(self, draft_state: dict) -> dict:
        """Rebase a draft's changes onto the latest commit, raising if they conflict with another job's changes."""
        base, self._state = self._state, self._latest_state()
        merged = copy.deepcopy(self._state) | {"version": self._state["version"] + 1}
        for section in ("tables", "finished"):
            for name in base[section].keys() | draft_state[section].keys():
                if draft_state[section].get(name) == base[section].get(name):
                    continue
                if merged[section].pop(name, None) != base[section].get(name):
                    raise ConcurrentWriteError(
                        f"Another job has changed {name} in {self.root}; nothing was committed."
                    )
                if name in draft_state[section]:
                    merged[section][name] = draft_state[section][name]
        return merged

    def _entry(self, table: Table) -> dict:
        if not self.has(table):
            raise MissingInputError(
                f"{self.root} has no table {table.name}; run '{table.made_by}' first."
            )
        return self._state["tables"][table.name]


class Draft:
    """Staged changes that become visible on commit. Different tables may be written from different threads."""

    def __init__(self, warehouse: Warehouse, state: dict):
        self.spark = warehouse.spark
        self.version = state["version"]
        self.warehouse = warehouse
        self._state = state

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        n_buckets: int | None = None,
    ) -> DataFrame:
        """Replace the table, or only ``partitions``, with ``df`` and return the written rows.

        A bucketed table uses ``n_buckets`` buckets, defaulting to the number of shuffle partitions.
        """
        stale = [
            path
            for path in self._folders(table)
            if partitions is None or parse_partition_id(path) in partitions
        ]
        return self.replace_folders(table, df, stale, n_buckets)

    def replace_all(
        self,
        dfs_by_table: Mapping[Table, DataFrame],
        partitions: Collection[int] | None = None,
    ) -> None:
        """Replace multiple tables concurrently."""
        writes = [
            partial(self.replace, table, df, partitions)
            for table, df in dfs_by_table.items()
        ]
        run_concurrently(self.spark, *writes)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``, or upsert it if the table has a key, and return the written rows."""
        return self.replace_folders(table, df, [])

    def append_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Append to multiple tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.append, table, df) for table, df in dfs_by_table.items()),
        )

    def replace_folders(
        self,
        table: Table,
        df: DataFrame,
        stale_folders: Collection[str],
        n_buckets: int | None = None,
    ) -> DataFrame:
        """Write ``df`` in place of ``stale_folders`` and return the written rows."""
        if table.key:
            df = df.withColumn("_version", F.lit(self.version))
        retained_folders = [
            folder for folder in self._folders(table) if folder not in stale_folders
        ]
        is_bucketed = table.rarely_changed and not retained_folders
        new_folders = (
            self._write_bucketed(table, df, n_buckets)
            if is_bucketed
            else self._write(table, df)
        )
        self._state["tables"][table.name] = {
            "folders": retained_folders + new_folders,
            "schema": df.schema.jsonValue(),
        }
        return self.warehouse.read_folders(table, new_folders, df.schema)

    def read(self, table: Table) -> DataFrame:
        """Read a table that this draft has written to, including its uncommitted changes."""
        schema = StructType.fromJson(self._state["tables"][table.name]["schema"])
        return self.warehouse.read_folders(table, self._folders(table), schema)

    def withdraw(self, table: Table) -> None:
        """Unregister the table without deleting its files."""
        self._state["tables"].pop(table.name, None)

    def finish(self, job: str, **details) -> None:
        """Mark ``job`` as completed in this commit."""
        record = {
            "version": self.version,
            **details,
            **self.warehouse.bases.get(job, {}),
        }
        self._state["finished"][job] = json.loads(json.dumps(record))

    def _folders(self, table: Table) -> list[str]:
        return self._state["tables"].get(table.name, {}).get("folders", [])

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/{self.version:012d}-{uuid.uuid4().hex[:8]}"

    def _write_bucketed(
        self, table: Table, df: DataFrame, n_buckets: int | None
    ) -> list[str]:
        n_buckets = n_buckets or get_shuffle_partitions(self.spark)
        folder = f"{self._new_folder(table)}/buckets={n_buckets}"
        layout.write_bucketed(
            df, self.warehouse.files.full_uri(folder), table.key, n_buckets
        )
        return [folder]

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        fs = self.warehouse.files
        folder = self._new_folder(table)
        partition_by = ["part"] if table.period else []
        if table.period:
            df = df.withColumn("part", table.partition())
        if table.lookups:
            writer = layout.clustered_writer(df, table.lookups, partition_by)
        elif table.period:
            # Salt each period to spread it across tasks; rebalancing merges small partitions and splits large ones.
            salted = df.withColumn(
                "_salt", F.expr(f"pmod(xxhash64(*), {_SPLITS_PER_PERIOD})")
            )
            writer = (
                salted.hint("rebalance", "part", "_salt")
                .drop("_salt")
                .write.partitionBy("part")
            )
        else:
            writer = df.write
        writer.parquet(fs.uri(folder), compression=table.compression)
        if not table.period:
            return [folder]
        return [
            f"{folder}/{name}" for name in fs.names(folder) if name.startswith("part=")
        ]


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def slot_of(period: int | None) -> int:
    """Return the partition ID for a period."""
    return _NO_PERIOD if period is None else period % PARTITION_SLOTS


def parse_partition_id(folder: str) -> int | None:
    """Parse the partition ID from a folder path, or return None if the table is unpartitioned."""
    return _parse_int_after("/part=", folder)


def parse_bucket_count(folder: str) -> int | None:
    """Parse the bucket count from a folder path, or return None if the folder is not bucketed."""
    return _parse_int_after("/buckets=", folder)


def _parse_int_after(separator: str, folder: str) -> int | None:
    _, found, suffix = folder.rpartition(separator)
    return int(suffix) if found else None
