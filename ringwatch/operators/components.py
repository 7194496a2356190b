"""Exact connected components by contraction within hash buckets.

The graph is stored as *clusters*: sets of vertices known to be connected, each identified by a representative member.
Each pass hash-partitions the membership rows into buckets by vertex. Clusters that overlap within a bucket are merged,
and their representatives become the vertices of the next pass. Representatives are chosen at random, which shrinks any
graph by a constant factor per pass, regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).

A vertex receives at most one row from each bucket of the previous pass, and totals are aggregated incrementally, so
neither a high-degree vertex nor a large component is ever collected in a single task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import materialize, estimate_partitions_for_size
from ringwatch.functions.randomness import lot, hash_keys
from ringwatch.operators.keyed import spread

MAX_ROWS_PER_TASK = 500_000
MIN_BUCKETS = 8
# The representative's row also stores the cluster's member count and size.
_MEMBER_COLUMNS = (
    "vertex bigint, cluster bigint, n_members bigint, size bigint, label bigint"
)


def connected_components(
    edges: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Label the vertices of ``edges(a, b, size, label)``. Each row connects ``a`` and ``b``; self-loops are allowed.

    Returns ``(vertex, component_id, component_size)``: the minimum ``label`` and the sum of ``size`` over all edges in
    the vertex's component. A bucket holds at most about ``max_rows_per_task`` rows, and only an eighth to a quarter of
    the graph even when the graph is small.
    """
    members = materialize(
        edges.select("a", "b", "size", "label").mapInArrow(
            _cluster_batches, _MEMBER_COLUMNS
        )
    )
    n_rows = n_initial_rows = members.count()
    # Buckets are assigned to tasks by hash, so double the size estimate to allow for skew.
    n_partitions = estimate_partitions_for_size(
        edges.sparkSession, 2 * n_rows * len(members.columns)
    )
    passes = []
    while n_rows:
        n_buckets = max(
            math.ceil(n_rows / max_rows_per_task),
            MIN_BUCKETS * n_rows // n_initial_rows,
        )
        passes.append(
            materialize(
                _contract_clusters(
                    members, n_buckets, n_partitions, seed=len(passes) + 1
                )
            )
        )
        members = passes[-1].where("state = 'open'")
        n_rows = members.count()

    labels = _labels(passes.pop() if passes else members)
    for contracted in reversed(passes):
        # Propagate labels with the bucket in the join key, which splits up clusters that span many buckets.
        representatives = contracted.where(
            "state = 'open' and vertex = cluster"
        ).select("bucket", "vertex", "cluster")
        merged = contracted.where("state = 'merged'").select(
            "bucket", "vertex", "cluster"
        )
        labelled = (
            spread(representatives, ["vertex"], n_partitions)
            .join(labels.hint("merge"), "vertex")
            .drop("vertex")
        )
        join_keys = ["bucket", "cluster"]
        propagated = spread(merged, join_keys, n_partitions).join(
            labelled.hint("merge"), join_keys
        )
        labels = _labels(contracted.where("state = 'finished'")).unionByName(
            propagated.drop("bucket", "cluster")
        )
    return labels


def compute_component_ids(pairs: DataFrame) -> DataFrame:
    """Return ``(vertex, component_id)`` for each vertex in ``pairs(a, b)``. The id is the smallest reachable vertex."""
    edges = pairs.selectExpr("a", "b", "0L as size", "least(a, b) as label")
    return connected_components(edges).drop("component_size")


def find_local_roots(n_vertices: int, edges: np.ndarray) -> np.ndarray:
    """Find each vertex's smallest reachable vertex within a task. ``edges`` is a 2-by-n array of endpoints."""
    root = np.arange(n_vertices)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _labels(finished: DataFrame) -> DataFrame:
    return finished.selectExpr(
        "vertex", "label as component_id", "size as component_size"
    )


class _LocalGraph:
    """Connected components and their totals for a bounded edge table with endpoint columns ``src`` and ``dst``."""

    def __init__(self, edges: pa.Table | pa.RecordBatch, src: str, dst: str):
        self.ids, ends = np.unique(
            np.concatenate([edges[src].to_numpy(), edges[dst].to_numpy()]),
            return_inverse=True,
        )
        self.ends = ends.reshape(2, -1)
        self.root = find_local_roots(len(self.ids), self.ends)
        self._label = np.full(len(self.ids), np.iinfo(np.int64).max)
        self._size, self._head, self._n_members = np.zeros((3, len(self.ids)), np.int64)
        np.minimum.at(self._label, self.root[self.ends[0]], edges["label"].to_numpy())
        np.add.at(self._size, self.root[self.ends[0]], edges["size"].to_numpy())

    def form_clusters(self, members: np.ndarray, seed: int) -> pa.Table:
        """Group ``members`` into one cluster per component, represented by the member with the lowest seeded hash."""
        sorted_members = members[
            np.argsort(hash_keys(hash_keys(self.ids[members]) + np.uint64(seed)))
        ]
        roots, first_indices, counts = np.unique(
            self.root[sorted_members], return_index=True, return_counts=True
        )
        self._head[roots], self._n_members[roots] = (
            sorted_members[first_indices],
            counts,
        )
        return self.rows(members, with_totals=members == self._head[self.root[members]])

    def rows(
        self, vertices: np.ndarray, with_totals: np.ndarray | bool = True
    ) -> pa.Table:
        root = self.root[vertices]
        return pa.table(
            {
                "vertex": self.ids[vertices],
                "cluster": self.ids[self._head[root]],
                "n_members": self._n_members[root] * with_totals,
                "size": self._size[root] * with_totals,
                "label": self._label[root],
            }
        )


def _cluster_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        graph = _LocalGraph(edges, "a", "b")
        yield from graph.form_clusters(np.arange(len(graph.ids)), seed=0).to_batches()


def _contract_clusters(
    members: DataFrame, n_buckets: int, n_partitions: int | None, seed: int
) -> DataFrame:
    """Run one contraction pass. Each vertex is ``finished`` or ``merged`` into a new cluster of ``open`` members."""

    def contract_bucket(rows: pa.Table) -> pa.Table:
        graph = _LocalGraph(rows, "vertex", "cluster")
        vertices, clusters = map(np.unique, graph.ends)
        incomplete = np.flatnonzero(
            np.bincount(graph.ends[1], rows["n_members"].to_numpy() - 1)
        )
        is_active = np.isin(graph.root, graph.root[incomplete])
        rows_by_state = {
            "open": graph.form_clusters(clusters[is_active[clusters]], seed),
            "merged": graph.rows(vertices[is_active[vertices]]),
            "finished": graph.rows(vertices[~is_active[vertices]]),
        }
        result = pa.concat_tables(
            table.append_column("state", pa.repeat(state, len(table)))
            for state, table in rows_by_state.items()
        )
        return result.append_column("bucket", pa.repeat(rows["bucket"][0], len(result)))

    bucketed = members.withColumn(
        "bucket", F.pmod(lot(seed, "vertex"), F.lit(n_buckets))
    )
    buckets = spread(bucketed, ["bucket"], n_partitions).groupBy("bucket")
    return buckets.applyInArrow(
        contract_bucket, f"{_MEMBER_COLUMNS}, state string, bucket bigint"
    )
