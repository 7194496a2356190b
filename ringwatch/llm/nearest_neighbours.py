"""Approximate nearest neighbour search by inner product, using a k-means tree calibrated to a target recall.

The top of the tree is fitted on a bounded sample. For each oversized leaf, a task fits a subtree on a sample of that
leaf, so the tree gets deeper as the table grows. Every vector is assigned to one leaf. Adjacent leaves are packed into
*shards* of bounded size, and a leaf that is too large is split across several. A query is routed once to each shard in
which it probes leaves. Hot shards are replicated, once per block of queries; each (shard, block) pair is a *tile*.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.execution import (
    ScratchDir,
    materialize_columnar,
    get_shuffle_partitions,
    create_literal_df,
)
from ringwatch.functions.randomness import SEED, lot
from ringwatch.functions.vectors import to_contiguous_array
from ringwatch.functions.wide import array_literal_sql
from ringwatch.llm.batches import (
    segments_to_binary,
    concat_bytes,
    counts_to_offsets,
    run_starts,
    runs,
)
from ringwatch.llm.examples import bottom_k_sample
from ringwatch.llm.kmeans_tree import LEAF_SIZE, KMeansTree
from ringwatch.llm.leaders import TopKAccumulator, select_top_k_matches
from ringwatch.operators.keyed import get_first_per_key

log = logging.getLogger(__name__)

TOP_K = 20
TARGET_RECALL = 0.95
# These limits count components, not vectors: 32,768 and 8,192 vectors of dimension 64.
SAMPLE_VALUES = 2**21
SHARD_VALUES = 2**19
# The whole tree is sent to every task, so subtrees stop growing at 32 MB of centroids: 65,536 nodes of dimension 64.
TREE_VALUES = 2**22
# A leaf with more vectors than this is oversized.
LEAF_VECTORS = 128
CALIBRATION_QUERIES = 500
_SAMPLES_PER_NODE = LEAF_SIZE // 3
_SAMPLE_KEY_RANGE = 2**30
_WIDENING_FACTOR = 1.1
_SCORES_PER_BATCH = 2**20
_QUERIES_PER_BATCH = 256
_TILES_PER_TASK = 32
_SMALL_SHARD_SIZE = 512
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall measured against brute-force search."""

    n_visits: int
    n_leaves: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """The indexed vectors as ``entries(id, embedding, leaf)``, their k-means ``tree``, and per-node vector counts."""

    entries: DataFrame
    tree: KMeansTree
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        sample_values: int = SAMPLE_VALUES,
        tree_values: int = TREE_VALUES,
        seed: int = SEED,
    ) -> "VectorIndex":
        """Build an index from the materialized output of :func:`filter_valid_vectors`.

        The top of the tree and each subtree are fitted on up to about ``sample_values`` components. Subtrees never
        grow the tree beyond ``tree_values`` components.
        """
        dim = vectors_df.agg(F.max(F.size("embedding"))).first()[0] or 1
        sample_size = max(sample_values // dim, 1)
        sample = _to_padded_matrix(
            _sample_vectors(vectors_df, sample_size, seed)["embedding"], dim
        )
        base_tree = KMeansTree.fit(sample if len(sample) else np.zeros((1, dim)), seed)
        tree = _split_oversized_leaves(
            base_tree,
            _assign_leaves(vectors_df, base_tree),
            sample_size,
            tree_values // dim,
            seed,
        )
        entries_df = materialize_columnar(_assign_leaves(vectors_df, tree))
        return cls(entries_df, tree, _count_leaf_sizes(entries_df, tree))

    @property
    def width(self) -> int:
        return self.tree.centroids.shape[1]

    def calibrate(
        self,
        queries_df: DataFrame,
        k: int = TOP_K,
        recall: float = TARGET_RECALL,
        n_queries: int = CALIBRATION_QUERIES,
    ) -> Calibration:
        """Increase the probe count until ``n_queries`` sampled queries reach ``recall`` by two standard errors.

        The ground truth is computed by brute-force search over all vectors.
        """
        sample = _sample_vectors(queries_df, n_queries, SEED + 1)
        n_leaves = max(int(np.count_nonzero(self.leaf_sizes)), 1)
        assignments_df = self.entries.select(F.col("id").alias("vec_id"), "leaf")
        ground_truth = (
            assignments_df.join(F.broadcast(self.exact_neighbours(sample, k)), "vec_id")
            .toArrow()
            .sort_by("query_id")
        )
        if not len(ground_truth):
            return Calibration(n_leaves, n_leaves, 1.0)

        query_indices = np.searchsorted(
            sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        leaves = ground_truth["leaf"].to_numpy()
        probes_needed = np.zeros(len(ground_truth), np.int64)
        for i, query in enumerate(_to_padded_matrix(sample["embedding"], self.width)):
            mask = query_indices == i
            probes_needed[mask] = _count_probes_to_reach(
                self.tree, self.leaf_sizes, query, leaves[mask].tolist()
            )

        starts, n_probes = run_starts(query_indices), 1
        while True:
            recalls = np.add.reduceat(
                (probes_needed <= n_probes).astype(float), starts
            ) / np.diff([*starts, len(query_indices)])
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall
                or n_probes == n_leaves
            ):
                return Calibration(n_probes, n_leaves, float(recalls.mean()))
            n_probes = min(math.ceil(n_probes * _WIDENING_FACTOR), n_leaves)

    def exact_neighbours(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact ``k`` nearest neighbours for a bounded ``queries(id, embedding)`` table in one full scan."""
        dim = self.width
        query_ids = queries["id"].to_numpy()
        query_matrix = _to_padded_matrix(queries["embedding"], dim)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reranker = _TopKReranker(query_ids, query_matrix, k)
            for batch in batches:
                reranker.enter(
                    np.arange(len(query_matrix)),
                    batch["id"].to_numpy(),
                    _to_padded_matrix(batch["embedding"], dim),
                )
            yield from reranker.result().to_batches()

        return select_top_k_matches(
            self.entries.drop("leaf").mapInArrow(scan_partition, _MATCH_SCHEMA),
            "query_id",
            "vec_id",
            k,
        )

    def search(
        self,
        queries_df: DataFrame,
        n_probes: int,
        k: int = TOP_K,
        shard_values: int = SHARD_VALUES,
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for ``queries_df(id, embedding)``, probing ``n_probes`` leaves.

        A query probes further leaves until it has ``k`` candidates other than itself. Each task holds about
        ``shard_values`` components of indexed vectors, and the same amount of query components.
        """
        capacity = max(shard_values // self.width, 1)
        n_partitions = get_shuffle_partitions(queries_df.sparkSession)
        balanced_size = max(self.leaf_sizes.sum() // n_partitions, _SMALL_SHARD_SIZE)
        first_shards, n_shards = _assign_leaves_to_shards(
            self.leaf_sizes, min(capacity, balanced_size)
        )
        shard_sql = f"{_array_lookup_sql('leaf', first_shards)} + pmod(xxhash64(id), {_array_lookup_sql('leaf', n_shards)})"
        # Ties are broken by the smaller id, so only the first k + 1 duplicates of a vector can appear in a result.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("id")
        )
        vectors_df = self.entries.withColumn("copy_no", duplicate_rank).where(
            F.col("copy_no") <= k + 1
        )
        vectors_df = vectors_df.selectExpr(
            "id", "embedding", "leaf", f"int({shard_sql}) as shard"
        )

        with ScratchDir(queries_df.sparkSession) as scratch:
            # Queries and tiles are small but compute-heavy, so fix the partition counts to prevent AQE coalescing.
            repartitioned_df = queries_df.repartition(n_partitions, "id")
            routes_df = scratch.table(
                self._routes(repartitioned_df, n_probes, k, first_shards, n_shards)
            )
            n_blocks = np.zeros((first_shards + n_shards).max(), np.int64)
            for shard_id, n_queries in routes_df.groupBy("shard").count().collect():
                n_blocks[shard_id] = math.ceil(n_queries / capacity)
            n_blocks_sql = _array_lookup_sql("shard", n_blocks)
            salted_queries_df = routes_df.selectExpr(
                "*", f"int(pmod(xxhash64(id, 1), {n_blocks_sql})) as block"
            )
            replicated_df = vectors_df.where(f"{n_blocks_sql} > 0").selectExpr(
                "*", f"explode(sequence(0, {n_blocks_sql} - 1)) as block"
            )
            n_tasks = max(int(n_blocks.sum()) // _TILES_PER_TASK, n_partitions)
            tiles_df = replicated_df.unionByName(
                salted_queries_df, allowMissingColumns=True
            ).repartition(n_tasks, "shard", "block")
            matches_df = tiles_df.groupBy("shard", "block").applyInArrow(
                _make_tile_search(self.width, k), _MATCH_SCHEMA
            )
            return materialize_columnar(
                select_top_k_matches(matches_df, "query_id", "vec_id", k)
            )

    def _routes(
        self,
        queries_df: DataFrame,
        n_probes: int,
        k: int,
        first_shards: np.ndarray,
        n_shards: np.ndarray,
    ) -> DataFrame:
        """Return one row per query and target shard, with the leaves to probe in that shard in ``visits``."""
        tree = self.tree
        sizes = self.leaf_sizes
        dim = self.width

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for input_batch in batches:
                for start in range(0, len(input_batch), _QUERIES_PER_BATCH):
                    batch = input_batch.slice(start, _QUERIES_PER_BATCH)
                    probes = [
                        _select_probe_leaves(tree, sizes, query, n_probes, k)
                        for query in _to_padded_matrix(batch["embedding"], dim)
                    ]
                    leaves = np.concatenate(probes)
                    fanout = n_shards[leaves]
                    rows = (
                        np.arange(len(batch))
                        .repeat(list(map(len, probes)))
                        .repeat(fanout)
                    )
                    shards = (
                        first_shards[leaves] - counts_to_offsets(fanout)[:-1]
                    ).repeat(fanout) + np.arange(len(rows))
                    order = np.lexsort((shards, rows))
                    starts = run_starts(rows[order], shards[order])
                    leaf_lists = segments_to_binary(
                        leaves.repeat(fanout)[order], np.append(starts, len(rows))
                    )
                    routed_batch = batch.take(rows[order][starts]).append_column(
                        "visits", leaf_lists
                    )
                    yield routed_batch.append_column(
                        "shard", pa.array(shards[order][starts], pa.int32())
                    )

        schema = f"{queries_df.select('id', 'embedding').schema.toDDL()}, visits binary, shard int"
        return queries_df.select("id", "embedding").mapInArrow(route_queries, schema)


def find_nearest_neighbours(
    embeddings_df: DataFrame,
    queries_df: DataFrame,
    k: int = TOP_K,
    recall: float = TARGET_RECALL,
    sample_values: int = SAMPLE_VALUES,
    shard_values: int = SHARD_VALUES,
    tree_values: int = TREE_VALUES,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score, calibrated_recall)``.

    Both inputs need ``vec_id`` and ``embedding`` columns, and a query never matches the vector with its own id. The
    score is the inner product in double precision, summed in component order; ties are broken by the smaller id. A
    query gets fewer than ``k`` rows only if there are not enough vectors. See :func:`filter_valid_vectors` for how
    invalid and duplicate rows are handled.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            "At least one neighbour must be asked for, at a recall above 0 and up to 1."
        )
    with ScratchDir(embeddings_df.sparkSession) as scratch:
        index = VectorIndex.build(
            scratch.table(filter_valid_vectors(embeddings_df)),
            sample_values,
            tree_values,
        )
        valid_queries_df = scratch.table(filter_valid_vectors(queries_df))
        calibration = index.calibrate(valid_queries_df, k, recall)
        log.info("Searching with %s.", calibration)
        if index.leaf_sizes.any():
            neighbours_df = index.search(
                valid_queries_df, calibration.n_visits, k, shard_values
            )
        else:
            neighbours_df = create_literal_df(
                embeddings_df.sparkSession, [], _RESULT_SCHEMA
            )
    return neighbours_df.withColumn("calibrated_recall", F.lit(calibration.recall))


def filter_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Return ``(id, embedding)``, dropping null, empty and zero vectors and those with null or non-finite components.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest valid vector. Vectors of
    different lengths are compared as if zero-padded. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("id") & is_finite & F.exists("embedding", lambda value: value != 0)
    )
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("bigint").alias("id"), "embedding"
    )
    return get_first_per_key(vectors_df.where(is_valid), ["id"], [F.desc("embedding")])


def _assign_leaves(vectors_df: DataFrame, tree: KMeansTree) -> DataFrame:
    def find_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaves(_to_padded_matrix(embeddings, tree.centroids.shape[1]))
        )

    return vectors_df.withColumn("leaf", F.arrow_udf(find_leaves, "int")("embedding"))


def _count_leaf_sizes(entries_df: DataFrame, tree: KMeansTree) -> np.ndarray:
    sizes = np.zeros(len(tree.centroids), np.int64)
    for leaf, size in entries_df.groupBy("leaf").count().collect():
        sizes[leaf] = size
    return sizes


def _split_oversized_leaves(
    base_tree: KMeansTree,
    entries_df: DataFrame,
    sample_size: int,
    max_nodes: int,
    seed: int,
) -> KMeansTree:
    """Attach subtrees to oversized leaves, dividing the remaining node budget in proportion to leaf size."""
    sizes = _count_leaf_sizes(entries_df, base_tree)
    dim = base_tree.centroids.shape[1]
    oversized_counts = sizes * (sizes > LEAF_VECTORS)
    node_budgets = (
        oversized_counts
        * max(max_nodes - len(sizes), 0)
        // max(oversized_counts.sum(), 1)
    )
    n_samples = np.minimum(
        oversized_counts * LEAF_SIZE // LEAF_VECTORS, node_budgets * _SAMPLES_PER_NODE
    ).clip(max=sample_size)
    if n_samples.max() <= LEAF_SIZE:
        return base_tree

    def fit_subtree(sample: pa.Table) -> pa.Table:
        leaf = sample["leaf"][0].as_py()
        vectors = _to_padded_matrix(sample.sort_by("id")["embedding"], dim)
        tree = KMeansTree.fit(
            vectors, seed + leaf, max_nodes=int(node_budgets[leaf]) + 1
        )
        nodes = np.column_stack([tree.centroids, tree.variances, tree.n_members])
        return pa.table(
            {
                "leaf": [leaf],
                "nodes": [nodes.ravel()],
                "first_child": [tree.first_child],
            }
        )

    thresholds = np.ceil(n_samples / np.maximum(sizes, 1) * _SAMPLE_KEY_RANGE).astype(
        np.int64
    )
    sampled_df = entries_df.where(
        f"pmod(xxhash64(id, {seed}), {_SAMPLE_KEY_RANGE}) < {_array_lookup_sql('leaf', thresholds)}"
    )
    subtrees_df = sampled_df.groupBy("leaf").applyInArrow(
        fit_subtree, "leaf bigint, nodes array<double>, first_child array<bigint>"
    )
    subtrees = {}
    for leaf, flat_nodes, first_child in zip(
        *subtrees_df.toArrow().columns, strict=True
    ):
        nodes = flat_nodes.values.to_numpy().reshape(-1, dim + 2)
        if len(nodes) > 1:
            subtrees[leaf.as_py()] = KMeansTree(
                nodes[:, :dim], *nodes[:, dim:].T, first_child.as_py()
            )
    return base_tree.grafted(subtrees, sizes) if subtrees else base_tree


class _TopKReranker:
    """Tracks the top k matches per query, selecting candidates by matrix multiplication and rescoring them exactly.

    Rounding in a matrix product varies by position, so identical vectors would not tie without rescoring.
    """

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self._ids = ids
        self._queries = queries
        self._k = k
        self._rounding = (
            np.abs(queries).sum(axis=1) * queries.shape[1] * 4 * np.finfo(float).eps
        )
        self._leaders = TopKAccumulator(k, np.full(len(ids), -np.inf))

    def enter(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score the queries at ``query_indices`` against all ``vectors`` and update their top k."""
        step = max(_SCORES_PER_BATCH // max(len(ids), 1), 1)
        max_abs = np.abs(vectors).max(initial=0)
        for batch in (
            query_indices[start : start + step]
            for start in range(0, len(query_indices), step)
        ):
            approx_scores = self._queries[batch] @ vectors.T
            thresholds = self._leaders.kth_scores[batch]
            if len(ids) > 4 * self._k:
                thresholds = np.maximum(
                    thresholds,
                    np.partition(approx_scores, -self._k - 1, axis=1)[:, -self._k - 1],
                )
            rows, columns = np.nonzero(
                approx_scores >= (thresholds - self._rounding[batch] * max_abs)[:, None]
            )
            not_self = self._ids[batch[rows]] != ids[columns]
            rows = batch[rows[not_self]]
            columns = columns[not_self]
            for start in range(
                0,
                len(rows),
                chunk_size := max(_SCORES_PER_BATCH // vectors.shape[1], 1),
            ):
                query_rows = rows[start : start + chunk_size]
                vector_rows = columns[start : start + chunk_size]
                scores = (
                    np.cumsum(self._queries[query_rows] * vectors[vector_rows], axis=1)[
                        :, -1
                    ]
                    + 0.0
                )
                self._leaders.offer(query_rows, ids[vector_rows], scores)

    def result(self) -> pa.Table:
        query_indices, ids, scores = self._leaders.matches()
        return pa.table(
            {"query_id": self._ids[query_indices], "vec_id": ids, "score": scores}
        )


def _make_tile_search(dim: int, k: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that finds each query's top ``k`` matches in a tile (one shard and one block of queries)."""

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = pc.field("leaf").is_null()
        entries = tile.filter(~is_query).sort_by("leaf")
        queries = tile.filter(is_query)
        reranker = _TopKReranker(
            queries["id"].to_numpy(), _to_padded_matrix(queries["embedding"], dim), k
        )
        probe_leaves = concat_bytes(to_contiguous_array(queries["visits"])).view(
            np.int32
        )
        query_indices = np.arange(len(queries), dtype=np.int32).repeat(
            pc.binary_length(queries["visits"]).to_numpy() // 4
        )
        order = np.argsort(probe_leaves, kind="stable")
        probe_leaves = probe_leaves[order]
        query_indices = query_indices[order]

        ids = entries["id"].to_numpy()
        leaves = entries["leaf"].to_numpy()
        vectors = _to_padded_matrix(entries["embedding"], dim)
        for leaf_slice in runs(leaves):
            start, end = np.searchsorted(
                probe_leaves, leaves[leaf_slice.start] + np.arange(2, dtype=np.int32)
            )
            reranker.enter(
                query_indices[start:end], ids[leaf_slice], vectors[leaf_slice]
            )
        return reranker.result()

    return search_tile


def _iter_non_empty_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray
) -> Iterator[int]:
    return (leaf for leaf in tree.best_bins(query) if sizes.item(leaf))


def _count_probes_to_reach(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray, leaves: list[int]
) -> list[int]:
    """Return the number of probes needed to reach each of ``leaves``. Traversal stops once all have been found."""
    targets = set(leaves)
    hits = (
        (leaf, rank)
        for rank, leaf in enumerate(_iter_non_empty_leaves(tree, sizes, query), 1)
        if leaf in targets
    )
    probe_counts = dict(islice(hits, len(targets)))
    return [probe_counts[leaf] for leaf in leaves]


def _select_probe_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray, n_probes: int, k: int
) -> np.ndarray:
    """Return the query's first ``n_probes`` non-empty leaves, adding more until they contain over ``k`` vectors."""
    non_empty_leaves = _iter_non_empty_leaves(tree, sizes, query)
    leaves = list(islice(non_empty_leaves, n_probes))
    while (
        sizes[leaves].sum() <= k and (leaf := next(non_empty_leaves, None)) is not None
    ):
        leaves.append(leaf)
    return np.array(leaves, np.int32)


def _assign_leaves_to_shards(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's first shard and shard count. Siblings have consecutive ids, so they stay co-located."""
    n_shards = np.maximum(-(-sizes // capacity), 1)
    first_shards = np.zeros(len(sizes), np.int64)
    shard, shard_size = 0, 0
    for leaf in np.flatnonzero(sizes):
        if shard_size and shard_size + sizes[leaf] > capacity:
            shard, shard_size = shard + 1, 0
        first_shards[leaf] = shard
        shard = shard + n_shards[leaf] - 1
        shard_size = shard_size + sizes[leaf]
    return first_shards, n_shards


def _array_lookup_sql(index_col: str, values: np.ndarray) -> str:
    return f"{array_literal_sql(values.tolist(), 'int')}[{index_col}]"


def _sample_vectors(vectors_df: DataFrame, size: int, seed: int) -> pa.Table:
    return (
        bottom_k_sample(vectors_df.withColumn("lot", lot(seed, "id")), size)
        .drop("lot")
        .toArrow()
        .sort_by("id")
    )


def _to_padded_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each to ``dim`` components."""
    lists = pc.list_slice(to_contiguous_array(embeddings), 0, dim)
    matrix = np.zeros((len(lists), dim))
    matrix[np.arange(dim) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix
