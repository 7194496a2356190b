"""Embedding near-duplicate detection: find candidates in random-projection forest leaves, verify and cluster them.

Each vector is assigned to many leaves, so it is first shuffled as a quantized code of one byte per component. The full
vector is sent only to the leaves where its code has a candidate match, and is verified there. Trees are processed in
passes, so peak disk usage does not grow with the number of trees.

Links are counted within tasks, and each task emits only a spanning forest of them. Exact duplicates are collapsed
first. Members of a large dense cluster (``crowd``) are linked without pairwise comparison, and oversized leaves are
split into tiles and compared exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import ScratchDir, materialize_columnar
from ringwatch.functions.randomness import SEED, lot
from ringwatch.functions.vectors import lists_to_matrix, to_contiguous_array
from ringwatch.llm.batches import segments_to_binary, concat_bytes, counts_to_offsets
from ringwatch.llm.examples import bottom_k_sample
from ringwatch.llm.projection_forest import (
    NO_DENSE_CLUSTER,
    ProjectionForest,
    fit_forest,
)
from ringwatch.operators.components import compute_component_ids, find_local_roots
from ringwatch.operators.keyed import get_first_per_key, skew_join_summary, union_all

COSINE_THRESHOLD = 0.9
TARGET_RECALL = 0.999
LEAF_SIZE = 256
BLOCK_SIZE = 1_024
SAMPLE_SIZE = 2_000
ASSIGNMENTS_PER_PASS = 64
_MAX_CODE = 127


def find_embedding_near_duplicates(
    embeddings: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    leaf_size: int = LEAF_SIZE,
    block_size: int = BLOCK_SIZE,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    seats_per_pass: int = ASSIGNMENTS_PER_PASS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every vector in ``embeddings(vec_id, embedding)``.

    Two vectors are linked if their double-precision cosine similarity is at least ``cosine``. ``component_id`` is the
    smallest id in the connected component, and that vector is kept. The forest is sized on ``sample_size`` vectors to
    reach ``recall`` for pairs exactly at the threshold; this is an average, and recall is lower for pairs unusually
    close to the dataset mean. Every vector is assigned to about ``seats_per_pass`` leaves per pass. A task compares
    ``block_size`` vectors against ``block_size`` vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked, nor are pairs of
    different dimensions. Duplicate ids are deduplicated, keeping the greatest vector. Rows with a null id are dropped.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "The cosine lies above 0 and up to 1, and the recall between 0 and 1."
        )
    with ScratchDir(embeddings.sparkSession) as scratch:
        vectors = scratch.table(_with_fingerprint(embeddings))
        valid_vectors = vectors.where("fingerprint is not null")
        distinct_vectors = scratch.table(
            valid_vectors.groupBy("fingerprint").agg(
                F.min("vec_id").alias("id"),
                F.count("*").alias("n_copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        sample_df = bottom_k_sample(
            distinct_vectors.withColumn("lot", lot(seed, "id")), sample_size
        )
        sample = to_contiguous_array(
            sample_df.select("embedding").toArrow()["embedding"]
        )
        samples = [
            _normalize_rows(sample.take(rows))
            for rows in _group_rows_by_dimension(sample)
        ]
        forest = fit_forest(
            samples, distinct_vectors.count(), cosine, recall, leaf_size, seed
        )

        passes = forest.passes(seats_per_pass)
        links = union_all(
            *(
                _find_links(distinct_vectors, forest, trees, block_size, scratch)
                for trees in passes
            )
        )

        partial_stats = union_all(
            distinct_vectors.drop("embedding"),
            links.selectExpr("a as id", "n_links"),
            compute_component_ids(links).withColumnRenamed("vertex", "id"),
        )
        fingerprint_stats = partial_stats.groupBy("id").agg(
            F.expr("max(fingerprint) as fingerprint"),
            F.expr("max(n_copies) as n_copies"),
            F.expr("max(n_copies) - 1 + coalesce(sum(n_links), 0) as n_links"),
            F.expr("coalesce(max(component_id), id) as component_id"),
        )
        valid_results = skew_join_summary(
            valid_vectors.drop("embedding"),
            scratch.table(fingerprint_stats),
            ["fingerprint"],
            "n_copies",
        )
        invalid_results = vectors.where("fingerprint is null").selectExpr(
            "vec_id", "0L as n_links", "vec_id as component_id"
        )
        results = invalid_results.unionByName(
            valid_results.select(*invalid_results.columns)
        )
        return materialize_columnar(
            results.withColumn("kept", F.expr("vec_id = component_id"))
        )


def quantize_to_int8(vectors: np.ndarray) -> pa.Array:
    """Scale each row by its maximum absolute value and quantize it to one signed byte per component."""
    codes = np.rint(
        vectors / np.abs(vectors).max(axis=1, keepdims=True) * _MAX_CODE
    ).astype(np.int8)
    return segments_to_binary(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])


def cosine_upper_bounds(
    codes: pa.Array, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the cosine similarity of the original vectors, for ``left_rows`` against ``right_rows``.

    The quantization error is at most 0.5 per component. That bounds the angle between a code and its original vector,
    and a cosine changes by no more than its angle does.
    """
    matrix = (
        concat_bytes(codes).view(np.int8).reshape(len(codes), -1).astype(np.float64)
    )
    norms = np.linalg.norm(matrix, axis=1)
    unit_vectors = matrix / norms[:, None]
    max_angle_error = np.arcsin(np.minimum(np.sqrt(matrix.shape[1]) / 2 / norms, 1))
    upper_bounds = unit_vectors[left_rows] @ unit_vectors[right_rows].T
    upper_bounds += max_angle_error[left_rows, None]
    upper_bounds += max_angle_error[right_rows]
    return upper_bounds


def _with_fingerprint(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a 128-bit ``fingerprint``, which is null unless the vector is finite and non-zero."""
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").where(
        "vec_id is not null"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    fingerprint = F.when(is_valid, F.array(lot(0, "embedding"), lot(1, "embedding")))
    return get_first_per_key(vectors, ["vec_id"], [F.desc("embedding")]).withColumn(
        "fingerprint", fingerprint
    )


def _group_rows_by_dimension(vectors: pa.Array) -> list[np.ndarray]:
    lengths = pc.list_value_length(vectors).to_numpy()
    return [np.flatnonzero(lengths == length) for length in np.unique(lengths)]


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = lists_to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_links(
    vectors: DataFrame,
    forest: ProjectionForest,
    trees: range,
    block_size: int,
    output_dir: ScratchDir,
) -> DataFrame:
    """Write the links first found in ``trees`` to ``output_dir``. The first pass adds links within dense clusters."""
    with ScratchDir(vectors.sparkSession) as scratch:
        leaf_assignments = scratch.table(_place(vectors, forest, trees))
        candidates = scratch.table(
            _filter_candidates(
                _assign_tiles(leaf_assignments, block_size, scratch),
                leaf_assignments,
                forest.cosine,
            )
        )
        links = _verify_candidates(candidates, vectors, forest)
        return output_dir.table(
            links
            if trees.start
            else links.unionByName(_find_dense_cluster_links(leaf_assignments))
        )


def _place(vectors: DataFrame, forest: ProjectionForest, trees: range) -> DataFrame:
    """Return each vector's id, copy count, dense cluster (``crowd``), ``leaves`` in ``trees`` and int8 ``code``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in map(batch.take, _group_rows_by_dimension(batch["embedding"])):
                unit_vectors = _normalize_rows(group["embedding"])
                rows, leaves = forest.leaves(unit_vectors, trees)
                leaf_lists = pa.ListArray.from_arrays(
                    counts_to_offsets(np.bincount(rows)).astype(np.int32), leaves
                )
                new_columns = {
                    "crowd": forest.crowds(unit_vectors),
                    "leaves": leaf_lists,
                    "code": quantize_to_int8(unit_vectors),
                }
                yield pa.record_batch(
                    {"id": group["id"], "n_copies": group["n_copies"]} | new_columns
                )

    output_schema = (
        "id bigint, n_copies bigint, crowd bigint, leaves array<bigint>, code binary"
    )
    return vectors.select("id", "n_copies", "embedding").mapInArrow(
        assign_batches, output_schema
    )


def _assign_tiles(
    leaf_assignments: DataFrame, block_size: int, scratch: ScratchDir
) -> DataFrame:
    """Return one row per vector id and tile that it belongs to.

    Each leaf is split into blocks, with separate blocks for each dense cluster. A tile is a pair of blocks, ``low`` and
    ``high``, which may be the same; pairs within one dense cluster are skipped. A typical leaf is a single tile.
    """
    leaf_members = leaf_assignments.select(
        "id", "crowd", F.explode("leaves").alias("leaf")
    )
    n_blocks = F.map_from_entries(
        F.collect_list(F.struct("crowd", F.ceil(F.col("count") / block_size)))
    )
    counts_by_leaf = leaf_members.groupBy("leaf", "crowd").count().groupBy("leaf")
    leaf_stats = scratch.table(
        counts_by_leaf.agg(n_blocks.alias("n_blocks"), F.sum("count").alias("n"))
    )
    return (
        skew_join_summary(leaf_members, leaf_stats, ["leaf"], "n")
        .withColumn(
            "block",
            F.expr("shiftleft(crowd, 32) + pmod(xxhash64(id), n_blocks[crowd])"),
        )
        .select(
            "id",
            "leaf",
            "crowd",
            "block",
            F.explode("n_blocks").alias("other_crowd", "n_others"),
        )
        .where(f"crowd = {NO_DENSE_CLUSTER} or crowd != other_crowd")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_others") - 1)))
        .withColumn("other", F.expr("shiftleft(other_crowd, 32) + other"))
        .selectExpr(
            "id",
            "leaf",
            "block",
            "least(block, other) as low",
            "greatest(block, other) as high",
        )
    )


def _split_tile_blocks(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of the tile's ``low`` block and of its ``high`` block."""
    return [
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("low", "high")
    ]


def _filter_candidates(
    tile_assignments: DataFrame, leaf_assignments: DataFrame, cosine: float
) -> DataFrame:
    """Keep the ``tile_assignments`` whose quantized code may match within its tile. There are no false negatives."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        low, high = _split_tile_blocks(tile)
        is_candidate = (
            cosine_upper_bounds(to_contiguous_array(tile["code"]), low, high) >= cosine
        ) & (low[:, None] != high)
        return tile.drop_columns("code").take(
            np.union1d(low[is_candidate.any(axis=1)], high[is_candidate.any(axis=0)])
        )

    tiles = tile_assignments.join(
        leaf_assignments.select("id", "code").hint("merge"), "id"
    )
    return tiles.groupBy("leaf", "low", "high").applyInArrow(
        filter_tile, tile_assignments.schema
    )


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, forest: ProjectionForest
) -> DataFrame:
    """Return ``(a, b, n_links)`` per tile and linked vector ``a``: its component root ``b`` and link count there."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        unit_vectors = _normalize_rows(tile["embedding"])
        n_copies = tile["n_copies"].to_numpy()
        low, high = _split_tile_blocks(tile)
        is_match = unit_vectors[low] @ unit_vectors[high].T >= forest.cosine
        left, right = np.nonzero(
            np.triu(is_match, 1) if np.array_equal(low, high) else is_match
        )
        pairs = forest.first_meetings(
            unit_vectors, np.array([low[left], high[right]]), tile["leaf"][0].as_py()
        )

        n_links = np.bincount(
            pairs.ravel(), n_copies[pairs[::-1].ravel()], len(tile)
        ).astype(np.int64)
        ids = tile["id"].to_numpy()
        linked = np.flatnonzero(n_links)
        return pa.table(
            {
                "a": ids[linked],
                "b": ids[find_local_roots(len(tile), pairs)[linked]],
                "n_links": n_links[linked],
            }
        )

    tiles = candidates.join(
        vectors.select("id", "n_copies", "embedding").hint("merge"), "id"
    )
    return tiles.groupBy("leaf", "low", "high").applyInArrow(
        verify_tile, "a bigint, b bigint, n_links bigint"
    )


def _find_dense_cluster_links(leaf_assignments: DataFrame) -> DataFrame:
    """Return the links within dense clusters, in the same format as :func:`_verify_candidates`.

    There are fewer dense clusters than sampled vectors, so their summary is small enough to broadcast.
    """
    members = leaf_assignments.where(F.col("crowd") != NO_DENSE_CLUSTER)
    clusters = members.groupBy("crowd").agg(
        F.min("id").alias("b"), F.sum("n_copies").alias("n_members")
    )
    return members.join(F.broadcast(clusters), "crowd").selectExpr(
        "id as a", "b", "n_members - n_copies as n_links"
    )
