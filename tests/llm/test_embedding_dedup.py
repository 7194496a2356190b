"""Compare projection forest deduplication with a brute-force all-pairs search."""

import numpy as np
import pytest

from ringwatch.execution import create_literal_df
from ringwatch.llm import queries
from ringwatch.llm.embedding_dedup import (
    quantize_to_int8,
    cosine_upper_bounds,
    find_embedding_near_duplicates,
)
from ringwatch.llm.projection_forest import NO_DENSE_CLUSTER, fit_forest
from tests import brute_force
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, index_by_key

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return a random vector with cosine similarity exactly ``cosine`` to each of the unit ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def add_shared_component(unit_vectors, mean_cosine):
    """Append a shared component to ``unit_vectors`` to mimic the anisotropy of text embeddings."""
    return np.column_stack(
        [
            np.sqrt(1 - mean_cosine) * unit_vectors,
            np.full(len(unit_vectors), np.sqrt(mean_cosine)),
        ]
    )


def brute_force_dedup(vectors):
    unit_vectors = l2_normalize(
        np.array(list(vectors.values()), np.float32).astype(float)
    )
    ids = np.array(list(vectors))
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    neighbors = {
        i: set(ids[row].tolist()) - {i}
        for i, row in zip(vectors, is_similar, strict=True)
    }
    component_ids = {
        i: min(members)
        for i, members in brute_force.connected_components(neighbors).items()
    }
    return [
        {"vec_id": i, "n_links": len(neighbors[i]), "component_id": j, "kept": i == j}
        for i, j in component_ids.items()
    ]


def test_matches_brute_force_on_dense_clusters_duplicates_chains_and_oversized_leaves(
    scattered,
):
    rng = np.random.default_rng(19)
    centres = l2_normalize(rng.normal(size=(300, 32)))
    chain = [centres[2]]
    for _ in range(40):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.93))
    dense_cluster = rotate_to_cosine(
        rng, np.tile(centres[0], (250, 1)), rng.uniform(0.9, 1, (250, 1))
    )
    nearby_cluster = rotate_to_cosine(
        rng, np.tile(rotate_to_cosine(rng, centres[0], 0.91), (60, 1)), 0.995
    )
    matrix = np.vstack(
        [
            centres,
            chain,
            dense_cluster,
            nearby_cluster,
            np.tile(centres[1], (80, 1)),
            dense_cluster[:20],
            3 * centres[:5],
        ]
    )
    vectors = dict(
        zip((rng.permutation(len(matrix)) - 100).tolist(), matrix.tolist(), strict=True)
    )
    embeddings_df = with_conflicting_columns(
        create_literal_df(scattered, vectors.items(), EMBEDDING_SCHEMA),
        "id",
        "fingerprint",
        "n_links",
    )
    result_df = find_embedding_near_duplicates(
        embeddings_df.repartition(3), recall=1 - 1e-9, leaf_size=30, block_size=64
    )
    assert_same_rows(result_df, brute_force_dedup(vectors))


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(20)
    originals = l2_normalize(rng.normal(size=(2_000, 64)))
    matrix = np.vstack(
        [
            originals,
            rotate_to_cosine(rng, originals[:1_000], 0.9001),
            rotate_to_cosine(rng, originals[1_000:], 0.8999),
        ]
    )
    embeddings_df = create_literal_df(
        spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA
    )
    rows_by_id = index_by_key(
        find_embedding_near_duplicates(embeddings_df, leaf_size=40), "vec_id"
    )
    assert (
        np.mean([rows_by_id[2_000 + i]["component_id"] == i for i in range(1_000)])
        >= 0.99
    )
    assert not any(rows_by_id[i]["n_links"] for i in range(3_000, 4_000))


def test_forest_sized_for_a_billion_vectors_maintains_recall():
    rng = np.random.default_rng(21)
    originals = l2_normalize(rng.normal(size=(500, 64)))
    forest = fit_forest(
        [originals], 10**9, cosine=0.9, recall=0.99, leaf_size=256, seed=1
    )
    assert forest.depth > 20 and (forest.crowds(originals) == NO_DENSE_CLUSTER).all()
    near_duplicates = rotate_to_cosine(rng, originals, 0.9)
    assignments, duplicate_assignments = (
        set(zip(*forest.leaves(batch), strict=True))
        for batch in (originals, near_duplicates)
    )
    assert len({row for row, _ in assignments & duplicate_assignments}) >= 0.97 * 500
    assert len(assignments) > 500 * forest.n_trees


@pytest.mark.parametrize(
    ("mean_cosine", "max_seats", "max_compared"), [(0.5, 120, 0.012), (0.7, 400, 0.04)]
)
def test_leaves_stay_small_for_five_million_anisotropic_vectors(
    mean_cosine, max_seats, max_compared
):
    rng = np.random.default_rng(22)
    sample, originals = l2_normalize(rng.normal(size=(2, 1_000, 63)))
    forest = fit_forest(
        [add_shared_component(sample, mean_cosine)],
        5_000_000,
        cosine=0.9,
        recall=0.95,
        leaf_size=256,
        seed=1,
    )
    near_duplicates = rotate_to_cosine(
        rng, originals, (0.9 - mean_cosine) / (1 - mean_cosine)
    )
    (rows, leaves), duplicate_assignments = (
        forest.leaves(add_shared_component(batch, mean_cosine))
        for batch in (originals, near_duplicates)
    )
    collisions = set(zip(rows.tolist(), leaves.tolist(), strict=True)) & set(
        zip(*np.array(duplicate_assignments).tolist(), strict=True)
    )
    leaf_sizes = np.unique(leaves, return_counts=True)[1]
    assert len({row for row, _ in collisions}) >= 0.92 * 1_000
    assert len(rows) / 1_000 < max_seats
    assert (leaf_sizes * (leaf_sizes - 1)).sum() / (1_000 * 999) < max_compared


def test_edges_are_counted_once_across_passes_of_centred_forest(spark):
    rng = np.random.default_rng(23)
    originals = l2_normalize(rng.normal(size=(500, 31)))
    matrix = add_shared_component(
        np.vstack(
            [originals, rotate_to_cosine(rng, originals, rng.uniform(0.7, 1, (500, 1)))]
        ),
        0.6,
    )
    settings = {"cosine": 0.9, "recall": 1 - 1e-7, "leaf_size": 100, "seed": 1}
    forest = fit_forest([matrix], len(matrix), **settings)
    assert forest.centres[32][-1] > 0.3 and len(forest.passes(20)) > 1
    vectors = dict(enumerate(matrix.tolist()))
    result_df = find_embedding_near_duplicates(
        create_literal_df(spark, vectors.items(), EMBEDDING_SCHEMA),
        seats_per_pass=20,
        **settings,
    )
    assert_same_rows(result_df, brute_force_dedup(vectors))


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [1.0, 1.0, 1.0, 1.0]),
        (3, [1.0, -1.0, -1.0, -1.001]),
    ]
    result_df = find_embedding_near_duplicates(
        create_literal_df(spark, rows, EMBEDDING_SCHEMA), cosine=0.5, recall=1 - 1e-9
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (20, None),
        (21, [3e38, 1e37]),
        (22, [1e-40, 0.0]),
    ]
    result_df = find_embedding_near_duplicates(
        create_literal_df(
            spark, [*rows, (23, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])], EMBEDDING_SCHEMA
        )
    )
    singletons = [(i, 0, i, True) for i in (*range(len(invalid_vectors)), 23)]
    assert sorted(result_df.collect()) == sorted(
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        find_embedding_near_duplicates(
            create_literal_df(spark, [], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="cosine"):
        find_embedding_near_duplicates(
            create_literal_df(spark, [], EMBEDDING_SCHEMA), cosine=0
        )


def test_query_matches_brute_force(spark, small_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(small_dir, "embeddings")
    }
    assert_same_rows(
        queries.embedding_dedup(spark, small_dir), brute_force_dedup(vectors)
    )


@pytest.mark.parametrize("length", [1, 2, 64, 70_000])
def test_quantized_bounds_never_underestimate_cosine(length):
    rng = np.random.default_rng(length)
    # Worst case for quantization: one large component and many that all round to zero.
    spiked = np.full((2, length), 0.499)
    spiked[0, 0] = spiked[1, -1] = 127
    vectors = np.vstack(
        [
            rng.normal(size=(30, length)),
            rng.standard_cauchy((30, length)),
            spiked,
            np.ones(length),
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = np.arange(len(vectors))
    slack = (
        cosine_upper_bounds(quantize_to_int8(unit_vectors), rows, rows)
        - unit_vectors @ unit_vectors.T
    )
    assert slack.min() > 0 and slack[:30, :30].max() < 0.06
