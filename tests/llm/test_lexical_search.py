import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringwatch.llm import dual_tree, queries, sql
from ringwatch.llm.dual_tree import MaximaTree, SparseRows
from ringwatch.llm.leaders import TopKAccumulator
from ringwatch.llm.lexical_search import Bm25, rank_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def items(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_top_k(query_rows, docs, k):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or "")
        )

    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_documents = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freq = Counter(term for _, tf in term_freqs for term in tf)

    def score(query_tf, tf):
        length_norm = 25 + 75 * tf.total() * n_documents // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_tf
        }
        return sum(
            n * idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term, n in query_tf.items()
        )

    rows = []
    for item_id, text in query_rows:
        query_tf = Counter(tokenize(text))
        top_k = sorted((-score(query_tf, tf), doc_id) for doc_id, tf in term_freqs)[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(rows)


def run_search(query_matrix, target_matrix, k):
    trees = [
        MaximaTree.over(SparseRows(*np.nonzero(matrix), matrix[matrix > 0]))
        for matrix in (query_matrix, target_matrix)
    ]
    accumulator = TopKAccumulator(k, np.zeros(len(query_matrix), np.int64))
    n_scored = dual_tree.search(*trees, np.arange(len(target_matrix)), accumulator)
    top_k = [
        sorted(zip(-row, range(len(row)), strict=True))[:k]
        for row in query_matrix @ target_matrix.T
    ]
    expected = [
        (query, target, -neg_score)
        for query, row in enumerate(top_k)
        for neg_score, target in row
        if neg_score
    ]
    assert list(zip(*accumulator.matches(), strict=True)) == expected
    return n_scored


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 2**32), st.integers(1, 40), st.integers(1, 150), st.integers(1, 5)
)
def test_dual_tree_search_is_exact_with_many_ties(seed, n_queries, n_targets, k):
    rng = np.random.default_rng(seed)
    matrices = [
        rng.integers(1, 3, (n, 12)) * (rng.random((n, 12)) < 0.2)
        for n in (n_queries, n_targets)
    ]
    for matrix in matrices:
        matrix[np.arange(len(matrix)), rng.integers(0, 12, len(matrix))] = 1
    run_search(*matrices, k)


def test_prunes_most_pairs_even_when_all_share_a_term():
    rng = np.random.default_rng(1)

    def make_topic_vectors(n):
        vectors = np.zeros((n, 401), np.int64)
        vectors[:, -1] = 1
        for vector in vectors:
            vector[20 * rng.integers(20) + rng.choice(20, 8)] = rng.integers(5, 50, 8)
        return vectors

    assert (
        run_search(make_topic_vectors(100), make_topic_vectors(4_000), k=3)
        < 0.1 * 100 * 4_000
    )


@pytest.mark.parametrize("sizes", [{}, {"block_entries": 250, "tree_entries": 40}])
def test_matches_brute_force_on_edge_case_texts_duplicates_and_ties(spark, sizes):
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(200)]
    texts += [texts[0]] * 100 + [
        *EDGE_CASE_TEXTS,
        "...",
        "x_y-Z9 @[`{/:\x7f\x80",
        prose(rng, 150_000),
    ]
    docs = list(zip(rng.sample(range(-900, 900), len(texts)), texts, strict=True))
    query_texts = [prose(rng, 20) for _ in range(15)] + [
        texts[0],
        "the the THE of",
        "z9 \x80 Y",
        "unheard",
        *EDGE_CASE_TEXTS,
    ]
    query_rows = list(enumerate([*query_texts, prose(rng, 3_000)], -3))
    result_df = rank_documents(
        items(spark, query_rows), make_documents_df(spark, docs), k=4, **sizes
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        query_rows, docs, 4
    )


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    docs = [(1, "red fox"), (1, "red fox"), (2, "red red hen"), (3, "owl")]
    conflicting_cols = ("id", "score", "rank", "terms", "length", "_copy")
    queries_df = with_conflicting_columns(
        items(spark, [(7, "hen"), (7, "red"), (None, "owl")]),
        "doc_id",
        *conflicting_cols,
    )
    result_df = rank_documents(
        queries_df,
        with_conflicting_columns(
            make_documents_df(spark, [*docs, (None, "red")]),
            "item_id",
            *conflicting_cols,
        ),
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        [(7, "red")], docs, 10
    )


@pytest.mark.parametrize(
    ("asked", "docs"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, None), (2, "b")])],
)
def test_returns_empty_result_for_empty_input_or_no_matches(spark, asked, docs):
    result_df = rank_documents(items(spark, asked), make_documents_df(spark, docs))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.isEmpty()


def test_length_normalization_does_not_overflow_on_large_corpus():
    impacts = Bm25().impacts(
        np.array([3]), np.array([10**7]), n_documents=10**11, n_terms=10**14
    )
    assert impacts.tolist() == [3 * 10**9 // (3_000 + 8 * (25 + 750_000))]


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(sql.RANKED_DOCUMENTS, documents=small_dir, benchmark=small_dir)
    assert_same_rows(queries.lexical_search(spark, small_dir), expected)
