import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ringwatch.errors import InvalidDataError, MissingInputError
from ringwatch.llm import queries
from ringwatch.llm.packing import assemble_sequences, pack_pieces
from ringwatch.llm.packing_plan import non_negative_least_squares, plan_layouts
from ringwatch.llm.tokens import tokenize_into_chunks, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, select_columns, collect_rows


def pieces_of(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            yield {
                "doc_id": doc_id,
                "piece": chunk_index,
                "start": start,
                "length": len(chunk),
                "ids": chunk.tobytes(),
            }


def unpack_sequences(packed_rows, max_length):
    """Group chunks by sequence in offset order, asserting they are contiguous and fit within ``max_length``."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sum(
            previous["length"] for previous in sequences[chunk["sequence_id"]]
        )
        assert chunk["offset"] + chunk["length"] <= max_length
        sequences[chunk["sequence_id"]].append(chunk)
    return sequences


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, prose(rng, 20_000)]
    texts += [prose(rng, rng.randint(1, 40)) for _ in range(200)]
    return [*enumerate(texts), (20, texts[20]), (None, "without an id")]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_reference_tokenizer(spark, rows, name):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "ids", "length")
    assert_same_rows(
        tokenize_into_chunks(docs_df, resolve_tokenizer_path(name), 1, 64),
        list(pieces_of(rows, name, 64)),
    )


def test_each_chunk_is_packed_exactly_once(scattered, rows):
    chunks_df = tokenize_into_chunks(
        make_documents_df(scattered, rows),
        resolve_tokenizer_path(queries.TOKENIZER),
        1,
        64,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(chunks_df, "_rank", "_seats", "_place", "offset"), 64
    )
    packed_rows = collect_rows(packed_df)
    assert_same_rows(
        select_columns(packed_rows, *chunks_df.columns),
        list(pieces_of(rows, queries.TOKENIZER, 64)),
    )
    assert {
        (chunk["_rank"], chunk["_seats"], chunk["_place"]) for chunk in packed_rows
    } == {("extra",) * 3}
    expected = [
        {
            "sequence_id": sequence_id,
            "ids": b"".join(chunk["ids"] for chunk in chunks),
            "doc_ids": [chunk["doc_id"] for chunk in chunks],
            "lengths": [chunk["length"] for chunk in chunks],
        }
        for sequence_id, chunks in unpack_sequences(packed_rows, 64).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 3, 50, 10**11]), min_size=1, max_size=150))
def test_layouts_cover_any_length_histogram_exactly(counts):
    assigned_counts = Counter()
    for n_sequences, runs, _ in plan_layouts(np.array([0, *counts])):
        assert n_sequences > 0 and sum(
            length * n_chunks for length, n_chunks in runs
        ) <= len(counts)
        for length, n_chunks in runs:
            assigned_counts[length] += n_sequences * n_chunks
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_patterns_find_optimal_packing_missed_by_best_fit():
    histogram = np.zeros(4_097, np.int64)
    histogram[[2_112, 1_152, 1_088, 896]] = 600, 600, 600, 1_200
    assert sum(layout.n_sequences for layout in plan_layouts(histogram)) == 900
    assert (
        sum(layout.n_sequences for layout in plan_layouts(histogram, max_pieces=1))
        == 1_100
    )


def test_nnls_satisfies_kkt_conditions():
    rng = np.random.default_rng(6)
    matrix = rng.random((12, 40))
    target = rng.normal(1, 2, 12)
    solution = non_negative_least_squares(matrix, target)
    negative_gradient = matrix.T @ (target - matrix @ solution)
    assert (
        solution.min() == 0
        and negative_gradient.max() < 1e-7
        and np.allclose(negative_gradient[solution > 0], 0)
    )


def test_rejects_oversized_chunk_and_missing_tokenizer(spark, tmp_path):
    with pytest.raises(InvalidDataError, match="length 9"):
        pack_pieces(
            spark.range(1).selectExpr("id as doc_id", "0 as piece", "9 as length"), 8
        )
    with pytest.raises(MissingInputError):
        resolve_tokenizer_path("absent.json", str(tmp_path))


def test_handles_empty_input(spark):
    assert queries.build_packing_report(make_documents_df(spark, [])).collect() == []


def test_query_packs_all_documents_near_optimally(spark, small_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_dir, "documents")
    ]
    expected = [
        chunk | {"ids_crc32": zlib.crc32(chunk["ids"])}
        for chunk in pieces_of(rows, queries.TOKENIZER, 4_096)
    ]
    packed_rows = collect_rows(queries.sequence_packing(spark, small_dir))
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert_same_rows(
        select_columns(packed_rows, *columns), select_columns(expected, *columns)
    )
    sequences = unpack_sequences(packed_rows, 4_096)
    assert len(sequences) <= sum(chunk["length"] for chunk in packed_rows) // 4_096 + 2
    assert (
        sum(chunks[0]["from_pattern"] for chunks in sequences.values())
        > len(sequences) / 2
    )
