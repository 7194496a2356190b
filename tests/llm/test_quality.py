"""Tests for document statistics, the weighted quality rules and the quality classifier."""

import random
import re
import string
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringwatch.execution import create_literal_df
from ringwatch.llm import batches, queries
from ringwatch.llm.boosting import BoostingSettings, fit_boosted_trees
from ringwatch.llm.quality_classifier import score_quality, train_quality_model
from ringwatch.llm.quality_rules import (
    LabelModel,
    LabellingRule,
    fit_label_model,
    classify_quality,
)
from ringwatch.llm.statistics import compute_text_statistics, with_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, index_by_key, select_columns, collect_rows

LABEL_SCHEMA = "doc_id bigint, label int"


def base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
    }


def assert_counts_match_reference(texts):
    stats = compute_text_statistics(pa.array(texts, pa.string()))
    for row_index, expected in enumerate(map(base_counts, texts)):
        assert {name: stats[name][row_index] for name in expected} == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "a ", "b\n", *"Aé😀#< \n\r\x0b\xa0"])).map(
            "".join
        )
    )
)
def test_counts_match_reference_for_arbitrary_texts(texts):
    assert_counts_match_reference(texts)


def test_counts_match_reference_for_edge_case_and_long_texts_across_slices(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 50)
    long_text = prose(random.Random(7), 40_000)
    assert_counts_match_reference(
        [
            *EDGE_CASE_TEXTS,
            long_text + long_text[:5_000],
            *EDGE_CASE_TEXTS,
            "x" * 300_000,
        ]
    )


def test_nearby_repetition_and_letter_counts_match_reference():
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(6), 1_500)]
    stats = compute_text_statistics(pa.array(texts))
    for row_index, words in enumerate(map(words_of, texts)):
        for name, ngrams in (
            ("n_nearby_words", words),
            ("n_nearby_pairs", list(pairwise(words))),
        ):
            assert stats[name][row_index] == sum(
                ngram in ngrams[max(i - 200, 0) : i] for i, ngram in enumerate(ngrams)
            )
        letter_counts = Counter(
            map(str.lower, re.findall("[A-Za-z]", texts[row_index] or ""))
        )
        assert stats["n_letter_matches"][row_index] == sum(
            n * (n - 1) for n in letter_counts.values()
        )


def test_label_model_probability_matches_bayes_posterior(spark):
    accuracies = np.array([0.9, 0.7, 0.6])
    vote_combinations = list(product([-1, 0, 1], repeat=3))
    model = LabelModel(
        [LabellingRule(str(i), f"votes[{i}] < 0", f"votes[{i}] > 0") for i in range(3)],
        accuracies,
    )
    for votes, actual in (
        create_literal_df(spark, zip(vote_combinations), "votes array<int>")
        .select("*", model.probability())
        .collect()
    ):
        likelihood_good, likelihood_bad = (
            np.choose(
                label * np.array(votes) + 1, [1 - accuracies, 1, accuracies]
            ).prod()
            for label in (1, -1)
        )
        assert actual == pytest.approx(
            likelihood_good / (likelihood_good + likelihood_bad)
        )


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(8)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    votes = rng.choice([-1, 1], (8_000, 1)) * np.where(
        rng.random((8_000, 5)) < accuracies, 1, -1
    )
    votes_df = spark.createDataFrame(
        pa.table({"votes": (votes * (rng.random(votes.shape) < 0.7)).tolist()})
    )
    rules = [
        LabellingRule(str(i), f"votes[{i}] < 0", f"votes[{i}] > 0") for i in range(5)
    ]
    assert fit_label_model(votes_df, rules).accuracies == pytest.approx(
        accuracies, abs=0.03
    )


@pytest.fixture(scope="module")
def texts():
    """Return high-quality prose at even indices and junk text at odd indices."""
    rng = random.Random(9)
    return [(junk if i % 2 else prose)(rng, rng.randint(60, 300)) for i in range(300)]


@pytest.mark.parametrize("step", [1, 2], ids=["with junk", "all clean"])
def test_rules_keep_prose_despite_one_negative_vote(spark, texts, step):
    uppercase_text = prose(random.Random(10), 80).upper()
    rows = [
        *list(enumerate(texts))[::step],
        (1_000, uppercase_text),
        (1_001, None),
        (1_003, "too short"),
        (0, texts[0]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, texts[0])]),
        "stats",
        "kept",
        "votes",
        "count",
    )
    classified_rows = collect_rows(classify_quality(with_statistics(docs_df)))
    assert len(classified_rows) == len(rows) + 1
    assert all(
        row["kept"] == ((row["doc_id"] or 0) % 2 == 0) and row["votes"] == "extra"
        for row in classified_rows
    )
    assert [row["objections"] for row in classified_rows if row["doc_id"] == 1_000] == [
        ["capitals"]
    ]


@pytest.mark.parametrize("step", [1, 2], ids=["with junk", "all clean"])
def test_spam_gibberish_and_word_salad_are_rejected_at_any_length(spark, texts, step):
    rng = random.Random(11)
    rows = [(0, text) for text in texts[::step]]
    spam_vocabulary = list(
        dict.fromkeys(words_of("the and of " + prose(rng, 90).replace(".", "")))
    )[:30]
    for n in (500, 4_999, 5_000, 50_000):
        gibberish = [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))
            for _ in range(n)
        ]
        long_words = [word for word in words_of(prose(rng, n)) if len(word) > 5]
        rows += [
            (-n, " ".join(words) + ".")
            for words in (rng.choices(spam_vocabulary, k=n), gibberish, long_words)
        ]
        rows.append((n, prose(rng, n)))
    classified_df = classify_quality(
        with_statistics(make_documents_df(spark, rows))
    ).where("doc_id != 0")
    assert (
        classified_df.where("kept != (doc_id > 0) or base_failed")
        .select("doc_id", "objections")
        .collect()
        == []
    )


def test_rules_query_matches_reference_counts_and_labels(spark, small_dir):
    expected = [
        {"doc_id": doc["doc_id"]} | base_counts(doc["text"])
        for doc in read_table_rows(small_dir, "documents")
    ]
    for row in expected:
        row["base_failed"] = (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
    classified_by_id = index_by_key(queries.quality_rules(spark, small_dir), "doc_id")
    assert_same_rows(select_columns(classified_by_id.values(), *expected[0]), expected)
    for label in read_table_rows(small_dir, "labels"):
        row = classified_by_id[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])


def test_boosted_trees_learn_xor_and_scores_match_tree_traversal():
    matrix = np.random.default_rng(11).random((3_000, 4))
    labels = ((matrix[:, 0] > 0.3) ^ (matrix[:, 2] > 0.6)).astype(int)
    model = fit_boosted_trees(
        matrix[:2_000], labels[:2_000], BoostingSettings(n_trees=30, depth=3)
    )
    scores = model.probability(matrix[2_000:])
    assert np.mean((scores >= 0.5) == labels[2_000:]) > 0.98
    for row, score in zip(matrix[2_000:2_020], scores, strict=False):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves, strict=True
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_classifier_generalises_and_scores_edge_case_rows(spark, texts):
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        *((None, text) for text in EDGE_CASE_TEXTS),
        (None, texts[0] * 500),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "label", "lot", "features"
    )
    labels_df = create_literal_df(
        spark,
        [*((i, 1 - i % 2) for i in range(200)), (0, 1), (7, None), (None, 1)],
        LABEL_SCHEMA,
    )
    scored_rows = collect_rows(
        score_quality(
            docs_df, train_quality_model(docs_df, labels_df, max_examples=150)
        )
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert (
        np.mean(
            [
                (row["score"] < 0.5) == row["doc_id"] % 2
                for row in scored_rows
                if (row["doc_id"] or 0) >= 200
            ]
        )
        > 0.97
    )


def test_handles_empty_labels_and_documents(spark):
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    empty_df = make_documents_df(spark, [])
    model = train_quality_model(docs_df, create_literal_df(spark, [], LABEL_SCHEMA))
    assert {row.score for row in score_quality(docs_df, model).collect()} == {0.5}
    assert (
        score_quality(empty_df, model).collect()
        == classify_quality(with_statistics(empty_df)).collect()
        == []
    )


def test_classifier_query_is_accurate_on_held_out_documents(spark, small_dir):
    scored_by_id = index_by_key(queries.quality_classifier(spark, small_dir), "doc_id")
    assert len(scored_by_id) == len(read_table_rows(small_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    held_out_labels = [
        label
        for label in read_table_rows(small_dir, "labels")
        if scored_by_id[label["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                scored_by_id[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out_labels
            ]
        )
        > 0.97
    )
