import math
import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringwatch.execution import create_literal_df
from ringwatch.llm import queries
from ringwatch.llm.logistic import FtrlSettings, fit_ftrl
from ringwatch.llm.toxicity import (
    DEFAULT_SETTINGS,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
    word,
)
from tests.support import assert_same_rows, index_by_key, collect_rows

LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic documents and training labels, with a toxic pattern in every fourth document.

    The pattern is a word, a phrase, or a skip-gram whose two words are benign when far apart.
    """
    rng = random.Random(12)

    def make_text(is_toxic):
        toxic_phrases = ["nitwit", "get lost", f"you {word(rng)} stink"]
        benign_phrases = [
            "",
            "lost get",
            f"get {prose(rng, 5)} lost",
            f"you {prose(rng, 6)} stink",
        ]
        return f"{prose(rng, 30)} {rng.choice(toxic_phrases if is_toxic else benign_phrases)} {prose(rng, 30)}"

    docs_df = make_documents_df(
        spark, [(i, make_text(i % 4 == 0)) for i in range(1_200)]
    )
    return docs_df, create_literal_df(
        spark, [(i, int(i % 4 == 0)) for i in range(800)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity_model(*labelled)


def test_learns_words_phrases_and_skip_grams_with_sparse_weights(labelled, model):
    scored_rows = collect_rows(
        score_toxicity(labelled[0].where("doc_id >= 800"), model)
    )
    assert (
        np.mean(
            [(row["score"] >= 0.7) == (row["doc_id"] % 4 == 0) for row in scored_rows]
        )
        > 0.99
    )
    assert len(model.weights) < 50


def test_scores_edge_case_and_very_long_texts(spark, model):
    long_text = prose(random.Random(13), 60_000)
    rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (0, long_text),
        (0, long_text),
        (1, f"{long_text} oh,NITWIT!"),
    ]
    scored_rows = collect_rows(
        score_toxicity(
            with_conflicting_columns(make_documents_df(spark, rows), "score"), model
        )
    )
    assert len(scored_rows) == len(rows)
    assert all(
        row["score"] >= 0.7 if row["doc_id"] else 0 <= row["score"] < 0.3
        for row in scored_rows
    )


def test_flags_long_texts_only_when_they_contain_a_toxic_passage(spark, small_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, small_dir, name)
        for name in ("documents", "labels")
    )
    model = train_toxicity_model(
        docs_df, labels_df.selectExpr("doc_id", "toxic as label")
    )
    scored_rows = collect_rows(
        score_toxicity(docs_df.join(labels_df, "doc_id"), model).orderBy("doc_id")
    )
    rng = random.Random(3)
    clean_texts = [
        row["text"] for row in scored_rows if not row["toxic"] and row["score"] < 0.7
    ]
    toxic_text = min(
        (row["text"] for row in scored_rows if row["toxic"] and row["score"] >= 0.7),
        key=len,
    )
    text_pairs = [
        [" ".join(rng.choices(clean_texts, k=40)) for _ in range(2)] for _ in range(20)
    ]
    rows = [
        (label, f" {toxic_text * label} ".join(pair))
        for pair in text_pairs
        for label in (0, 1)
    ]
    assert min(len(text.split()) for _, text in rows) > 20_000
    assert all(
        (row.score >= 0.7) == row.doc_id
        for row in score_toxicity(make_documents_df(spark, rows), model).collect()
    )


def test_fit_matches_reference_online_ftrl():
    rng = random.Random(4)
    rows = [rng.sample(range(12), 4) for _ in range(200)]
    labels = [int(3 in row or rng.random() < 0.1) for row in rows]
    settings = FtrlSettings(alpha=0.5, l1=1.5, l2=0.2, n_passes=1, batch_size=1)
    model = fit_ftrl(
        pa.table({"lot": range(200), "label": labels, "features": rows}), settings
    )

    def compute_weight(feature):
        l1, l2 = (0, 0) if feature == "bias" else (1.5, 0.2)
        return -math.copysign(max(abs(z[feature]) - l1, 0), z[feature]) / (
            (1 + math.sqrt(n[feature])) / 0.5 + l2
        )

    z, n = (dict.fromkeys([*range(12), "bias"], 0.0) for _ in range(2))
    prior = math.log((sum(labels) + 1) / (201 - sum(labels)))
    for row, label in zip(rows, labels, strict=True):
        weights = {feature: compute_weight(feature) for feature in [*row, "bias"]}
        gradient = 1 / (1 + math.exp(-prior - sum(weights.values()))) - label
        for feature, weight in weights.items():
            z[feature] += (
                gradient
                - (math.sqrt(n[feature] + gradient**2) - math.sqrt(n[feature]))
                / 0.5
                * weight
            )
            n[feature] += gradient**2
    expected = {
        feature: compute_weight(feature)
        for feature in range(12)
        if compute_weight(feature)
    }
    assert dict(
        zip(model.features.tolist(), model.weights, strict=True)
    ) == pytest.approx(expected)
    assert (
        model.bias == pytest.approx(prior + compute_weight("bias"))
        and len(expected) < 12
    )


def test_training_sample_is_capped_by_max_entries(spark, labelled):
    model = train_toxicity_model(
        *labelled, settings=replace(DEFAULT_SETTINGS, max_entries=10)
    )
    assert score_toxicity(labelled[0], model).select("score").distinct().collect() == [
        (0.5,)
    ]


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        score_toxicity(
            docs_df,
            train_toxicity_model(docs_df, create_literal_df(spark, [], LABEL_SCHEMA)),
        ).collect()
        == []
    )


def test_query_has_high_auc_on_held_out_documents(spark, small_dir):
    scored_by_id = index_by_key(queries.toxicity(spark, small_dir), "doc_id")
    assert all(
        row["predicted"] == (row["score"] >= 0.7) for row in scored_by_id.values()
    )
    held_out_labels = [
        label
        for label in read_table_rows(small_dir, "labels")
        if scored_by_id[label["doc_id"]]["held_out"]
    ]
    clean_scores, toxic_scores = (
        np.array(
            [
                scored_by_id[x["doc_id"]]["score"]
                for x in held_out_labels
                if x["toxic"] == y
            ]
        )
        for y in (0, 1)
    )
    assert (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2 > 0.85
    assert np.mean(toxic_scores >= 0.7) >= 0.5 and np.mean(clean_scores >= 0.7) < 0.03


@pytest.mark.parametrize("query", [queries.toxicity, queries.quality_classifier])
def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path, query):
    labels = read_table_rows(tiny_dir, "labels")
    for label in labels:
        if zlib.crc32(str(label["doc_id"]).encode()) % 3 == 1:
            label |= {"quality": 1 - label["quality"], "toxic": 1 - label["toxic"]}
    for name, rows in (
        ("labels", labels),
        ("documents", read_table_rows(tiny_dir, "documents")[::-1]),
    ):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, tiny_dir))
