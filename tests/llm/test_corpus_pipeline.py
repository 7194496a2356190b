import random
from collections import Counter

import pytest

import corpus_pipeline
from ringwatch.execution import materialize_columnar, create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BOILERPLATE_LINE = "This notice is on a few of the pages."


def run_stages_separately(spark, docs):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_columnar(
            stage(
                spark,
                with_conflicting_columns(
                    docs, "kept", "size", "copies", "component_id"
                ),
                "",
            )
        )
        outputs.append(docs)
    assert [output.dtypes for output in outputs[:-1]] == [
        create_literal_df(spark, [], DOCUMENT_SCHEMA).dtypes
    ] * 4
    return [collect_rows(output) for output in outputs]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(22)
    texts = {i: prose(rng, rng.randint(100, 300)) for i in range(60)} | {
        60: prose(rng, 9_000)
    }
    texts |= {i: f"{texts[i]}\n{BOILERPLATE_LINE}" for i in (10, 11, 12)}
    texts |= {
        100: texts[0],
        101: apply_random_edits(rng, texts[1], 1),
        None: prose(rng, 50),
    }
    return texts | dict(
        enumerate([*EDGE_CASE_TEXTS[:7], *(junk(rng, 120) for _ in range(12))], 200)
    )


@pytest.fixture(scope="module")
def docs(spark, texts):
    sources = ["big", "big", "big", "small", None]
    rows = [
        (i, text, None, sources[(i or 0) % 5], text and len(text) or 0)
        for i, text in texts.items()
    ]
    return create_literal_df(spark, [*rows, rows[2]], DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def outputs(spark, docs):
    return run_stages_separately(spark, docs)


def test_each_stage_takes_effect_and_preserves_clean_documents(outputs, texts):
    filtered, trimmed, deduplicated, mixed, packed = outputs
    id_counts = [Counter(row["doc_id"] for row in rows) for rows in outputs]
    assert id_counts[0] == id_counts[1] == Counter([*range(61), 2, 100, 101, None])
    assert all(row["text"] == texts[row["doc_id"]] for row in filtered)
    assert {
        row["doc_id"] for row in trimmed if row["text"] != texts[row["doc_id"]]
    } == {10, 11}
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed)
    assert id_counts[2] == Counter([*range(61), None])
    assert all(row in deduplicated for row in mixed) and set(id_counts[3].values()) == {
        1,
        2,
    }
    assert (
        Counter(chunk["doc_id"] for chunk in packed if chunk["piece"] == 0)
        == id_counts[3]
    )


def test_line_dedup_keeps_one_copy_and_drops_emptied_documents(spark, texts):
    duplicate_text = texts[3] + "\nYes, it is so." * 5
    rows = [(i, duplicate_text, None, "a", 0) for i in range(10)] + [
        (10, texts[4], None, "a", 0),
        (11, "tiny", None, "a", 0),
    ]
    result_df = corpus_pipeline.drop_shared_lines(
        spark, create_literal_df(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert sorted(result_df["doc_id", "text"].collect()) == [
        (9, duplicate_text),
        (10, texts[4]),
        (11, "tiny"),
    ]


def test_quality_filter_computes_statistics_once(spark, docs):
    assert (
        get_query_plan(corpus_pipeline.keep_good_quality(spark, docs, "")).count(
            "describe("
        )
        == 1
    )


def test_run_applies_all_stages(spark, docs, outputs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), outputs[-1])


def test_all_stages_handle_empty_input(spark):
    assert (
        run_stages_separately(spark, create_literal_df(spark, [], DOCUMENT_SCHEMA))
        == [[]] * 5
    )
