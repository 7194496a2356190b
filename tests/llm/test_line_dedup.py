import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ringwatch.errors import ConcurrentWriteError
from ringwatch.llm import queries, sql
from ringwatch.llm.expressions import WHITESPACE, text_or_empty
from ringwatch.llm.line_dedup import (
    deduplicate_batch,
    deduplicate_lines,
    extract_line_hashes,
)
from ringwatch.llm.line_index import LineIndex
from ringwatch.llm.statistics import with_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    prose,
    run_sql,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BOILERPLATE_LINE = "All rights are reserved."


def collect_texts(df):
    return sorted(
        df.select("doc_id", "text").collect(), key=lambda row: (row[0] or 0, row[1])
    )


@pytest.mark.parametrize("n_batches", [1, 5])
def test_edge_case_texts_match_reference_sql(scattered, n_batches):
    rng = random.Random(3)
    shared_lines = [prose(rng, 6).replace("\n", " ") for _ in range(60)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
    ]
    variants = (str, str.upper, " \t{}\r".format, "\u00a0{}".format)
    texts = [
        "\n".join(rng.choice(variants)(rng.choice(shared_lines)) for _ in range(6))
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["\n".join(shared_lines[-4:])] * 3,
        "\n".join(rng.choices(shared_lines, k=40_000)),
    ]
    docs_df = make_documents_df(
        scattered, zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    deduped_df = deduplicate_lines(docs_df, n_batches=n_batches)
    report_df = deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )
    assert_same_rows(report_df, run_sql(sql.LINE_DEDUP, documents=docs_df))


def test_sample_corpus_matches_python_reference(spark, tiny_dir):
    def normalize_line(line):
        return ascii_lower(line.strip(WHITESPACE))

    docs = read_table_rows(tiny_dir, "documents")
    doc_ids_by_line = defaultdict(set)
    for doc in docs:
        for line in doc["text"].split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc["doc_id"])
    retained_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    expected = {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if retained_id_by_line.get(normalize_line(line), doc_id) == doc_id
        )
        for doc_id, text in ((doc["doc_id"], doc["text"]) for doc in docs)
    }
    deduped_df = deduplicate_lines(
        queries.read_corpus_table(spark, tiny_dir, "documents")
    )
    assert retained_id_by_line and dict(collect_texts(deduped_df)) == expected


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rare_line = "Only two documents hold this line."
    rows = [(1, f"{BOILERPLATE_LINE}\n{rare_line}")] * 2 + [
        (1, f"own\n{BOILERPLATE_LINE}"),
        (2, f"{rare_line}\n{BOILERPLATE_LINE}"),
        (None, BOILERPLATE_LINE),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}")]
    )
    deduped_df = deduplicate_lines(
        with_conflicting_columns(docs_df, "n_lines", "places", "_places", "version"),
        n_batches=2,
    )
    shortened_rows = [(1, rare_line), (1, rare_line), (1, "own"), (2, rare_line)]
    assert collect_texts(deduped_df) == [
        (None, BOILERPLATE_LINE),
        *shortened_rows,
        (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
    ]
    assert deduped_df.select(
        "places", "_places", "version", "`odd.name`"
    ).distinct().collect() == [("extra",) * 4]
    assert (
        with_statistics(deduped_df)
        .where("stats.n_lines != n_lines - n_dropped")
        .isEmpty()
    )


def test_incremental_batches_are_deduplicated_and_runs_are_compacted(spark, tmp_path):
    def process_batch(batch_id):
        index = LineIndex(spark, str(tmp_path / "it's an index"), runs_per_level=2)
        deduped_df = deduplicate_batch(
            make_documents_df(
                spark, [(batch_id, f"text {batch_id}\n{BOILERPLATE_LINE}")]
            ),
            f"day {batch_id}",
            index,
        )
        return deduped_df.first().n_dropped, index.level_sizes

    assert [process_batch(batch_id) for batch_id in (1, 2, 2, 3, 4)] == [
        (0, [1]),
        (0, [0, 1]),
        (0, [0, 1]),
        (1, [1, 1]),
        (1, [0, 0, 1]),
    ]


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = LineIndex(spark, str(tmp_path))
    second_writer = LineIndex(spark, str(tmp_path))
    line_hashes_df = extract_line_hashes(
        make_documents_df(spark, [(1, BOILERPLATE_LINE)])
    )
    first_writer.add("first", line_hashes_df)
    with pytest.raises(ConcurrentWriteError):
        second_writer.add("second", line_hashes_df)


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir, built_ins_only):
    assert_same_rows(
        queries.line_dedup(spark, small_dir),
        run_sql(sql.LINE_DEDUP, documents=small_dir),
    )
