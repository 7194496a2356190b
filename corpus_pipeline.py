"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last return only the columns of the documents table. Nulls, empty texts and ties are handled as documented by each
operator; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.execution import ScratchDir, materialize_columnar
from ringwatch.llm import mixing
from ringwatch.llm.expressions import text_or_empty, word_count
from ringwatch.llm.jaccard_join import cluster_near_duplicates
from ringwatch.llm.line_dedup import deduplicate_lines
from ringwatch.llm.quality_rules import MIN_WORDS, classify_quality
from ringwatch.llm.queries import (
    build_packing_report,
    build_production_mix,
    read_corpus_table,
)
from ringwatch.llm.statistics import with_statistics
from ringwatch.operators.keyed import get_first_per_key
from ringwatch.session import tune_for_large_rows

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    tune_for_large_rows(spark)
    classified_df = classify_quality(with_statistics(docs.select(*DOCUMENT_COLUMNS)))
    return classified_df.where("kept").select(*DOCUMENT_COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents and recompute ``n_chars`` for the modified rows.

    A duplicate document loses all its long lines here, so the next stage could no longer detect it. A modified row is
    therefore dropped if it is left with fewer than 10 words or with no line of at least 20 characters.
    """
    tune_for_large_rows(spark)
    cleaned_df = deduplicate_lines(docs.select(*DOCUMENT_COLUMNS))
    text = F.col("text")
    # Both patterns stop at the first match, so they typically scan only the start of the text.
    has_min_content = text.rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}") & text.rlike(
        r"[^\n]{20}"
    )
    valid_df = cleaned_df.where((F.col("n_dropped") == 0) | has_min_content)
    return valid_df.withColumn(
        "n_chars", F.expr("if(n_dropped > 0, length(text), n_chars)")
    ).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Rows that share an ID are deduplicated, keeping the one whose text sorts last. Rows with a null ID are all kept.
    """
    tune_for_large_rows(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    duplicates_df = cluster_near_duplicates(docs).where("doc_id != component_id")
    retained_df = docs.where("doc_id is not null").join(
        duplicates_df, "doc_id", "left_anti"
    )
    deduped_df = get_first_per_key(
        retained_df, ["doc_id"], [F.desc(column) for column in DOCUMENT_COLUMNS[1:]]
    )
    return deduped_df.unionByName(docs.where("doc_id is null"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mix weights, emitting each row zero, one or two times with the same ID."""
    tune_for_large_rows(spark)
    text = text_or_empty()
    mixed_df = build_production_mix(
        docs.select(*DOCUMENT_COLUMNS),
        word_count(text),
        mixing.heuristic_quality_weight(text),
    )
    return mixing.explode_copies(mixed_df).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row. A document that was sampled twice is packed twice."""
    tune_for_large_rows(spark)
    return build_packing_report(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_columnar(final_stage(spark, docs, sf_dir))
