"""Queries that run each corpus operator on its full table with production settings, given ``(spark, data_dir)``.

Results are reports with one row per input row or piece; long texts and token ids are replaced by hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.execution import materialize_columnar
from ringwatch.functions.wide import prevent_inlining
from ringwatch.llm import mixing, url_filter
from ringwatch.llm.embedding_dedup import find_embedding_near_duplicates
from ringwatch.llm.examples import held_out
from ringwatch.llm.expressions import text_or_empty, word_count
from ringwatch.llm.filter_audit import audit_filters, with_filter_failures
from ringwatch.llm.jaccard_join import cluster_near_duplicates
from ringwatch.llm.lexical_search import rank_documents
from ringwatch.llm.line_dedup import deduplicate_lines
from ringwatch.llm.nearest_neighbours import find_nearest_neighbours
from ringwatch.llm.packing import pack_pieces
from ringwatch.llm.quality_classifier import score_quality, train_quality_model
from ringwatch.llm.quality_rules import classify_quality
from ringwatch.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, scan_secrets
from ringwatch.llm.statistics import with_statistics
from ringwatch.llm.tokens import tokenize_into_chunks, resolve_tokenizer_path
from ringwatch.llm.toxicity import score_toxicity, train_toxicity_model
from ringwatch.llm.url_examples import build_seed_labels
from ringwatch.llm.url_filter import UrlRule
from ringwatch.session import tune_for_large_rows
from ringwatch.sources.filesystem import FileSystem

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4_096
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
AUDITED_FILTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "markup",
    "E": "copy",
}
# Vectors whose id is a multiple of this stride are the queries for the nearest-neighbour search.
QUERY_ID_STRIDE = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for a corpus job. As a side effect, the session is tuned for large rows."""
    tune_for_large_rows(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def build_production_mix(docs: DataFrame, size: Column, quality: Column) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2, a budget of 150% of the corpus and at most two epochs per source."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, size, quality, BUDGET_SHARE, MAX_EPOCHS)


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the 4,096-token sequences, with a checksum in place of its token ids."""
    pieces = tokenize_into_chunks(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def build_url_report(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a model trained on ``labels(url, label)``."""
    classified = url_filter.filter_urls(
        pages, url_filter.train_url_model(labels), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    size = word_count(text_or_empty()).alias("size")
    quality = mixing.heuristic_quality_weight(text_or_empty()).alias("quality")
    doc_stats = materialize_columnar(
        _read_documents(spark, data_dir).select("doc_id", "source", size, quality)
    )
    mixed = build_production_mix(doc_stats, F.col("size"), F.col("quality"))
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size as taken", "copies"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's pieces in the packed training sequences."""
    return build_packing_report(_read_documents(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of good quality, training on the labels outside the held-out third."""
    docs = _read_documents(spark, data_dir)
    model = train_quality_model(docs, _read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), min_score=0.5)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics and whether the weighted vote of the quality rules keeps it."""
    classified = classify_quality(
        materialize_columnar(
            with_statistics(_read_documents(spark, data_dir)).select("doc_id", "stats")
        )
    )
    count_cols = [
        f"stats.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    objections = F.array_join("objections", ",").alias("objections")
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability", objections
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, counts and a hash of the pattern-matched secrets, plus the spans of all secrets."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("secrets", lambda span: span.kind == kind)

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    scanned = scan_secrets(_read_documents(spark, data_dir))
    return scanned.select(
        "doc_id", prevent_inlining(F.col("secrets")).alias("secrets")
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, training on the labels outside the held-out third."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), min_score=0.7)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its connected component and whether it is kept."""
    return find_embedding_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and return each document's line counts and a hash of its remaining text."""
    deduplicated = deduplicate_lines(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. The model is trained on ``url_labels`` if present, otherwise on the seed labels."""
    has_labels = FileSystem(spark, data_dir).exists("url_labels.parquet")
    labels = (
        read_corpus_table(spark, data_dir, "url_labels")
        if has_labels
        else build_seed_labels(spark)
    )
    return build_url_report(read_corpus_table(spark, data_dir, "pages"), labels)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 85% Jaccard similarity of 4-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, similarity=0.85
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, to detect possible benchmark contamination."""
    return rank_documents(
        read_corpus_table(spark, data_dir, "benchmark"),
        _read_documents(spark, data_dir),
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what five filters remove at each step of all 120 orderings, with good and toxic counts."""
    label_aggs = [
        F.bool_or(F.col(label) == 1).alias(label) for label in ("quality", "toxic")
    ]
    labels = (
        read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    )
    flagged = with_filter_failures(_read_documents(spark, data_dir), "source").join(
        labels.hint("merge"), "doc_id", "left"
    )
    filters = {letter: F.col("fails")[name] for letter, name in AUDITED_FILTERS.items()}
    loss_metrics = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    return audit_filters(flagged, filters, F.col("source"), loss_metrics)


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(~held_out()).select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, min_score: float) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
