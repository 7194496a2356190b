"""Remove boilerplate lines shared by many documents, such as menus and licence notices, using only built-in functions.

Texts are split on line feeds. A line's key is the line with leading and trailing ASCII whitespace trimmed and ASCII
letters lowercased; keys are compared by 128-bit hash. Batches of documents are added to a :class:`LineIndex`, which
tracks each key's document frequency and the document that retains it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import ScratchDir, materialize_columnar
from ringwatch.llm.expressions import (
    WHITESPACE,
    ascii_lower,
    bind_once,
    unique_column_name,
    text_or_empty,
)
from ringwatch.llm.line_index import LineIndex
from ringwatch.operators.keyed import skew_join_summary

MIN_KEY_LENGTH = 20
MIN_DOCS = 3
N_BATCHES = 4


def deduplicate_lines(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    min_docs: int = MIN_DOCS,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    A line whose key has at least ``min_length`` code points and occurs in at least ``min_docs`` documents is removed
    from all of them except the one with the largest doc_id. Batches are id ranges processed in descending order, so
    ``n_batches`` does not affect the result. Null and empty texts count as one empty line and are left unchanged. Rows
    that share an id count as one document, but each is rewritten and returned. Rows with a null id are neither counted
    nor changed.
    """
    spark = docs.sparkSession
    with ScratchDir(spark) as scratch:
        lines = scratch.table(extract_line_hashes(docs, min_length))
        index = LineIndex(spark, scratch.new_path())
        for batch_id, in_batch in enumerate(_descending_id_ranges(lines, n_batches)):
            index.add(str(batch_id), lines.where(in_batch))
        return _remove_lines(docs, _find_lines_to_drop(lines, index, min_docs, scratch))


def deduplicate_batch(
    docs: DataFrame,
    batch_id: str,
    index: LineIndex,
    min_length: int = MIN_KEY_LENGTH,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Add a batch of new documents to a persistent ``index`` and deduplicate them as in :func:`deduplicate_lines`.

    Document frequencies cover all batches so far, and a line is retained by the document chosen in the first batch
    that contained it. Retrying the latest ``batch_id`` after an interruption is idempotent.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        lines = scratch.table(extract_line_hashes(docs, min_length))
        index.add(batch_id, lines)
        return _remove_lines(docs, _find_lines_to_drop(lines, index, min_docs, scratch))


def extract_line_hashes(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return ``(doc_id, version, place, line_hash)`` for each line whose key has at least ``min_length`` code points.

    ``version`` is a hash of the full text and ``place`` is the zero-based line number.
    """
    texts = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), "text"
    )
    return (
        texts.select(
            "doc_id",
            "version",
            F.posexplode_outer(_split_lines()).alias("place", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .where(F.length("line") >= min_length)
        .select(
            "doc_id",
            "version",
            "place",
            F.unhex(F.md5(ascii_lower(F.col("line")))).alias("line_hash"),
        )
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _descending_id_ranges(lines: DataFrame, n_batches: int) -> list[Column]:
    """Return predicates that split all ids into descending ranges with roughly equal line counts."""
    fractions = [i / n_batches for i in range(1, n_batches + 1)]
    quantiles = (
        lines.agg(F.percentile_approx("doc_id", fractions, 100)).first()[0] or []
    )
    ranges, remaining = [], F.lit(True)
    for bound in sorted(set(quantiles[:-1]), reverse=True):
        ranges.append(remaining & (F.col("doc_id") > bound))
        remaining = F.col("doc_id") <= bound
    return [*ranges, remaining]


def _find_lines_to_drop(
    lines: DataFrame, index: LineIndex, min_docs: int, scratch: ScratchDir
) -> DataFrame:
    """Return the line numbers to drop (``places``) per affected text. The most frequent lines join without a shuffle."""
    shared_lines = scratch.table(index.entries().where(F.col("n_docs") >= min_docs))
    duplicates = skew_join_summary(lines, shared_lines, ["line_hash"], "n_docs").where(
        "doc_id != keeper"
    )
    return materialize_columnar(
        duplicates.groupBy("doc_id", "version").agg(
            F.collect_set("place").alias("places")
        )
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    id_col, version_col, positions_col = (
        unique_column_name(docs, name) for name in lines_to_drop.columns
    )
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        F.xxhash64("text") == F.col(version_col)
    )

    def rebuild_text(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions_col
        )
        return F.array_join(F.transform(retained_positions, lambda i: lines[i]), "\n")

    rewritten = docs.join(
        lines_to_drop.toDF(id_col, version_col, positions_col), join_condition, "left"
    ).withColumns(
        {
            "text": F.when(F.isnull(positions_col), F.col("text")).otherwise(
                bind_once(_split_lines(), rebuild_text)
            ),
            "n_lines": F.size(_split_lines()).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(positions_col), F.lit(0)).cast(
                "bigint"
            ),
        }
    )
    return rewritten.drop(id_col, version_col, positions_col)
