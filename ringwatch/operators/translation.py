"""Batch translation of analysts' questions into SQL over the core tables.

Each question is tokenized into the phrases defined in :mod:`ringwatch.functions.phrases`. SQL is generated if they
form a total, breakdown, ranking or listing query and all remaining words are known filler words. Any other question is
declined rather than guessed at, unless the caller provides a language model as a fallback.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.errors import RejectedStatementError
from ringwatch.execution import collect_bounded, materialize
from ringwatch.functions import sql_text
from ringwatch.functions.phrases import (
    ROW_LIMIT_PREFIX_PATTERN,
    FILLER_WORDS,
    PHRASE_RULES,
    UNKNOWN,
    match_phrases,
    normalize_question,
)
from ringwatch.functions.wide import prevent_inlining, string_array_literal
from ringwatch.operators.keyed import skew_join_summary, union_all
from ringwatch.operators.sql_audit import evaluate_by_shape
from ringwatch.operators.sql_guard import ROW_LIMIT, SqlGuard

# Takes a batch of questions and returns one SQL string, or None, for each. It is called on the executors.
LanguageModel = Callable[[list[str]], Sequence[str | None]]

MAX_FILLER_WORDS = 100_000
LISTED_COLUMNS = (
    "transactionid, transaction_day, transactionamt, productcd, card1, p_emaildomain"
)
_ROLES = (*dict.fromkeys(phrase.role for phrase in PHRASE_RULES), UNKNOWN)
# Classifies a question by its phrase count for each role that determines the query structure.
_QUERY_KIND_SQL = """case concat(size(measure), size(breakdown), size(ranked), size(top), size(`order`), size(number))
    when '100000' then 'total'
    when '110000' then 'breakdown'
    when '001101' then 'ranking'
    else if(size(measure || breakdown || ranked) = 0 and size(`order` || list) > 0 and size(number) <= 1
            and size(top) <= size(`order`) and size(`order`) <= 1, 'listing', null) end"""
# A bare number that is not in a row limit position, as in "frauds from 2019", is an unsupported filter.
_NUMBER_IS_ROW_COUNT_SQL = f"forall(number, n -> wording rlike concat('(^|(^| )({ROW_LIMIT_PREFIX_PATTERN}) )', n, '( |$)'))"
_FROM_CLAUSE_SQL = """concat(
    ' FROM transactions',
    if(exists(conditions, each -> startswith(each, 'device')), ' JOIN identity USING (transactionid)', ''),
    if(size(conditions) > 0, ' WHERE ', ''), array_join(conditions, ' AND '))"""
_STATEMENT_SQL = f"""case kind
    when 'total' then concat('SELECT ', measure[0], source)
    when 'breakdown' then concat(
        'SELECT ', breakdown[0], ', ', measure[0], source, ' GROUP BY ', breakdown[0], ' ORDER BY ', breakdown[0])
    when 'ranking' then concat(
        'SELECT ', ranked[0], ', COUNT(*) AS payments', source, ' GROUP BY ', ranked[0],
        ' ORDER BY payments DESC, ', ranked[0], ' LIMIT ', number[0])
    when 'listing' then concat(
        'SELECT {LISTED_COLUMNS}', source, ' ORDER BY ', coalesce(get(`order`, 0), 'transactiondt'),
        ' DESC NULLS LAST, transactionid DESC LIMIT ', least(int(get(number, 0)), {ROW_LIMIT})) end"""


def learn_filler_words(examples_df: DataFrame) -> list[str]:
    """Return the built-in filler words plus those learned from labeled ``(question, checked_sql)`` examples.

    A word is a filler if ignoring it produces the expected SQL in every otherwise translatable example containing it.
    """
    drafts_df = _with_draft_sql(examples_df).where("sql_text is not null")
    # The generated SQL wraps product codes in UPPER(), so unwrap them before comparing.
    normalized_sql = F.lower(F.regexp_replace("sql_text", r"UPPER\(('.')\)", "$1"))
    candidates_df = drafts_df.select(
        F.explode("ignored").alias("word"),
        (normalized_sql == F.lower("checked_sql")).alias("is_right"),
    )
    fillers_df = (
        candidates_df.groupBy("word")
        .agg(F.every("is_right").alias("is_right"))
        .where("is_right")
    )
    return sorted(
        {
            *FILLER_WORDS,
            *(
                row.word
                for row in collect_bounded(fillers_df, MAX_FILLER_WORDS, "filler words")
            ),
        }
    )


def translate(
    questions: DataFrame,
    guard: SqlGuard,
    filler_words: Sequence[str] = FILLER_WORDS,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Translate the ``question`` column, adding ``sql_text``, ``source`` (phrases or model), ``status`` and ``reason``.

    The status is 'ok' if the SQL passes all of the guard's checks, 'blocked' if it fails any, and 'declined' if no SQL
    was generated. Each distinct question is translated once, and no statement is executed.
    """
    keyed_df = questions.withColumn("text", F.coalesce("question", F.lit("")))
    all_words_known = (
        F.size(F.array_except("ignored", string_array_literal(filler_words))) == 0
    )
    translations = _with_draft_sql(
        keyed_df.groupBy(F.col("text").alias("question")).count()
    ).select(
        "question",
        "count",
        F.when(all_words_known, F.col("sql_text")).alias("sql_text"),
    )
    # Literal values in phrase-generated SQL cannot affect the guard's validation result.
    translations = materialize(translations).withColumns(
        {"source": F.lit("phrases"), "shape": sql_text.shape(F.col("sql_text"))}
    )
    if model is not None:
        needs_fallback = F.expr("sql_text is null and trim(question) != ''")
        translations = union_all(
            translations.where(~needs_fallback),
            _translate_with_model(model, translations.where(needs_fallback)),
        )

    def validate_statement(statement: str) -> tuple[str]:
        try:
            guard.query(statement)
        except RejectedStatementError as error:
            return (error.reason,)
        return (sql_text.OK,)

    validated_df = evaluate_by_shape(
        translations, validate_statement, "reason string"
    ).selectExpr(
        "question as text",
        "count",
        "sql_text",
        "if(sql_text is null, null, source) as source",
        f"case when sql_text is null then 'declined' when reason = '{sql_text.OK}' then 'ok' else 'blocked' end status",
        "if(sql_text is null, 'not_understood', reason) as reason",
    )
    return skew_join_summary(
        keyed_df, materialize(validated_df), ["text"], "count"
    ).drop("text", "count")


def _with_draft_sql(questions: DataFrame) -> DataFrame:
    """Add the unmatched words as ``ignored``, and ``sql_text`` if the matched phrases form a supported query."""
    role_columns = {
        role: F.expr(f"filter(phrases, phrase -> phrase.role = '{role}').sql")
        for role in _ROLES
    }
    return (
        questions.withColumn(
            "wording", prevent_inlining(normalize_question(F.col("question")))
        )
        .withColumn("phrases", prevent_inlining(match_phrases(F.col("wording"))))
        .withColumns(role_columns)
        .withColumn(
            "conditions",
            F.expr(
                "condition || transform(breakdown || ranked, name -> name || ' IS NOT NULL')"
            ),
        )
        .withColumns(
            {
                "kind": F.when(
                    F.expr(_NUMBER_IS_ROW_COUNT_SQL), F.expr(_QUERY_KIND_SQL)
                ),
                "source": F.expr(_FROM_CLAUSE_SQL),
            }
        )
        .withColumn("sql_text", prevent_inlining(F.expr(_STATEMENT_SQL)))
        .select(*questions.columns, F.col(UNKNOWN).alias("ignored"), "sql_text")
    )


def _translate_with_model(model: LanguageModel, questions: DataFrame) -> DataFrame:
    def translate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "sql_text", pa.array(model(batch["question"].to_pylist()), pa.string())
            )

    translations = questions.select("question", "count").mapInArrow(
        translate_batches, "question string, count bigint, sql_text string"
    )
    return translations.withColumns(
        {"source": F.lit("model"), "shape": F.col("sql_text")}
    )
