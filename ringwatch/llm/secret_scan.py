"""Finding secrets in texts: by their known shapes, and by a battery of randomness tests on all other long tokens.

Only built-in functions are used, and no text is shuffled. One pass counts the tokens' p-values to set the cut-offs,
and a second marks the spans.
"""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.execution import collect_bounded
from ringwatch.functions.wide import prevent_inlining
from ringwatch.llm.expressions import array_scan, bind_once, text_or_empty
from ringwatch.llm.randomness_tests import (
    ENCODINGS,
    run_randomness_tests,
    combined_p_value,
    infer_encoding,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
# The kinds of secret that are recognised by shape alone.
SECRET_PATTERNS = {
    "assign": ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
RANDOM_KIND = "random"
# Shorter tokens leave the tests too little to go on.
TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"
# The parts of a token that are tested on their own too: a dashed UUID, or a long run between separators.
SEGMENT_PATTERN = (
    "[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[A-Za-z0-9]{20,}"
)
# Three or more words in camel case. Hardly any key looks like that, but a name of this length can pass the tests.
_IDENTIFIER_PATTERN = "^[a-z]*+(?:[A-Z]{1,5}+[a-z]{3,}+){3,}+$"
LENGTH_BUCKETS = (24, 32, 48, 64, 128, 256)
FALSE_DISCOVERY_RATE = 0.01
# P-values are counted on a logarithmic grid: a token's surprise is the number of steps that its p-value lies below 1.
_STEPS_PER_HALVING, _MAX_SURPRISE = 8, 512


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add ``secrets``: an array of ``(kind, start, end)`` in code points from 0, with the end excluded.

    Each of the :data:`SHAPES` gives its leftmost matches that do not overlap; an assignment counts if its value has
    8 or more characters, and its span includes the name. A long token that lies in no such span has the kind
    ``random`` unless the tests dismiss it; see :func:`dismissal_cutoffs`. If they do, its segments are tested, each in
    its own encoding, which finds a key behind a prefix or inside a path. Spans are ordered by start, then by kind as
    listed here. Null and empty texts have none. Ids play no part, and repeated rows get equal spans.
    """
    cutoffs = compute_fdr_cutoffs(docs, false_discovery_rate)
    cutoff_of = F.create_map(
        *[F.lit(part) for entry in cutoffs.items() for part in entry]
    ).cast("map<string, int>")

    def looks_random(token: Column) -> Column:
        passes = bind_once(
            _score_token(token),
            lambda test: F.coalesce(
                test.surprise < cutoff_of[test.stratum], F.lit(True)
            ),
        )
        return _is_candidate(token) & passes

    def random_parts(token: Column) -> Column:
        def within_text(segment: Column) -> Column:
            start, end = (
                (token.start + segment[name]).alias(name) for name in ("start", "end")
            )
            return F.struct(_strip_dashes(segment.value).alias("value"), start, end)

        segments = F.transform(
            _find_match_spans(SEGMENT_PATTERN, token.value), within_text
        )
        parts = F.concat(
            F.array(token),
            F.filter(segments, lambda segment: segment.value != token.value),
        )
        passed = F.filter(parts, lambda part: looks_random(part.value))
        return bind_once(
            passed,
            lambda spans: F.when(F.get(spans, 0) == token, F.array(token)).otherwise(
                spans
            ),
        )

    found = {
        kind: _find_match_spans(pattern, text_or_empty())
        for kind, pattern in SECRET_PATTERNS.items()
    }
    found["assign"] = F.filter(
        found["assign"],
        lambda match: F.length(F.regexp_extract(match.value, ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_LENGTH,
    )
    found[RANDOM_KIND] = F.flatten(
        F.transform(_find_match_spans(TOKEN_PATTERN, text_or_empty()), random_parts)
    )
    return docs.withColumn("secrets", _merge_spans(found))


def compute_fdr_cutoffs(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> dict[str, int]:
    """Per stratum, the surprise from which a token is dismissed as not random; none where no token is.

    This is Benjamini and Hochberg's procedure over all long tokens of the corpus: true keys are expected to make up
    at most ``false_discovery_rate`` of the dismissed tokens. The tests gain power with length, so each encoding and
    band of lengths is a stratum with a cut-off of its own.
    """
    tokens = docs.select(
        F.explode_outer(F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    segments = F.transform(
        F.regexp_extract_all("token", F.lit(SEGMENT_PATTERN), 0), _strip_dashes
    )
    parts = tokens.select(
        F.explode(
            F.concat(F.array("token"), F.array_remove(segments, F.col("token")))
        ).alias("part")
    )
    examined = parts.where(_is_candidate(F.col("part"))).select(
        prevent_inlining(_score_token(F.col("part"))).alias("test")
    )
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy(F.desc("surprise"))) / F.sum(
        "count"
    ).over(stratum)
    cutoffs = (
        examined.groupBy("test.stratum", "test.surprise")
        .count()
        .withColumn("allowed_p", false_discovery_rate * share)
        .where(F.pow(2, -F.col("surprise") / _STEPS_PER_HALVING) <= F.col("allowed_p"))
        .groupBy("stratum")
        .agg(F.min("surprise"))
    )
    return dict(
        collect_bounded(cutoffs, len(ENCODINGS) * (len(LENGTH_BUCKETS) + 1), "strata")
    )


def _is_candidate(token: Column) -> Column:
    return token.rlike("[A-Za-z]") & ~token.rlike(_IDENTIFIER_PATTERN)


def _strip_dashes(segment: Column) -> Column:
    return F.replace(segment, F.lit("-"))


def _score_token(token: Column) -> Column:
    """The token's ``stratum`` and ``surprise``."""

    def examine(encoding: Column) -> Column:
        band = F.size(
            F.filter(
                F.lit(list(LENGTH_BUCKETS)),
                lambda bound: bound <= F.octet_length(token),
            )
        )
        halvings = -F.log2(combined_p_value(run_randomness_tests(token, encoding)))
        surprise = F.least(F.floor(halvings * _STEPS_PER_HALVING), F.lit(_MAX_SURPRISE))
        return F.struct(
            F.concat_ws("/", encoding, band).alias("stratum"),
            surprise.cast("int").alias("surprise"),
        )

    return bind_once(infer_encoding(token), examine)


def _find_match_spans(pattern: str, text: Column) -> Column:
    """``(value, start, end)`` of every match. Places are the running lengths of the matches and the gaps between."""

    def place(value: Column, end: Column) -> Column:
        return F.struct(
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
        )

    def locate(values: Column) -> Column:
        gaps = F.when(F.size(values) == 0, values).otherwise(F.split(text, pattern))
        steps = F.zip_with(
            F.slice(gaps, 1, F.size(values)),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        return F.zip_with(values, array_scan(steps, operator.add), place)

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def _merge_spans(found: dict[str, Column]) -> Column:
    """The spans of all kinds in order, without the random tokens that lie inside a span of another kind."""

    def tagged(rank: int, kind: str) -> Column:
        tags = F.lit(rank).alias("rank"), F.lit(kind).alias("kind")
        return F.transform(
            found[kind],
            lambda span: F.struct(
                span.start.alias("start"), *tags, span.end.alias("end")
            ),
        )

    def uncovered(spans: Column) -> Column:
        return bind_once(
            array_scan(spans.end, F.greatest),
            lambda reach: F.filter(
                spans,
                lambda span, i: (span.kind != RANDOM_KIND)
                | (i == 0)
                | (span.end > F.get(reach, i - 1)),
            ),
        )

    ordered = F.sort_array(
        F.concat(*[tagged(rank, kind) for rank, kind in enumerate(found)])
    )
    return F.transform(
        bind_once(ordered, uncovered),
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
