"""Count the rows removed by each filter in a cleaning pipeline, for every permutation of the filters.

Documents are first aggregated into counts per *mask*, a bitmask of the filters they fail. A mask's outcome at a step
depends only on the filters up to that step, and permutations with a common prefix have consecutive lexicographic
(Lehmer) ranks. Each mask's counts therefore go into a difference array, added at the start of such a rank interval
and subtracted at its end. A cumulative sum over the ranks then gives the totals for all permutations without
evaluating each document once per permutation.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.execution import materialize_columnar
from ringwatch.functions.wide import array_literal_sql, string_array_literal
from ringwatch.llm.batches import (
    concat_bytes,
    run_starts,
    segment_sums,
    split_words,
    iter_text_slices,
    with_text_udf_column,
)
from ringwatch.llm.expressions import text_or_empty
from ringwatch.operators.keyed import skew_join_summary

# Seven filters have 5,040 permutations, which produce 35,280 output rows per group.
MAX_FILTERS = 7
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
# Characters that indicate code, markup or advertising.
MARKUP = "#$%&*|"
_TEXT_FILTERS = ("short", "repetitive", "shouting", "markup")


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    group_col: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row of counts per group, permutation of ``filters`` and step, including zero counts.

    ``group_col`` defines the groups and is returned as ``part``. ``filters`` maps names to failure conditions, and
    ``loss_conditions`` defines categories of rows whose removal is also counted separately. ``filter_order``
    concatenates the filter names, separated by ``>`` unless all are single characters. The metrics are:

    * ``kept`` and ``removed``: rows remaining after the step and rows removed by it, with one additional column of
      removed rows for each entry in ``loss_conditions``;
    * ``redundant``: rows that fail the step's filter but were removed earlier;
    * ``unique_fails``: rows that fail only this filter;
    * ``shapley``: rows removed by the filter, summed over all permutations. Divide by the number of permutations to
      get its Shapley value.

    Null conditions are treated as false and a null group as the empty string. Duplicate rows are counted. Empty input
    produces no groups.
    """
    names, loss_conditions = list(filters), dict(loss_conditions or {})
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    bits = [
        F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())
    ]
    mask_counts = df.groupBy(
        F.coalesce(group_col.cast("string"), F.lit("")).alias("part"),
        sum(bits).alias("mask"),
    ).agg(
        F.count("*").alias("n"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in loss_conditions.items()
        ],
    )

    n_orders = factorial(len(names))
    count_cols = ["kept", "removed", "redundant", "unique_fails", *loss_conditions]
    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    end = F.lead("rank", default=n_orders).over(rank_window)
    intervals = _build_difference_array(
        mask_counts, len(names), list(loss_conditions)
    ).select(
        "part",
        "step",
        "rank",
        end.alias("end"),
        *[F.sum(name).over(rank_window).alias(name) for name in count_cols],
    )
    totals = intervals.withColumn(
        "rank", F.explode(F.sequence("rank", F.col("end") - 1))
    )

    orders = list(permutations(names))
    separator = "" if max(map(len, names)) == 1 else ">"
    order_label = string_array_literal([separator.join(order) for order in orders])[
        F.col("rank")
    ]
    step_filter = string_array_literal([name for order in orders for name in order])[
        F.col("rank") * len(names) + F.col("step") - 1
    ]
    labeled = totals.select(
        "part",
        order_label.alias("filter_order"),
        "step",
        *count_cols,
        step_filter.alias("filter"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return labeled.select(*labeled.columns[:-1], shapley.alias("shapley"), "filter")


def lehmer_rank(prefix: Sequence[int], n: int) -> int:
    """Return the lexicographic rank of the first permutation of ``range(n)`` that starts with ``prefix``."""
    digits = (
        value - sum(earlier < value for earlier in prefix[:i])
        for i, value in enumerate(prefix)
    )
    return sum(digit * factorial(n - 1 - i) for i, digit in enumerate(digits))


def with_filter_failures(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and a ``fails`` struct with failure flags for five common filters.

    * ``short``: the text has fewer than 50 words;
    * ``repetitive``: fewer than 65% of its words are distinct;
    * ``shouting``: more than 5% of its code points are A to Z;
    * ``markup``: it contains any of ``#$%&*|``;
    * ``copy``: a document with a smaller id has the same text, compared by SHA-256.

    Null text is treated as empty. Rows with equal or null ids are not duplicates of each other. The texts are read
    once and never shuffled.
    """
    texts = docs.select(F.struct("doc_id", *passthrough_cols).alias("own"), "text")
    flagged = with_text_udf_column(
        texts,
        "fails",
        _evaluate_text_filters,
        ", ".join(f"{name} boolean" for name in _TEXT_FILTERS),
    )
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    hashed = materialize_columnar(flagged.select("own", "fails", digest))
    digest_stats = hashed.groupBy("digest").agg(
        F.min("own.doc_id").alias("first_id"), F.count("*").alias("n")
    )
    joined = skew_join_summary(
        hashed, materialize_columnar(digest_stats).hint("merge"), ["digest"], "n"
    )
    is_duplicate = (F.col("own.doc_id") > F.col("first_id")).eqNullSafe(True)
    return joined.select(
        "own.*", F.col("fails").withField("copy", is_duplicate).alias("fails")
    )


def _evaluate_text_filters(texts: pa.Array) -> pa.Array:
    failures = np.zeros((4, len(texts)), bool)
    for rows, chunk in iter_text_slices(texts):
        words = split_words(chunk)
        text_bytes = concat_bytes(chunk)
        doc_word_keys = np.sort(words.owners.astype(np.int64) << 32 | words.codes)
        n_distinct = np.bincount(
            doc_word_keys[run_starts(doc_word_keys)] >> 32, minlength=len(chunk)
        )
        n_uppercase = segment_sums(
            (text_bytes >= ord("A")) & (text_bytes <= ord("Z")),
            pc.binary_length(chunk).to_numpy(),
        )
        failures[:, rows] = (
            words.counts < MIN_WORDS,
            100 * n_distinct < MIN_DISTINCT_PERCENT * words.counts,
            100 * n_uppercase
            > MAX_CAPITALS_PERCENT * pc.utf8_length(chunk).to_numpy().astype(np.int64),
            pc.match_substring_regex(chunk, f"[{MARKUP}]").to_numpy(
                zero_copy_only=False
            ),
        )
    return pa.StructArray.from_arrays(list(failures), _TEXT_FILTERS)


def _build_difference_array(
    mask_counts: DataFrame, n_filters: int, loss_cols: list[str]
) -> DataFrame:
    """Return the delta of each count per group, step and rank at which an interval starts or ends."""
    endpoints = []
    for step in range(1, n_filters + 1):
        for *preceding, current in permutations(range(n_filters), step):
            start = lehmer_rank([*preceding, current], n_filters)
            step_masks = [sum(1 << f for f in preceding), 1 << current]
            endpoints.append([step, start, 1, *step_masks])
            if (end := start + factorial(n_filters - step)) < factorial(n_filters):
                endpoints.append([step, end, -1, *step_masks])
    fields = [
        f"end[{i}] as {name}"
        for i, name in enumerate(("step", "rank", "sign", "earlier", "own"))
    ]
    exploded = mask_counts.selectExpr(
        "*", f"explode({array_literal_sql(endpoints, 'array<int>')}) as end"
    ).selectExpr("*", *fields)

    passes_earlier = F.expr("mask & earlier = 0")
    fails = F.expr("mask & own != 0")
    metrics = {
        "kept": (passes_earlier & ~fails, "n"),
        "removed": (passes_earlier & fails, "n"),
        "redundant": (~passes_earlier & fails, "n"),
        "unique_fails": (F.expr("mask = own"), "n"),
    } | {name: (passes_earlier & fails, name) for name in loss_cols}
    return exploded.groupBy("part", "step", "rank").agg(
        *[
            F.sum(
                F.when(condition, F.col("sign") * F.col(count_col)).otherwise(0)
            ).alias(name)
            for name, (condition, count_col) in metrics.items()
        ]
    )
