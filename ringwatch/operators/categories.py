"""Ordinal encoding of categorical features."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import collect_if_small, materialize
from ringwatch.functions.wide import string_array_literal
from ringwatch.operators.keyed import skew_join_summary
from ringwatch.operators.ordering import with_running_aggregates

UNSEEN_CODE = -1
MAX_INLINE_CATEGORIES = 2_000


class CategoryCodes:
    """Ordinal encoder for a ``(feature, category)`` vocabulary. Codes start at 0 per feature, in code point order.

    Nulls are treated as the category ``null_token``, and unseen categories map to :data:`UNSEEN_CODE`. A small
    vocabulary is inlined into the query plan; a large one is joined as a lookup table.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        null_token: str,
        max_inline: int = MAX_INLINE_CATEGORIES,
    ):
        self.null_token = null_token
        self._known = vocabulary.select("feature", "category")
        self._inline = collect_if_small(self._known, max_inline)

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], null_token: str
    ) -> "CategoryCodes":
        return cls(
            _explode_categories(train, features, null_token).distinct(), null_token
        )

    @cached_property
    def table(self) -> DataFrame:
        """The ``(feature, category, code)`` lookup table for the vocabulary."""
        ranked = with_running_aggregates(
            self._known, ["feature"], ["category"], sums={"rank": F.lit(1)}
        )
        return ranked.selectExpr("feature", "category", "int(rank - 1) as code")

    def encode(self, payments: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace the strings in the ``features`` columns with their ordinal codes."""
        if not features:
            return payments
        if self._inline is None:
            return self._encode_by_join(materialize(payments), features)
        codes = {}
        for feature in features:
            vocabulary = string_array_literal(
                sorted(row.category for row in self._inline if row.feature == feature)
            )
            codes[feature] = (
                F.array_position(
                    vocabulary, F.coalesce(feature, F.lit(self.null_token))
                )
                + UNSEEN_CODE
            )
        return payments.withColumns(codes)

    def _encode_by_join(
        self, payments: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        keys = ["feature", "category"]
        long_df = _explode_categories(
            payments, features, self.null_token, "transactionid"
        )
        codes = (
            long_df.groupBy(*keys)
            .count()
            .join(self.table.hint("merge"), keys, "left")
            .fillna({"code": UNSEEN_CODE})
        )
        encoded = skew_join_summary(long_df, materialize(codes), keys, "count")
        pivoted = encoded.groupBy("transactionid").agg(
            *[
                F.max(F.when(F.col("feature") == feature, F.col("code"))).alias(feature)
                for feature in features
            ]
        )
        return payments.drop(*features).join(pivoted.hint("merge"), "transactionid")


def compute_category_usage(
    payments: DataFrame, features: Sequence[str], null_token: str
) -> DataFrame:
    """Return each category in ``payments`` with its code and its row counts in the 'train' split and overall."""
    usage = (
        _explode_categories(payments, features, null_token, "split")
        .groupBy("feature", "category")
        .agg(
            F.expr("count_if(split = 'train') as n_train"), F.count("*").alias("n_rows")
        )
    )
    ranked = with_running_aggregates(
        usage, ["feature"], ["category"], sums={"rank": F.expr("int(n_train > 0)")}
    )
    code_expr = f"int(if(n_train > 0, rank - 1, {UNSEEN_CODE})) as code"
    return ranked.selectExpr("feature", "category", code_expr, "n_train", "n_rows")


def _explode_categories(
    payments: DataFrame, features: Sequence[str], null_token: str, *keep_cols: str
) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(F.lit(feature), F.coalesce(feature, F.lit(null_token)))
            for feature in features
        ]
    )
    return payments.select(
        *keep_cols,
        F.inline(pairs.cast("array<struct<feature:string,category:string>>")),
    )
