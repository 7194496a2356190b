"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams of host and path."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import ScratchDir
from ringwatch.functions.randomness import SEED, lot
from ringwatch.functions.wide import prevent_inlining
from ringwatch.llm.examples import bottom_k_sample
from ringwatch.llm.expressions import ascii_lower, bind_once, unique_column_name
from ringwatch.llm.logistic import FtrlSettings, SparseLogisticModel, train_logistic
from ringwatch.operators.keyed import union_all

NGRAM_LENGTHS = (3, 4, 5)
MAX_EXAMPLES_PER_CLASS = 5_000
# Weights are non-negative, so a URL that resembles nothing in a small training set is allowed.
DEFAULT_SETTINGS = FtrlSettings(
    alpha=0.5, l1=0.2, l2=0.3, n_passes=30, min_examples=1, non_negative=True
)
_URL_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Rule that applies ``verdict`` to URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError("A rule's verdict is 'allow' or 'block'.")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & F.col(
            "path"
        ).startswith(self.path)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (from the first ``://`` up to ``/``, ``?`` or ``#``) and the ``path`` after it.

    The host is ASCII-lowercased and keeps any port or user name. Both are empty if ``url`` is null or has no ``://``.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _URL_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return pages.withColumns({"host": ascii_lower(host), "path": path})


def train_url_model(
    labels: DataFrame,
    max_per_class: int = MAX_EXAMPLES_PER_CLASS,
    settings: FtrlSettings = DEFAULT_SETTINGS,
) -> SparseLogisticModel:
    """Train on ``labels(url, label)``, where 1 means block, using at most ``max_per_class`` distinct URLs per class.

    Rows without a host, or with a label other than 0 and 1, are ignored.
    """
    parsed = (
        with_host_and_path(labels)
        .where("host != ''")
        .select("host", "path", "label")
        .distinct()
    )
    with ScratchDir(labels.sparkSession) as scratch:
        candidates = scratch.table(
            parsed.withColumn("lot", lot(SEED, "host", "path", "label"))
        )
        sample = union_all(
            *(
                bottom_k_sample(
                    candidates.where(F.col("label") == label), max_per_class
                )
                for label in (0, 1)
            )
        )
        return train_logistic(
            sample.select(
                "lot", F.col("label").cast("int"), _extract_features().alias("features")
            ),
            settings,
        )


def filter_urls(
    pages: DataFrame,
    model: SparseLogisticModel,
    rules: Sequence[UrlRule] = (),
    max_probability: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, ``rule`` and ``verdict`` to each row, without a shuffle.

    The longest matching rule takes precedence, with ties broken by input order. If no rule matches, ``rule`` is null
    and the URL is blocked if its probability exceeds ``max_probability``. A null URL or one without a host provides no
    signal and is allowed. Only ``url`` is read, so duplicate rows get the same verdict.
    """

    def score_batch(features: pa.Array) -> pa.Array:
        row_indices = pc.list_parent_indices(features).to_numpy()
        return pa.array(
            model.probability(row_indices, features.flatten().to_numpy(), len(features))
        )

    ngrams_col = unique_column_name(pages, "grams")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    model_verdict = F.when(
        (F.col("block_probability") > max_probability) & (F.col("host") != ""), "block"
    ).otherwise("allow")
    return (
        with_host_and_path(pages)
        .withColumn(ngrams_col, prevent_inlining(_extract_features()))
        .withColumn("block_probability", F.arrow_udf(score_batch, "double")(ngrams_col))
        .drop(ngrams_col)
        .withColumns(
            {
                "rule": F.coalesce(
                    *[F.when(rule.fits(), rule.name) for rule in sorted_rules],
                    F.lit(None).cast("string"),
                ),
                "verdict": F.coalesce(
                    *[F.when(rule.fits(), rule.verdict) for rule in sorted_rules],
                    model_verdict,
                ),
            }
        )
    )


def _extract_features() -> Column:
    """Return the distinct character n-gram hashes of ``host`` and ``path``, namespaced by column."""
    return F.array_distinct(F.concat(_grams("host"), _grams("path")))


def _grams(col_name: str) -> Column:
    def hash_all_ngrams(characters: Column) -> Column:
        def hash_ngrams_at(_: Column, index: Column) -> Column:
            return F.array(
                *[
                    F.hash(F.lit(col_name), F.slice(characters, index + 1, n))
                    for n in NGRAM_LENGTHS
                ]
            )

        return F.flatten(F.transform(characters, hash_ngrams_at))

    return bind_once(
        F.split(F.concat(F.lit("^"), F.col(col_name), F.lit("$")), ""), hash_all_ngrams
    )
