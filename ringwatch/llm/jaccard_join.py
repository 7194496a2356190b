"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Two sets can be similar only if their prefixes, the few rarest shingles of each, overlap at an early enough position.
Documents with the same set size and prefix pass or fail that filter together, so they are collapsed into one *group*.
Pairs of groups are filtered first, then expanded into member pairs and verified on the full sets (Bouros, Ge and
Mamoulis, "Spatio-textual similarity joins", 2012). Identical sets are deduplicated beforehand.

A document's set contains its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased. A shorter
document has its whole word sequence as a single shingle. A document with no words or null text has an empty set and
matches nothing. Rows that share an id form one document with the union of their shingles, and rows with a null id are
dropped. The similarity threshold is inclusive.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import ScratchDir, materialize_columnar
from ringwatch.functions.wide import prevent_inlining
from ringwatch.llm.shingle_sets import build_ranked_shingle_sets
from ringwatch.operators.components import compute_component_ids
from ringwatch.operators.keyed import skew_join_summary, union_all

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# Each shingle's posting list is salted into slices of about this size, so that several tasks can share the comparisons.
POSTINGS_PER_SLICE = 500


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per document, labeling each component with its smallest doc_id.

    Each group is first compared with the most central set for each shingle in its prefix, which connects even a very
    large cluster of near-duplicates with a few comparisons per set. All candidate pairs that are not yet connected are
    then verified. The connected components are exact, but the pairs within a cluster are never fully enumerated.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        join = _GroupedPrefixJoin(docs, shingle_words, similarity, scratch)
        members = join.distinct.withColumn("family", F.col("doc_id"))
        members = join.connect(members, join.central_candidates())
        members = join.connect(members, join.candidates_across(members))
        return materialize_columnar(
            join.per_document(members).withColumnRenamed("family", "component_id")
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets as ``(a, b, similarity)``, and ``(doc_id, n_shingles, set_id)``.

    A set is identified by the smallest doc_id that has it, and ``a < b``. The number of pairs is quadratic in the size
    of a near-duplicate cluster; :func:`cluster_near_duplicates` avoids enumerating them.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        join = _GroupedPrefixJoin(docs, shingle_words, similarity, scratch)
        groups = join.distinct.withColumn("family", F.col("group_key"))
        similar_pairs = join.verify(join.candidates_across(groups, within_groups=True))
        ordered_pairs = similar_pairs.selectExpr(
            "least(a, b) as a", "greatest(a, b) as b", "similarity"
        )
        membership = join.per_document(
            join.distinct.withColumn("family", F.col("doc_id"))
        )
        return materialize_columnar(ordered_pairs), materialize_columnar(
            membership.withColumnRenamed("family", "set_id")
        )


class _GroupedPrefixJoin:
    """Stages of the similarity join. ``members`` has one row per distinct set, with its current cluster in ``family``."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        similarity: float,
        scratch: ScratchDir,
    ):
        if shingle_words < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "Shingles need at least one word, and the similarity lies above 0 and up to 1."
            )
        self._docs = docs
        self._scratch = scratch
        self._threshold = Fraction(similarity).limit_denominator(1_000_000)
        self._sets = build_ranked_shingle_sets(
            docs, shingle_words, self._threshold, scratch
        )
        self._linkable = self._sets.where("fingerprint is not null")
        set_aggs = [
            F.first(name).alias(name)
            for name in ("group_key", "centrality", "size", "n_shared", "prefix")
        ]
        self.distinct = scratch.table(
            self._linkable.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"), _count_as("n_copies"), *set_aggs
            )
        )

    def central_candidates(self) -> DataFrame:
        """Pair each set with the most central set of its own group and of each shingle in its prefix."""
        representative = F.max(F.struct("centrality", "doc_id")).alias("head")
        groups = self._scratch.table(
            self.distinct.groupBy("group_key").agg(
                representative, *_group_agg_columns()
            )
        )
        postings = _build_prefix_postings(groups, "group_key", "head")
        centres = postings.groupBy("token").agg(
            F.max(F.struct("head", "size", "rest")).alias("centre"), _count_as("n")
        )
        centre = F.col("centre")
        group_candidates = (
            skew_join_summary(
                postings, self._scratch.table(centres.where("n > 1")), ["token"], "n"
            )
            .where(
                self._reaches(F.least("rest", centre.rest), F.col("size") + centre.size)
            )
            .selectExpr("group_key", "centre.head.doc_id as b")
            .unionByName(groups.selectExpr("group_key", "head.doc_id as b"))
        )
        members = self.distinct.selectExpr("group_key", "doc_id as a")
        return (
            members.join(group_candidates.distinct(), "group_key")
            .where("a != b")
            .select("a", "b")
        )

    def candidates_across(
        self, members: DataFrame, within_groups: bool = False
    ) -> DataFrame:
        """Return all cross-cluster pairs of sets whose groups pass the prefix, size and positional filters."""
        members = members.withColumn("cell", F.struct("family", "group_key"))
        postings = _build_prefix_postings(
            self._scratch.table(members.groupBy("cell").agg(*_group_agg_columns())),
            "cell",
        )
        cluster_counts = (
            postings.groupBy("token", "cell.family").count().groupBy("token")
        )
        largest_cluster = F.max(F.struct("count", "family")).family.alias("largest")
        shared_tokens = cluster_counts.agg(
            largest_cluster, F.sum("count").alias("n"), _count_as("n_families")
        ).where("n_families > 1")
        postings = self._scratch.table(
            skew_join_summary(
                postings, self._scratch.table(shared_tokens), ["token"], "n"
            )
        )

        # Every pair has one side outside the shingle's largest cluster, so that cluster is never self-joined.
        # In the smaller set of a pair, the first common shingle must fall within an even shorter prefix.
        outside_largest = F.col("cell.family") != F.col("largest")
        in_short_prefix = self._reaches(F.col("rest"), 2 * F.col("size"))
        cell_pairs = union_all(
            self._meet(postings.where(outside_largest & in_short_prefix), postings),
            self._meet(
                postings.where(outside_largest & ~in_short_prefix),
                postings.where(~outside_largest & in_short_prefix),
            ),
        )
        if within_groups:
            cell_pairs = cell_pairs.unionByName(
                members.selectExpr("cell as cell_a", "cell as cell_b")
            )
        pairs = cell_pairs.distinct()
        for side in "ab":
            pairs = pairs.join(
                members.selectExpr(f"cell as cell_{side}", f"doc_id as {side}"),
                f"cell_{side}",
            )
        return pairs.where("cell_a != cell_b or a < b").select("a", "b")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs(a, b)`` that meet the threshold, with their ``similarity``. AQE handles skewed join keys."""
        pairs = self._scratch.table(pairs)
        for side in "ab":
            sets = self._linkable.selectExpr(
                f"doc_id as {side}", f"size as size_{side}", f"tokens as tokens_{side}"
            )
            pairs = pairs.join(sets.hint("merge"), side)
        overlap = prevent_inlining(
            F.size(F.array_intersect("tokens_a", "tokens_b")).cast("bigint")
        )
        overlaps = pairs.select(
            "a", "b", F.expr("size_a + size_b as sizes"), overlap.alias("overlap")
        )
        similar_pairs = overlaps.where(self._reaches(F.col("overlap"), F.col("sizes")))
        return similar_pairs.selectExpr(
            "a", "b", "overlap / (sizes - overlap) as similarity"
        )

    def connect(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Verify ``candidates`` and return ``members`` with the clusters they connect merged."""
        new_edges = self._scratch.table(self.verify(candidates).select("a", "b"))
        if not new_edges.count():
            return members
        existing_edges = members.where("doc_id != family").selectExpr(
            "doc_id as a", "family as b"
        )
        components = compute_component_ids(new_edges.unionByName(existing_edges)).toDF(
            "doc_id", "united"
        )
        merged = members.join(components, "doc_id", "left").withColumn(
            "family", F.coalesce("united", "doc_id")
        )
        return self._scratch.table(merged.drop("united"))

    def per_document(self, members: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, family)`` for all documents. Unmatchable documents form singleton clusters."""
        doc_fingerprints = self._linkable.select("doc_id", "fingerprint")
        distinct_sets = members.drop("doc_id")
        assignments = skew_join_summary(
            doc_fingerprints, distinct_sets, ["fingerprint"], "n_copies"
        )
        ids = self._docs.select(F.col("doc_id").cast("bigint")).where(
            "doc_id is not null"
        )
        combined = union_all(
            ids,
            self._sets.select("doc_id", "size"),
            assignments.select("doc_id", "family"),
        )
        return combined.groupBy("doc_id").agg(
            F.expr("coalesce(max(size), 0) as n_shingles"),
            F.expr("coalesce(max(family), doc_id) as family"),
        )

    def _meet(self, small_postings: DataFrame, large_postings: DataFrame) -> DataFrame:
        """Return cross-cluster cell pairs that share a token and pass the positional filter, salting ``large_postings``."""
        n_slices = F.ceil(F.col("n") / POSTINGS_PER_SLICE)
        replicated = small_postings.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
        ).alias("one")
        salted = large_postings.withColumn(
            "slice", F.pmod(F.xxhash64("cell"), n_slices)
        ).alias("other")
        return (
            replicated.join(salted.hint("merge"), ["token", "slice"])
            .where("one.cell.family != other.cell.family")
            .where(
                self._reaches(
                    F.least("one.rest", "other.rest"), F.expr("one.size + other.size")
                )
            )
            .selectExpr(
                "least(one.cell, other.cell) as cell_a",
                "greatest(one.cell, other.cell) as cell_b",
            )
        )

    def _reaches(self, overlap: Column, size_sum: Column) -> Column:
        """Check in integer arithmetic whether two sets with this ``overlap`` and ``size_sum`` meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= size_sum * numerator


def _count_as(name: str) -> Column:
    return F.count("*").alias(name)


def _group_agg_columns() -> list[Column]:
    return [F.first(name).alias(name) for name in ("size", "n_shared", "prefix")]


def _build_prefix_postings(groups: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per group and prefix ``token``. ``rest`` counts the set's tokens from that position onward."""
    exploded = groups.select(
        *passthrough_cols,
        "size",
        "n_shared",
        F.posexplode("prefix").alias("place", "token"),
    )
    return exploded.select(
        *passthrough_cols, "size", "token", F.expr("n_shared - place as rest")
    )
