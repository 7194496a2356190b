"""Exact top-k lexical retrieval for query items, using integer BM25 scoring and dual-tree search.

Texts are read once into term vectors, pruned to the terms that may occur in an item. Document vectors are never
shuffled. Instead, items are sent to the tasks in blocks of bounded size, and each task searches trees built over its
own documents. A warm-up pass over 1/16 of the documents gives all later tasks tight k-th score thresholds for pruning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import ScratchDir, materialize_columnar, create_literal_df
from ringwatch.functions.randomness import SEED, lot
from ringwatch.llm import dual_tree
from ringwatch.llm.batches import (
    segments_to_binary,
    concat_bytes,
    counts_to_offsets,
    runs,
    split_words,
    iter_text_slices,
)
from ringwatch.llm.dual_tree import MaximaTree, SparseRows
from ringwatch.llm.leaders import MIN_ID, TopKAccumulator, select_top_k_matches
from ringwatch.operators.keyed import get_first_per_key, union_all
from ringwatch.operators.ordering import with_running_aggregates

TOP_K = 10
# Maximum number of (item, term) pairs per block, not counting those of the block's last item.
BLOCK_ENTRIES = 250_000
# A new document tree is started after about this many (document, term) pairs.
TREE_ENTRIES = 250_000
_WARMUP_DIVISOR = 16
# Size of the bitmap filter of item terms (4 MB), regardless of the number of terms.
_TERM_FILTER_BITS = 2**25
_MATCH_SCHEMA = "item_id bigint, doc_id bigint, score bigint"
# UTF-8 byte lookup table: lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps the rest to a space.
_TERM_BYTES = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation k1, in tenths, and length normalisation b, in percent.

    For N documents with L terms in total, a term with document frequency df has the IDF weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms has the length norm
    ``m = 100 - b + (b n N) div L``. Each term of an item, including repeats, adds its weight times
    ``(10^9 tf) div (1000 tf + k1 m)`` to the score.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def impacts(
        self,
        term_freqs: np.ndarray,
        doc_lengths: np.ndarray,
        n_documents: int,
        n_terms: int,
    ) -> np.ndarray:
        """Return the BM25 term frequency factor for the given ``term_freqs`` and ``doc_lengths``."""
        codes, unique_lengths = pd.factorize(doc_lengths)
        relative_lengths = np.array(
            [
                self.b_percent * n * n_documents // n_terms
                for n in unique_lengths.tolist()
            ],
            np.int64,
        )
        return (
            10**9
            * term_freqs
            // (
                1000 * term_freqs
                + self.k1_tenths * (100 - self.b_percent + relative_lengths[codes])
            )
        )


DEFAULT_BM25 = Bm25()


@dataclass(frozen=True)
class _ItemBlock:
    """A block of items as a tree of weighted term vectors. Coordinates index into ``terms``, most frequent first."""

    ids: np.ndarray
    terms: pd.Index
    tree: MaximaTree


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = TOP_K,
    scoring: Bm25 = DEFAULT_BM25,
    block_entries: int = BLOCK_ENTRIES,
    tree_entries: int = TREE_ENTRIES,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each row of ``items(item_id, text)``.

    The output columns are ``(item_id, rank, doc_id, score)``, with ties broken by ascending ``doc_id``. Terms are runs
    of ASCII digits, ASCII letters and non-ASCII characters. Only A to Z are lowercased, and terms are compared by
    64-bit hash.

    Null or empty text has no terms: such documents are excluded from corpus statistics and results, and such items
    have no matches. Rows with a null id are dropped. ``docs`` is not deduplicated, so duplicate rows are counted and
    returned separately. ``items`` is deduplicated by ``item_id``, keeping the lexicographically greatest text. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for.")
    spark = docs.sparkSession
    unique_items = get_first_per_key(
        items.select("item_id", "text"), ["item_id"], [F.desc("text")]
    )
    with ScratchDir(spark) as scratch:
        item_vectors = scratch.table(build_term_vectors(unique_items, "item_id"))
        doc_vectors = scratch.table(
            build_term_vectors(docs, "doc_id", _build_term_filter(item_vectors))
        )
        corpus_stats = tuple(doc_vectors.agg(F.count("*"), F.sum("length")).first())
        doc_freqs = scratch.table(
            doc_vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
        )

        results = [create_literal_df(spark, [], _MATCH_SCHEMA)]
        is_warmup = F.pmod(lot(SEED, "id"), F.lit(_WARMUP_DIVISOR)) == 0
        for block in _iter_item_blocks(
            item_vectors, doc_freqs, corpus_stats[0], block_entries, scratch
        ):
            top_k = results[0]
            for doc_subset in (
                doc_vectors.where(is_warmup),
                doc_vectors.where(~is_warmup),
            ):
                matches = _search_block(
                    doc_subset,
                    block,
                    _floors(top_k, block.ids, k),
                    k,
                    scoring,
                    corpus_stats,
                    tree_entries,
                )
                top_k = scratch.table(
                    select_top_k_matches(
                        matches.unionByName(top_k), "item_id", "doc_id", k
                    ).drop("rank")
                )
            results.append(top_k)
        return materialize_columnar(
            select_top_k_matches(union_all(*results), "item_id", "doc_id", k)
        )


def build_term_vectors(
    df: DataFrame, id_col: str, term_filter: np.ndarray | None = None
) -> DataFrame:
    """Return ``(id, length, terms, counts)`` for each text with terms. ``term_filter`` does not affect ``length``."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
                words = split_words(
                    segments_to_binary(_TERM_BYTES[concat_bytes(texts)], offsets).view(
                        pa.string()
                    )
                )
                terms = np.zeros(len(words.vocabulary), np.int64)
                terms[words.codes] = words.hashes().view(np.int64)
                doc_term_keys = words.owners.astype(np.int64) << 32 | words.codes
                if term_filter is not None:
                    slots = terms % _TERM_FILTER_BITS
                    doc_term_keys = doc_term_keys[
                        (term_filter[slots // 64] >> slots % 64 & 1).astype(bool)[
                            words.codes
                        ]
                    ]
                doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
                list_offsets = counts_to_offsets(
                    np.bincount(doc_term_keys >> 32, minlength=len(texts))
                ).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(list_offsets, values)
                    for values in (terms[doc_term_keys % 2**32], counts)
                ]
                columns = [batch["id"][row_slice], words.counts, *lists]
                yield pa.record_batch(
                    columns, ["id", "length", "terms", "counts"]
                ).filter(words.counts > 0)

    texts = df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.make_valid_utf8("text").alias("text"),
    )
    schema = "id bigint, length bigint, terms array<bigint>, counts array<bigint>"
    return texts.where("id is not null").mapInArrow(vectorize, schema)


def _build_term_filter(vectors: DataFrame) -> np.ndarray:
    """Build a bitmap filter of all terms in ``vectors``. False positives only cost a little extra space."""
    slots = vectors.select(F.explode("terms").alias("term")).selectExpr(
        f"pmod(term, {_TERM_FILTER_BITS}) as slot"
    )
    bitmap_words = slots.groupBy(F.expr("slot div 64 as word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64))) as bits")
    )
    nonzero_words = bitmap_words.toArrow()
    bitmap = np.zeros(_TERM_FILTER_BITS // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _iter_item_blocks(
    item_vectors: DataFrame,
    doc_freqs: DataFrame,
    n_documents: int,
    block_entries: int,
    scratch: ScratchDir,
) -> Iterator[_ItemBlock]:
    """Yield blocks of the items that have at least one term with a positive weight in the corpus."""
    cumulative = with_running_aggregates(
        item_vectors, [], ["id"], sums={"through": F.size("terms")}
    )
    blocked_items = scratch.table(
        cumulative.withColumn(
            "block", F.expr(f"(through - size(terms)) div {block_entries}")
        )
    )
    idf = F.floor(1000 * F.log(float(2 * n_documents + 2) / (2 * F.col("count") + 1)))
    weights = doc_freqs.withColumn("weight", idf).where("weight > 0")
    for (block_id,) in blocked_items.select("block").distinct().toLocalIterator():
        entries = blocked_items.where(f"block = {block_id}").selectExpr(
            "id", "inline(arrays_zip(terms, counts)) as (term, n)"
        )
        block = weights.join(F.broadcast(entries), "term").toArrow().sort_by("id")
        if len(block):
            by_frequency = block.sort_by(
                [("count", "descending"), ("term", "ascending")]
            )
            terms = pd.Index(by_frequency["term"].unique().to_numpy())
            rows, ids = pd.factorize(block["id"].to_numpy())
            values = block["n"].to_numpy() * block["weight"].to_numpy()
            weighted_vectors = SparseRows(
                rows, terms.get_indexer(block["term"].to_numpy()), values
            )
            yield _ItemBlock(ids, terms, MaximaTree.over(weighted_vectors))


def _floors(
    matches: DataFrame, item_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and doc_id of the k-th match for each of the sorted ``item_ids``, with score 0 if there is none."""
    kth_matches = (
        select_top_k_matches(matches, "item_id", "doc_id", k)
        .where(F.col("rank") == k)
        .toArrow()
    )
    scores = np.zeros(len(item_ids), np.int64)
    doc_ids = np.full(len(item_ids), MIN_ID)
    indices = np.searchsorted(item_ids, kth_matches["item_id"].to_numpy())
    scores[indices], doc_ids[indices] = (
        kth_matches["score"].to_numpy(),
        kth_matches["doc_id"].to_numpy(),
    )
    return scores, doc_ids


def _search_block(
    doc_vectors: DataFrame,
    block: _ItemBlock,
    thresholds: tuple[np.ndarray, np.ndarray],
    k: int,
    scoring: Bm25,
    corpus_stats: tuple[int, int],
    tree_entries: int,
) -> DataFrame:
    """Return up to ``k`` matches that outrank the threshold, per item in ``block`` and partition of ``doc_vectors``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKAccumulator(k, *thresholds)
        for batch in batches:
            for row_slice in runs(
                np.cumsum(pc.list_value_length(batch["terms"]).to_numpy())
                // tree_entries
            ):
                documents = batch[row_slice]
                coordinates = block.terms.get_indexer(
                    documents["terms"].flatten().to_numpy()
                )
                in_block = coordinates >= 0
                if not in_block.any():
                    continue
                doc_indices = pc.list_parent_indices(documents["terms"]).to_numpy()[
                    in_block
                ]
                term_freqs = documents["counts"].flatten().to_numpy()[in_block]
                lengths = documents["length"].to_numpy()
                rows, unique_doc_indices = pd.factorize(doc_indices)
                impacts = SparseRows(
                    rows,
                    coordinates[in_block],
                    scoring.impacts(term_freqs, lengths[doc_indices], *corpus_stats),
                )
                dual_tree.search(
                    block.tree,
                    MaximaTree.over(impacts),
                    documents["id"].to_numpy()[unique_doc_indices],
                    top_k,
                )
        item_indices, doc_ids, scores = top_k.matches()
        yield pa.record_batch(
            {"item_id": block.ids[item_indices], "doc_id": doc_ids, "score": scores}
        )

    return doc_vectors.mapInArrow(search_partition, _MATCH_SCHEMA)
