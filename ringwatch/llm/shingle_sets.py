"""Convert documents to sets of word shingles, each sorted by ascending document frequency.

Each (doc_id, shingle) entry is shuffled to a bucket that computes the shingle's document frequency, then shuffled
back as a *token*: an integer that sorts by that frequency. Most shingles occur in only one document. They cannot
match anything, so only their count is kept. Shingles are identified by 64-bit hashes.

Entries are shuffled as packed binary blocks. To avoid skew, the few hot shingles are detected up front and spread
across all buckets. The number of buckets and tasks scales with the corpus, so their size stays bounded.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ringwatch.execution import ScratchDir, get_shuffle_partitions
from ringwatch.functions.measures import total
from ringwatch.functions.randomness import hash_keys
from ringwatch.functions.vectors import to_contiguous_array
from ringwatch.llm.batches import (
    segments_to_binary,
    extend_ngram_hashes,
    concat_bytes,
    counts_to_offsets,
    run_starts,
    split_words,
    iter_text_slices,
)

ENTRIES_PER_BUCKET = 1_000_000
BUCKETS_PER_TASK = 4
MAX_HOT_SHINGLES = 500_000
MIN_HOT_DOCS = 2_048
# Bucket load is estimated from a 1-in-N sample of entries. This affects partitioning but not the results.
_LOAD_SAMPLE_STRIDE = 256
_UNSHARED_TOKEN = 0
_ID_BITS, _HOT_CLASS = 56, 127
_BLOCK_COLUMNS = "bucket int, doc_ids binary, counts binary, entries binary"
_SET_COLUMNS = (
    "doc_id bigint, size bigint, n_shared bigint, fingerprint binary, group_key binary, centrality double, "
    "prefix array<bigint>, tokens array<bigint>"
)


def build_ranked_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Materialize a table with one row per doc_id that has words, describing its shingle set.

    ``size`` and ``n_shared`` are always set; the remaining columns are null if the document cannot match any other.
    ``tokens`` holds the ``n_shared`` shingles that also occur in other documents, rarest first. ``prefix`` holds the
    leading tokens for prefix filtering: two sets can reach the similarity ``threshold`` only if their prefixes overlap.
    Identical sets share a ``fingerprint``, and sets with the same size and prefix share a ``group_key``.
    ``centrality`` is highest for the original among near-duplicates.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), "text"
    )
    n_entries, hot_shingles = _estimate_shingle_load(texts, shingle_size, scratch)
    n_buckets = max(get_shuffle_partitions(spark), n_entries // ENTRIES_PER_BUCKET + 1)
    hot_index_bc = spark.sparkContext.broadcast(pd.Index(hot_shingles))

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles in _coalesce_slices(_entries(batches, shingle_size)):
            is_hot = hot_index_bc.value.get_indexer(shingles) >= 0
            yield _partition_into_blocks(
                np.where(is_hot, doc_ids, shingles), n_buckets, doc_ids, shingles
            )

    def assign_tokens(blocks: pa.Table) -> pa.Table:
        doc_ids, shingles = _deduplicate_entries(*_unpack_blocks(blocks))
        tokens = _rank(
            shingles, hot_index_bc.value, blocks["bucket"][0].as_py(), n_buckets
        )
        return pa.Table.from_batches(
            [_partition_into_blocks(doc_ids, n_buckets, doc_ids, tokens)]
        )

    def build_sets(blocks: pa.Table) -> pa.Table:
        return _build_bucket_sets(*_unpack_blocks(blocks), threshold)

    shingle_blocks = texts.mapInArrow(partition_shingles, _BLOCK_COLUMNS)
    token_blocks = _group_by_bucket(shingle_blocks, n_buckets).applyInArrow(
        assign_tokens, _BLOCK_COLUMNS
    )
    return scratch.table(
        _group_by_bucket(token_blocks, n_buckets).applyInArrow(build_sets, _SET_COLUMNS)
    )


def _group_by_bucket(blocks: DataFrame, n_buckets: int) -> GroupedData:
    """Group blocks by bucket, assigning buckets to tasks round-robin. Hash partitioning would skew the task sizes."""
    n_tasks = max(
        math.ceil(n_buckets / BUCKETS_PER_TASK),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    return blocks.repartitionById(n_tasks, "bucket").groupBy("bucket")


def _entries(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct (doc_id, shingle) pairs of each slice. A text under ``shingle_size`` words is one shingle."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = split_words(pc.ascii_lower(texts))
            hashes = words.hashes()
            n_following = words.n_following()
            shingles = hashes
            for offset in range(1, shingle_size):
                shingles = extend_ngram_hashes(
                    shingles, np.roll(hashes, -offset) * (n_following >= offset)
                )
            is_valid = (
                n_following >= np.minimum(words.counts, shingle_size)[words.owners] - 1
            )
            yield _deduplicate_entries(
                batch["doc_id"][rows].to_numpy()[words.owners[is_valid]],
                shingles[is_valid].view(np.int64),
            )


def _coalesce_slices(
    slices: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Concatenate slices to roughly the size of a bucket, to avoid tiny blocks when there are many buckets."""
    buffer, n_buffered = [], 0
    for doc_ids, shingles in slices:
        buffer.append(np.stack([doc_ids, shingles]))
        n_buffered += len(shingles)
        if n_buffered >= ENTRIES_PER_BUCKET:
            coalesced = np.hstack(buffer)
            buffer = []
            n_buffered = 0
            yield coalesced
    if buffer:
        yield np.hstack(buffer)


def _hash_entries(doc_ids: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return extend_ngram_hashes(doc_ids, shingles.view(np.uint64))


def _deduplicate_entries(
    doc_ids: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_first = ~pd.Series(_hash_entries(doc_ids, shingles)).duplicated().to_numpy()
    return doc_ids[is_first], shingles[is_first]


def _estimate_shingle_load(
    texts: DataFrame, shingle_size: int, scratch: ScratchDir
) -> tuple[int, np.ndarray]:
    """Return the estimated entry count and the hot shingles (over ``1 / MAX_HOT_SHINGLES`` of entries), rarest first."""

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles in _entries(batches, shingle_size):
            yield pa.record_batch(
                {
                    "shingle": shingles[
                        _hash_entries(doc_ids, shingles)
                        % np.uint64(_LOAD_SAMPLE_STRIDE)
                        == 0
                    ]
                }
            )

    grouped_sample = texts.mapInArrow(sample_shingles, "shingle bigint").groupBy(
        "shingle"
    )
    doc_freqs = scratch.table(
        grouped_sample.agg((F.count("*") * _LOAD_SAMPLE_STRIDE).alias("n_docs"))
    )
    n_entries = doc_freqs.agg(total("n_docs")).first()[0]
    hot_shingles = doc_freqs.where(
        F.col("n_docs") >= max(MIN_HOT_DOCS, n_entries / MAX_HOT_SHINGLES)
    ).toArrow()
    return (
        n_entries,
        hot_shingles.sort_by([("n_docs", "ascending"), ("shingle", "ascending")])[
            "shingle"
        ].to_numpy(),
    )


def _partition_into_blocks(
    keys: np.ndarray, n_buckets: int, doc_ids: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition entries by ``keys`` into one block per non-empty bucket, run-length encoding the document ids."""
    buckets = (hash_keys(keys) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    buckets, doc_ids = buckets[order], doc_ids[order]
    run_offsets = run_starts(buckets, doc_ids)
    block_offsets = np.append(run_starts(buckets), len(order))
    block_run_offsets = np.searchsorted(run_offsets, block_offsets)
    return pa.record_batch(
        {
            "bucket": buckets[block_offsets[:-1]].astype(np.int32),
            "doc_ids": segments_to_binary(doc_ids[run_offsets], block_run_offsets),
            "counts": segments_to_binary(
                np.diff(run_offsets, append=len(order)).astype(np.int32),
                block_run_offsets,
            ),
            "entries": segments_to_binary(entries[order], block_offsets),
        }
    )


def _unpack_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    doc_ids, counts, entries = (
        concat_bytes(to_contiguous_array(blocks[name]))
        for name in ("doc_ids", "counts", "entries")
    )
    return np.repeat(doc_ids.view(np.int64), counts.view(np.int32)), entries.view(
        np.int64
    )


def _rank(
    shingles: np.ndarray, hot_index: pd.Index, bucket: int, n_buckets: int
) -> np.ndarray:
    """Return each entry's token: a frequency class in the high bits and a unique shingle id in the low bits.

    Ids are assigned in sorted shingle order, so recomputing a bucket produces the same tokens.
    """
    unique_shingles, inverse, n_docs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = n_docs > 1
    tokens = (
        ((2 * np.log2(n_docs)).astype(np.int64) << _ID_BITS)
        + np.cumsum(is_shared) * n_buckets
        + bucket
    )
    hot_ranks = hot_index.get_indexer(unique_shingles)
    return np.where(
        hot_ranks >= 0,
        (_HOT_CLASS << _ID_BITS) + hot_ranks,
        np.where(is_shared, tokens, _UNSHARED_TOKEN),
    )[inverse]


def _build_bucket_sets(
    doc_ids: np.ndarray, tokens: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Build the shingle sets of a bucket's documents. Those with too few shared shingles to match keep no tokens."""
    doc_indices, unique_ids = pd.factorize(doc_ids)
    sizes = np.bincount(doc_indices)
    is_shared = tokens != _UNSHARED_TOKEN
    n_shared = np.bincount(doc_indices[is_shared], minlength=len(unique_ids))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = n_shared >= min_overlap

    keep_mask = is_shared & is_candidate[doc_indices]
    tokens = tokens[keep_mask][np.argsort(doc_indices[keep_mask], kind="stable")]
    offsets = counts_to_offsets(n_shared * is_candidate)
    fields = {
        name: [None] * len(unique_ids)
        for name in ("fingerprint", "group_key", "centrality", "prefix", "tokens")
    }
    for doc in np.flatnonzero(is_candidate):
        doc_tokens = np.sort(tokens[offsets[doc] : offsets[doc + 1]])
        prefix = doc_tokens[: len(doc_tokens) - min_overlap[doc] + 1]
        fields["tokens"][doc], fields["prefix"][doc] = doc_tokens, prefix
        fields["fingerprint"][doc] = _compute_digest(
            doc_tokens
            if len(doc_tokens) == sizes[doc]
            else np.array([_UNSHARED_TOKEN, unique_ids[doc]])
        )
        fields["group_key"][doc] = _compute_digest(np.append(prefix, sizes[doc]))
        fields["centrality"][doc] = (doc_tokens >> _ID_BITS).sum() / sizes[doc]

    types = [
        pa.binary(),
        pa.binary(),
        pa.float64(),
        pa.list_(pa.int64()),
        pa.list_(pa.int64()),
    ]
    columns = {
        name: pa.array(values, dtype)
        for (name, values), dtype in zip(fields.items(), types, strict=True)
    }
    return pa.table(
        {"doc_id": unique_ids, "size": sizes, "n_shared": n_shared} | columns
    )


def _compute_digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()
