"""Vectorised text processing within tasks: size-bounded slices, dictionary-encoded words and n-gram hashes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.randomness import hash_keys
from ringwatch.functions.wide import prevent_inlining

TextFunction = Callable[[pa.Array], pa.Array]

# Intermediate arrays take about 20x the size of the text, so batches are processed in slices of roughly this size.
SLICE_BYTES = 1024 * 1024


def with_text_udf_column(
    docs: DataFrame, name: str, func: TextFunction, result_type: str
) -> DataFrame:
    """Add the column ``name`` by applying ``func`` to each batch of texts. No other column is sent to Python."""
    # Spark cannot plan a Python UDF whose argument contains a lambda, which an upstream text rewrite may introduce.
    input_df = docs.withColumn("text", prevent_inlining(F.col("text")))
    return input_df.withColumn(
        name, F.arrow_udf(func, result_type)(F.make_valid_utf8("text"))
    )


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive row slices of ``texts`` and their values, with nulls as empty strings. No text is split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    for rows in runs((np.cumsum(sizes) - sizes) // SLICE_BYTES):
        yield rows, texts[rows].fill_null("")


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts wherever any column changes value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    starts = run_starts(values).tolist()
    return list(map(slice, starts, [*starts[1:], len(values)]))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` over consecutive segments of length ``counts``. Segments may be empty."""
    sums = np.zeros((len(counts), *values.shape[1:]), np.int64)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][non_empty], dtype=np.int32
    )
    return sums


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a string or binary array, which must not contain nulls."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    if not len(binary) or not data:
        return np.empty(0, np.uint8)
    start, end = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def segments_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack segments of ``values`` into a binary array. Spark transfers raw bytes much faster than arrays."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of several texts, flattened in text order.

    Attributes:
        vocabulary: The distinct words, so that per-word work is done only once.
        codes: The vocabulary index of each word.
        owners: The index of the text that each word belongs to.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def n_following(self) -> np.ndarray:
        """Return, for each word, the number of words after it in the same text."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            1, len(self.codes) + 1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct_words = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace: space and the control characters from tab to carriage return."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()[non_empty]
    counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[non_empty], text_indices, counts
    )


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n+1)-gram hash."""
    return hash_keys(ngram_hashes) ^ word_hashes
