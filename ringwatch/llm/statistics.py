"""Per-document character, word, line and repetition counts, shared by the quality operators."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ringwatch.llm.batches import (
    TokenizedTexts,
    concat_bytes,
    segment_sums,
    split_words,
    iter_text_slices,
    with_text_udf_column,
)
from ringwatch.llm.expressions import SYMBOLS

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by at this are from "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un du une que est pour qui dans par pas au "
    "el y los del se las por para con no una su al"
).split()

# Lookback window in words. Unlike whole-document repetition, the rate within a fixed window does not grow with length.
NEARBY_WORDS = 200
# A word is a run of characters other than the space and the control characters from tab to carriage return.
STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_letters": "letters; beyond ASCII, all characters outside the blocks of punctuation, symbols and emoji",
    "n_ascii_letters": "letters from A to Z in either case",
    "n_letter_matches": "ordered pairs of those that are the same letter",
    "n_digits": "digits",
    "n_exclamations": "exclamation marks",
    "n_plain_words": "words of letters with at most one other character",
    "n_letterless_words": "words without a letter",
    "n_upper_words": "words of two or more letters that are all capitals",
    "n_stop_words": "function words",
    "n_stutters": "words equal to the word before",
    "n_nearby_words": f"words equal to one of the {NEARBY_WORDS} before",
    "n_nearby_pairs": f"2-word windows equal to one of the {NEARBY_WORDS} before",
    "n_reused_words": "words found twice or more",
    "n_paired_words": "words in 2-word windows found twice or more",
    "n_repeat_words": "words in 5-word windows found twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_sentence_lines": "lines that end in a full stop or a question mark",
}
_WINDOW_STATISTICS = {1: "n_reused_words", 2: "n_paired_words", 5: "n_repeat_words"}
_NEARBY_STATISTICS = {1: "n_nearby_words", 2: "n_nearby_pairs"}
# UTF-8 leading bytes of each character class.
_LEADING_BYTES = {
    "word_chars": [*range(0x80), *range(0xC0, 0x100)],
    "n_symbols": SYMBOLS.encode(),
    "n_letters": [
        *string.ascii_letters.encode(),
        *range(0xC3, 0xE2),
        *range(0xE3, 0xEE),
    ],
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
_LETTER_INDEX_BY_BYTE = np.array(
    [byte % 32 if bytes([byte]).isalpha() else 0 for byte in range(256)], np.uint8
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``stats`` struct with the :data:`STATISTICS` of each row's full ``text``. All counts are 0 for null text."""

    def compute_stats_struct(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(compute_text_statistics(texts).values()), list(STATISTICS)
        )

    return with_text_udf_column(
        docs,
        "stats",
        compute_stats_struct,
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the :data:`STATISTICS` for a batch of texts. Runs on executors."""
    stats = {name: np.zeros(len(texts), np.int64) for name in STATISTICS}
    for rows, text_slice in iter_text_slices(texts):
        words = split_words(text_slice)
        slice_stats = (
            _compute_word_counts(words)
            | _compute_repetition_counts(words)
            | _compute_line_counts(text_slice)
            | _compute_letter_counts(text_slice)
        )
        for name, counts in slice_stats.items():
            stats[name][rows] = counts
    return stats


def _compute_word_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    byte_classes = np.column_stack(
        [
            np.isin(np.arange(256), list(leading_bytes))
            for leading_bytes in _LEADING_BYTES.values()
        ]
    )
    per_byte = byte_classes.take(concat_bytes(words.vocabulary), axis=0)
    char_counts = segment_sums(per_byte, pc.binary_length(words.vocabulary).to_numpy())
    vocab_stats = dict(zip(_LEADING_BYTES, char_counts.T, strict=True))
    normalized = pc.ascii_rtrim(pc.ascii_lower(words.vocabulary), ".,")
    vocab_stats |= {
        "n_plain_words": vocab_stats["n_letters"]
        >= np.maximum(vocab_stats["word_chars"] - 1, 1),
        "n_letterless_words": vocab_stats["n_letters"] == 0,
        "n_upper_words": np.asarray(pc.utf8_is_upper(words.vocabulary))
        & (vocab_stats["n_letters"] > 1),
        "n_stop_words": np.asarray(
            pc.is_in(normalized, pa.array(STOP_WORDS, normalized.type))
        ),
    }
    per_word = (
        np.column_stack(list(vocab_stats.values()))
        .astype(np.int32)
        .take(words.codes, axis=0)
    )
    return dict(
        zip(vocab_stats, segment_sums(per_word, words.counts).T, strict=True)
    ) | {"n_words": words.counts}


def _compute_repetition_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Count repeated n-grams exactly, without hashing. Each step extends only the repeated n-grams by one word."""
    n_following = words.n_following()
    counts = {
        "n_stutters": segment_sums(
            (words.codes == np.roll(words.codes, -1)) & (n_following > 0), words.counts
        )
    }
    starts = np.arange(len(words.codes))
    ngram_ids = words.owners
    for ngram_size in range(1, max(_WINDOW_STATISTICS) + 1):
        ngram_keys = (
            ngram_ids * len(words.vocabulary) + words.codes[starts + ngram_size - 1]
        )
        order = np.argsort(ngram_keys, kind="stable")
        starts = starts[order]
        equals_previous = np.diff(ngram_keys[order], prepend=-1) == 0
        ngram_ids = np.cumsum(~equals_previous)
        is_repeated = equals_previous | np.roll(equals_previous, -1)
        if ngram_size in _NEARBY_STATISTICS:
            nearby_starts = starts[
                equals_previous & (np.diff(starts, prepend=0) <= NEARBY_WORDS)
            ]
            counts[_NEARBY_STATISTICS[ngram_size]] = np.bincount(
                words.owners[nearby_starts], minlength=len(words.counts)
            )
        if ngram_size in _WINDOW_STATISTICS:
            is_covered = np.zeros(len(words.codes), bool)
            is_covered[starts[is_repeated, None] + np.arange(ngram_size)] = True
            counts[_WINDOW_STATISTICS[ngram_size]] = segment_sums(
                is_covered, words.counts
            )
        can_extend = is_repeated & (n_following[starts] >= ngram_size)
        starts = starts[can_extend]
        ngram_ids = ngram_ids[can_extend]
    return counts


def _compute_letter_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    bin_indices = (np.arange(len(texts)) * 27).repeat(
        pc.binary_length(texts).to_numpy()
    )
    bin_indices += _LETTER_INDEX_BY_BYTE[concat_bytes(texts)]
    histogram = np.bincount(bin_indices, minlength=27 * len(texts)).reshape(-1, 27)[
        :, 1:
    ]
    return {
        "n_ascii_letters": histogram.sum(axis=1),
        "n_letter_matches": (histogram * (histogram - 1)).sum(axis=1),
    }


def _compute_line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    doc_indices = pc.list_parent_indices(line_lists).to_numpy()
    trimmed = pc.ascii_rtrim_whitespace(lines)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    _, first_indices = np.unique(
        doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = has_word.copy()
    is_duplicate[first_indices] = False
    is_sentence = np.asarray(
        pc.or_(pc.ends_with(trimmed, "."), pc.ends_with(trimmed, "?"))
    )
    masks = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "n_sentence_lines": is_sentence,
    }
    return {
        name: np.bincount(doc_indices[mask], minlength=len(texts))
        for name, mask in masks.items()
    }
