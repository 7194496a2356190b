"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringwatch.errors import MissingInputError
from ringwatch.llm.batches import (
    segments_to_binary,
    concat_bytes,
    counts_to_offsets,
    segment_sums,
    split_words,
    iter_text_slices,
)

ID_TYPE = np.dtype("<u4")
# Limits the cache to about 50 MB per Python worker.
MAX_CACHED_WORDS = 320_000
MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 500
_CHUNK_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# ASCII and Latin-1 letters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = (
    f" One  two,\tthree's\r\n\n4 - é\x0bΣ \u0301x\x0c{_LETTERS}{string.punctuation} "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of tokenizer file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory or not Path(directory, name).is_file():
        raise MissingInputError(
            f"The tokenizer {name} was not found; set TOKENIZER_DIR to its folder."
        )
    return Path(directory, name)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str | Path, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the result into chunks of at most ``max_length`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` are packed little-endian uint32 values. A null or
    empty text yields the single token ``eos_id``. Every row is treated as a separate document, even if its id is null
    or duplicated. The tokenizer is broadcast, so executors do not need access to its file.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = _Encoder(tokenizer_bc.value["definition"])
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                ids, counts = tokenizer_bc.value["encoder"].encode(texts)
                yield _build_chunk_batch(
                    batch["doc_id"][rows],
                    np.insert(ids, np.cumsum(counts), eos_id),
                    counts + 1,
                    max_length,
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _CHUNK_COLUMNS)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_chunks = -(-counts // max_length)
    doc_indices = np.repeat(np.arange(len(counts)), n_chunks)
    chunk_indices = (
        np.arange(len(doc_indices)) - counts_to_offsets(n_chunks)[doc_indices]
    )
    lengths = np.minimum(counts[doc_indices] - chunk_indices * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": lengths,
            "ids": segments_to_binary(ids, counts_to_offsets(lengths)),
        }
    )


class _Encoder:
    """Tokenizer wrapper with two fast paths, enabled only if they reproduce the tokenizer's ids on a probe text.

    A tokenizer that drops whitespace encodes each word independently, so ids can be cached per word. Purely alphabetic
    words can also be passed directly to the model, bypassing the regular expressions that dominate the run time.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = False
        if word_suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._model = Tokenizer(tokenizer.model)
            self._known: dict[bytes, bytes] = {b"": b""}
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            self._ends_word = np.array(
                [token.endswith(word_suffix) for token in tokens]
            )
            self._as_the_model_reads = {
                ord(letter): "".join(
                    tokenizer.encode(letter, add_special_tokens=False).tokens
                ).removesuffix(word_suffix)
                for letter in _LETTERS
            }
            self._by_word = [
                self._encode_by_word(pa.array([_PROBE_TEXT]))[0].tobytes()
            ] == self._spell([_PROBE_TEXT.encode()])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_word:
            return self._encode_by_word(texts)
        return _unpack_token_ids(
            pa.array(
                self._spell(texts.cast(pa.binary()).to_pylist()), pa.large_binary()
            )
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        is_alphabetic = pc.match_substring_regex(
            words.vocabulary, f"^[{_LETTERS}]+[[:punct:]]*$"
        )
        letters = pc.if_else(
            is_alphabetic,
            pc.ascii_lower(pc.ascii_rtrim(words.vocabulary, string.punctuation)),
            "",
        )
        remainders = pc.if_else(
            is_alphabetic, pc.utf8_ltrim(words.vocabulary, _LETTERS), words.vocabulary
        )
        encoded_parts = self._recall(letters, self._spell_letters), self._recall(
            remainders, self._spell
        )
        packed_ids = pc.binary_join_element_wise(
            *encoded_parts, pa.scalar(b"", pa.large_binary())
        )
        ids, counts = _unpack_token_ids(packed_ids.take(words.codes))
        return ids, segment_sums(counts, words.counts)

    def _recall(
        self, parts: pa.Array, encode_fn: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Return each part's packed token ids, using the cache. Common parts appear early, so nothing is evicted."""
        dict_encoded = parts.cast(pa.binary()).dictionary_encode()
        unique_parts = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, unique_parts)), pa.large_binary())
        misses = unique_parts[np.asarray(cached.is_null())].tolist()
        packed_ids = [
            ids
            for i in range(0, len(misses), _WORDS_PER_CALL)
            for ids in encode_fn(misses[i : i + _WORDS_PER_CALL])
        ]
        if len(self._known) < MAX_CACHED_WORDS:
            self._known.update(
                entry
                for entry in zip(misses, packed_ids, strict=True)
                if len(entry[0]) <= MAX_CACHED_WORD_BYTES
            )
        return pc.replace_with_mask(
            cached, cached.is_null(), pa.array(packed_ids, cached.type)
        ).take(dict_encoded.indices)

    def _spell(self, texts: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _spell_letters(self, words: list[bytes]) -> list[bytes]:
        normalized = (
            b" ".join(words).decode().translate(self._as_the_model_reads).split(" ")
        )
        ids = np.array(
            self._model.encode_batch_fast([normalized], is_pretokenized=True)[0].ids,
            ID_TYPE,
        )
        id_bytes = ids.tobytes()
        end_offsets = (np.flatnonzero(self._ends_word[ids]) + 1) * ID_TYPE.itemsize
        return [
            id_bytes[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]


def _unpack_token_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        concat_bytes(packed_ids).view(ID_TYPE),
        pc.binary_length(packed_ids).to_numpy() // ID_TYPE.itemsize,
    )
