"""Batch tokenization with a cache that avoids re-encoding repeated words.

Throughout this package, a sequence of token ids is a binary value of little-endian unsigned 32-bit
integers. It moves between Spark and Python in a single copy and is read with `numpy.frombuffer`.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forecourt.llm.execution import iter_byte_slices, unflatten_bytes, flatten_bytes

TOKEN_ID = np.dtype("<u4")

# A factory that takes tokenizer JSON and returns a function mapping texts to token ids.
Backend = Callable[[str], Callable[[list[str]], pa.Array]]

_CACHE_BYTES = 48 << 20
_WORD_BATCH_SIZE = 5000
_CUT_BEFORE, _CUT_BETWEEN = 1, 2

# The pre-tokenizer of tokenizers with an end-of-word suffix, and the normalizers that precede it.
_WORD_END_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def supports_word_splitting(config: dict) -> bool:
    """Return whether the tokenizer is known to encode each word independently of its context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"] or {}
    *preceding, last = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if normalizer else []),
    )
    if last.get("type") != "ByteLevel" or last["add_prefix_space"]:
        return False
    if any(token[option] for token in config["added_tokens"] for option in options):
        return False
    if config["model"].get("dropout"):
        return False
    if last.get("use_regex", True):
        return not preceding and not normalizer
    return (
        preceding == [_WORD_END_SPLIT]
        and normalizer.get("normalizers") == _WORD_END_NORMALIZERS
    )


def _build_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of whether a split is safe before or within each byte pair (a uint16).

    A split is safe before the last whitespace preceding a visible character, and between an ASCII
    letter and clause-ending punctuation. Added tokens stay intact, with their leading whitespace.
    """
    table = np.zeros((256, 256), np.uint8)
    if supports_word_splitting(config):
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        table[list(b" \t\n"), ord("!") :] = _CUT_BEFORE
        table[np.ix_(list(ascii_letters.encode()), list(b".,:;!?"))] = _CUT_BETWEEN
        table[:, _UNICODE_SPACE_LEAD_BYTES + [token[0] for token in added_tokens]] = 0
        for token in added_tokens:
            table[list(token[:-1]), list(token[1:])] = table[token[-1]] = 0
    return table.T.ravel()


def library_backend(tokenizer_json: str) -> Callable[[list[str]], pa.Array]:
    """Create a `tokenizers` encoder, single-threaded by default because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.Array:
        ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        offsets = TOKEN_ID.itemsize * np.cumsum([0, *map(len, ids)])
        return unflatten_bytes(np.fromiter(chain.from_iterable(ids), TOKEN_ID), offsets)

    return encode


class WordCache:
    """Splits texts into words and caches their token ids, calling the backend only on misses."""

    def __init__(
        self, tokenizer_json: str, backend: Backend, most_bytes: int = _CACHE_BYTES
    ):
        self._cuts = _build_split_table(json.loads(tokenizer_json))
        self._encode = backend(tokenizer_json)
        self._most_bytes = most_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def _ids_of(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        texts = [word.decode(errors="replace") for word in misses.to_pylist()]
        starts = range(0, len(texts), _WORD_BATCH_SIZE)
        encoded = [
            self._encode(texts[start : start + _WORD_BATCH_SIZE]) for start in starts
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays(
            [self._ids, *(batch.cast(pa.binary()) for batch in encoded)]
        )
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._most_bytes:
            self._words, self._ids = words, ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text, treating invalid UTF-8 as U+FFFD."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        split_types = self._cuts[byte_pairs]
        # Ignore byte pairs that span two texts.
        split_types[
            text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1
        ] = 0
        is_boundary[:-2] = split_types == _CUT_BEFORE
        is_boundary[1:-1] |= split_types == _CUT_BETWEEN
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            unflatten_bytes(data, word_offsets).cast(pa.binary()).dictionary_encode()
        )
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return unflatten_bytes(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )


# Spark reuses Python workers, so the cache persists across tasks.
_get_worker_cache = lru_cache(maxsize=1)(WordCache)


class Encoder:
    """A tokenizer whose file is read on the driver and broadcast for use in tasks."""

    def __init__(
        self, spark: SparkSession, path: str, backend: Backend = library_backend
    ):
        self._json = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._backend = backend

    def encode(self, texts: pa.Array, eos_id: int | None = None) -> pa.Array:
        """Return the token ids of non-null UTF-8 texts, appending `eos_id` to each if given."""
        cache = _get_worker_cache(self._json.value, self._backend)
        chunks = [
            cache.encode(texts[span]).cast(pa.binary())
            for span in iter_byte_slices(texts)
        ]
        ids = pa.chunked_array(chunks, pa.binary()).combine_chunks()
        # The cache arrays grow with each call, so Arrow can rarely reuse its pooled buffers.
        pa.default_memory_pool().release_unused()
        if eos_id is None:
            return ids
        return pc.binary_join_element_wise(
            ids, np.array(eos_id, TOKEN_ID).tobytes(), b""
        )
