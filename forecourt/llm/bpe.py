"""Encode and decode documents with a byte-level BPE vocabulary.

Token ids match those of the `tokenizers` library, which is used only for pre-tokenization. The
resulting words are encoded with speculative BPE; see `forecourt.llm.speculation`.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.documents import text_bytes
from forecourt.llm.encoding import TOKEN_ID, Encoder, supports_word_splitting
from forecourt.llm.execution import (
    make_arrow_udf,
    iter_byte_slices,
    unflatten_bytes,
    flatten_bytes,
)
from forecourt.llm.speculation import MergeRules

# Vocabulary files store these bytes as Latin-1 characters and map the rest in order from U+0100.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_TO_LATIN_1 = dict(enumerate(sorted(set(range(0x100)) - _VISIBLE_BYTES), start=0x100))

_UNSUPPORTED_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_LATIN_1).encode("latin-1")


def _parse_tokenizer_config(tokenizer_json: str) -> dict:
    config = json.loads(tokenizer_json)
    model = config["model"]
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, _UNSUPPORTED_OPTIONS)
    )
    if not is_plain_bpe or config["normalizer"] or not supports_word_splitting(config):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
    return config


class SpeculativeBackend:
    """Splits texts into added tokens and words, then encodes the words with speculative BPE."""

    def __init__(self, tokenizer_json: str):
        config = _parse_tokenizer_config(tokenizer_json)
        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeRules(
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs]
        )
        vocab = {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        self._ids = np.array([vocab[token] for token in self._merges.tokens], TOKEN_ID)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_at_added = re.compile(
            f"({'|'.join(longest_first) or '(?!)'})"
        ).split
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __call__(self, texts: list[str]) -> pa.Array:
        words, text_offsets, added_ids = [], [0], {}
        for text in texts:
            for segment in self._split_at_added(text):
                if segment in self._added:
                    # Use a single-byte word as a placeholder for the added token.
                    added_ids[len(words)] = self._added[segment]
                    words.append(b" ")
                elif _PLAIN_WORD.fullmatch(segment):
                    words.append(segment.encode())
                else:
                    words += [
                        _token_to_bytes(word) for word, _ in self._split_words(segment)
                    ]
            text_offsets.append(len(words))
        tokens, word_offsets = self._merges.encode(words)
        ids = self._ids[tokens]
        ids[word_offsets[list(added_ids)]] = list(added_ids.values())
        return unflatten_bytes(ids, TOKEN_ID.itemsize * word_offsets[text_offsets])


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize `text` into a `token_ids` column of packed little-endian unsigned 32-bit integers.

    No special tokens are inserted, and there is no truncation or padding. A special token's string
    in the text is encoded as that token. Null and empty texts produce no ids. Rows are encoded
    independently, so duplicate rows get the same ids and empty input gives empty output. An
    existing `token_ids` column is overwritten.
    """
    _parse_tokenizer_config(Path(tokenizer_path).read_text(encoding="utf-8"))
    encoder = Encoder(docs.sparkSession, tokenizer_path, SpeculativeBackend)

    def encode(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts)

    encode_udf = make_arrow_udf(docs.sparkSession, encode, "binary")
    return docs.withColumn("token_ids", encode_udf(text_bytes()))


def _build_decode_table(config: dict) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    bytes_by_id = {
        token_id: _token_to_bytes(token)
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    token_bytes = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
    ]
    return pa.array(token_bytes, pa.large_binary())


def decode_tokens(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, keeping special tokens.

    Null and empty values decode to an empty string, unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. An existing `decoded` column is overwritten.
    """
    decode_table = _build_decode_table(
        _parse_tokenizer_config(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def decode_chunk(token_ids: pa.Array) -> pa.Array:
        id_bytes, row_offsets = flatten_bytes(token_ids.fill_null(b""))
        clipped_ids = np.minimum(id_bytes.view(TOKEN_ID), len(decode_table) - 1)
        data, token_offsets = flatten_bytes(decode_table.take(clipped_ids))
        texts = unflatten_bytes(
            data, token_offsets[row_offsets // TOKEN_ID.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def decode(token_ids: pa.Array) -> pa.Array:
        chunks = [decode_chunk(token_ids[span]) for span in iter_byte_slices(token_ids)]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    decode_udf = make_arrow_udf(df.sparkSession, decode, "string")
    return df.withColumn("decoded", decode_udf("token_ids"))
