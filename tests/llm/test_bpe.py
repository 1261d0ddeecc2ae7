import json
import random
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.bpe import SpeculativeBackend, decode_tokens, encode_texts
from forecourt.llm.encoding import TOKEN_ID, WordCache, library_backend
from forecourt.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    get_tokenizer_path,
)
from forecourt.llm.speculation import MergeRules
from forecourt.runtime.frames import create_local_df
from tests.support import assert_same_rows, tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1f\x85\xa0\u2003\u3000.,!<'sAΣé\u03017",
    "'ll",
    "the",
    "<|endoftext|>",
    "  ",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


def as_bytes(ids):
    return np.array(ids, TOKEN_ID).tobytes()


@cache
def library_and_memory(name, backend):
    config = Path(get_tokenizer_path(name)).read_text()
    return Tokenizer.from_str(config), WordCache(config, backend, most_bytes=5000)


def test_round_trip_matches_reference_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    expected = []
    for doc_id, text in corpus.docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        results = (
            as_bytes(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(result).hexdigest() for result in results))
        )
    assert_same_rows(bpe_round_trip(spark, corpus.folder), expected)


@pytest.mark.parametrize(
    ("name", "backend"),
    [
        (BYTE_TOKENIZER, SpeculativeBackend),
        (BYTE_TOKENIZER, library_backend),
        (WORD_TOKENIZER, library_backend),
    ],
)
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(name, backend, texts):
    tokenizer, word_cache = library_and_memory(name, backend)
    expected = [
        as_bytes(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert word_cache.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("backend", [SpeculativeBackend, library_backend])
def test_trailing_whitespace_is_encoded_independently_of_next_text(backend):
    tokenizer, word_cache = library_and_memory(BYTE_TOKENIZER, backend)
    texts = ["", "\n\n", "0", "one\n\n", "", "two\n\n", ""]
    expected = [
        as_bytes(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert word_cache.encode(pa.array(texts)).to_pylist() == expected


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two\nthree"
    ids = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    word_cache = WordCache(json.dumps(config), library_backend)
    assert word_cache.encode(pa.array([text])).to_pylist() == [as_bytes(ids)]


@pytest.mark.parametrize("seed", range(20))
def test_speculative_encoding_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    pairs = []
    while len(pairs) < 14:
        pair = rng.choice(tokens[:7]), rng.choice(tokens[:7])
        if b"".join(pair) not in tokens:
            pairs.append(pair)
            tokens.append(b"".join(pair))

    def encode_naive(word):
        parts = [bytes([byte]) for byte in word]
        while applicable := [pair for pair in pairs if pair in pairwise(parts)]:
            i = list(pairwise(parts)).index(applicable[0])
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    words = [bytes(rng.choices(b"ab", k=rng.randrange(14))) for _ in range(300)]
    merges = MergeRules(pairs)
    indices, offsets = merges.encode(words)
    actual = [
        [merges.tokens[i] for i in chunk] for chunk in np.split(indices, offsets[1:-1])
    ]
    assert actual == [encode_naive(word) for word in words]


def test_only_words_with_invalid_pair_fall_back_to_exact_merge():
    merges = MergeRules([(b"b", b"c"), (b"a", b"b")])
    with patch.object(merges, "merge_exactly", wraps=merges.merge_exactly) as merge_spy:
        merges.encode([b"abab", b"abc", b"bca"])
    merge_spy.assert_called_once_with(b"abc")


def test_decoding_edge_case_ids_matches_reference_tokenizer(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    id_lists = [[], [127], [127, 50256, 102], [64, 10**9, 65]]
    df = create_local_df(
        spark, zip([*map(as_bytes, id_lists), None]), "token_ids binary"
    )
    expected = Tokenizer.from_file(path).decode_batch(
        [*id_lists, []], skip_special_tokens=False
    )
    assert tuples(decode_tokens(df, path).select("decoded")) == list(zip(expected))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(
            create_local_df(spark, [], "text string"),
            get_tokenizer_path(WORD_TOKENIZER),
        )
